"""From raw documents to training pieces, in five stages.

``run(spark, data_dir)`` applies :data:`STAGES` to the table ``documents``.  Each
stage is written as Parquet under the shared checkpoint folder and read again by
the next one, so a lost executor costs part of one stage at most.  All stages but
the last return the columns of ``documents`` and drop any others; the mix adds the
number of each ``copy``, so that copies are cut into different pieces.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.corpus import GOOD, in_fifth, piece_model
from cartwise.llm.lineage import broadcast_if_small, durable
from cartwise.llm.near_duplicates import near_duplicate_groups
from cartwise.llm.piece_codec import encode_documents
from cartwise.llm.quality_model import fit_quality, with_quality
from cartwise.llm.secret_scan import masked, scan_secrets
from cartwise.llm.source_mix import mix_sources
from cartwise.session import ensure_checkpoint_dir
from cartwise.sources.tables import read_table, results_root

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Rows that go to Python together at most, as each holds a whole text.
BATCH_ROWS = 2000


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``key`` that rows without an id have as well."""
    return docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("key"))


def _bound_batches(spark: SparkSession) -> None:
    """Lowers the session's rows per Arrow batch to :data:`BATCH_ROWS`, if it allows more."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality network rejects."""
    _bound_batches(spark)
    network = fit_quality(docs, read_table(spark, data_dir, "labels"), ~in_fifth(0))
    return with_quality(docs, network, *COLUMNS).where(F.col("score") >= GOOD).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Rows that repeat both id and text stay once.  Rows without an id stay.
    """
    _bound_batches(spark)
    groups = durable(near_duplicate_groups(docs).where("doc_id IS NOT NULL").select("doc_id", "kept"))
    gone = durable(groups.where("NOT kept").select("doc_id").distinct())
    left = docs.select(*COLUMNS).join(broadcast_if_small(gone), "doc_id", "left_anti").select(*COLUMNS)
    repeated = durable(groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return left
    several = broadcast_if_small(repeated)
    once = left.join(several, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(several, "doc_id", "left_anti").unionByName(once).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces credentials that look live; copied examples stay, and so does every document."""
    keyed = _keyed(docs)
    found = scan_secrets(keyed.select(F.col("key").alias("doc_id"), "text", "source")).where(F.size("live") > 0)
    spans = durable(found.groupBy(F.col("doc_id").alias("key")).agg(F.max("live").alias("live")))
    text = F.when(F.col("live").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("live")))
    hidden = keyed.join(broadcast_if_small(spans, 100_000), "key", "left").withColumn("text", text)
    return hidden.withColumn("n_chars", F.when(F.col("live").isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their target weights.

    Rows that repeat both id and text are all taken as often as the one taken most.
    """
    keyed = _keyed(docs)
    plan = mix_sources(keyed.select(F.col("key").alias("doc_id"), "text", "source")).where("copies > 0")
    copies = durable(plan.groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").cast("int").alias("copies")))
    taken = keyed.join(broadcast_if_small(copies), "key")
    return taken.select(*COLUMNS, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts every document into pieces, with dropout."""
    _bound_batches(spark)
    return encode_documents(docs, piece_model(), copy="copy" if "copy" in docs.columns else None)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir`` and returns the last one's result."""
    root = ensure_checkpoint_dir(spark, f"{results_root(spark)}/_checkpoints")
    folder = f"{root}/corpus-{uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
