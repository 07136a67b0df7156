"""Streams stopped and restarted mid-way end equal to the batch reports."""

import glob
import os
import shutil
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from cartwise.operators import payments, products
from cartwise.sources.tables import read_table
from cartwise.streaming import jobs
from tests.helpers import normalize


def _split(df, folder, parts):
    """Write a table as several files in table order, one per slice."""
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    n = ordered.count()
    step = n // parts + 1
    for k in range(parts):
        chunk = ordered.where((F.col("_i") >= k * step) & (F.col("_i") < (k + 1) * step)).drop("_i")
        chunk.coalesce(1).write.parquet(f"{folder}/part{k:03d}")
    return [f"{folder}/part{k:03d}" for k in range(parts)]


def _stage(spark, table, data_dir):
    scratch = tempfile.mkdtemp(prefix="cartwise-stream-")
    chunks = _split(read_table(spark, data_dir, table), f"{scratch}/chunks", 4)
    return scratch, chunks


def _feed(spark, chunks, source, upto):
    """Place the first ``upto`` slices in the source folder as flat files."""
    os.makedirs(source, exist_ok=True)
    for path in chunks[:upto]:
        name = path.rsplit("/", 1)[1]
        target = f"{source}/{name}.parquet"
        if not os.path.exists(target):
            (part,) = glob.glob(f"{path}/part-*.parquet")
            shutil.copyfile(part, target)


def test_product_reorder_counts_resume(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scratch, chunks = _stage(spark, "order_lines", data_dir)
    source = f"{scratch}/source"
    ck, out = f"{scratch}/ck", f"{scratch}/out"
    _feed(spark, chunks, source, 2)
    jobs.stream_product_reorder_counts(spark, source, ck, out, max_files_per_trigger=1)
    _feed(spark, chunks, source, 4)
    got = jobs.stream_product_reorder_counts(spark, source, ck, out, max_files_per_trigger=1)
    lines = read_table(spark, data_dir, "order_lines")
    counts = products.product_purchase_counts(lines).alias("c")
    reorders = products.product_reorder_counts(lines).alias("r")
    want = counts.join(reorders, F.col("c.product_id").eqNullSafe(F.col("r.product_id")), "left").select(
        F.col("c.product_id"), "line_count", F.coalesce("reorder_count", F.lit(0)).alias("reorder_count")
    )
    assert normalize(got.collect()) == normalize(want.collect())


def test_revenue_rollup_resume(spark, data_root):
    data_dir = f"{data_root}/odd"
    scratch, chunks = _stage(spark, "payments", data_dir)
    source = f"{scratch}/source"
    ck, out = f"{scratch}/ck", f"{scratch}/out"
    _feed(spark, chunks, source, 1)
    jobs.stream_order_revenue_rollup(spark, source, ck, out, max_files_per_trigger=1)
    _feed(spark, chunks, source, 4)
    got = jobs.stream_order_revenue_rollup(spark, source, ck, out, max_files_per_trigger=1)
    want = payments.order_revenue_rollup(read_table(spark, data_dir, "payments"))
    assert normalize(got.collect()) == normalize(want.collect())


def test_news_segmentation_exactly_once(spark, data_root):
    data_dir = f"{data_root}/odd"
    scratch, chunks = _stage(spark, "news", data_dir)
    source = f"{scratch}/source"
    ck, out = f"{scratch}/ck", f"{scratch}/out"
    lexicon = read_table(spark, data_dir, "lexicon")
    _feed(spark, chunks, source, 2)
    jobs.stream_news_segmentation(spark, source, lexicon, ck, out, max_files_per_trigger=1)
    _feed(spark, chunks, source, 4)
    got = jobs.stream_news_segmentation(spark, source, lexicon, ck, out, max_files_per_trigger=1)
    ids = Counter(r["news_id"] for r in got.select("news_id").collect())
    news = read_table(spark, data_dir, "news")
    assert max(ids.values()) == 1
    assert set(ids) == {r["news_id"] for r in news.select("news_id").collect()}
