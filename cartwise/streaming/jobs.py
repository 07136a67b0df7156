"""Structured Streaming versions of the revenue, reorder and segmentation jobs.

Each job reads a folder of Parquet files as a stream with a declared schema,
keeps its progress and state in a checkpoint location on shared storage,
and writes through a sink that tolerates replays:

* aggregates run in ``complete`` mode and ``foreachBatch`` replaces the
  result with the batch's full answer, so a replayed batch rewrites the same
  content;
* segmented texts and matched deposits go to Spark's file sink, whose commit
  log makes each batch's files visible exactly once;
* a batch that feeds two tables writes a folder of its own in each, so a
  batch that stopped between the two is written again in both.

``trigger(availableNow=True)`` consumes everything present in batches (of
``max_files_per_trigger`` files each) and stops; a later run with the same
checkpoint continues where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.functions.casts import is_reordered
from cartwise.functions.dates import DATE_PREFIX, leading_date, local_datetime, utc_instant
from cartwise.functions.text import broadcast_lexicon, segmented_text
from cartwise.operators.payment_history import parsed_lines, records_of, stalled_payments
from cartwise.sources.json_lines import PAYMENT_SCHEMA, checked_json_lines, with_create_ts

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("add_to_cart_order", T.StringType()),
        T.StructField("reordered", T.StringType()),
    ]
)

NEWS_SCHEMA = T.StructType(
    [
        T.StructField("news_id", T.LongType()),
        T.StructField("sentence", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

JSON_LINES_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())])

DEPOSITS_SCHEMA = T.StructType(
    [
        T.StructField("deposit_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("deposit_amount", T.DoubleType()),
        T.StructField("refund_status", T.StringType()),
        T.StructField("create_time", T.TimestampType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
    ]
)

LATENESS = "30 days"


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Parquet files in folder ``path`` as a stream, in file order, with ``schema``.

    ``file_glob`` limits the stream to matching file names in the folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def _replace_with_batch(target_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target_path)

    return write


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_order_revenue_rollup(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    target_path: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Keep the five-level revenue rollup of a payment stream current.

    State holds one row per finest (year, city, area, status) group.  After
    each batch the rollup levels are summed from those partial totals --
    sums and counts add up exactly -- and replace the result.
    """
    stream = read_stream(spark, source, PAYMENT_SCHEMA, max_files_per_trigger, file_glob)
    year = F.when(F.col("createTime").rlike(DATE_PREFIX + r"( |$)"), F.year(leading_date("createTime")))
    finest = stream.groupBy(
        year.alias("year"),
        F.col("cityName").alias("city"),
        F.col("areaName").alias("area"),
        "status",
    ).agg(
        F.sum("needPayAmount").alias("amount"),
        F.count("needPayAmount").alias("order_count"),
        F.sum(F.col("newOrder").cast("int")).cast("bigint").alias("new_order_count"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        rolled = (
            batch.rollup("year", "city", "area", "status")
            .agg(
                F.sum("amount").alias("amount"),
                F.sum("order_count").cast("bigint").alias("order_count"),
                F.sum("new_order_count").cast("bigint").alias("new_order_count"),
            )
            .orderBy("year", "city", "area", "status")
            .select(
                F.coalesce(F.col("year").cast("string"), F.lit("all")).alias("year"),
                "city",
                "area",
                "status",
                "amount",
                "order_count",
                "new_order_count",
            )
        )
        rolled.write.mode("overwrite").parquet(target_path)

    _run(finest.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return spark.read.parquet(target_path)


def stream_product_reorder_counts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    target_path: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Running line and reorder counts per product as order lines arrive."""
    stream = read_stream(spark, source, ORDER_LINES_SCHEMA, max_files_per_trigger, file_glob)
    counts = stream.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(is_reordered("reordered")).alias("reorder_count"),
    )
    _run(counts.writeStream.outputMode("complete").foreachBatch(_replace_with_batch(target_path)), checkpoint)
    return spark.read.parquet(target_path)


def stream_hourly_city_revenue(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    target_path: str,
    max_files_per_trigger: int | None = None,
    lateness: str = LATENESS,
    file_glob: str | None = None,
) -> DataFrame:
    """Hourly records and paid amount per city by creation time.

    Copies of a record are dropped by ``orderId`` within the watermark, so
    the de-duplication state only spans the allowed lateness.
    """
    stream = read_stream(spark, source, PAYMENT_SCHEMA, max_files_per_trigger, file_glob)
    timed = stream.withColumn("event_time", local_datetime("createTime").cast("timestamp")).where(
        F.col("event_time").isNotNull()
    )
    unique = timed.withWatermark("event_time", lateness).dropDuplicates(["orderId", "event_time"])
    hourly = unique.groupBy(
        F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour"), "cityName"
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("status") == 1, F.col("needPayAmount"))).alias("paid_amount"),
    )
    _run(hourly.writeStream.outputMode("complete").foreachBatch(_replace_with_batch(target_path)), checkpoint)
    return spark.read.parquet(target_path)


def stream_news_segmentation(
    spark: SparkSession,
    source: str,
    lexicon: DataFrame,
    checkpoint: str,
    target_path: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Segment news texts as they arrive and append them exactly once.

    The lexicon is fixed for the run and broadcast once.  The file sink
    records every committed batch in its log, so a restart neither loses
    nor repeats a text.
    """
    lexicon_bc = broadcast_lexicon(lexicon)
    stream = read_stream(spark, source, NEWS_SCHEMA, max_files_per_trigger, file_glob)
    segmented = stream.select(
        "news_id", "sentence", "label", segmented_text("sentence", lexicon_bc).alias("segmented")
    )
    writer = segmented.writeStream.outputMode("append").format("parquet").option("path", target_path)
    _run(writer, checkpoint)
    return spark.read.parquet(target_path)


def stream_payments_json_load(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    target_path: str,
    quarantine_path: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load JSON lines into a typed table as they arrive, and lines that are no record into another.

    Each batch is parsed once and has a folder named by its number in both tables.  After
    a stop between the two writes Spark runs the batch again with the same lines, and
    it replaces what it had written.  Use a new target with a new checkpoint.
    """
    lines = read_stream(spark, source, JSON_LINES_SCHEMA, max_files_per_trigger, file_glob)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = checked_json_lines(batch).persist()
        try:
            loaded = with_create_ts(checked.where("reason IS NULL").drop("line", "reason"))
            loaded.write.mode("overwrite").parquet(f"{target_path}/batch={batch_id}")
            refused = checked.where("reason IS NOT NULL").select("line_id", "line", "reason")
            refused.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        finally:
            checked.unpersist()

    _run(lines.writeStream.foreachBatch(write), checkpoint)
    return spark.read.parquet(target_path).drop("batch"), spark.read.parquet(quarantine_path).drop("batch")


def stream_user_sessions(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    target_path: str,
    max_files_per_trigger: int | None = None,
    gap: str = "30 minutes",
    file_glob: str | None = None,
) -> DataFrame:
    """Sessions of each user's events: a pause longer than ``gap`` starts a new one.

    There is no watermark, so an event of any age still extends a session or joins two.
    State holds one row per session.
    """
    events = read_stream(spark, source, EVENTS_SCHEMA, max_files_per_trigger, file_glob)
    sessions = (
        events.where("user_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy("user_id", F.session_window("ts", gap).alias("session"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        )
        .drop("session")
    )
    _run(sessions.writeStream.outputMode("complete").foreachBatch(_replace_with_batch(target_path)), checkpoint)
    return spark.read.parquet(target_path)


def stream_deposit_payments(
    spark: SparkSession,
    deposits: dict[str, str | None],
    payments: dict[str, str | None],
    checkpoint: str,
    target_path: str,
    max_files_per_trigger: int | None = None,
    within: str = "720 hours",
    lateness: str = f"{LATENESS} 1 second",
) -> DataFrame:
    """Pairs of a deposit and a payment that its user made ``within`` a time after it.

    ``deposits`` and ``payments`` name each stream's ``source`` and maybe ``file_glob``.  Both
    have a watermark, and the slower of the two decides when a row can match no more, so
    state holds the last weeks of both, wherever one stream is ahead.
    """
    made = read_stream(spark, schema=DEPOSITS_SCHEMA, max_files_per_trigger=max_files_per_trigger, path=deposits["source"], file_glob=deposits.get("file_glob"))
    paid = read_stream(spark, schema=PAYMENT_SCHEMA, max_files_per_trigger=max_files_per_trigger, path=payments["source"], file_glob=payments.get("file_glob"))
    timed = paid.select("orderId", "userId", utc_instant("createTime").alias("payment_time"), "needPayAmount").where("payment_time IS NOT NULL")
    once = timed.withWatermark("payment_time", lateness).dropDuplicates(["orderId", "payment_time"])
    follows = F.expr(f"user_id = userId AND payment_time BETWEEN create_time AND create_time + INTERVAL {within}")
    pairs = made.withWatermark("create_time", lateness).join(once, follows)
    writer = pairs.select("deposit_id", "orderId", "userId", "payment_time", "deposit_amount", "needPayAmount").writeStream
    _run(writer.outputMode("append").format("parquet").option("path", target_path), checkpoint)
    return spark.read.parquet(target_path)


def stream_stalled_payments(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    target_path: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Alerts for orders unpaid for more than three days, kept current as exports arrive.

    State holds each different line once.  Every batch judges the orders' whole
    histories, so a late record can add an alert or take one back.  Each batch
    parses a line once.
    """
    lines = read_stream(spark, source, JSON_LINES_SCHEMA, max_files_per_trigger, file_glob)
    once = lines.groupBy("line").agg(F.min("line_id").alias("line_id"))

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_lines(batch).persist()
        try:
            stalled_payments(records_of(parsed)).write.mode("overwrite").parquet(target_path)
        finally:
            parsed.unpersist()

    _run(once.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return spark.read.parquet(target_path)
