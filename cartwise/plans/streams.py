"""Runnable streaming jobs over a data folder, each from a fresh checkpoint.

Every call streams one table, a file or a folder of part files, from the start under a new run folder
inside the shared checkpoint root (``spark.checkpoint.dir``), so the
returned result covers all rows.  Production runs pass a fixed checkpoint
and target to the functions in :mod:`cartwise.streaming.jobs` instead, and
each run resumes where the last one stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import checkpoint_root
from cartwise.sources.tables import is_folder, read_table, table_path
from cartwise.streaming import jobs


def _run_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = f"{checkpoint_root(spark)}/streams/{name}/{uuid.uuid4().hex}"
    return f"{base}/checkpoint", f"{base}/result"


def _source(spark: SparkSession, data_dir: str, name: str) -> dict[str, str | None]:
    """Where to stream a table from: its folder of part files, or its one file in ``data_dir``."""
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return {"source": path, "file_glob": None}
    return {"source": data_dir, "file_glob": f"{name}.parquet"}


def stream_order_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-level revenue rollup kept current over the payments stream."""
    checkpoint, target = _run_dirs(spark, "order_revenue_rollup")
    return jobs.stream_order_revenue_rollup(
        spark, checkpoint=checkpoint, target_path=target, **_source(spark, data_dir, "payments")
    )


def stream_product_reorder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running line and reorder counts per product."""
    checkpoint, target = _run_dirs(spark, "product_reorder_counts")
    return jobs.stream_product_reorder_counts(
        spark, checkpoint=checkpoint, target_path=target, **_source(spark, data_dir, "order_lines")
    )


def stream_hourly_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly paid amount per city from the payments stream."""
    checkpoint, target = _run_dirs(spark, "hourly_city_revenue")
    return jobs.stream_hourly_city_revenue(
        spark, checkpoint=checkpoint, target_path=target, **_source(spark, data_dir, "payments")
    )


def stream_news_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """News texts segmented as they arrive, appended exactly once."""
    checkpoint, target = _run_dirs(spark, "news_segmentation")
    return jobs.stream_news_segmentation(
        spark,
        lexicon=read_table(spark, data_dir, "lexicon"),
        checkpoint=checkpoint,
        target_path=target,
        **_source(spark, data_dir, "news"),
    )


def stream_payments_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported line: typed fields of records, and the text of other lines."""
    checkpoint, target = _run_dirs(spark, "payments_json_load")
    loaded, refused = jobs.stream_payments_json_load(
        spark, checkpoint=checkpoint, target_path=target, quarantine_path=f"{target}_quarantine", **_source(spark, data_dir, "payment_json")
    )
    bad = refused.select("line_id", F.col("line").alias("bad_line"))
    return loaded.unionByName(bad, allowMissingColumns=True)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each user's events."""
    checkpoint, target = _run_dirs(spark, "user_sessions")
    return jobs.stream_user_sessions(spark, checkpoint=checkpoint, target_path=target, **_source(spark, data_dir, "events"))


def stream_deposit_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposits with the payments that followed within 30 days."""
    checkpoint, target = _run_dirs(spark, "deposit_payments")
    return jobs.stream_deposit_payments(
        spark, _source(spark, data_dir, "deposit_orders"), _source(spark, data_dir, "payments"), checkpoint, target
    )


def stream_stalled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for orders that stayed unpaid for more than three days."""
    checkpoint, target = _run_dirs(spark, "stalled_payments")
    return jobs.stream_stalled_payments(spark, checkpoint=checkpoint, target_path=target, **_source(spark, data_dir, "payment_json"))
