"""Cutting lineage at shared storage and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import ensure_checkpoint_dir
from cartwise.sources.tables import results_root

#: Most rows that a broadcast side of narrow rows (an id and a few numbers) may have.
BROADCAST_ROWS = 1_000_000


#: Whether Spark deletes the shuffle files of a query once it has ended.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    A session that names no ``spark.checkpoint.dir`` keeps its checkpoints
    beside the result tables, which all executors share as well.  The rows are
    never computed again, so the shuffle files behind them are deleted at once.
    """
    spark: SparkSession = df.sparkSession
    ensure_checkpoint_dir(spark, f"{results_root(spark)}/_checkpoints")
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(_CLEAN_UP, before)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    Beyond that the join shuffles.  ``df`` should be durable, as it is counted.
    """
    few = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if few else df
