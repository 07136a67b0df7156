"""Session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings a cluster submit would carry as well: adaptive execution re-plans
# joins and shuffle sizes at run time, splits skewed join partitions, and
# Arrow moves batches to the Python workers of the segmentation stage.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None,
    app_name: str = "cartwise",
    conf: dict[str, str] | None = None,
    hive: bool = False,
) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied.

    On a cluster leave ``master`` unset so ``spark-submit`` decides.  ``hive``
    reads and writes the tables of a Hive metastore.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The setting is read from the session (or its context's configuration);
    a job never invents a machine-local folder, so a missing setting is an
    error the caller must fix.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared checkpoint folder.

    ``default`` is used only where the session names no folder, as in tests.
    """
    try:
        root = checkpoint_root(spark)
    except RuntimeError:
        if default is None:
            raise
        spark.conf.set("spark.checkpoint.dir", default)
        root = default
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "lineage"))
    return root
