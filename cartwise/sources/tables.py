"""Reading the project's tables and replacing result tables.

Production jobs read catalog tables by name.  Where the tables are a folder
of Parquet files instead (one ``<name>.parquet`` per table), they are
attached to the session catalog as views of the same name first, so the job
code reads them exactly as it would read the catalog.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SHOP_TABLES = (
    "shop_orders",
    "order_lines",
    "payments",
    "member_orders",
    "news",
    "deposit_orders",
    "lexicon",
)
RAW_TABLES = (*SHOP_TABLES, "payment_json")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder; columns are pruned lazily."""
    return spark.read.parquet(table_path(data_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whatever store it names."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return store.getFileStatus(location).isDirectory()


def attach_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = SHOP_TABLES
) -> None:
    """Register each Parquet table of ``data_dir`` as a catalog view.

    Afterwards ``spark.table(name)`` reads it, the same call a job makes
    against tables kept in a metastore.
    """
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view by bare or database-qualified name."""
    return spark.table(name)


def results_root(spark: SparkSession) -> str:
    """Shared folder for result tables: the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def overwrite_table(
    df: DataFrame,
    name: str,
    path: str | None = None,
    partition_by: Iterable[str] | None = None,
) -> DataFrame:
    """Replace table ``name`` with ``df`` and return the saved table.

    With ``path`` the table is external at that location, which also works
    when the folder survives from an earlier session.  The returned frame
    reads the written files, so previews never recompute the query.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def overwrite_result_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the result table ``name`` kept under :func:`results_root`."""
    spark = df.sparkSession
    return overwrite_table(df, name, path=f"{results_root(spark)}/{name}")
