"""Replacing a relational database table with a report, through JDBC.

Spark drops (or, with ``truncate``, empties) the target and inserts the
rows from every task in batches.  The write is not atomic and keeps no row
order, so readers should not query the table while a job replaces it.
Connection details always come from the caller; nothing is hard-coded.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JdbcTarget:
    """Where a report is written: JDBC URL, table name and connection properties."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    truncate: bool = False
    batch_size: int = 10_000
    max_connections: int | None = None


def write_jdbc_overwrite(df: DataFrame, target: JdbcTarget) -> None:
    """Replace ``target.table`` with ``df``; a rerun leaves only the latest rows.

    ``max_connections`` caps concurrent inserts by coalescing the report to
    that many partitions, so a large cluster cannot flood the database.
    """
    if target.max_connections:
        df = df.coalesce(target.max_connections)
    props = {
        **target.properties,
        "truncate": str(target.truncate).lower(),
        "batchsize": str(target.batch_size),
    }
    df.write.jdbc(target.url, target.table, mode="overwrite", properties=props)


def read_jdbc_table(spark, target: JdbcTarget) -> DataFrame:
    """Read the target table back, e.g. to check what a job wrote."""
    return spark.read.jdbc(target.url, target.table, properties=dict(target.properties))
