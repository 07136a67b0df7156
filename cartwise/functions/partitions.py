"""Partitions sized by rows, for large tables of short text columns.

Such tables compress well, so a file split or a shuffled partition of common size in
bytes can hold tens of millions of rows, and sorts and groupings of that many rows
take gigabytes in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks ``df`` needs for about :data:`ROWS_PER_TASK` rows each."""
    return df.count() // ROWS_PER_TASK + 1


def by_rows(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys``, with about :data:`ROWS_PER_TASK` rows for each task."""
    return df.repartition(tasks_for(df), *keys)
