"""Column profiles of raw tables before a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Relative standard error of distinct counts.
DISTINCT_ERROR = 0.015
BLANK = r"^\p{IsWhite_Space}*$"


def table_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: ``rows, nulls, blanks, header_rows, distinct_values``.

    All columns are profiled in one aggregate, so the table is read once, and distinct
    values are estimated by sketches that tasks merge.  Blank texts hold nothing but Unicode
    white space, and header rows repeat the column's name.
    """
    measures = [F.count(F.lit(1)).alias("rows")]
    for k, field in enumerate(table.schema.fields):
        value = F.col(f"`{field.name}`")
        is_text = isinstance(field.dataType, T.StringType)
        measures += [
            F.count(value).alias(f"filled_{k}"),
            (F.count_if(value.rlike(BLANK)) if is_text else F.sum(F.lit(0))).alias(f"blank_{k}"),
            (F.count_if(value == F.lit(field.name)) if is_text else F.sum(F.lit(0))).alias(f"header_{k}"),
            F.approx_count_distinct(value, DISTINCT_ERROR).alias(f"distinct_{k}"),
        ]
    columns = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.col("rows"),
            (F.col("rows") - F.col(f"filled_{k}")).alias("nulls"),
            F.coalesce(f"blank_{k}", F.lit(0)).alias("blanks"),
            F.coalesce(f"header_{k}", F.lit(0)).alias("header_rows"),
            F.col(f"distinct_{k}").alias("distinct_values"),
        )
        for k, field in enumerate(table.schema.fields)
    ]
    return table.agg(*measures).select(F.explode(F.array(*columns)).alias("c")).select("c.*")


def tables_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`table_profile` of every table."""
    return reduce(DataFrame.unionByName, (table_profile(table, name) for name, table in tables.items()))
