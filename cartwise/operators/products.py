"""Per-product statistics over order lines.

Every function is one grouped aggregation on ``product_id``.  Spark combines
partial aggregates on the map side before the shuffle, so a very hot product
(one id can hold a tenth of all lines or more) costs one row per map task in
the shuffle, not one row per line.  The reorder ratio and the stats are each
a single pass: the counts that a two-branch plan would compute separately
and join are taken together with conditional aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.casts import as_int, is_reordered, truncated_int
from cartwise.functions.formatting import format_percent


def product_purchase_counts(lines: DataFrame) -> DataFrame:
    """Lines per product text, NULL and header text being groups of their own."""
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))


def reordered_lines(lines: DataFrame) -> DataFrame:
    """Lines whose flag reads as a number equal to 1; columns unchanged."""
    return lines.where(is_reordered("reordered"))


def product_reorder_counts(lines: DataFrame) -> DataFrame:
    """Reordered lines per product; products never reordered are absent."""
    return (
        reordered_lines(lines)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("reorder_count"))
    )


def _reorder_totals(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_if(is_reordered("reordered")).alias("reorder_count"),
            F.count(F.lit(1)).alias("line_count"),
        )
        .where(F.col("reorder_count") > 0)
    )


def product_reorder_ratio(lines: DataFrame) -> DataFrame:
    """Reordered lines as a two-decimal percentage of all lines, per product.

    Only non-NULL products with at least one reordered line appear.
    """
    return _reorder_totals(lines).select(
        "product_id",
        "reorder_count",
        "line_count",
        format_percent("reorder_count", "line_count").alias("reorder_pct"),
    )


def product_reorder_stats(lines: DataFrame) -> DataFrame:
    """Flag sum, flag mean and line count for every product.

    The flag is the text read as a number and truncated; the line count
    counts non-NULL product ids, so the NULL group reports 0 lines.
    """
    flag = truncated_int("reordered")
    return lines.groupBy("product_id").agg(
        F.sum(flag).cast("bigint").alias("reorder_count"),
        F.avg(flag).alias("reorder_rate"),
        F.count("product_id").alias("line_count"),
    )


def top_reordered_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most reordered lines, ties by id as text.

    The top-k is a ``TakeOrderedAndProject``: each task keeps its own k best
    rows and only those reach the final step, with no global sort.
    """
    order = [F.col("reorder_count").desc(), F.col("product_id").asc()]
    top = _reorder_totals(lines).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "product_id", "reorder_count", "line_count").orderBy("rank")


def product_cart_position(lines: DataFrame) -> DataFrame:
    """Mean add-to-cart position and share of first positions per product."""
    pos = as_int("add_to_cart_order")
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.avg(pos).alias("mean_position"),
            F.count_if(pos == 1).alias("first_lines"),
        )
        .select(
            "product_id",
            "line_count",
            "mean_position",
            F.try_divide("first_lines", "line_count").alias("first_share"),
        )
    )


def reorder_rate_by_cart_position(lines: DataFrame) -> DataFrame:
    """Reorder rate of lines by add-to-cart position (NULL is a position)."""
    flag = truncated_int("reordered")
    return (
        lines.select(as_int("add_to_cart_order").alias("position"), flag.alias("flag"))
        .groupBy("position")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(F.col("flag") == 1).alias("reorder_count"),
            F.avg("flag").alias("reorder_rate"),
        )
    )


# Reference SQL (DuckDB) for the reports above, over tables named as in the
# shop's catalog.  Text numbers follow the readers in ``casts``: trimmed,
# integers only where an integer is read, truncation toward zero for flags.
PRODUCT_PURCHASE_COUNTS_SQL = """
SELECT product_id, count(*) AS line_count FROM order_lines GROUP BY product_id
"""

PRODUCT_REORDER_COUNTS_SQL = """
SELECT product_id, count(*) AS reorder_count FROM order_lines
WHERE TRY_CAST(trim(reordered) AS DOUBLE) = 1 GROUP BY product_id
"""

_REORDER_TOTALS_SQL = """
SELECT product_id,
       count(*) FILTER (WHERE TRY_CAST(trim(reordered) AS DOUBLE) = 1) AS reorder_count,
       count(*) AS line_count
FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id
"""

PRODUCT_REORDER_RATIO_SQL = f"""
SELECT product_id, reorder_count, line_count,
       printf('%.2f', floor(((reorder_count::FLOAT / line_count::FLOAT) * 100::FLOAT)::DOUBLE
                            * 100 + 0.5) / 100) AS reorder_pct
FROM ({_REORDER_TOTALS_SQL}) WHERE reorder_count > 0
"""

PRODUCT_REORDER_STATS_SQL = """
SELECT product_id, sum(flag)::BIGINT AS reorder_count, avg(flag) AS reorder_rate,
       count(product_id) AS line_count
FROM (SELECT product_id,
             TRY_CAST(trunc(TRY_CAST(trim(reordered) AS DOUBLE)) AS INTEGER) AS flag
      FROM order_lines)
GROUP BY product_id
"""

TOP_REORDERED_PRODUCTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY reorder_count DESC, product_id))::INT AS rank,
       product_id, reorder_count, line_count
FROM ({_REORDER_TOTALS_SQL}) WHERE reorder_count > 0
ORDER BY reorder_count DESC, product_id LIMIT 10
"""

REORDERED_LINES_SQL = """
SELECT * FROM order_lines WHERE TRY_CAST(trim(reordered) AS DOUBLE) = 1
"""

PRODUCT_CART_POSITION_SQL = """
SELECT product_id, count(*) AS line_count, avg(pos) AS mean_position,
       count(*) FILTER (WHERE pos = 1) / count(*) AS first_share
FROM (SELECT product_id,
             CASE WHEN regexp_full_match(trim(add_to_cart_order), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(add_to_cart_order) AS INTEGER) END AS pos
      FROM order_lines WHERE product_id IS NOT NULL)
GROUP BY product_id
"""

REORDER_RATE_BY_CART_POSITION_SQL = """
SELECT position, count(*) AS line_count, count(*) FILTER (WHERE flag = 1) AS reorder_count,
       avg(flag) AS reorder_rate
FROM (SELECT CASE WHEN regexp_full_match(trim(add_to_cart_order), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(add_to_cart_order) AS INTEGER) END AS position,
             TRY_CAST(trunc(TRY_CAST(trim(reordered) AS DOUBLE)) AS INTEGER) AS flag
      FROM order_lines)
GROUP BY position
"""
