"""Cleaning, typing and validation of the raw text-typed shop tables.

Validation never drops a row silently: rows that fail a check go to a
quarantine frame with their original text and a reason, so loaded rows plus
quarantined rows always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.casts import as_double, as_int, as_long, is_header
from cartwise.functions.partitions import by_rows
from cartwise.functions.weekdays import ISO_WEEKDAY_NAMES, SHOP_WEEKDAY_NAMES, recode_weekday

MISSING_TEXTS = ("null", "")


def drop_missing_text(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose text is NULL, ``''`` or exactly ``'null'``.

    The test is case-sensitive with no trimming, so ``'NULL'`` and ``' '``
    are kept.
    """
    return df.where(~F.col(column).isin(*MISSING_TEXTS))


def _with_weekday_names(orders: DataFrame, names: dict[str, str]) -> DataFrame:
    # withColumn on an existing name replaces it in place, keeping column order.
    return orders.withColumn("order_dow", recode_weekday("order_dow", names))


def order_weekday_labels(orders: DataFrame) -> DataFrame:
    """Every order with its weekday code replaced by the shop's weekday name."""
    return _with_weekday_names(orders, SHOP_WEEKDAY_NAMES)


def recode_weekday_iso(orders: DataFrame) -> DataFrame:
    """Every order with its weekday code replaced by a Monday-to-Sunday name."""
    return _with_weekday_names(orders, ISO_WEEKDAY_NAMES)


def orders_preview(orders: DataFrame, n: int = 20, show: int = 0) -> DataFrame:
    """Any ``n`` rows of the table, to check that it reads.

    With ``show`` the first rows of the preview are printed.  The limit is
    pushed into the scan, so only the first file splits are read.
    """
    preview = orders.limit(n)
    if show:
        preview.show(show, truncate=False)
    return preview


def distinct_order_lines(lines: DataFrame) -> DataFrame:
    """Each distinct order line once; NULL equals NULL, text compared exactly."""
    return by_rows(lines, "order_id").distinct()


def dedupe_payments(payments: DataFrame) -> DataFrame:
    """One row per payment record; records sent twice are exact copies.

    Whole rows are compared by hashing, without sorting; select the columns that
    are needed first, ``orderId`` among them.
    """
    return payments.distinct()


def _typed_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        as_long("order_id").alias("order_id"),
        as_long("user_id").alias("user_id"),
        F.col("eval_set"),
        as_int("order_number").alias("order_number"),
        as_int("order_dow").alias("order_dow"),
        as_int("order_hour_of_day").alias("order_hour_of_day"),
        as_double("days_since_prior_order").alias("days_since_prior_order"),
    )


def _orders_valid(orders: DataFrame) -> Column:
    dow = as_int("order_dow")
    hour = as_int("order_hour_of_day")
    return F.coalesce(
        as_long("order_id").isNotNull()
        & as_long("user_id").isNotNull()
        & dow.between(0, 6)
        & hour.between(0, 23),
        F.lit(False),
    )


def shop_orders_typed(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed distinct orders and the quarantined rows with their original text.

    Header rows are dropped and exact copies kept once.  A row is valid when
    its ids are integers, its weekday is 0 to 6 and its hour 0 to 23.
    """
    distinct = orders.where(~is_header("order_id", "order_id")).distinct()
    checked = distinct.withColumn("_valid", _orders_valid(distinct))
    typed = _typed_orders(checked.where("_valid"))
    quarantine = checked.where(~F.col("_valid")).drop("_valid").withColumn(
        "reason", F.lit("invalid")
    )
    return typed, quarantine


def order_lines_validation(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order line typed, with the first reason it fails a check.

    Reasons, first that applies: ``header``, ``orphan`` (no order with that
    id), ``bad_product``, ``bad_flag`` and ``duplicate`` (a copy of a row
    already kept).  Copies are counted with a grouped aggregate and expanded
    back, so each input row yields one output row without a window sort.
    Column ``text`` holds the four columns as they were read.
    """
    known = orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    flag = F.trim("reordered")
    reason = (
        F.when(is_header("order_id", "order_id"), F.lit("header"))
        .when(F.col("_known").isNull(), F.lit("orphan"))
        .when(as_long("product_id").isNull(), F.lit("bad_product"))
        .when(~F.coalesce(flag.isin("0", "1"), F.lit(False)), F.lit("bad_flag"))
    )
    cols = ["order_id", "product_id", "add_to_cart_order", "reordered"]
    grouped = (
        by_rows(lines, "order_id")
        .join(known, "order_id", "left")
        .withColumn("_reason", reason)
        .groupBy(*cols, "_reason")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    expanded = grouped.select(
        *cols,
        F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"),
        "_reason",
    )
    final_reason = F.when(
        F.col("_reason").isNull() & (F.col("_copy") > 1), F.lit("duplicate")
    ).otherwise(F.col("_reason"))
    valid_flag = F.trim("reordered").isin("0", "1")
    return expanded.select(
        as_long("order_id").alias("order_id"),
        as_long("product_id").alias("product_id"),
        as_int("add_to_cart_order").alias("add_to_cart_order"),
        F.when(valid_flag, F.trim("reordered").cast("int")).alias("reordered"),
        final_reason.alias("reason"),
        F.struct(*cols).alias("text"),
    )


# Reference SQL (DuckDB) for the reports above.
_SHOP_WEEKDAYS = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SHOP_WEEKDAY_NAMES.items())
_ISO_WEEKDAYS = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in ISO_WEEKDAY_NAMES.items())
_RECODED = """
SELECT order_id, user_id, eval_set, order_number,
       coalesce(CASE order_dow {cases} END, 'none') AS order_dow,
       order_hour_of_day, days_since_prior_order
FROM shop_orders
"""
ORDER_WEEKDAY_LABELS_SQL = _RECODED.format(cases=_SHOP_WEEKDAYS)
RECODE_WEEKDAY_ISO_SQL = _RECODED.format(cases=_ISO_WEEKDAYS)

DISTINCT_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"

PAYMENTS_DEDUPE_SQL = "SELECT DISTINCT * FROM payments"
