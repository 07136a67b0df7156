"""Per-user statistics over orders and their lines.

Lines outnumber orders about ten to one, so jobs that only need counts per
order first reduce the lines to one row per ``order_id`` (a partial
aggregate that is combined map-side), and join that much smaller frame to
the orders.  Repeated rows on either side still multiply as a plain join
would, because the per-order totals are summed once per matching order row.
Distinct counts are taken in two grouped steps, on (user, product) and then
on user, so one busy user is spread over many tasks in the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.casts import (
    as_double,
    as_int,
    blank_to_zero,
    is_header,
    is_reordered,
    truncated_int,
)
from cartwise.functions.formatting import format_mean, format_ratio
from cartwise.functions.partitions import by_rows, tasks_for


def drop_header_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop leaked CSV header rows (``key`` equal to its own name) and NULL keys."""
    return df.where(F.col(key) != F.lit(key))


def join_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner equi-join of orders and their lines on the ``order_id`` text."""
    return orders.join(lines, "order_id", "inner")


def user_order_counts(orders: DataFrame) -> DataFrame:
    """Rows per ``user_id`` text, as stored (NULL and header text are groups)."""
    return orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("order_count"))


def user_order_interval(orders: DataFrame) -> DataFrame:
    """Total gap days over all of a user's orders, printed with two decimals.

    Blank and NULL gaps count as 0 and stay in the denominator; junk gaps
    add nothing.  Header rows and NULL users are dropped first.
    """
    return (
        drop_header_rows(orders, "user_id")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum(blank_to_zero("days_since_prior_order")).alias("total_gap_days"),
        )
        .withColumn("days_per_order", format_mean("order_count", "total_gap_days"))
    )


def user_order_gap_known_mean(orders: DataFrame) -> DataFrame:
    """Mean, least and greatest known gap per user; unknown gaps are ignored."""
    gap = as_double("days_since_prior_order")
    return (
        drop_header_rows(orders, "user_id")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(gap).alias("known_gaps"),
            F.avg(gap).alias("mean_gap"),
            F.min(gap).alias("min_gap"),
            F.max(gap).alias("max_gap"),
        )
    )


def user_product_pairs(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (user, product) pairs, sorted by user id as text, NULL first."""
    return (
        join_order_lines(orders.select("order_id", "user_id").distinct(), lines.select("order_id", "product_id"))
        .select("user_id", "product_id")
        .distinct()
        .orderBy(F.col("user_id").asc_nulls_first())
    )


def _user_products(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Joined lines counted per (user, product); NULL is a value in both.

    Repeated orders, leaked headers above all, are counted before the join, so
    that each line meets an order once.
    """
    counted = orders.groupBy("order_id", "user_id").agg(F.count(F.lit(1)).alias("copies"))
    return (
        join_order_lines(counted, lines.select("order_id", "product_id"))
        .groupBy("user_id", "product_id")
        .agg(F.sum("copies").alias("lines"))
    )


def user_product_lists(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Comma-separated distinct products per user, by numeric user id descending.

    The list holds a user's distinct products only, so its size is bounded by
    the catalogue, not by how many lines the user bought.
    """
    return (
        _user_products(orders, lines)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
        .select(
            as_int("user_id").alias("user_id"),
            F.concat_ws(",", "products").alias("product_list"),
        )
        .orderBy(F.col("user_id").desc_nulls_last())
    )


def user_product_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct products (NULL counting as one) and joined lines per user."""
    return (
        _user_products(orders, lines)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_products"),
            F.sum("lines").alias("line_count"),
        )
    )


def user_distinct_product_counts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct products per user text, NULL user and NULL product included."""
    return (
        _user_products(orders, lines)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("distinct_products"))
    )


def _order_line_totals(lines: DataFrame) -> DataFrame:
    """One row per ``order_id``: line count and reorder-flag partial sums."""
    flag = truncated_int("reordered")
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(flag == 1).alias("reorders"),
        F.sum(flag).alias("flag_sum"),
        F.count(flag).alias("flag_count"),
        F.count_if(is_reordered("reordered")).alias("reordered_lines"),
    )


def user_basket_size(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Average lines per order for each user, counting orders without lines.

    Users whose orders have no lines at all are absent.
    """
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    return (
        orders.select("order_id", "user_id")
        .where(F.col("user_id").isNotNull())
        .join(per_order, "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("lines").alias("line_count"),
        )
        .where(F.col("line_count").isNotNull())
        .withColumn("lines_per_order", format_ratio("line_count", "order_count"))
    )


def user_reorder_ratio(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Joined lines, reorders (flag 1) and mean flag per user."""
    return (
        drop_header_rows(orders.select("order_id", "user_id"), "user_id")
        .join(_order_line_totals(lines), "order_id")
        .groupBy("user_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("reorders").alias("reorder_count"),
            F.try_divide(F.sum("flag_sum"), F.sum("flag_count")).alias("reorder_rate"),
        )
    )


def weekday_reorder_rate(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Joined lines and mean reorder flag by the order's weekday (0 to 6)."""
    dow = as_int("order_dow")
    return (
        orders.where(~is_header("order_id", "order_id"))
        .select("order_id", F.when(dow.between(0, 6), dow).alias("order_dow"))
        .join(_order_line_totals(lines.where(~is_header("order_id", "order_id"))), "order_id")
        .groupBy("order_dow")
        .agg(
            F.sum("lines").alias("lines"),
            F.try_divide(F.sum("flag_sum"), F.sum("flag_count")).alias("reorder_rate"),
        )
    )


def weekday_hour_order_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders by weekday and hour; out-of-range values form NULL groups."""
    dow = as_int("order_dow")
    hour = as_int("order_hour_of_day")
    return (
        orders.where(~is_header("order_id", "order_id"))
        .distinct()
        .select(
            F.when(dow.between(0, 6), dow).alias("order_dow"),
            F.when(hour.between(0, 23), hour).alias("order_hour_of_day"),
        )
        .groupBy("order_dow", "order_hour_of_day")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def order_gap_histogram(orders: DataFrame) -> DataFrame:
    """Orders by whole days since the previous order, with their share."""
    counts = (
        orders.where(~is_header("order_id", "order_id"))
        .select(truncated_int("days_since_prior_order").alias("gap_days"))
        .groupBy("gap_days")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    # The histogram has one row per distinct gap, so the total is a window
    # over a few dozen aggregated rows.
    total = F.sum("orders").over(Window.partitionBy())
    return counts.withColumn("share", F.try_divide(F.col("orders"), total))


def user_order_timeline(orders: DataFrame, block_size: int = 4096) -> DataFrame:
    """Each order placed on its user's timeline as days since the first order.

    Header rows, NULL users and unreadable order numbers are dropped and
    copies kept once.  The running sum covers the gaps of orders numbered
    2 up to this order's number, ties included.

    The running sum is a blocked prefix sum, so a user with a large share of
    all orders is not left to a single task: a user's orders are cut into
    blocks of ``block_size`` consecutive order numbers, each (user, block)
    is summed on its own, and each block adds the totals of the user's
    earlier blocks, taken from a small per-(user, block) aggregate.
    """
    number = as_int("order_number")
    gap = F.coalesce(as_double("days_since_prior_order"), F.lit(0.0))
    base = (
        orders.where(~is_header("order_id", "order_id") & F.col("user_id").isNotNull())
        .select(
            "order_id",
            "user_id",
            number.alias("order_number"),
            gap.alias("gap"),
        )
        .where(F.col("order_number").isNotNull())
        .dropDuplicates(["order_id"])
        .withColumn("_block", F.floor(F.col("order_number") / F.lit(block_size)))
        .withColumn(
            "_gap", F.when(F.col("order_number") > 1, F.col("gap")).otherwise(F.lit(0.0))
        )
    )
    local = (
        Window.partitionBy("user_id", "_block")
        .orderBy("order_number")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    earlier = Window.partitionBy("user_id").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        base.groupBy("user_id", "_block")
        .agg(F.sum("_gap").alias("_total"))
        .select(
            "user_id",
            "_block",
            F.coalesce(F.sum("_total").over(earlier), F.lit(0.0)).alias("_offset"),
        )
    )
    return (
        base.withColumn("_local", F.sum("_gap").over(local))
        .join(offsets, ["user_id", "_block"])
        .select(
            "order_id",
            "user_id",
            "order_number",
            (F.col("_local") + F.col("_offset")).alias("days_since_first"),
        )
    )


def user_product_history(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """How often and in which order numbers each user bought each product.

    ``user_orders`` counts the user's distinct orders in the orders table;
    ``buy_share`` is the share of them that contain the product.
    """
    clean_orders = orders.where(
        F.col("user_id").isNotNull() & ~is_header("user_id", "user_id")
    ).select("order_id", "user_id", as_int("order_number").alias("order_number"))
    clean_lines = lines.where(
        F.col("product_id").isNotNull() & ~is_header("product_id", "product_id")
    ).select("order_id", "product_id")
    per_pair = (
        clean_orders.join(by_rows(clean_lines, "order_id"), "order_id")
        .repartition(tasks_for(lines), "user_id", "product_id")
        .groupBy("user_id", "product_id", "order_id")
        .agg(F.min("order_number").alias("order_number"))
        .groupBy("user_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("orders_with_product"),
            F.min("order_number").alias("first_order_number"),
            F.max("order_number").alias("last_order_number"),
        )
    )
    user_orders = clean_orders.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("user_orders")
    )
    return per_pair.join(user_orders, "user_id").select(
        "user_id",
        "product_id",
        "orders_with_product",
        "first_order_number",
        "last_order_number",
        "user_orders",
        F.try_divide("orders_with_product", "user_orders").alias("buy_share"),
    )


def product_user_reach(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct buyers per product and those who bought it in two or more orders."""
    per_buyer = (
        join_order_lines(
            orders.select("order_id", "user_id").distinct(), by_rows(lines.select("order_id", "product_id"), "order_id")
        )
        .where(F.col("product_id").isNotNull() & F.col("user_id").isNotNull())
        .select("product_id", "user_id", "order_id")
        .repartition(tasks_for(lines), "product_id", "user_id")
        .distinct()
        .groupBy("product_id", "user_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return (
        per_buyer.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("orders") >= 2).alias("repeat_buyers"),
        )
        .withColumn("repeat_share", F.try_divide("repeat_buyers", "buyers"))
    )


def product_user_reach_approx(
    orders: DataFrame, lines: DataFrame, relative_sd: float = 0.015
) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per product.

    The sketch is a fixed-size partial aggregate (about 6 KB per product at
    the default accuracy), merged after the shuffle, so the hottest product
    costs the same as any other.
    """
    return (
        join_order_lines(orders.select("order_id", "user_id").distinct(), lines.select("order_id", "product_id"))
        .where(F.col("product_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("product_id")
        .agg(F.approx_count_distinct("user_id", rsd=relative_sd).alias("buyers_est"))
    )


def product_reorder_interval(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean days between a user's consecutive purchases of a product.

    Consecutive intervals of one (user, product) telescope: their sum is the
    timeline position of the last purchase minus that of the first, and
    there is one interval fewer than purchases.  So a grouped aggregate gives
    the exact mean with no per-user sort.
    """
    timeline = user_order_timeline(orders)
    bought = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    per_pair = (
        timeline.join(bought, "order_id")
        .groupBy("user_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.max_by("days_since_first", "order_number").alias("last_day"),
            F.min_by("days_since_first", "order_number").alias("first_day"),
        )
        .where(F.col("purchases") >= 2)
    )
    return (
        per_pair.groupBy("product_id")
        .agg(
            F.sum(F.col("purchases") - 1).alias("intervals"),
            F.sum(F.col("last_day") - F.col("first_day")).alias("span"),
            F.count(F.lit(1)).alias("buyers_with_repeat"),
        )
        .select(
            "product_id",
            "intervals",
            F.try_divide("span", "intervals").alias("mean_interval_days"),
            "buyers_with_repeat",
        )
    )


# Reference SQL (DuckDB) for the reports above.
_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"
_FLAG = "TRY_CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS INTEGER)"
_FMT = "printf('%.2f', floor(({a}::FLOAT / {b}::FLOAT)::DOUBLE * 100 + 0.5) / 100)"

USER_ORDER_COUNTS_SQL = """
SELECT user_id, count(*) AS order_count FROM shop_orders GROUP BY user_id
"""

USER_ORDER_INTERVAL_SQL = f"""
SELECT user_id, count(*) AS order_count, sum(gap) AS total_gap_days,
       {_FMT.format(a="sum(gap)", b="count(*)")} AS days_per_order
FROM (SELECT user_id,
             CASE WHEN days_since_prior_order IS NULL OR days_since_prior_order = '' THEN 0::FLOAT
                  ELSE TRY_CAST(trim(days_since_prior_order) AS FLOAT) END AS gap
      FROM shop_orders WHERE user_id <> 'user_id')
GROUP BY user_id
"""

USER_ORDER_GAP_KNOWN_MEAN_SQL = """
SELECT user_id, count(*) AS orders, count(g) AS known_gaps, avg(g) AS mean_gap,
       min(g) AS min_gap, max(g) AS max_gap
FROM (SELECT user_id, TRY_CAST(trim(days_since_prior_order) AS DOUBLE) AS g
      FROM shop_orders WHERE user_id <> 'user_id')
GROUP BY user_id
"""

_TIMELINE_SQL = f"""
SELECT order_id, user_id, order_number,
       sum(CASE WHEN order_number > 1 THEN gap ELSE 0 END) OVER (
           PARTITION BY user_id ORDER BY order_number
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS days_since_first
FROM (SELECT DISTINCT ON (order_id) order_id, user_id,
             {_INT.format(c="order_number")} AS order_number,
             coalesce(TRY_CAST(trim(days_since_prior_order) AS DOUBLE), 0) AS gap
      FROM shop_orders
      WHERE order_id <> 'order_id' AND user_id IS NOT NULL
        AND {_INT.format(c="order_number")} IS NOT NULL)
"""

USER_ORDER_TIMELINE_SQL = _TIMELINE_SQL

USER_PRODUCT_PAIRS_SQL = """
SELECT DISTINCT o.user_id, l.product_id
FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
ORDER BY o.user_id NULLS FIRST
"""

USER_PRODUCT_LISTS_SQL = f"""
SELECT {_INT.format(c="user_id")} AS user_id, product_list
FROM (SELECT o.user_id,
             array_to_string(list_sort(list_distinct(list(l.product_id))), ',') AS product_list
      FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id GROUP BY o.user_id)
ORDER BY 1 DESC NULLS LAST
"""

USER_PRODUCT_TOTALS_SQL = """
SELECT o.user_id,
       count(DISTINCT l.product_id) + max(CASE WHEN l.product_id IS NULL THEN 1 ELSE 0 END)
           AS distinct_products,
       count(*) AS line_count
FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
WHERE o.user_id IS NOT NULL GROUP BY o.user_id
"""

USER_DISTINCT_PRODUCT_COUNTS_SQL = """
SELECT o.user_id,
       count(DISTINCT l.product_id) + max(CASE WHEN l.product_id IS NULL THEN 1 ELSE 0 END)
           AS distinct_products
FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id GROUP BY o.user_id
"""

USER_BASKET_SIZE_SQL = f"""
SELECT user_id, count(*) AS order_count, sum(n)::BIGINT AS line_count,
       {_FMT.format(a="sum(n)", b="count(*)")} AS lines_per_order
FROM shop_orders o
LEFT JOIN (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id) c
       ON o.order_id = c.order_id
WHERE user_id IS NOT NULL GROUP BY user_id HAVING sum(n) IS NOT NULL
"""

USER_REORDER_RATIO_SQL = f"""
SELECT user_id, count(*) AS line_count, count(*) FILTER (WHERE flag = 1) AS reorder_count,
       avg(flag) AS reorder_rate
FROM (SELECT o.user_id, {_FLAG.format(c="l.reordered")} AS flag
      FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
      WHERE o.user_id <> 'user_id')
GROUP BY user_id
"""

USER_PRODUCT_HISTORY_SQL = f"""
WITH o AS (SELECT order_id, user_id, {_INT.format(c="order_number")} AS order_number
           FROM shop_orders WHERE user_id IS NOT NULL AND user_id <> 'user_id'),
     l AS (SELECT order_id, product_id FROM order_lines
           WHERE product_id IS NOT NULL AND product_id <> 'product_id'),
     p AS (SELECT user_id, product_id, count(DISTINCT order_id) AS orders_with_product,
                  min(order_number) AS first_order_number, max(order_number) AS last_order_number
           FROM o JOIN l USING (order_id) GROUP BY user_id, product_id),
     u AS (SELECT user_id, count(DISTINCT order_id) AS user_orders FROM o GROUP BY user_id)
SELECT p.user_id, product_id, orders_with_product, first_order_number, last_order_number,
       user_orders, orders_with_product / user_orders AS buy_share
FROM p JOIN u ON p.user_id = u.user_id
"""

WEEKDAY_REORDER_RATE_SQL = f"""
SELECT CASE WHEN d BETWEEN 0 AND 6 THEN d END AS order_dow, count(*) AS lines,
       avg(flag) AS reorder_rate
FROM (SELECT {_INT.format(c="o.order_dow")} AS d, {_FLAG.format(c="l.reordered")} AS flag
      FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
      WHERE o.order_id <> 'order_id')
GROUP BY 1
"""

WEEKDAY_HOUR_ORDER_COUNTS_SQL = f"""
SELECT CASE WHEN d BETWEEN 0 AND 6 THEN d END AS order_dow,
       CASE WHEN h BETWEEN 0 AND 23 THEN h END AS order_hour_of_day, count(*) AS orders
FROM (SELECT {_INT.format(c="order_dow")} AS d, {_INT.format(c="order_hour_of_day")} AS h
      FROM (SELECT DISTINCT * FROM shop_orders WHERE order_id <> 'order_id'))
GROUP BY 1, 2
"""

ORDER_GAP_HISTOGRAM_SQL = f"""
SELECT gap_days, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT {_FLAG.format(c="days_since_prior_order")} AS gap_days
      FROM shop_orders WHERE order_id <> 'order_id')
GROUP BY gap_days
"""

PRODUCT_USER_REACH_SQL = """
WITH u AS (SELECT l.product_id, o.user_id, count(DISTINCT o.order_id) AS n
           FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
           WHERE l.product_id IS NOT NULL AND o.user_id IS NOT NULL GROUP BY 1, 2)
SELECT product_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_share
FROM u GROUP BY product_id
"""

# Brute force: every consecutive pair of a user's purchases of a product.
PRODUCT_REORDER_INTERVAL_SQL = f"""
WITH t AS ({_TIMELINE_SQL}),
     b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
     i AS (SELECT t.user_id, b.product_id,
                  t.days_since_first - lag(t.days_since_first) OVER (
                      PARTITION BY t.user_id, b.product_id ORDER BY t.order_number) AS d
           FROM t JOIN b ON t.order_id = b.order_id)
SELECT product_id, count(d) AS intervals, avg(d) AS mean_interval_days,
       count(DISTINCT user_id) FILTER (WHERE d IS NOT NULL) AS buyers_with_repeat
FROM i GROUP BY product_id HAVING count(d) > 0
"""
