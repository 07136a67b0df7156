"""Revenue reports over payment records, membership orders and deposits.

Roll-ups and cubes run as one ``Expand`` followed by a partial and a final
aggregate, so every level comes from a single scan and a single shuffle.
A city holding a third of all records is combined map-side like any other
key.  Reports that need one row per record first drop copies by
``orderId``: copies of a record are exact, so hashing on the id alone is
enough and shuffles one column less than a full-row ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.dates import (
    DATE_PREFIX,
    leading_date,
    local_datetime,
)
from cartwise.operators.cleaning import dedupe_payments

PAID = 1
STATUS_CODES = (0, 1, 2, 3, 4)


def _year_with_optional_time(c: Column) -> Column:
    """Year of a leading valid date followed by nothing or by a space."""
    return F.when(c.rlike(DATE_PREFIX + r"( |$)"), F.year(leading_date(c)))


def area_member_rollup(member_orders: DataFrame) -> DataFrame:
    """Price totals by (area, memberType), by area, and in total."""
    return member_orders.rollup("area", "memberType").agg(F.sum("price").alias("amount"))


def order_revenue_rollup(payments: DataFrame) -> DataFrame:
    """Amount due, order and new-order counts at five levels of the hierarchy.

    Levels are (year, city, area, status), (year, city, area), (year, city),
    (year) and the grand total.  The year becomes text and ``'all'``
    wherever it is NULL, whether rolled up or unknown, so two rows can share
    every key value.  Rows come sorted by the numeric year, NULL first.
    """
    rolled = (
        payments.select(
            _year_with_optional_time(F.col("createTime")).alias("year"),
            F.col("cityName").alias("city"),
            F.col("areaName").alias("area"),
            "status",
            "needPayAmount",
            "newOrder",
        )
        .rollup("year", "city", "area", "status")
        .agg(
            F.sum("needPayAmount").alias("amount"),
            F.count("needPayAmount").alias("order_count"),
            F.sum(F.col("newOrder").cast("int")).cast("bigint").alias("new_order_count"),
        )
    )
    return rolled.orderBy("year", "city", "area", "status").select(
        F.coalesce(F.col("year").cast("string"), F.lit("all")).alias("year"),
        "city",
        "area",
        "status",
        "amount",
        "order_count",
        "new_order_count",
    )


def order_revenue_cube(payments: DataFrame) -> DataFrame:
    """Amount and records for all eight groupings of (year, city, status).

    ``level`` is Spark's grouping id: bit 4 when the year is rolled up, 2
    for the city and 1 for the status, telling subtotals from NULL values.
    """
    return (
        payments.select(
            F.year(leading_date("createTime")).alias("year"),
            "cityName",
            "status",
            "needPayAmount",
        )
        .cube("year", "cityName", "status")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("needPayAmount").alias("amount"),
            F.count(F.lit(1)).alias("records"),
        )
        .select("level", "year", "cityName", "status", "amount", "records")
    )


def city_status_amount_pivot(payments: DataFrame) -> DataFrame:
    """Amount due per city with one column per status, in one pass.

    Conditional sums over a fixed list of codes give the pivot without the
    extra job Spark runs to discover pivot values.
    """
    status = F.col("status")
    amount = F.col("needPayAmount")
    columns = [F.sum(F.when(status == code, amount)).alias(f"status_{code}") for code in STATUS_CODES]
    return (
        dedupe_payments(payments)
        .groupBy("cityName")
        .agg(
            *columns,
            F.sum(F.when(status.isNull(), amount)).alias("status_missing"),
            F.sum(amount).alias("total"),
        )
    )


def _paid(payments: DataFrame) -> DataFrame:
    return dedupe_payments(payments).where(F.col("status") == PAID)


def area_top_revenue(payments: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` areas with the highest paid amount in each city."""
    totals = (
        _paid(payments)
        .where(
            F.col("cityName").isNotNull()
            & F.col("areaName").isNotNull()
            & F.col("needPayAmount").isNotNull()
        )
        .groupBy("cityName", "areaName")
        .agg(F.sum("needPayAmount").alias("paid_amount"))
    )
    w = Window.partitionBy("cityName").orderBy(F.col("paid_amount").desc(), F.col("areaName").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("cityName", "rank", "areaName", "paid_amount")
    )


def daily_city_revenue(payments: DataFrame) -> DataFrame:
    """Records, paid records and amount due per creation day and city."""
    return (
        dedupe_payments(payments)
        .select(
            leading_date("createTime").alias("day"),
            "cityName",
            "status",
            "needPayAmount",
        )
        .groupBy("day", "cityName")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("status") == PAID).alias("paid_orders"),
            F.sum("needPayAmount").alias("amount"),
        )
    )


def monthly_city_running_revenue(payments: DataFrame) -> DataFrame:
    """Paid amount per city and month with the running total per city.

    The running sum is a window over the monthly aggregate, a few dozen
    rows per city, never over the records themselves.
    """
    monthly = (
        _paid(payments)
        .select("cityName", F.trunc(leading_date("createTime"), "month").alias("month"), "needPayAmount")
        .where(
            F.col("cityName").isNotNull()
            & F.col("needPayAmount").isNotNull()
            & F.col("month").isNotNull()
        )
        .groupBy("cityName", "month")
        .agg(F.sum("needPayAmount").alias("paid_amount"))
    )
    upto = (
        Window.partitionBy("cityName")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("running_amount", F.sum("paid_amount").over(upto))


def payments_late_records(payments: DataFrame, allowance_seconds: int = 86_400) -> DataFrame:
    """Records per creation day, how many arrived late, and the worst delay."""
    created = local_datetime("createTime")
    updated = local_datetime("updateTime")
    timed = (
        dedupe_payments(payments)
        .select(
            created.alias("created"),
            F.timestamp_diff("SECOND", created, updated).alias("delay"),
        )
        .where(F.col("created").isNotNull() & F.col("delay").isNotNull())
    )
    return timed.groupBy(F.to_date("created").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay") > allowance_seconds).alias("late_records"),
        (F.max("delay") / F.lit(3600.0)).alias("max_delay_hours"),
    )


def payment_user_cohorts(payments: DataFrame) -> DataFrame:
    """Monthly retention of paying users by the month of their first paid order.

    Users are reduced to distinct (user, month) rows first; a user's cohort
    is the least of their months, a window over at most a few dozen rows.
    """
    user_months = (
        _paid(payments)
        .select("userId", F.trunc(leading_date("createTime"), "month").alias("month"))
        .where(F.col("month").isNotNull())
        .distinct()
    )
    with_cohort = user_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("userId"))
    )
    active = (
        with_cohort.select(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .groupBy("cohort", "months_since")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    cohort_size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort")
    )
    return active.withColumn("cohort_users", cohort_size).select(
        "cohort",
        "months_since",
        "active_users",
        "cohort_users",
        F.try_divide("active_users", "cohort_users").alias("retention"),
    )


def city_amount_quantiles_approx(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of the amount due per city.

    ``percentile_approx`` keeps a mergeable quantile summary per city, so a
    city with a third of all records needs no more memory than its summary.
    With ``accuracy`` 10,000 the rank error is at most 0.01 % of the rows.
    """
    q = F.percentile_approx("needPayAmount", [0.5, 0.95], accuracy)
    return (
        dedupe_payments(payments)
        .where(F.col("needPayAmount").isNotNull())
        .groupBy("cityName")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select(
            "cityName",
            "records",
            F.col("q")[0].alias("median_amount"),
            F.col("q")[1].alias("p95_amount"),
        )
    )


def user_payment_deposit_summary(payments: DataFrame, deposits: DataFrame) -> DataFrame:
    """Payment and deposit activity per user, users of either side included.

    Both sides are aggregated per user before the full outer join, so the
    join moves one row per user and side.
    """
    pay = (
        dedupe_payments(payments)
        .groupBy(F.col("userId").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum(F.when(F.col("status") == PAID, F.col("needPayAmount"))).alias("paid_amount"),
        )
    )
    dep = deposits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("deposits"),
        F.sum("deposit_amount").alias("deposit_amount"),
        F.count_if(F.col("refund_status") == "refunded").alias("refunded_deposits"),
    )
    return pay.join(dep, "user_id", "full").select(
        "user_id",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        "paid_amount",
        F.coalesce("deposits", F.lit(0)).cast("bigint").alias("deposits"),
        "deposit_amount",
        F.coalesce("refunded_deposits", F.lit(0)).cast("bigint").alias("refunded_deposits"),
    )


def _utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def deposit_refund_status_summary(deposits: DataFrame) -> DataFrame:
    """Deposits, amounts and missing-note share per refund status and month."""
    note = F.col("description")
    stripped = F.regexp_replace(note, r"(?U)^\s+|\s+$", "")
    missing = note.isNull() | (stripped == "") | (F.lower(stripped) == "null")
    return (
        deposits.select(
            "refund_status",
            F.trunc(_utc_date(F.col("create_time")), "month").alias("month"),
            "deposit_amount",
            missing.alias("missing"),
        )
        .groupBy("refund_status", "month")
        .agg(
            F.count(F.lit(1)).alias("deposits"),
            F.sum("deposit_amount").alias("amount"),
            F.count_if("missing").alias("missing_notes"),
        )
        .withColumn("missing_share", F.try_divide("missing_notes", "deposits"))
    )


# Reference SQL (DuckDB) for the reports above.
DEDUPED_SQL = "(SELECT DISTINCT ON (orderId) * FROM payments)"
DAY_SQL = (
    "CASE WHEN regexp_matches(createTime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_STRPTIME(substr(createTime, 1, 10), '%Y-%m-%d')::DATE END"
)
_DATETIME = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN TRY_STRPTIME({c}, '%Y-%m-%d %H:%M:%S') END"
)

AREA_MEMBER_ROLLUP_SQL = """
SELECT area, memberType, sum(price) AS amount FROM member_orders GROUP BY ROLLUP (area, memberType)
"""

ORDER_REVENUE_CUBE_SQL = f"""
SELECT (grouping(year) * 4 + grouping(cityName) * 2 + grouping(status))::INT AS level,
       year, cityName, status, sum(needPayAmount) AS amount, count(*) AS records
FROM (SELECT year({DAY_SQL})::INT AS year, cityName, status, needPayAmount FROM payments)
GROUP BY CUBE (year, cityName, status)
"""

CITY_STATUS_AMOUNT_PIVOT_SQL = f"""
SELECT cityName,
       {", ".join(f"sum(needPayAmount) FILTER (WHERE status = {s}) AS status_{s}" for s in STATUS_CODES)},
       sum(needPayAmount) FILTER (WHERE status IS NULL) AS status_missing,
       sum(needPayAmount) AS total
FROM {DEDUPED_SQL} GROUP BY cityName
"""

AREA_TOP_REVENUE_SQL = f"""
SELECT cityName, rank::INT AS rank, areaName, paid_amount
FROM (SELECT *, row_number() OVER (PARTITION BY cityName ORDER BY paid_amount DESC, areaName) AS rank
      FROM (SELECT cityName, areaName, sum(needPayAmount) AS paid_amount FROM {DEDUPED_SQL}
            WHERE status = 1 AND cityName IS NOT NULL AND areaName IS NOT NULL
              AND needPayAmount IS NOT NULL
            GROUP BY cityName, areaName))
WHERE rank <= 3
"""

DAILY_CITY_REVENUE_SQL = f"""
SELECT {DAY_SQL} AS day, cityName, count(*) AS orders,
       count(*) FILTER (WHERE status = 1) AS paid_orders, sum(needPayAmount) AS amount
FROM {DEDUPED_SQL} GROUP BY 1, 2
"""

MONTHLY_CITY_RUNNING_REVENUE_SQL = f"""
SELECT cityName, month, paid_amount,
       sum(paid_amount) OVER (PARTITION BY cityName ORDER BY month
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_amount
FROM (SELECT cityName, date_trunc('month', d)::DATE AS month, sum(needPayAmount) AS paid_amount
      FROM (SELECT cityName, needPayAmount, {DAY_SQL} AS d FROM {DEDUPED_SQL}
            WHERE status = 1 AND cityName IS NOT NULL AND needPayAmount IS NOT NULL)
      WHERE d IS NOT NULL GROUP BY 1, 2)
"""

PAYMENTS_LATE_RECORDS_SQL = f"""
SELECT c::DATE AS day, count(*) AS records,
       count(*) FILTER (WHERE date_diff('second', c, u) > 86400) AS late_records,
       max(date_diff('second', c, u)) / 3600.0 AS max_delay_hours
FROM (SELECT {_DATETIME.format(c="createTime")} AS c, {_DATETIME.format(c="updateTime")} AS u
      FROM {DEDUPED_SQL})
WHERE c IS NOT NULL AND u IS NOT NULL GROUP BY 1
"""

PAYMENT_USER_COHORTS_SQL = f"""
WITH um AS (SELECT DISTINCT userId, date_trunc('month', {DAY_SQL})::DATE AS month
            FROM {DEDUPED_SQL} WHERE status = 1 AND {DAY_SQL} IS NOT NULL),
     c AS (SELECT userId, month, min(month) OVER (PARTITION BY userId) AS cohort FROM um),
     a AS (SELECT cohort, date_diff('month', cohort, month)::INT AS months_since,
                  count(*) AS active_users FROM c GROUP BY 1, 2),
     s AS (SELECT cohort, count(DISTINCT userId) AS cohort_users FROM c GROUP BY 1)
SELECT a.cohort, months_since, active_users, cohort_users, active_users / cohort_users AS retention
FROM a JOIN s ON a.cohort = s.cohort
"""

USER_PAYMENT_DEPOSIT_SUMMARY_SQL = f"""
WITH a AS (SELECT userId AS user_id, count(*) AS payments,
                  sum(needPayAmount) FILTER (WHERE status = 1) AS paid_amount
           FROM {DEDUPED_SQL} GROUP BY 1),
     d AS (SELECT user_id, count(*) AS deposits, sum(deposit_amount) AS deposit_amount,
                  count(*) FILTER (WHERE refund_status = 'refunded') AS refunded_deposits
           FROM deposit_orders GROUP BY 1)
SELECT coalesce(a.user_id, d.user_id) AS user_id, coalesce(payments, 0) AS payments, paid_amount,
       coalesce(deposits, 0) AS deposits, deposit_amount,
       coalesce(refunded_deposits, 0) AS refunded_deposits
FROM a FULL JOIN d ON a.user_id = d.user_id
"""

DEPOSIT_REFUND_STATUS_SUMMARY_SQL = r"""
SELECT refund_status, month, count(*) AS deposits, sum(deposit_amount) AS amount,
       count(*) FILTER (WHERE missing) AS missing_notes,
       count(*) FILTER (WHERE missing) / count(*) AS missing_share
FROM (SELECT refund_status, date_trunc('month', timezone('UTC', create_time))::DATE AS month,
             deposit_amount,
             description IS NULL
             OR regexp_replace(description, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') = ''
             OR lower(regexp_replace(description, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g')) = 'null'
                 AS missing
      FROM deposit_orders)
GROUP BY 1, 2
"""
