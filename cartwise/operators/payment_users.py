"""Customer scores from payments, and the deposit each payment was made under."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.dates import leading_date, utc_instant
from cartwise.operators.cleaning import dedupe_payments
from cartwise.operators.payments import DAY_SQL, DEDUPED_SQL, PAID


def rows_below(rows: DataFrame, value: str, out: str) -> DataFrame:
    """``rows`` with the exact number of rows whose ``value`` is smaller, in column ``out``.

    Equal values are counted first.  The counts are sorted over all partitions, and each
    partition adds up its own after those before it, so that no task sees all values.
    """
    ranged = (
        rows.groupBy(value)
        .agg(F.count(F.lit(1)).alias("n"))
        .repartitionByRange(value)
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("part").agg(F.sum("n").alias("held")).select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = ranged.join(F.broadcast(starts), "part").select(
        value, (F.col("start") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias(out)
    )
    return rows.join(below, value)


def payment_user_rfm(payments: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and how much each user paid.

    A score is one more than the whole fifths of users that are strictly worse, so equal
    users score alike.
    """
    day = leading_date("createTime")
    paid = (
        dedupe_payments(payments)
        .where((F.col("status") == PAID) & (F.abs("needPayAmount") < float("inf")))
        .select("userId", day.alias("day"), F.round(F.col("needPayAmount").try_cast("decimal(38,6)"), 2).alias("amount"))
        .where("day IS NOT NULL")
    )
    users = paid.groupBy("userId").agg(
        F.max("day").alias("last_day"), F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(38,2)").alias("amount")
    ).checkpoint()
    today, n = users.agg(F.max("last_day"), F.count(F.lit(1))).first()
    ranked = users
    for value, out in (("last_day", "less_recent"), ("orders", "fewer"), ("amount", "less")):
        ranked = rows_below(ranked, value, out)

    def score(worse: str) -> Column:
        return (F.expr(f"(5 * {worse}) div {max(n, 1)}") + 1).cast("int")

    return ranked.select(
        "userId",
        F.datediff(F.lit(today), "last_day").alias("recency_days"),
        "orders",
        "amount",
        score("less_recent").alias("recency_score"),
        score("fewer").alias("frequency_score"),
        score("less").alias("amount_score"),
    )


def payment_deposit_asof(payments: DataFrame, deposits: DataFrame) -> DataFrame:
    """For each payment, its user's latest deposit at that moment.

    Payments and deposits are merged in order of time instead of being paired.  A user's
    time line is cut into months, each of which starts with the last deposit before it,
    so a busy user spreads over tasks.
    """
    deposit = F.struct(F.col("create_time").alias("time"), "deposit_id", "deposit_amount", "refund_status")
    made = deposits.where("user_id IS NOT NULL AND create_time IS NOT NULL").select(F.col("user_id").alias("userId"), F.col("create_time").alias("time"), deposit.alias("deposit"))
    paid = dedupe_payments(payments).select("userId", utc_instant("createTime").alias("time"), F.struct("orderId", "createTime").alias("payment"))
    month = lambda rows: rows.withColumn("month", F.trunc("time", "month"))
    events = month(made).unionByName(month(paid), allowMissingColumns=True)

    earlier = Window.partitionBy("userId").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.where("month IS NOT NULL")
        .groupBy("userId", "month")
        .agg(F.max("deposit").alias("newest"))
        .select("userId", "month", F.last("newest", ignorenulls=True).over(earlier).alias("deposit"))
        .where("deposit IS NOT NULL")
        .withColumn("time", F.col("deposit.time"))
    )
    so_far = Window.partitionBy("userId", "month").orderBy("time", F.col("payment").isNotNull(), "deposit.deposit_id")
    return (
        events.unionByName(carried, allowMissingColumns=True)
        .withColumn("last", F.last("deposit", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
        .where("payment IS NOT NULL")
        .select("payment.orderId", "userId", "payment.createTime", "last.deposit_id", "last.deposit_amount", "last.refund_status")
    )


PAYMENT_USER_RFM_SQL = f"""
WITH paid AS (
  SELECT userId, {DAY_SQL} AS day, CAST(round(needPayAmount, 2) AS DECIMAL(38, 2)) AS amount
  FROM {DEDUPED_SQL} WHERE status = 1 AND isfinite(needPayAmount) AND {DAY_SQL} IS NOT NULL
), users AS (
  SELECT userId, max(day) AS last_day, count(*) AS orders, CAST(sum(amount) AS DECIMAL(38, 2)) AS amount FROM paid GROUP BY userId
)
SELECT userId, date_diff('day', last_day, max(last_day) OVER ()), orders, amount,
  1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER (),
  1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER (),
  1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ()
FROM users
"""

PAYMENT_DEPOSIT_ASOF_SQL = f"""
WITH paid AS (
  SELECT orderId, userId, createTime,
    CASE WHEN regexp_full_match(createTime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9:]{{8}}') THEN TRY_CAST(createTime AS TIMESTAMP) END AS at
  FROM {DEDUPED_SQL}
), found AS (
  SELECT p.*, d.*, row_number() OVER (PARTITION BY orderId ORDER BY create_time DESC NULLS LAST, deposit_id DESC) AS place
  FROM paid p LEFT JOIN deposit_orders d ON d.user_id = p.userId AND CAST(d.create_time AS TIMESTAMP) <= p.at
)
SELECT orderId, userId, createTime, deposit_id, deposit_amount, refund_status FROM found WHERE place = 1
"""
