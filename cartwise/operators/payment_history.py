"""What repeated exports of payment orders tell about their past.

An order is exported again whenever it may have changed.  Its records, put in order,
show when it entered and left each status.  Everything here starts from the lines of
the export (``line_id, line``), in any order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.dates import local_datetime
from cartwise.functions.intervals import blocks_over, blocks_within, day_number
from cartwise.sources.json_lines import checked_json_lines

UNPAID = 0
STALLED_AFTER = "INTERVAL '72' HOUR"


def payment_records(lines: DataFrame) -> DataFrame:
    """Records with an order, a status and a valid export time; lines sent twice count once.

    Returns ``orderId, userId, status, updated, line_id``.  The parsed lines are checkpointed,
    see :func:`parsed_lines`.
    """
    distinct_lines = lines.groupBy("line").agg(F.min("line_id").alias("line_id"))
    return records_of(parsed_lines(distinct_lines).checkpoint())


def parsed_lines(distinct_lines: DataFrame) -> DataFrame:
    """Fields of lines whose texts all differ, for :func:`records_of`; NULL where a line is no record.

    Save or persist them before they are filtered.  Otherwise Spark moves the conditions down
    to the text, and parses each line again for every field that a condition needs.
    """
    return checked_json_lines(distinct_lines).select(
        "orderId", "userId", "status", local_datetime("updateTime").alias("updated"), "line_id"
    )


def records_of(parsed: DataFrame) -> DataFrame:
    """:func:`payment_records` of parsed lines."""
    return parsed.where("orderId IS NOT NULL AND status IS NOT NULL AND updated IS NOT NULL")


def status_periods(records: DataFrame) -> DataFrame:
    """One row for each longest run of an order's records with equal status.

    Returns ``orderId, period, status, valid_from, valid_to, userId``; the user is that of
    the run's first record, and the last run of an order has no ``valid_to``.
    """
    order = Window.partitionBy("orderId").orderBy("updated", "line_id")
    starts = records.withColumn("before", F.lag("status").over(order)).where("before IS NULL OR before <> status")
    return starts.select(
        "orderId",
        F.row_number().over(order).alias("period"),
        "status",
        F.col("updated").alias("valid_from"),
        F.lead("updated").over(order).alias("valid_to"),
        "userId",
    )


def payment_status_history(lines: DataFrame) -> DataFrame:
    """When each order entered and left each status; the last one is its current one."""
    return status_periods(payment_records(lines)).drop("userId")


def payment_unpaid_overlaps(lines: DataFrame) -> DataFrame:
    """Pairs of orders that one user left unpaid at the same time, and for how long.

    Of two periods that overlap, one begins within the other.  That beginning is looked
    up in blocks of days (see :mod:`cartwise.functions.intervals`), so a user's orders are
    not compared pair by pair.
    """
    periods = (
        status_periods(payment_records(lines))
        .where(F.col("status") == UNPAID)
        .where("userId IS NOT NULL AND (valid_to IS NULL OR valid_from < valid_to)")
        .select("userId", "orderId", "valid_from", "valid_to")
        .checkpoint()
    )
    first, last = day_number(F.col("valid_from")), day_number(F.col("valid_to"))

    def side(name: str, blocks) -> DataFrame:
        return periods.select(
            "userId",
            F.explode(blocks).alias("block"),
            F.struct("valid_from", F.col("orderId").alias("id"), "valid_to").alias(name),
        )

    a, b = F.col("outer"), F.col("inner")
    begins_within = (a["valid_from"] < b["valid_from"]) | ((a["valid_from"] == b["valid_from"]) & (a["id"] < b["id"]))
    return (
        side("outer", blocks_within(first, last))
        .join(side("inner", blocks_over(first)), ["userId", "block"])
        .where((a["id"] != b["id"]) & begins_within & (a["valid_to"].isNull() | (b["valid_from"] < a["valid_to"])))
        .select(
            "userId",
            F.least(a["id"], b["id"]).alias("order_a"),
            F.greatest(a["id"], b["id"]).alias("order_b"),
            b["valid_from"].alias("overlap_from"),
            F.least(a["valid_to"], b["valid_to"]).alias("overlap_to"),
        )
    )


def stalled_payments(records: DataFrame) -> DataFrame:
    """Periods of over three days without payment: ``orderId, unpaid_since, userId``.

    A period that has not ended lasts until the latest export of any order.
    """
    (latest,) = records.agg(F.max("updated")).first()
    unpaid = status_periods(records).where(F.col("status") == UNPAID)
    return unpaid.where(F.coalesce("valid_to", F.lit(latest)) > F.expr(f"valid_from + {STALLED_AFTER}")).select("orderId", F.col("valid_from").alias("unpaid_since"), "userId")
