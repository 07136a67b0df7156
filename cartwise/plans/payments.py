"""Runnable payment, membership and deposit reports, and the payment jobs.

The ``(spark, data_dir)`` functions read ``payments``, ``member_orders`` and
``deposit_orders`` from a folder of Parquet tables.  The two jobs that start
from exported JSON lines take the JSON location instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import cleaning, payment_history, payment_users, payments
from cartwise.operators.profile import tables_profile
from cartwise.session import ensure_checkpoint_dir
from cartwise.sources.jdbc import JdbcTarget, write_jdbc_overwrite
from cartwise.sources.json_lines import load_json_with_quarantine, with_create_ts
from cartwise.sources.tables import RAW_TABLES, overwrite_result_table, read_table

PAYMENTS_TABLE = "payments_typed"
PAYMENTS_QUARANTINE_TABLE = "payments_quarantine"
PAYMENTS_DEDUPED_TABLE = "payments_deduped"
REVENUE_ROLLUP_TABLE = "order_revenue_rollup"
REVENUE_QUARANTINE_TABLE = "revenue_quarantine"


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def payment_statistics_job(
    spark: SparkSession, json_path: str, target: JdbcTarget | str = REVENUE_ROLLUP_TABLE
) -> DataFrame:
    """Read exported payments, build the five-level revenue rollup, replace the target.

    ``target`` is a database table reached through JDBC or, as a string, a
    catalog table.  Either way a rerun leaves only the latest result.  The
    returned frame is the rollup as written.  Lines that are no payment record are
    saved with their text in ``revenue_quarantine``.
    """
    rows, quarantine = load_json_with_quarantine(spark, json_path)
    overwrite_result_table(quarantine, REVENUE_QUARANTINE_TABLE)
    rollup = payments.order_revenue_rollup(rows)
    if isinstance(target, JdbcTarget):
        write_jdbc_overwrite(rollup, target)
        return rollup
    return overwrite_result_table(rollup, target)


def payments_json_load_job(
    spark: SparkSession,
    json_path: str,
    table: str = PAYMENTS_TABLE,
    quarantine_table: str = PAYMENTS_QUARANTINE_TABLE,
) -> DataFrame:
    """Load JSON lines into a typed table and set rejected lines aside.

    Both tables are replaced; the saved typed rows are returned.
    """
    rows, quarantine = load_json_with_quarantine(spark, json_path)
    overwrite_result_table(quarantine, quarantine_table)
    return overwrite_result_table(with_create_ts(rows), table)


def payments_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per payment record, saved as the ``payments_deduped`` table."""
    deduped = cleaning.dedupe_payments(_payments(spark, data_dir))
    return overwrite_result_table(deduped, PAYMENTS_DEDUPED_TABLE)


def area_member_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership price totals by area and member type, with subtotals."""
    return payments.area_member_rollup(read_table(spark, data_dir, "member_orders"))


def order_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and records for all groupings of year, city and status."""
    return payments.order_revenue_cube(_payments(spark, data_dir))


def city_status_amount_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount due per city and status."""
    return payments.city_status_amount_pivot(_payments(spark, data_dir))


def area_top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three areas by paid amount per city."""
    return payments.area_top_revenue(_payments(spark, data_dir))


def daily_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amount due per day and city."""
    return payments.daily_city_revenue(_payments(spark, data_dir))


def monthly_city_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid amount per city and month with its running total."""
    return payments.monthly_city_running_revenue(_payments(spark, data_dir))


def payments_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late exports per creation day."""
    return payments.payments_late_records(_payments(spark, data_dir))


def payment_user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of paying users."""
    return payments.payment_user_cohorts(_payments(spark, data_dir))


def city_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quantiles per city."""
    return payments.city_amount_quantiles_approx(_payments(spark, data_dir))


def user_payment_deposit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and deposits side by side per user."""
    return payments.user_payment_deposit_summary(
        _payments(spark, data_dir), read_table(spark, data_dir, "deposit_orders")
    )


def deposit_refund_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposits per refund status and month."""
    return payments.deposit_refund_status_summary(read_table(spark, data_dir, "deposit_orders"))


def payment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status periods of each exported order."""
    ensure_checkpoint_dir(spark)
    return payment_history.payment_status_history(read_table(spark, data_dir, "payment_json"))


def payment_unpaid_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that one user left unpaid at the same time."""
    ensure_checkpoint_dir(spark)
    return payment_history.payment_unpaid_overlaps(read_table(spark, data_dir, "payment_json"))


def payment_user_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and amount scores of paying users."""
    ensure_checkpoint_dir(spark)
    return payment_users.payment_user_rfm(_payments(spark, data_dir))


def payment_deposit_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment with its user's latest deposit at that moment."""
    return payment_users.payment_deposit_asof(_payments(spark, data_dir), read_table(spark, data_dir, "deposit_orders"))


def raw_tables_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank, header and distinct values of every column of the raw tables."""
    return tables_profile({name: read_table(spark, data_dir, name) for name in RAW_TABLES})
