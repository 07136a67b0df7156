"""The relational building blocks the shop jobs are composed of, one per function.

Each function applies one block to the shop tables of ``data_dir`` and
returns the result, so every block can be run, timed and checked on its own
against real tables.  They are written as the plain Spark calls the jobs
use, not wrapped in helpers of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.casts import as_int, blank_to_zero, is_reordered
from cartwise.functions.dates import leading_year
from cartwise.functions.formatting import format_mean, format_percent, format_ratio
from cartwise.functions.text import broadcast_lexicon, drop_short_tokens, join_tokens, segment_terms, spread_for_python
from cartwise.functions.weekdays import recode_weekday
from cartwise.operators.cleaning import drop_missing_text
from cartwise.operators.users import drop_header_rows as drop_header
from cartwise.sources.tables import attach_tables, overwrite_result_table, read_table


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog read of ``order_lines`` by name."""
    attach_tables(spark, data_dir, ["order_lines"])
    return spark.table("order_lines")


def view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL over a session view that shadows a table of the same name."""
    read_table(spark, data_dir, "payments").createOrReplaceTempView("payments")
    return spark.sql(
        "SELECT cityName, status, needPayAmount, newOrder FROM payments WHERE status IS NOT NULL"
    )


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a managed result table with the reordered lines; returns the saved rows."""
    return overwrite_result_table(_lines(spark, data_dir).where(is_reordered("reordered")), "reordered_lines")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projection to named columns; the scan reads only these."""
    return _orders(spark, data_dir).select("user_id", "order_id")


def select_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL expressions with aliases."""
    return _lines(spark, data_dir).selectExpr("product_id", "try_cast(reordered AS INT) AS reordered")


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """A derived column appended to the input."""
    return _lines(spark, data_dir).withColumn("is_reordered", is_reordered("reordered"))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns renamed by mapping."""
    return _orders(spark, data_dir).withColumnsRenamed({"user_id": "customer_id", "order_dow": "weekday"})


def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose flag reads as the number 1."""
    return _lines(spark, data_dir).where(is_reordered("reordered"))


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders without leaked header rows or NULL users."""
    return drop_header(_orders(spark, data_dir), "user_id")


def drop_missing_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit orders whose note is not NULL, ``''`` or ``'null'``."""
    return drop_missing_text(read_table(spark, data_dir, "deposit_orders"), "description")


def join_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of orders and their lines on the order id."""
    return _orders(spark, data_dir).join(_lines(spark, data_dir), "order_id")


def join_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one join of two grouped results on the product id."""
    lines = _lines(spark, data_dir)
    all_lines = lines.groupBy("product_id").count().withColumnRenamed("count", "line_count")
    reorders = (
        lines.where(is_reordered("reordered"))
        .groupBy("product_id")
        .count()
        .withColumnRenamed("count", "reorder_count")
    )
    return reorders.join(all_lines, "product_id")


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per key, NULL being a group."""
    return _lines(spark, data_dir).groupBy("product_id").count()


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per key that skips NULLs."""
    return read_table(spark, data_dir, "member_orders").groupBy("area").agg(F.sum("price").alias("amount"))


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of a 0/1 flag per key."""
    return _lines(spark, data_dir).groupBy("product_id").agg(
        F.avg(F.col("reordered").try_cast("int")).alias("reorder_rate")
    )


def group_count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL values per key."""
    return read_table(spark, data_dir, "payments").groupBy("cityName").agg(
        F.count("needPayAmount").alias("amounts")
    )


def group_multi_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several measures per key in one pass."""
    flag = F.col("reordered").try_cast("int")
    return _lines(spark, data_dir).groupBy("product_id").agg(
        F.sum(flag).alias("reorders"), F.avg(flag).alias("rate"), F.count("product_id").alias("lines")
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows, NULLs equal."""
    return _orders(spark, data_dir).select("user_id", "order_dow").distinct()


def group_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products per user, NULL counted as a value."""
    joined = _orders(spark, data_dir).join(_lines(spark, data_dir), "order_id")
    return joined.groupBy("user_id").agg(F.count_distinct(F.struct("product_id")).alias("products"))


def group_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct products per order."""
    return _lines(spark, data_dir).groupBy("order_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("products")
    )


def group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prefix of (area, memberType) with the grand total."""
    return read_table(spark, data_dir, "member_orders").rollup("area", "memberType").agg(
        F.sum("price").alias("amount")
    )


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global ascending sort, NULLs first, ids as text."""
    return _orders(spark, data_dir).orderBy("user_id", "order_id")


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global descending sort on the numeric id, NULLs last."""
    return _orders(spark, data_dir).orderBy(as_int("user_id").desc_nulls_last())


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any 100 rows."""
    return _orders(spark, data_dir).limit(100)


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 first rows of a sort, without a full sort."""
    return _orders(spark, data_dir).orderBy(F.col("user_id").desc(), "order_id").limit(20)


def cast_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text ids and flags to integers; junk gives NULL."""
    return _lines(spark, data_dir).select(as_int("product_id").alias("product_id"), as_int("reordered").alias("reordered"))


def cast_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers to text."""
    return read_table(spark, data_dir, "payments").select(F.col("status").cast("string").alias("status"))


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year of each payment's creation time."""
    return read_table(spark, data_dir, "payments").select("createTime", leading_year("createTime").alias("year"))


def label_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL years labelled ``'all'``."""
    year = leading_year("createTime").cast("string")
    return read_table(spark, data_dir, "payments").select(F.coalesce(year, F.lit("all")).alias("year"))


def join_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lists joined with commas."""
    return group_collect(spark, data_dir).select("order_id", F.concat_ws(",", "products").alias("product_list"))


def recode_weekday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday codes replaced by the shop's names."""
    return _orders(spark, data_dir).select("order_id", recode_weekday("order_dow").alias("order_dow"))


def blank_to_zero_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap texts as floats with blanks as 0."""
    return _orders(spark, data_dir).select("order_id", blank_to_zero("days_since_prior_order").alias("gap"))


def format_percent_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder percentage text per product."""
    return join_aggregates(spark, data_dir).select(
        "product_id", format_percent("reorder_count", "line_count").alias("reorder_pct")
    )


def format_mean_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gap text per user."""
    per_user = drop_header(_orders(spark, data_dir), "user_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(blank_to_zero("days_since_prior_order")).alias("days")
    )
    return per_user.select("user_id", format_mean("orders", "days").alias("days_per_order"))


def format_ratio_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorders per line as two-decimal text per product."""
    return join_aggregates(spark, data_dir).select(
        "product_id", format_ratio("reorder_count", "line_count").alias("ratio")
    )


def drop_short_tokens_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index terms of deposit notes without one-character tokens."""
    lexicon_bc = broadcast_lexicon(read_table(spark, data_dir, "lexicon"))
    notes = spread_for_python(read_table(spark, data_dir, "deposit_orders").select("deposit_id", "description"))
    return notes.select("deposit_id", drop_short_tokens(segment_terms("description", lexicon_bc)).alias("tokens"))


def join_tokens_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of deposit notes joined by ``/``."""
    return drop_short_tokens_column(spark, data_dir).select("deposit_id", join_tokens("tokens").alias("segmented"))
