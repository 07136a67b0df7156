"""Runnable grocery-shop reports: each reads the tables of a data folder.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet table per name (``shop_orders.parquet``, ``order_lines.parquet``),
and returns the report as a lazy DataFrame.  Reports whose job reads the
metastore attach the folder's tables to the catalog first and read them by
name, so the same code runs against catalog tables in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import baskets, cleaning, products, users
from cartwise.session import ensure_checkpoint_dir
from cartwise.sources.tables import (
    attach_tables,
    overwrite_result_table,
    read_catalog_table,
    read_table,
)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def _catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    attach_tables(spark, data_dir, ["order_lines"])
    return read_catalog_table(spark, "order_lines")


def product_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per product, read from the catalog table ``order_lines``."""
    return products.product_purchase_counts(_catalog_lines(spark, data_dir))


def product_reorder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reordered lines per product."""
    return products.product_reorder_counts(_lines(spark, data_dir))


def product_reorder_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder percentage per product, read from the catalog table ``order_lines``."""
    return products.product_reorder_ratio(_catalog_lines(spark, data_dir))


def product_reorder_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sum, mean and line count for every product."""
    return products.product_reorder_stats(_lines(spark, data_dir))


def top_reordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most reordered products, in rank order."""
    return products.top_reordered_products(_lines(spark, data_dir), k=10)


def reordered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines flagged as reorders."""
    return products.reordered_lines(_lines(spark, data_dir))


def product_cart_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean add-to-cart position per product."""
    return products.product_cart_position(_lines(spark, data_dir))


def reorder_rate_by_cart_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder rate by add-to-cart position."""
    return products.reorder_rate_by_cart_position(_lines(spark, data_dir))


def product_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and repeat buyers per product."""
    return users.product_user_reach(_orders(spark, data_dir), _lines(spark, data_dir))


def product_user_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per product."""
    return users.product_user_reach_approx(_orders(spark, data_dir), _lines(spark, data_dir))


def product_reorder_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days between repeat purchases per product."""
    return users.product_reorder_interval(_orders(spark, data_dir), _lines(spark, data_dir))


def user_order_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap days per order for each user, as two-decimal text."""
    return users.user_order_interval(_orders(spark, data_dir))


def user_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per user as stored."""
    return users.user_order_counts(_orders(spark, data_dir))


def user_order_gap_known_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, least and greatest known gap per user."""
    return users.user_order_gap_known_mean(_orders(spark, data_dir))


def user_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the user's first order, per order."""
    return users.user_order_timeline(_orders(spark, data_dir))


def user_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, product) pairs sorted by user id as text."""
    return users.user_product_pairs(_orders(spark, data_dir), _lines(spark, data_dir))


def user_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated product lists per user."""
    return users.user_product_lists(_orders(spark, data_dir), _lines(spark, data_dir))


def user_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products and lines per user."""
    return users.user_product_totals(_orders(spark, data_dir), _lines(spark, data_dir))


def user_distinct_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products per user, NULL counted as a product."""
    return users.user_distinct_product_counts(_orders(spark, data_dir), _lines(spark, data_dir))


def user_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per order for each user."""
    return users.user_basket_size(_orders(spark, data_dir), _lines(spark, data_dir))


def user_reorder_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reordered lines per user."""
    return users.user_reorder_ratio(_orders(spark, data_dir), _lines(spark, data_dir))


def user_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase history per (user, product)."""
    return users.user_product_history(_orders(spark, data_dir), _lines(spark, data_dir))


def weekday_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder rate by weekday of the order."""
    return users.weekday_reorder_rate(_orders(spark, data_dir), _lines(spark, data_dir))


def weekday_hour_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by weekday and hour."""
    return users.weekday_hour_order_counts(_orders(spark, data_dir))


def order_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by days since the previous order."""
    return users.order_gap_histogram(_orders(spark, data_dir))


def order_weekday_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with the weekday code replaced by the shop's own weekday names."""
    return cleaning.order_weekday_labels(_orders(spark, data_dir))


def recode_weekday_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with Monday-to-Sunday weekday names."""
    return cleaning.recode_weekday_iso(_orders(spark, data_dir))


def orders_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty rows of the catalog table ``shop_orders``; prints the first five."""
    attach_tables(spark, data_dir, ["shop_orders"])
    return cleaning.orders_preview(read_catalog_table(spark, "shop_orders"), n=20, show=5)


def distinct_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order lines, saved as the ``order_lines_distinct`` table."""
    return overwrite_result_table(cleaning.distinct_order_lines(_lines(spark, data_dir)), "order_lines_distinct")


def shop_orders_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders saved as ``shop_orders_typed``; failing rows as ``shop_orders_quarantine``."""
    typed, quarantine = cleaning.shop_orders_typed(_orders(spark, data_dir))
    overwrite_result_table(quarantine, "shop_orders_quarantine")
    return overwrite_result_table(typed, "shop_orders_typed")


def order_lines_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its check result; valid and quarantined lines saved apart, the latter as text.

    The checked rows are written once and both tables are cut from that
    copy, so the checks run a single time.
    """
    checked = overwrite_result_table(
        cleaning.order_lines_validation(_lines(spark, data_dir), _orders(spark, data_dir)),
        "order_lines_checked",
    )
    overwrite_result_table(checked.where("reason IS NULL").drop("reason", "text"), "order_lines_valid")
    overwrite_result_table(checked.where("reason IS NOT NULL").select("text.*", "reason"), "order_lines_quarantine")
    return checked.drop("text")


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's sorted distinct products."""
    return baskets.order_baskets(_lines(spark, data_dir))


def order_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per basket size."""
    return baskets.order_size_histogram(_lines(spark, data_dir))


def basket_size_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of basket size."""
    return baskets.basket_size_quantiles_approx(_lines(spark, data_dir))


def product_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought together in at least ten baskets."""
    ensure_checkpoint_dir(spark)
    return baskets.product_pair_cooccurrence(_lines(spark, data_dir), min_orders=10)


def product_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-product association rules with support, confidence and lift."""
    ensure_checkpoint_dir(spark)
    return baskets.product_pair_rules(_lines(spark, data_dir), min_orders=10)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets in at least one percent of baskets."""
    ensure_checkpoint_dir(spark)
    return baskets.frequent_product_sets(_lines(spark, data_dir), min_support=0.01)


def top_products_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with at least about one percent of all lines."""
    return baskets.top_products_heavy_hitters(_lines(spark, data_dir), share=0.01)
