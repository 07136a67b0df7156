"""Runnable learned reports and the scheduled statistics refresh.

Each function takes ``(spark, data_dir)``.  Text models share one
segmentation pass per call: texts are segmented with the broadcast lexicon
and only the token arrays feed the estimators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.text import broadcast_lexicon, drop_short_tokens, segment_terms, spread_for_python
from cartwise.operators import models, products, users
from cartwise.session import ensure_checkpoint_dir
from cartwise.sources.tables import overwrite_result_table, read_table


def _news_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    lexicon_bc = broadcast_lexicon(read_table(spark, data_dir, "lexicon"))
    news = spread_for_python(read_table(spark, data_dir, "news"))
    return news.select(
        "news_id",
        "label",
        drop_short_tokens(segment_terms("sentence", lexicon_bc)).alias("tokens"),
    ).where(F.col("tokens").isNotNull())


def reorder_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of rebuying each earlier product in the held-out order."""
    ensure_checkpoint_dir(spark)
    return models.reorder_prediction(
        read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_lines")
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommendations per user."""
    return models.product_recommendations(
        read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_lines")
    )


def user_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour segments of users."""
    return models.user_behaviour_segments(
        read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_lines")
    )


def news_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category of each test news text."""
    ensure_checkpoint_dir(spark)
    return models.news_label_classifier(_news_tokens(spark, data_dir).checkpoint())


def news_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic mix of each news text."""
    ensure_checkpoint_dir(spark)
    return models.news_topic_model(_news_tokens(spark, data_dir).checkpoint())


def news_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word vectors of segmented news words."""
    return models.news_word_vectors(_news_tokens(spark, data_dir))


def news_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of news texts with nearly equal word sets."""
    ensure_checkpoint_dir(spark)
    return models.news_near_duplicates(_news_tokens(spark, data_dir))


REFRESHED_TABLES = {
    "product_reorder_ratio": lambda o, l: products.product_reorder_ratio(l),
    "product_reorder_stats": lambda o, l: products.product_reorder_stats(l),
    "product_purchase_counts": lambda o, l: products.product_purchase_counts(l),
    "user_order_interval": lambda o, l: users.user_order_interval(o),
    "user_basket_size": users.user_basket_size,
    "user_product_totals": users.user_product_totals,
    "user_reorder_ratio": users.user_reorder_ratio,
}


def basket_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the product and user statistics and replace their tables.

    Returns one row per refreshed table with its row count, read back from
    the saved table.
    """
    orders = read_table(spark, data_dir, "shop_orders")
    lines = read_table(spark, data_dir, "order_lines")
    counts = []
    for name, build in REFRESHED_TABLES.items():
        saved = overwrite_result_table(build(orders, lines), f"stats_{name}")
        counts.append(saved.select(F.lit(f"stats_{name}").alias("table"), F.count(F.lit(1)).alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
