"""Each exact report equals its reference SQL run by DuckDB on the same tables."""

import pytest

from cartwise.operators import baskets, cleaning, payment_users, payments, products, text, users
from cartwise.plans import payments as payment_plans
from cartwise.plans import shop
from cartwise.plans import text as text_plans
from tests.helpers import duckdb_rows, normalize

CASES = {
    "product_purchase_counts": (shop.product_purchase_counts, products.PRODUCT_PURCHASE_COUNTS_SQL),
    "product_reorder_counts": (shop.product_reorder_counts, products.PRODUCT_REORDER_COUNTS_SQL),
    "product_reorder_ratio": (shop.product_reorder_ratio, products.PRODUCT_REORDER_RATIO_SQL),
    "product_reorder_stats": (shop.product_reorder_stats, products.PRODUCT_REORDER_STATS_SQL),
    "top_reordered_products": (shop.top_reordered_products, products.TOP_REORDERED_PRODUCTS_SQL),
    "reordered_lines": (shop.reordered_lines, products.REORDERED_LINES_SQL),
    "product_cart_position": (shop.product_cart_position, products.PRODUCT_CART_POSITION_SQL),
    "reorder_rate_by_cart_position": (shop.reorder_rate_by_cart_position, products.REORDER_RATE_BY_CART_POSITION_SQL),
    "product_user_reach": (shop.product_user_reach, users.PRODUCT_USER_REACH_SQL),
    "product_reorder_interval": (shop.product_reorder_interval, users.PRODUCT_REORDER_INTERVAL_SQL),
    "user_order_counts": (shop.user_order_counts, users.USER_ORDER_COUNTS_SQL),
    "user_order_interval": (shop.user_order_interval, users.USER_ORDER_INTERVAL_SQL),
    "user_order_gap_known_mean": (shop.user_order_gap_known_mean, users.USER_ORDER_GAP_KNOWN_MEAN_SQL),
    "user_order_timeline": (shop.user_order_timeline, users.USER_ORDER_TIMELINE_SQL),
    "user_product_pairs": (shop.user_product_pairs, users.USER_PRODUCT_PAIRS_SQL),
    "user_product_lists": (shop.user_product_lists, users.USER_PRODUCT_LISTS_SQL),
    "user_product_totals": (shop.user_product_totals, users.USER_PRODUCT_TOTALS_SQL),
    "user_distinct_product_counts": (shop.user_distinct_product_counts, users.USER_DISTINCT_PRODUCT_COUNTS_SQL),
    "user_basket_size": (shop.user_basket_size, users.USER_BASKET_SIZE_SQL),
    "user_reorder_ratio": (shop.user_reorder_ratio, users.USER_REORDER_RATIO_SQL),
    "user_product_history": (shop.user_product_history, users.USER_PRODUCT_HISTORY_SQL),
    "weekday_reorder_rate": (shop.weekday_reorder_rate, users.WEEKDAY_REORDER_RATE_SQL),
    "weekday_hour_order_counts": (shop.weekday_hour_order_counts, users.WEEKDAY_HOUR_ORDER_COUNTS_SQL),
    "order_gap_histogram": (shop.order_gap_histogram, users.ORDER_GAP_HISTOGRAM_SQL),
    "order_weekday_labels": (shop.order_weekday_labels, cleaning.ORDER_WEEKDAY_LABELS_SQL),
    "recode_weekday_iso": (shop.recode_weekday_iso, cleaning.RECODE_WEEKDAY_ISO_SQL),
    "distinct_order_lines": (shop.distinct_order_lines, cleaning.DISTINCT_ORDER_LINES_SQL),
    "order_baskets": (shop.order_baskets, baskets.ORDER_BASKETS_SQL),
    "order_size_histogram": (shop.order_size_histogram, baskets.ORDER_SIZE_HISTOGRAM_SQL),
    "product_pair_cooccurrence": (shop.product_pair_cooccurrence, baskets.PRODUCT_PAIR_COOCCURRENCE_SQL),
    "product_pair_rules": (shop.product_pair_rules, baskets.PRODUCT_PAIR_RULES_SQL),
    "payments_dedupe": (payment_plans.payments_dedupe, cleaning.PAYMENTS_DEDUPE_SQL),
    "area_member_rollup": (payment_plans.area_member_rollup, payments.AREA_MEMBER_ROLLUP_SQL),
    "order_revenue_cube": (payment_plans.order_revenue_cube, payments.ORDER_REVENUE_CUBE_SQL),
    "city_status_amount_pivot": (payment_plans.city_status_amount_pivot, payments.CITY_STATUS_AMOUNT_PIVOT_SQL),
    "area_top_revenue": (payment_plans.area_top_revenue, payments.AREA_TOP_REVENUE_SQL),
    "daily_city_revenue": (payment_plans.daily_city_revenue, payments.DAILY_CITY_REVENUE_SQL),
    "monthly_city_running_revenue": (payment_plans.monthly_city_running_revenue, payments.MONTHLY_CITY_RUNNING_REVENUE_SQL),
    "payments_late_records": (payment_plans.payments_late_records, payments.PAYMENTS_LATE_RECORDS_SQL),
    "payment_user_cohorts": (payment_plans.payment_user_cohorts, payments.PAYMENT_USER_COHORTS_SQL),
    "user_payment_deposit_summary": (payment_plans.user_payment_deposit_summary, payments.USER_PAYMENT_DEPOSIT_SUMMARY_SQL),
    "deposit_refund_status_summary": (payment_plans.deposit_refund_status_summary, payments.DEPOSIT_REFUND_STATUS_SUMMARY_SQL),
    "payment_user_rfm": (payment_plans.payment_user_rfm, payment_users.PAYMENT_USER_RFM_SQL),
    "payment_deposit_asof": (payment_plans.payment_deposit_asof, payment_users.PAYMENT_DEPOSIT_ASOF_SQL),
    "news_label_counts": (text_plans.news_label_counts, text.NEWS_LABEL_COUNTS_SQL),
    "news_duplicate_sentences": (text_plans.news_duplicate_sentences, text.NEWS_DUPLICATE_SENTENCES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root, name, folder):
    plan, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    got = normalize(plan(spark, data_dir).collect())
    want = normalize(duckdb_rows(data_dir, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
