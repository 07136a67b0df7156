"""Sketch error bounds against exact counts, and model quality bounds."""

import pytest
from pyspark.sql import functions as F

from cartwise.operators import baskets, payments, users
from cartwise.plans import learning
from cartwise.sources.tables import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_heavy_hitters_bounds(spark, sf):
    lines = read_table(spark, sf, "order_lines")
    real = lines.where((F.col("order_id") != "order_id") & F.col("product_id").isNotNull())
    total = real.count()
    exact = {r[0]: r[1] for r in real.groupBy("product_id").count().collect()}
    got = {r["product_id"]: r["lines_est"] for r in baskets.top_products_heavy_hitters(lines).collect()}
    for p, c in exact.items():
        if c >= 0.011 * total:
            assert p in got
        if c < 0.009 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * total


def test_reach_estimate_bounds(spark, sf):
    orders, lines = read_table(spark, sf, "shop_orders"), read_table(spark, sf, "order_lines")
    exact = {r["product_id"]: r["buyers"] for r in users.product_user_reach(orders, lines).collect()}
    est = {r["product_id"]: r["buyers_est"] for r in users.product_user_reach_approx(orders, lines).collect()}
    assert set(est) == set(exact)
    within = sum(abs(est[p] - b) <= 0.05 * b + 1 for p, b in exact.items())
    assert within >= 0.99 * len(exact)
    assert all(abs(est[p] - b) <= 0.15 * b + 1 for p, b in exact.items())


def test_basket_quantiles_rank_bounds(spark, sf):
    lines = read_table(spark, sf, "order_lines")
    sizes = sorted(
        r[0] for r in lines.where(F.col("order_id") != "order_id").groupBy("order_id").count().select("count").collect()
    )
    n = len(sizes)
    for q, v in baskets.basket_size_quantiles_approx(lines).collect():
        ranks = [i + 1 for i, s in enumerate(sizes) if s == v]
        assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_city_quantiles_rank_bounds(spark, sf):
    pays = read_table(spark, sf, "payments")
    got = payments.city_amount_quantiles_approx(pays).collect()
    deduped = pays.dropDuplicates(["orderId"]).where(F.col("needPayAmount").isNotNull())
    amounts = {}
    for city, amount in deduped.select("cityName", "needPayAmount").collect():
        amounts.setdefault(city, []).append(amount)
    for city, records, med, p95 in got:
        values = sorted(amounts[city])
        assert records == len(values)
        for q, v in ((0.5, med), (0.95, p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r - q * records) <= 0.01 * records + 1 for r in ranks)


def _auc(pairs):
    pos = sorted(p for p, y in pairs if y == 1)
    neg = sorted(p for p, y in pairs if y == 0)
    import bisect

    wins = 0.0
    for p in pos:
        lo = bisect.bisect_left(neg, p)
        hi = bisect.bisect_right(neg, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_classifier_accuracy(spark, sf):
    got = learning.news_label_classifier(spark, sf).collect()
    train = learning._news_tokens(spark, sf)
    assert got
    accuracy = sum(r["predicted"] == r["category"] for r in got) / len(got)
    from collections import Counter

    train_rows = [r for r in train.collect() if r["news_id"] % 5 != 0 and r["label"]]
    common = Counter(r["label"].strip().lower() for r in train_rows).most_common(1)[0][0]
    majority = sum(r["category"] == common for r in got) / len(got)
    assert accuracy >= 0.5 and accuracy >= 1.5 * majority
