"""Hand-worked examples with dirty rows: headers, blanks, NULLs, orphans, copies."""

from collections import Counter

import pytest

from cartwise.operators import cleaning, payments, products, users

S = "string"

# Made-up rows: a leaked header in both tables, blank and NULL gaps, an order
# without lines (3), a user without lines (3), an orphan line (99), NULL
# user, product and flag values, and ids whose text and numeric order differ.
ORDERS = [
    ("order_id", "user_id", "order_dow", "days_since_prior_order"),
    ("1", "1", "0", ""), ("2", "1", "5", "7.0"), ("3", "1", "6", "30.0"),
    ("4", "2", "7", None), ("5", "2", "1", "3.0"), ("6", "10", "2", ""),
    ("7", "3", "9", ""), ("8", None, "3", "4.0"), ("9", "3", "4", "2.0"),
]
LINES = [
    ("order_id", "product_id", "reordered"),
    ("1", "100", "0"), ("1", "20", "0"), ("2", "100", "1"), ("4", "100", "0"),
    ("4", "30", "0"), ("5", "30", "1"), ("5", None, "1"), ("6", "20", None),
    ("8", "20", "0"), ("99", "30", "1"),
]


@pytest.fixture(scope="module")
def frames(spark):
    orders = spark.createDataFrame(ORDERS, f"order_id {S}, user_id {S}, order_dow {S}, days_since_prior_order {S}")
    lines = spark.createDataFrame(LINES, f"order_id {S}, product_id {S}, reordered {S}")
    return orders, lines


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_product_reports(frames):
    _, lines = frames
    assert rows(products.product_purchase_counts(lines)) == Counter(
        [("100", 3), ("20", 3), ("30", 3), (None, 1), ("product_id", 1)]
    )
    assert rows(products.product_reorder_counts(lines)) == Counter([("100", 1), ("30", 2), (None, 1)])
    assert rows(products.product_reorder_ratio(lines)) == Counter(
        [("100", 1, 3, "33.33"), ("30", 2, 3, "66.67")]
    )
    got = {r[0]: tuple(r[1:]) for r in products.product_reorder_stats(lines).collect()}
    assert got["20"] == (0, 0.0, 3)
    assert got[None] == (1, 1.0, 0)
    assert got["product_id"] == (None, None, 1)


def test_user_reports(frames):
    orders, lines = frames
    assert rows(users.user_order_interval(orders)) == Counter(
        [("1", 3, 37.0, "12.33"), ("2", 2, 3.0, "1.50"), ("3", 2, 2.0, "1.00"), ("10", 1, 0.0, "0.00")]
    )
    assert rows(users.user_order_counts(orders)) == Counter(
        [("1", 3), ("2", 2), ("3", 2), ("10", 1), (None, 1), ("user_id", 1)]
    )
    assert rows(users.user_product_totals(orders, lines)) == Counter(
        [("1", 2, 3), ("2", 3, 4), ("10", 1, 1), ("user_id", 1, 1)]
    )
    assert rows(users.user_basket_size(orders, lines)) == Counter(
        [("1", 3, 3, "1.00"), ("2", 2, 4, "2.00"), ("10", 1, 1, "1.00"), ("user_id", 1, 1, "1.00")]
    )


def test_ordered_reports(frames):
    orders, lines = frames
    pairs = [tuple(r) for r in users.user_product_pairs(orders, lines).collect()]
    assert [p[0] for p in pairs] == sorted([p[0] for p in pairs], key=lambda u: (u is not None, u))
    assert Counter(pairs) == Counter(
        [(None, "20"), ("1", "100"), ("1", "20"), ("10", "20"), ("2", None), ("2", "100"),
         ("2", "30"), ("user_id", "product_id")]
    )
    lists = [tuple(r) for r in users.user_product_lists(orders, lines).collect()]
    assert lists[:3] == [(10, "20"), (2, "100,30"), (1, "100,20")]
    assert Counter(lists[3:]) == Counter([(None, "20"), (None, "product_id")])


def test_weekday_labels(frames):
    orders, _ = frames
    got = [r["order_dow"] for r in cleaning.order_weekday_labels(orders).collect()]
    assert got == ["none", "Monday", "Tuesday", "Saturday", "Sunday", "Tuesday",
                   "Wednesday", "none", "Thursday", "Friday"]


def test_rollups(spark):
    members = spark.createDataFrame(
        [("north", "gold", 10.0), ("north", "basic", 5.5), ("south", "gold", 2.25)],
        "area string, memberType string, price double",
    )
    assert rows(payments.area_member_rollup(members)) == Counter(
        [(None, None, 17.75), ("north", None, 15.5), ("north", "basic", 5.5),
         ("north", "gold", 10.0), ("south", None, 2.25), ("south", "gold", 2.25)]
    )
    pays = spark.createDataFrame(
        [("2018-12-31 23:59:59", "A", "A1", 1, 10.5, True),
         ("2019-01-01 00:00:00", "A", "A1", 1, 4.0, False),
         ("2019-03-15 10:00:00", "A", "A1", 2, None, True),
         (None, "B", "B1", 1, 1.25, False)],
        "createTime string, cityName string, areaName string, status bigint, "
        "needPayAmount double, newOrder boolean",
    )
    got = rows(payments.order_revenue_rollup(pays))
    assert got == Counter(
        [("all", None, None, None, 15.75, 3, 2), ("all", None, None, None, 1.25, 1, 0),
         ("all", "B", None, None, 1.25, 1, 0), ("all", "B", "B1", None, 1.25, 1, 0),
         ("all", "B", "B1", 1, 1.25, 1, 0), ("2018", None, None, None, 10.5, 1, 1),
         ("2018", "A", None, None, 10.5, 1, 1), ("2018", "A", "A1", None, 10.5, 1, 1),
         ("2018", "A", "A1", 1, 10.5, 1, 1), ("2019", None, None, None, 4.0, 1, 1),
         ("2019", "A", None, None, 4.0, 1, 1), ("2019", "A", "A1", None, 4.0, 1, 1),
         ("2019", "A", "A1", 1, 4.0, 1, 0), ("2019", "A", "A1", 2, None, 0, 1)]
    )


def test_timeline_prefix_sum_spans_blocks(spark):
    # Made-up history: one user with 3,000 orders, cut into many small blocks.
    rows = [(str(i), "u1", str(i), "" if i == 1 else str(float(i % 7))) for i in range(1, 3001)]
    rows.append(("x1", "u2", " 2", "5.0"))
    df = spark.createDataFrame(
        rows, "order_id string, user_id string, order_number string, days_since_prior_order string"
    )
    got = {r["order_id"]: r["days_since_first"] for r in users.user_order_timeline(df, block_size=64).collect()}
    running = 0.0
    for i in range(1, 3001):
        if i > 1:
            running += float(i % 7)
        assert got[str(i)] == pytest.approx(running)
    assert got["x1"] == 5.0
