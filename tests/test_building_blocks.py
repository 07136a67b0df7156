"""Each relational building block on small made-up tables, with its rows worked out by hand."""

import pytest
from pyspark.sql import Row

from cartwise.plans import building_blocks as blocks
from cartwise.plans import shop
from cartwise.sources.tables import read_table
from tests.helpers import normalize

HEADER = ("order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order")
FIRST = ("1", "10", "prior", "1", "0", "8", "")
SECOND = ("2", "10", "prior", "2", "5", "9", "7.0")
OTHER = ("3", "9", "prior", "1", "8", "9", "4.5")
NO_USER = ("4", None, "prior", "1", "0", "9", "1.0")
THIRD = ("5", "10", "prior", "3", "0", "10", "2")
ORDERS = [HEADER, FIRST, SECOND, OTHER, NO_USER, THIRD]
LINES = [("1", "5", "1", "0"), ("1", "6", "2", "1"), ("2", "5", "1", "1"), ("2", "5", "2", "x"), ("3", None, "1", "1")]
REORDERED = [LINES[1], LINES[2], LINES[4]]

TABLES = {
    "shop_orders": (ORDERS, ", ".join(f"{c} string" for c in HEADER)),
    "order_lines": (LINES, "order_id string, product_id string, add_to_cart_order string, reordered string"),
    "payments": (
        [(1, "2021-05-01 10:00:00", "x", 1, 2.5, True), (2, "soon", "x", None, None, False), (3, "2020-01-02", None, 2, 1.0, True)],
        "orderId long, createTime string, cityName string, status long, needPayAmount double, newOrder boolean",
    ),
    "member_orders": (
        [(1, "n", "gold", 1.5), (2, "n", "silver", 2.0), (3, "s", "gold", None), (4, None, "gold", 4.0)],
        "order_id long, area string, memberType string, price double",
    ),
    "deposit_orders": ([(1, "押金已退还"), (2, "null"), (3, ""), (4, None)], "deposit_id long, description string"),
    "lexicon": ([("押金", 30), ("退还", 20), ("已", 80)], "word string, freq long"),
}

EXPECTED = {
    blocks.table_scan: LINES,
    blocks.view_query: [("x", 1, 2.5, True), (None, 2, 1.0, True)],
    blocks.table_overwrite: REORDERED,
    blocks.select_columns: [(o[1], o[0]) for o in ORDERS],
    blocks.select_expressions: [("5", 0), ("6", 1), ("5", 1), ("5", None), (None, 1)],
    blocks.filter_flag: REORDERED,
    blocks.drop_header_rows: [FIRST, SECOND, OTHER, THIRD],
    blocks.drop_missing_notes: [(1, "押金已退还")],
    blocks.join_order_lines: [o + line[1:] for o, line in zip([FIRST, FIRST, SECOND, SECOND, OTHER], LINES)],
    blocks.join_aggregates: [("5", 1, 3), ("6", 1, 1)],
    blocks.group_count: [("5", 3), ("6", 1), (None, 1)],
    blocks.group_sum: [("n", 3.5), ("s", None), (None, 4.0)],
    blocks.group_avg: [("5", 0.5), ("6", 1.0), (None, 1.0)],
    blocks.group_count_non_null: [("x", 1), (None, 1)],
    blocks.group_multi_agg: [("5", 1, 0.5, 3), ("6", 1, 1.0, 1), (None, 1, 1.0, 0)],
    blocks.distinct_rows: [("user_id", "order_dow"), ("10", "0"), ("10", "5"), ("9", "8"), (None, "0")],
    blocks.group_count_distinct: [("10", 2), ("9", 1)],
    blocks.group_collect: [("1", ["5", "6"]), ("2", ["5"]), ("3", [])],
    blocks.group_rollup: [
        ("n", "gold", 1.5), ("n", "silver", 2.0), ("n", None, 3.5), ("s", "gold", None), ("s", None, None),
        (None, "gold", 4.0), (None, None, 4.0), (None, None, 7.5),
    ],
    blocks.limit_rows: ORDERS,
    blocks.cast_to_int: [(5, 0), (6, 1), (5, 1), (5, None), (None, 1)],
    blocks.cast_to_string: [("1",), (None,), ("2",)],
    blocks.extract_year: [("2021-05-01 10:00:00", 2021), ("soon", None), ("2020-01-02", 2020)],
    blocks.label_nulls: [("2021",), ("all",), ("2020",)],
    blocks.join_array: [("1", "5,6"), ("2", "5"), ("3", "")],
    blocks.recode_weekday_names: [
        ("order_id", "none"), ("1", "Monday"), ("2", "Tuesday"), ("3", "none"), ("4", "Monday"), ("5", "Monday"),
    ],
    blocks.format_percent_column: [("5", "33.33"), ("6", "100.00")],
    blocks.format_mean_column: [("10", "3.00"), ("9", "4.50")],
    blocks.format_ratio_column: [("5", "0.33"), ("6", "1.00")],
    blocks.drop_short_tokens_column: [(1, ["押金", "退还"]), (2, ["null"]), (3, []), (4, None)],
    blocks.join_tokens_column: [(1, "押金/退还"), (2, "null"), (3, ""), (4, None)],
}


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    for name, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("block", EXPECTED, ids=lambda b: b.__name__)
def test_rows(spark, small_tables, block):
    assert normalize(block(spark, small_tables).collect()) == normalize(EXPECTED[block])


def test_sorts_keep_their_order(spark, small_tables):
    def ids(block):
        return [r.order_id for r in block(spark, small_tables).collect()]

    assert ids(blocks.sort_ascending) == ["4", "1", "2", "5", "3", "order_id"]
    assert ids(blocks.top_k) == ["order_id", "3", "1", "2", "5", "4"]
    descending = ids(blocks.sort_descending)
    assert set(descending[:3]) == {"1", "2", "5"} and descending[3] == "3"


def test_derived_and_renamed_columns(spark, small_tables):
    flags = blocks.derive_column(spark, small_tables).collect()
    assert normalize((*r[:4], bool(r.is_reordered)) for r in flags) == normalize((*x, x in REORDERED) for x in LINES)
    renamed = blocks.rename_columns(spark, small_tables)
    assert Row(customer_id="9", weekday="8") in renamed.select("customer_id", "weekday").collect()
    assert renamed.columns == ["order_id", "customer_id", "eval_set", "order_number", "weekday", *HEADER[5:]]


def test_blank_gaps_count_as_zero(spark, small_tables):
    got = {r.order_id: r.gap for r in blocks.blank_to_zero_gaps(spark, small_tables).collect()}
    assert [got[x] for x in "12345"] == [0.0, 7.0, 4.5, 1.0, 2.0]


def test_preview_shows_stored_orders(spark, data_root):
    folder = f"{data_root}/odd"
    stored = {tuple(r) for r in read_table(spark, folder, "shop_orders").collect()}
    shown = [tuple(r) for r in shop.orders_preview(spark, folder).collect()]
    assert len(shown) == 20 and set(shown) <= stored
