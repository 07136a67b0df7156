"""Small rows worked out by hand."""

import pytest
from pyspark.sql import functions as F

from cartwise.functions import partitions
from cartwise.functions.casts import as_double, as_float
from cartwise.operators import baskets, cleaning
from cartwise.plans import streams
from cartwise.session import build_session
from cartwise.sources.json_lines import parse_json_lines
from cartwise.sources.tables import read_table
from tests.helpers import normalize

# Made-up export lines, proper and broken.
GOOD = ['{"orderId": 1, "cityName": "x", "needPayAmount": 12.5, "newOrder": true}', '\t{"orderId": 2 } ', "{}", '{"needPayAmount": 3, "more": [1]}', '{"orderId": null}']
BAD = [
    "", " ", "[1]", "7", "plain", None, '{"orderId": 3} {"orderId": 4}', '{"orderId": 3}, "x": {"orderId": 4}', '{"orderId": 7} x',
    "{'orderId': 1}", '{"orderId": 1,}', '{"orderId": 7', '{"cityName": 5}', '{"cityName": {"a": 1}}', '{"createTime": true}',
    '{"needPayAmount": "NaN"}', '{"status": 1.5}', '{"newOrder": "yes"}', '{"orderId": "3"}',
]


def test_json_lines_are_loaded_or_set_aside(spark):
    rows, quarantine = parse_json_lines(spark.createDataFrame([(x,) for x in GOOD + BAD], "line string").repartition(3))
    got = sorted((tuple(r) for r in rows.select("orderId", "cityName", "needPayAmount", "newOrder").collect()), key=str)
    want = [(1, "x", 12.5, True), (2, None, None, None), (None, None, None, None), (None, None, 3.0, None), (None, None, None, None)]
    assert got == sorted(want, key=str)
    assert sorted(map(str, (r.line for r in quarantine.collect()))) == sorted(map(str, BAD))
    assert rows.count() + quarantine.count() == len(GOOD) + len(BAD)


def test_number_texts(spark):
    row = spark.createDataFrame([("NaN", "Infinity", " 7.0")], "a string, b string, c string")
    assert tuple(row.select(as_double("a"), as_float("b"), as_float("c")).first()) == (None, None, 7.0)


def test_pairs_of_small_and_huge_baskets(spark):
    rows = [("1", p) for p in "abc"] + [("2", p) for p in "abb"] + [("3", f"{i:03d}") for i in range(150)]
    lines = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {(r.product_a, r.product_b): r.orders for r in baskets.product_pair_cooccurrence(lines, 1).collect()}
    assert len(got) == 3 + 150 * 149 // 2 and got["a", "b"] == 2 and got["a", "c"] == 1 and got["000", "149"] == 1
    rules = {(r.antecedent, r.consequent): r for r in baskets.product_pair_rules(lines, 2).collect()}
    assert set(rules) == {("a", "b"), ("b", "a")} and rules["a", "b"].lift == pytest.approx(1.5)


def test_pairs_are_counted_by_number_not_by_name(spark, capsys):
    rows = [(str(o), p) for o in range(3) for p in ("é", "z", "Z", "10", "9")]
    pairs = baskets.product_pair_cooccurrence(spark.createDataFrame(rows, "order_id string, product_id string"), 3)
    names = ["10", "9", "Z", "z", "é"]
    assert sorted(map(tuple, pairs.collect())) == [(a, b, 3) for i, a in enumerate(names) for b in names[i + 1 :]]
    pairs.explain()
    assert "hashpartitioning(product_a" not in capsys.readouterr().out


def test_lift_of_very_large_counts(spark):
    n = F.lit(4_000_000_000_000)
    assert spark.range(1).select(baskets.lift(n, n, n, n)).first()[0] == 1.0


def test_repeated_payments_are_dropped_without_sorting(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None)], "orderId long, cityName string")
    unique = cleaning.dedupe_payments(rows)
    assert sorted(map(tuple, unique.collect())) == [(1, "a"), (2, None)]
    assert "SortAggregate" not in unique._jdf.queryExecution().toString()


def test_streams_read_a_folder_of_part_files(spark, data_root, tmp_path):
    for name in ("order_lines", "payments"):
        read_table(spark, f"{data_root}/sf0.001", name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.stream_product_reorder_counts, streams.stream_hourly_city_revenue):
        assert normalize(job(spark, str(tmp_path)).collect()) == normalize(job(spark, f"{data_root}/sf0.001").collect())


def test_hive_is_an_option(monkeypatch):
    from pyspark.sql import SparkSession

    asked = []
    monkeypatch.setattr(SparkSession.Builder, "enableHiveSupport", lambda self: asked.append(True) or self)
    monkeypatch.setattr(SparkSession.Builder, "getOrCreate", lambda self: "session")
    assert build_session() == "session" and not asked
    assert build_session(hive=True) == "session" and asked


def test_order_line_reasons_and_their_texts(spark):
    rows = [("1", "5", "1", "1"), ("1", "5", "1", "1"), ("order_id", "product_id", "add_to_cart_order", "reordered"), ("9", "5", "1", "0"), ("1", "x", "1", "0"), ("1", " 6", "2", "1.0")]
    lines = spark.createDataFrame(rows, "order_id string, product_id string, add_to_cart_order string, reordered string")
    got = cleaning.order_lines_validation(lines, spark.createDataFrame([("1",)], "order_id string")).collect()
    want = [(rows[0], None), (rows[1], "duplicate"), (rows[2], "header"), (rows[3], "orphan"), (rows[4], "bad_product"), (rows[5], "bad_flag")]
    assert sorted(((tuple(r.text), r.reason) for r in got), key=str) == sorted(want, key=str)


def test_lines_without_an_order_make_no_pairs(spark):
    from cartwise.operators.baskets import product_pair_cooccurrence

    rows = [(o, p) for o in ("1", "2", None) for p in ("a", "b")] + [("3", f"p{i}") for i in range(200)] + [(None, "c")]
    got = product_pair_cooccurrence(spark.createDataFrame(rows, "order_id string, product_id string"), 1).collect()
    assert {r.orders for r in got if r.product_a == "a"} == {2}
    assert len(got) == 1 + 200 * 199 // 2


def test_large_order_tables_get_tasks_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    lines = spark.range(2000).selectExpr(
        "string(id % 500) AS order_id", "string(id) AS product_id", "'1' AS add_to_cart_order", "'0' AS reordered"
    )
    found = cleaning.distinct_order_lines(lines)
    assert found.count() == 2000
    assert found.rdd.getNumPartitions() == 21
