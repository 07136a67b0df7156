"""Word reports on small made-up texts, worked out by hand."""

import math

import pytest
from cartwise.functions.text import broadcast_lexicon
from cartwise.operators import baskets, cleaning, text

NEWS = [(1, "押金押金退还", " Home "), (2, "押金，大桥x", "home"), (2, "大桥", "Away"), (3, None, "away"), (4, "", None)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame([("押金", 30), ("退还", 20), ("大桥", 50), ("长江", 60)], "word string, freq long")


@pytest.fixture(scope="module")
def words(lexicon):
    return broadcast_lexicon(lexicon)


@pytest.fixture(scope="module")
def news(spark):
    return spark.createDataFrame(NEWS, "news_id long, sentence string, label string")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_pieces_and_terms(news, words):
    pieces = [(r.news_id, r.tokens) for r in text.segment_corpus(news, words).collect()]
    assert (1, ["押金", "押金", "退还"]) in pieces and (2, ["大桥"]) in pieces and (3, None) in pieces
    terms = [(r.news_id, r.terms) for r in text.segment_index_terms(news, words).collect()]
    assert (1, ["押金", "押金", "退还"]) in terms and len(terms) == len(NEWS)


def test_word_counts_count_every_row(spark, news, words):
    assert rows(text.news_word_counts(news, words)) == [("大桥", 2, 2), ("押金", 3, 2), ("退还", 1, 1)]
    notes = spark.createDataFrame([(1, "押金退还"), (1, "押金退还"), (2, "null"), (3, None)], "deposit_id long, description string")
    assert rows(text.description_word_counts(notes, words)) == [("押金", 2, 2), ("退还", 2, 2)]


def test_words_are_counted_with_one_shuffle(spark):
    plan = text.token_counts(spark.createDataFrame([(["a"],)], "tokens array<string>"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_lexicon_reports_share_out_all_pieces(news, lexicon, words):
    assert rows(text.lexicon_coverage(news, lexicon, words)) == [("大桥", 50, 2, 2), ("押金", 30, 3, 2), ("退还", 20, 1, 1), ("长江", 60, 0, 0)]
    unknown = {r.piece: r for r in text.lexicon_unknown_pieces(news, lexicon, words).collect()}
    assert unknown["x"].occurrences == 1 and not unknown["x"].han and "押金" not in unknown


def test_top_words_of_a_category(news, words):
    assert rows(text.news_label_top_words(news, words, k=2)) == [("away", 1, "大桥", 1), ("home", 1, "押金", 3), ("home", 2, "大桥", 1)]


def test_keywords(spark, words):
    news = spark.createDataFrame([(1, "押金押金退还"), (2, "押金大桥")], "news_id long, sentence string")
    got = {(r.news_id, r["rank"]): (r.word, r.score) for r in text.news_tfidf_keywords(news, words, k=1).collect()}
    assert got == {(1, 1): ("退还", pytest.approx(math.log(2) / 3)), (2, 1): ("大桥", pytest.approx(math.log(2) / 2))}


def test_frequent_sets(spark):
    lines = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "a"), ("2", "b"), ("2", "b"), ("3", "a"), ("4", "c")], "order_id string, product_id string")
    got = {tuple(r["items"]): (r["size"], r.orders) for r in baskets.frequent_product_sets(lines, 0.5).collect()}
    assert got == {("a",): (1, 3), ("b",): (1, 2), ("a", "b"): (2, 2)}


def test_frequent_sets_read_the_lines_twice_and_keep_odd_orders(spark):
    # Once to count them and once to make baskets.  Lines without an order id share one basket.
    seen = spark.sparkContext.accumulator(0)

    def read(line):
        seen.add(1)
        return line

    odd = [("order_id", "product_id"), (None, "a"), (None, "b"), ("1", "a"), ("1", "b"), ("1", "b"), ("2", None), ("3", "")]
    lines = spark.createDataFrame(spark.sparkContext.parallelize(odd, 2).map(read), "order_id string, product_id string")
    got = {tuple(r["items"]): (r["size"], r.orders) for r in baskets.frequent_product_sets(lines, 0.5).collect()}
    assert got == {("a",): (1, 2), ("b",): (1, 2), ("a", "b"): (2, 2)}
    assert seen.value == 2 * len(odd)
    assert baskets.frequent_product_sets(lines.where("order_id = 'none'"), 0.5).collect() == []


def test_typed_orders_and_their_quarantine(spark):
    names = "order_id user_id eval_set order_number order_dow order_hour_of_day days_since_prior_order".split()
    good, late, bad = ("1", "2", "prior", "3", "6", "23", "7.0"), ("2", "2", "prior", "4", "6", "24", ""), ("x", "2", "prior", "3", "0", "8", None)
    typed, quarantine = cleaning.shop_orders_typed(spark.createDataFrame([tuple(names), good, good, late, bad], ", ".join(f"{n} string" for n in names)))
    assert [(r.order_id, r.user_id, r.order_dow, r.order_hour_of_day) for r in typed.collect()] == [(1, 2, 6, 23)]
    assert rows(quarantine.select(*names)) == sorted([late, bad], key=str)
