"""News search against a plain scorer, and table profiles against exact counts."""

from collections import Counter
from math import log

from cartwise.functions.text import broadcast_lexicon
from cartwise.operators import text
from cartwise.operators.profile import table_profile
from cartwise.plans import payments
from cartwise.plans import text as plans
from cartwise.sources.tables import RAW_TABLES, read_table


def test_search_equals_a_plain_scorer(spark, data_root):
    folder = f"{data_root}/odd"
    got = [tuple(r) for r in plans.news_search(spark, folder).orderBy("query", "rank").collect()]
    lexicon = broadcast_lexicon(read_table(spark, folder, "lexicon"))
    texts = {r.news_id: Counter(r.segmented.split("/")) for r in text.news_segmentation(read_table(spark, folder, "news"), lexicon).collect() if r.segmented}
    asked = spark.createDataFrame([(q,) for q in plans.DAILY_SEARCHES], "query string")
    mean = sum(t.total() for t in texts.values()) / len(texts)
    want = []
    for query, segmented in text.with_segmented(asked, "query", lexicon).collect():
        terms = set(filter(None, segmented.split("/")))
        holding = {t: sum(t in words for words in texts.values()) for t in terms}
        scores = {}
        for i, words in texts.items():
            if terms & words.keys():
                length = 1.2 * (0.25 + 0.75 * words.total() / mean)
                parts = (log(1 + (len(texts) - holding[t] + 0.5) / (holding[t] + 0.5)) * 2.2 * words[t] / (words[t] + length) for t in terms if words[t])
                scores[i] = round(sum(parts), 6)
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:10]
        want += [(query, k, i, s) for k, (i, s) in enumerate(best, 1)]
    want.sort()
    assert [r[:2] for r in got] == [r[:2] for r in want] and len(got) > 20
    assert all(abs(a[3] - b[3]) < 2e-6 and a[2] == b[2] for a, b in zip(got, want))


def test_profile_counts_every_column(spark, data_root):
    folder = f"{data_root}/odd"
    got = {(r.table_name, r.column_name): r for r in payments.raw_tables_profile(spark, folder).collect()}
    for name in RAW_TABLES:
        table = read_table(spark, folder, name)
        rows = table.collect()
        for k, column in enumerate(table.columns):
            values = [r[k] for r in rows]
            texts = [v for v in values if isinstance(v, str)]
            r = got.pop((name, column))
            assert (r.rows, r.nulls) == (len(rows), values.count(None))
            assert (r.blanks, r.header_rows) == (sum(not t.strip() for t in texts), texts.count(column))
            true = len({v for v in values if v is not None})
            assert abs(r.distinct_values - true) <= 0.1 * true
    assert not got


def test_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "`a.b` string, n long")
    assert [tuple(r) for r in table_profile(empty, "t").collect()] == [("t", "a.b", 0, 0, 0, 0, 0), ("t", "n", 0, 0, 0, 0, 0)]
