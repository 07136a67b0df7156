"""Segmentation: worked Chinese examples, the run law, and the Spark stage."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cartwise.functions.segmenter import Lexicon, RunCache, index_terms, split_run
from cartwise.functions.text import broadcast_lexicon
from cartwise.operators import text

WORDS = [("南京", 50), ("南京市", 30), ("市长", 40), ("长江", 60), ("大桥", 50),
         ("长江大桥", 20), ("江", 5), ("押金", 30), ("退还", 20), ("已", 80)]
LEXICON = Lexicon(dict(WORDS))


def test_least_cost_split_and_sub_words():
    pieces = split_run("南京市长江大桥", LEXICON)
    assert pieces == ["南京市", "长江大桥"]
    assert index_terms(pieces, LEXICON) == ["南京", "南京市", "长江", "大桥", "长江大桥"]


def test_non_han_single_characters_merge():
    assert split_run("vip押金99元", LEXICON) == ["vip", "押金", "99", "元"]


def test_memory_of_segmented_runs_is_bounded_by_their_length():
    cache = RunCache(LEXICON, index_mode=True, capacity=2000)
    for i in range(500):
        run = "南京市长江大桥" * 8 + str(i)
        assert cache.tokens(run) == index_terms(split_run(run, LEXICON), LEXICON)
        assert sum(len(r) + len(t) for r, t in cache.memo.items()) <= 2000


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="南京市长江大桥押金已退还ab19", min_size=0, max_size=40))
def test_pieces_concatenate_to_the_run(run):
    assert "".join(split_run(run, LEXICON)) == run


def _brute_force_cost(run):
    """Least cost over every split, by exhaustive recursion (small runs only)."""
    costs, unknown = LEXICON.costs, LEXICON.unknown_cost
    best = {len(run): 0}
    for i in range(len(run) - 1, -1, -1):
        options = []
        for j in range(i + 1, len(run) + 1):
            piece = run[i:j]
            c = costs.get(piece, unknown if j == i + 1 else None)
            if c is not None:
                options.append(c + best[j])
        best[i] = min(options)
    return best[0]


def test_split_cost_is_least():
    rng = random.Random(5)
    alphabet = "南京市长江大桥押金已退还"
    for _ in range(300):
        run = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12)))
        pieces = split_run(run, LEXICON)
        cost = sum(LEXICON.costs.get(p, LEXICON.unknown_cost) for p in pieces if len(p) > 0)
        assert cost == _brute_force_cost(run)


def test_spark_segmentation(spark):
    lexicon = spark.createDataFrame(WORDS, "word string, freq bigint")
    bc = broadcast_lexicon(lexicon)
    news = spark.createDataFrame(
        [(1, "南京市长江大桥", "travel"), (2, "已", "short"), (3, "", "empty"), (4, None, "missing")],
        "news_id bigint, sentence string, label string",
    )
    got = {r["news_id"]: r["segmented"] for r in text.news_segmentation(news, bc).collect()}
    assert got == {1: "南京/南京市/长江/大桥/长江大桥", 2: "", 3: "", 4: None}
    # Made-up deposit notes, including missing-note spellings.
    notes = spark.createDataFrame(
        [(1, "押金已退还"), (2, "押金已退还"), (3, "VIP押金99元，已退还"), (4, "null"),
         (5, ""), (6, None), (7, " ")],
        "deposit_id bigint, description string",
    )
    got = sorted(tuple(r) for r in text.description_segmentation(notes, bc).collect())
    assert got == sorted([("押金已退还", "押金/退还"), ("押金已退还", "押金/退还"),
                          ("VIP押金99元，已退还", "vip/押金/99/退还"), (" ", "")])


def test_texts_are_segmented_once(spark, capsys):
    bc = broadcast_lexicon(spark.createDataFrame(WORDS, "word string, freq bigint"))
    news = spark.createDataFrame(
        [(1, "南京市长江大桥", "Travel"), (2, "长江", " travel"), (3, "长江", None), (4, None, "travel")],
        "news_id bigint, sentence string, label string",
    )
    top = text.news_label_top_words(news, bc, 2)
    top.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(map(tuple, top.collect())) == [("travel", 1, "长江", 2), ("travel", 2, "南京", 1)]
