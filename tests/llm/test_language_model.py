"""The backoff model against a plain version, and its probabilities' sums."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.llm.language_model import Statistics, score_texts
from cartwise.sources.tables import read_table

WORD = re.compile("[^\x20\x09-\x0d]+")
def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1


def _tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + [None]


class PlainModel:
    def __init__(self, texts):
        self.single, self.pairs, self.after = Counter(), Counter(), Counter()
        for text in texts:
            tokens = _tokens(text)
            self.single.update(tokens)
            self.pairs.update(zip(["<start>", *tokens], tokens))
        for (a, _), n in self.pairs.items():
            self.after[a] += n
        repeats = Counter(self.pairs.values())
        self.known = Statistics(self.single.total(), len(self.single), tuple(repeats[r] for r in range(1, 7)))
        used, covered = Counter(), Counter()
        for (a, b), n in self.pairs.items():
            used[a] += self._share(a, n)
            covered[a] += self.alone(b)
        self.weight = {a: (1 - used[a]) / (1 - covered[a]) for a in used}

    def alone(self, b):
        return float(self.known.unigram(self.single[b]))

    def _share(self, a, n):
        return float(self.known.discounted(np.array([n]))[0]) / self.after[a]

    def chance(self, a, b):
        n = self.pairs[a, b]
        return self._share(a, n) if n else self.weight.get(a, 1.0) * self.alone(b)

    def score(self, text):
        tokens = _tokens(text)
        return sum(math.log10(self.chance(a, b)) for a, b in zip(["<start>", *tokens], tokens))


def test_scores_match_plain_model(spark, data_root):
    table = read_table(spark, f"{data_root}/sf0.001", "documents")
    odd = spark.createDataFrame([(900001, None), (900002, " \n "), (900003, "The the THE never-seen"), (None, "no id")], "doc_id long, text string")
    table = table.select("doc_id", "text").union(odd)
    rows = table.collect()
    held = {r.doc_id for r in rows if r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 1}
    model = PlainModel([r.text for r in rows if r.doc_id not in held])
    text = {r.doc_id: r.text for r in rows}
    got = score_texts(table.repartition(3), held_out()).collect()
    assert len(got) == len(rows)
    for r in got:
        tokens = _tokens(text[r.doc_id])
        assert r.held_out == (r.doc_id in held) and r.train_tokens == model.known.tokens
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(model.single[t] > 0 for t in tokens))
        assert r.base_score == pytest.approx(sum(math.log10(model.alone(t)) for t in tokens))
        assert r.score == pytest.approx(model.score(text[r.doc_id]))


def test_probabilities_after_each_word_sum_to_one(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.001", "documents").limit(60).collect()
    model = PlainModel([r.text for r in rows])
    for a in [*list(model.after)[:20], "never seen"]:
        assert sum(model.chance(a, b) for b in [*model.single, "unknown"]) == pytest.approx(1)


def test_held_out_texts_are_likelier_than_by_single_words(spark, data_root):
    got = score_texts(read_table(spark, f"{data_root}/sf0.1", "documents"), held_out())
    total = got.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_no_texts_and_no_training_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(none, held_out()).collect() == []
    one = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(True)).first()
    assert (one.n_tokens, one.n_known, one.train_tokens, one.score) == (3, 0, 0, pytest.approx(3 * math.log10(1.0)))
