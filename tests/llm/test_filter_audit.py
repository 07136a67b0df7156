"""The filter audit against filters applied one after the other."""

from itertools import permutations
from random import Random

from cartwise.llm.filter_audit import audit_filters, exact_sizes, gallop

DOCS = "doc_id long, text string, source string, bits int, part string"
LABELS = "doc_id long, quality int, toxic int"


def plain(docs, labels):
    """Counts by running every order of the filters over every part."""
    quality = {i: (q, t) for i, q, t in labels}
    fails, first = {}, {}
    for row, (i, text, *_) in enumerate(docs):
        first[text or ""] = min(i, first.get(text or "", i))
    for row, (i, text, *_) in enumerate(docs):
        text = text or ""
        words = text.split()
        fails[row] = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": i > first[text],
        }
    out = {}
    for part in {d[2] or "" for d in docs}:
        rows = [r for r, d in enumerate(docs) if (d[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if fails[r][f]]
                failing = [r for r in rows if fails[r][f]]
                alone = [r for r in failing if sum(fails[r].values()) == 1]
                marks = [quality.get(docs[r][0], (None, None)) for r in gone]
                left = [r for r in left if not fails[r][f]]
                removed_by[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), len(alone), sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks), f
                ]
        for key in out:
            if key[0] == part:
                out[key][-1] = removed_by[out[key][-1]]
    # A filter's redundant documents are those that fail it and were removed before.
    return {key: tuple(v) for key, v in out.items()}


def test_audit_equals_filters_run_in_every_order(spark):
    random = Random(4)
    long = " ".join(f"word{i}" for i in range(210))
    texts = [None, "", "short one", "SHOUTING TEXT", "a | b", long, long + " #", long.upper(), "same " * 250, "same " * 250 + "$"]
    docs = [(i, random.choice(texts), random.choice(["a", "b", None, ""]), 1, "x") for i in range(120)]
    labels = [(i, random.choice([0, 1]), random.choice([0, 1, None])) for i in range(0, 120, 3)]
    found = audit_filters(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == plain(docs, labels)
    assert len(found) == 3 * 600


def test_empty_table(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).collect() == []


def test_exact_sizes_equal_set_sizes():
    random = Random(1)
    lists = [sorted(random.sample(range(500), n)) for n in (0, 1, 40, 300)] + [list(range(600, 900))]
    want = {}
    for x in set().union(*lists):
        bits = sum(1 << k for k, ids in enumerate(lists) if x in ids)
        want[bits] = want.get(bits, 0) + 1
    assert dict(exact_sizes(lists)) == want
    assert [gallop([1, 3, 5, 9], 1, x) for x in (3, 4, 9, 10)] == [1, 2, 3, 4]
