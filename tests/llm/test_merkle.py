"""Merkle manifest against a plain recursive hash tree."""

import hashlib
import zlib
from string import ascii_lowercase, ascii_uppercase

from cartwise.llm.merkle import lower_cased_third, verify_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, root string, path int"
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    doc_id, _, lang, source, n_chars = row[:5]
    fields = (doc_id, source, lang, n_chars, text)
    return H(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes):
    """The top digest, and each leaf's siblings per level as (before, after)."""
    paths = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                sides = [nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]
                for k in under[i]:
                    paths[k].append(sides)
        nodes, under = [H(*(nodes[i] for i in run)) for run in runs], [[k for i in run for k in under[i]] for run in runs]
    return nodes[0], paths


def plain(rows):
    parts = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1]))):
        parts.setdefault(row[2], []).append(row)
    langs = sorted(parts, key=lambda x: (x is not None, (x or "").encode()))
    trees = [tree([leaf(r, r[1]) for r in parts[x]]) for x in langs]
    root, tops = tree([t[0] for t in trees])
    out = []
    for lang, (subroot, paths), top in zip(langs, trees, tops):
        for row, path in zip(parts[lang], paths):
            text = row[1]
            if text is not None and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = text.translate(LOWER)
            node = leaf(row, text)
            for before, after in path + top:
                node = H(*before, node, *after)
            proof = H(*(d for before, after in path + top for d in before + after))
            out.append((row[0], leaf(row, row[1]), subroot, root, proof, node, node == root))
    return out


def check(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in verify_rows(docs, lower_cased_third()).collect()]
    assert sorted(got, key=repr) == sorted(plain(rows), key=repr)
    return got


def test_every_row_equals_the_plain_tree(spark):
    # Made-up rows: parts of 1, 8, 9 and 70 rows, a NULL and an empty language, NULL fields and repeats.
    rows = [(i, f"Text {i} É", "en", "a", i, "x", 1) for i in range(70)]
    rows += [(100 + i, "Same", "de", None, None, "x", 1) for i in range(8)]
    rows += [(200 + i, None if i % 2 else "", None, "b", 0, None, None) for i in range(9)]
    rows += [(300, "ABC " * 50_000, "", "b", 3, "x", 1), (7, "Text 7 É", "en", "a", 7, "x", 1), (None, "No id", "en", "a", 5, "x", 1)]
    got = check(spark, rows)
    assert {r[-1] for r in got} == {True, False}


def test_lone_row_and_empty_table(spark):
    ((_, digest, subroot, root, proof, _, _),) = check(spark, [(1, "One", "en", "a", 3, None, None)])
    assert digest == subroot == root and proof == H()
    assert verify_rows(spark.createDataFrame([], SCHEMA), lower_cased_third()).collect() == []
