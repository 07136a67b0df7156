"""Log-probabilities of texts under a Katz backoff model of the corpus.

A pair of words that the training texts hold has its Good-Turing discounted share
of the first word's count.  What the discounts free goes to the words never seen
after the first one, in proportion to their own probabilities; the backoff weight
makes the probabilities after each word sum to exactly 1.

The corpus is packed into buckets of some megabytes.  Counts live in tables that
are partitioned by the hash of a word or pair: each bucket sends one entry for
each distinct one, whatever its number of occurrences, and gets the corpus-wide
count back.  A word in every text therefore costs one entry a bucket, and nothing
that grows with the corpus is gathered in one place.

1. ``_pack``: texts of a bucket as numbers in a vocabulary of its own.
2. ``_count`` and ``_total``: counts of words and pairs over all buckets.
3. ``_evaluate``: what each document's seen pairs are worth, and which first
   words still need their backoff weight.
4. ``_weigh`` and ``_finish``: the backoff weights, and the sums by document.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.lineage import durable
from cartwise.llm.words import chunks, ngram_hashes, utf8, word_hashes

BUCKET_BYTES = 12 << 20
#: Tokens of the corpus for each partition of the count tables.
TOKENS_PER_PART = 2_000_000
#: Counts up to this one are discounted by Good-Turing.
GOOD_TURING = 5
START, END = np.uint64(1), np.uint64(2)


def _squeeze(values: np.ndarray) -> bytes:
    return zlib.compress(values.tobytes(), 1)


def _expand(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), dtype=kind)


def _differences(keys: np.ndarray) -> bytes:
    """Sorted keys as steps, highest bytes first of all, so that shuffles compress their zeros."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T[::-1].tobytes()


def _sums(data: bytes) -> np.ndarray:
    """Inverse of :func:`_differences`."""
    steps = np.frombuffer(data, dtype=np.uint8).reshape(8, -1)[::-1].T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint64).ravel(), dtype=np.uint64)


class Statistics(NamedTuple):
    """Corpus-wide numbers: tokens, distinct tokens, and how many pairs occur 1, 2, ... times."""

    tokens: int
    types: int
    repeats: tuple[int, ...]

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Probability of tokens by their training counts; 0 stands for all unknown ones."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.types + 1))

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        """Good-Turing counts.

        Where the estimate is not between 0 and the count, and above
        ``GOOD_TURING``, a constant below 1 is taken off instead, so that every
        first word leaves something to unseen pairs.
        """
        n = self.repeats
        off = (n[0] + 1) / (n[0] + 2 * n[1] + 2)
        out = counts - off
        for r in range(1, GOOD_TURING + 1):
            estimate = (r + 1) * n[r] / n[r - 1] if n[r - 1] else 0
            if 0 < estimate < r:
                out = np.where(counts == r, estimate, out)
        return np.where(counts > 0, out, 0.0)


_PACKED = "bucket long, doc_ids array<long>, held binary, lengths binary, vocabulary binary, tokens binary, n_tokens long"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    bucket = TaskContext.get().partitionId() << 32
    ids, held, lengths, hashes, size = [], [], [], [], 0

    def packed() -> pa.RecordBatch:
        words, numbers, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")  # small numbers for common words compress well
        place = np.empty(len(order), dtype=np.int32)
        place[order] = np.arange(len(order))
        row = {
            "bucket": bucket,
            "doc_ids": [i for part in ids for i in part],
            "held": np.concatenate(held).tobytes(),
            "lengths": np.concatenate(lengths).astype(np.int32).tobytes(),
            "vocabulary": words[order].tobytes(),
            "tokens": _squeeze(place[numbers]),
            "n_tokens": len(numbers),
        }
        return pa.RecordBatch.from_pylist([row], schema=_PACKED_ARROW)

    for batch in batches:
        texts = utf8(batch.column(1))
        for start, stop in chunks(texts):
            found, at = word_hashes(texts[start:stop])
            ids.append(batch.column(0).slice(start, stop - start).to_pylist())
            held.append(batch.column(2).slice(start, stop - start).to_numpy(zero_copy_only=False).astype(np.uint8))
            lengths.append(np.diff(at) + 1)
            hashes.append(np.insert(found, at[1:], END))
            size += sum(len(t or b"") for t in texts[start:stop])
            if size >= BUCKET_BYTES:
                yield packed()
                ids, held, lengths, hashes, size = [], [], [], [], 0
                bucket += 1
    if ids:
        yield packed()


_PACKED_ARROW = pa.schema(
    [
        ("bucket", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("held", pa.binary()),
        ("lengths", pa.binary()),
        ("vocabulary", pa.binary()),
        ("tokens", pa.binary()),
        ("n_tokens", pa.int64()),
    ]
)


class _Bucket:
    """The tokens of a bucket with the word before each, and its distinct words and pairs."""

    def __init__(self, row) -> None:
        self.lengths = np.frombuffer(row["lengths"], dtype=np.int32)
        self.held = np.frombuffer(row["held"], dtype=np.uint8).astype(bool)
        tokens = _expand(row["tokens"], np.int32)
        self.words = np.append(np.frombuffer(row["vocabulary"], dtype=np.uint64), START)
        self.word = tokens
        self.before = np.insert(tokens[:-1], 0, 0)
        self.before[np.cumsum(self.lengths)[:-1]] = len(self.words) - 1
        self.before[:1] = len(self.words) - 1
        self.document = np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)
        self.trains = ~self.held[self.document]
        pairs = self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.word]
        self.pairs, self.example, self.pair = np.unique(_scrambled(pairs), return_index=True, return_inverse=True)
        self.word_order = np.argsort(self.words)


def _scrambled(pairs: np.ndarray) -> np.ndarray:
    return ngram_hashes(pairs, 1)


def _slices(keys: np.ndarray, parts: int) -> np.ndarray:
    """Borders of the ``parts`` equal ranges of 64-bit values in sorted ``keys``."""
    edges = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def _count(parts: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                b = _Bucket(row)
                words = np.bincount(b.word[b.trains], minlength=len(b.words))[b.word_order]
                pairs = np.bincount(b.pair[b.trains], minlength=len(b.pairs))
                out = []
                for kind, keys, counts in ((0, b.words[b.word_order], words), (1, b.pairs, pairs)):
                    at = _slices(keys, parts)
                    for part in range(parts):
                        here = slice(at[part], at[part + 1])
                        out.append((kind, part, row["bucket"], _differences(keys[here]), _squeeze(counts[here].astype(np.int64))))
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame(out, columns=["kind", "part", "bucket", "keys", "counts"]).astype({"kind": "int32", "part": "int32"}),
                    preserve_index=False,
                )

    return run


_TOTALS = "kind int, part int, bucket long, totals binary, own binary, shared binary, tokens long, types long, repeats array<long>"


def _total(sent: pd.DataFrame) -> pd.DataFrame:
    """Corpus-wide counts for each bucket's keys; ``own`` marks each key in one bucket.

    ``shared`` marks the keys that several buckets have.
    """
    sent = sent.sort_values("bucket", ignore_index=True)
    keys = [_sums(k) for k in sent["keys"]]
    _, first, number = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(number, np.concatenate([_expand(c, np.int64) for c in sent["counts"]]), minlength=len(first)).astype(np.int64)
    own = np.zeros(len(number), dtype=np.uint8)
    own[first] = 1
    shared = np.bincount(number, minlength=len(first)) > 1
    borders = np.concatenate([[0], np.cumsum([len(k) for k in keys])])
    here = [slice(a, b) for a, b in zip(borders, borders[1:])]
    none, repeats = [0] * (GOOD_TURING + 1), [int((totals == r).sum()) for r in range(1, GOOD_TURING + 2)]
    return pd.DataFrame(
        {
            "kind": sent["kind"],
            "part": sent["part"],
            "bucket": sent["bucket"],
            "totals": [_squeeze(totals[number[s]]) for s in here],
            "own": [_squeeze(np.packbits(own[s])) for s in here],
            "shared": [_squeeze(np.packbits(shared[number[s]])) for s in here],
            "tokens": [int(totals.sum()) if i == 0 else 0 for i in range(len(here))],
            "types": [int((totals > 0).sum()) if i == 0 else 0 for i in range(len(here))],
            "repeats": [repeats if i == 0 else none for i in range(len(here))],
        }
    )


_EVALUATED = (
    "bucket long, doc_ids array<long>, held binary, n_tokens binary, n_known binary, base binary, seen binary, "
    "open_documents binary, open_contexts binary, contexts binary, used binary, covered binary"
)


def _evaluate(known: Statistics) -> Callable:
    def run(packed: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        row = packed.iloc[0]
        b = _Bucket(row)
        totals = totals.sort_values(["kind", "part"])
        of_kind = [totals[totals["kind"] == kind] for kind in (0, 1)]
        words, pairs = (np.concatenate([_expand(t, np.int64) for t in k["totals"]]) for k in of_kind)
        counts = np.empty(len(b.words), dtype=np.int64)
        counts[b.word_order] = words
        after = counts.copy()
        after[-1] = counts[b.words == END][0]  # as many texts start as end
        flags = lambda kind, name: np.concatenate(
            [np.unpackbits(_expand(f, np.uint8), count=len(_expand(t, np.int64))) for f, t in zip(kind[name], kind["totals"])]
        ).astype(bool)
        own = flags(of_kind[1], "own")
        shared = np.empty(len(b.words), dtype=bool)
        shared[b.word_order] = flags(of_kind[0], "shared")

        single = known.unigram(counts)
        first, second = b.before[b.example], b.word[b.example]
        share = known.discounted(pairs) / np.maximum(after[first], 1)
        seen = pairs > 0
        mine = own & seen
        used = np.bincount(first[mine], share[mine], minlength=len(b.words))
        covered = np.bincount(first[mine], single[second[mine]], minlength=len(b.words))

        log_single = np.log10(single)
        worth = np.where(seen, np.log10(np.where(seen, share, 1.0)), log_single[second])
        by_document = lambda values: np.bincount(b.document, values, minlength=len(b.lengths))
        open_tokens = ~seen[b.pair] & (after[b.before] > 0)
        # A first word of this bucket alone has its weight here; the others are summed over all buckets.
        weight = np.where(shared, 0.0, np.log10((1 - used) / (1 - covered)))
        scores = by_document(worth[b.pair] + np.where(open_tokens, weight[b.before], 0.0))
        open_tokens &= shared[b.before]
        asked = np.zeros(len(b.words), dtype=bool)
        asked[b.before[open_tokens]] = True
        sent = b.word_order[(shared & (asked | (used > 0)))[b.word_order]]
        place = np.zeros(len(b.words), dtype=np.int32)
        place[sent] = np.arange(len(sent))
        return pd.DataFrame(
            [
                {
                    "bucket": row["bucket"],
                    "doc_ids": row["doc_ids"],
                    "held": row["held"],
                    "n_tokens": b.lengths.astype(np.int64).tobytes(),
                    "n_known": by_document(counts[b.word] > 0).astype(np.int64).tobytes(),
                    "base": by_document(log_single[b.word]).tobytes(),
                    "seen": scores.tobytes(),
                    "open_documents": _squeeze(b.document[open_tokens].astype(np.int32)),
                    "open_contexts": _squeeze(place[b.before[open_tokens]]),
                    "contexts": b.words[sent].tobytes(),
                    "used": used[sent].tobytes(),
                    "covered": covered[sent].tobytes(),
                }
            ]
        )

    return run


def _ask(parts: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.frombuffer(row["contexts"], dtype=np.uint64)
                at = _slices(keys, parts) * 8
                out = [
                    (part, row["bucket"], *(row[c][at[part] : at[part + 1]] for c in ("contexts", "used", "covered")))
                    for part in range(parts)
                ]
                frame = pd.DataFrame(out, columns=["part", "bucket", "contexts", "used", "covered"]).astype({"part": "int32"})
                yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    return run


def _weigh(sent: pd.DataFrame) -> pd.DataFrame:
    """Logarithms of the backoff weights of each bucket's first words."""
    sent = sent.sort_values("bucket", ignore_index=True)
    keys = [np.frombuffer(k, dtype=np.uint64) for k in sent["contexts"]]
    _, number = np.unique(np.concatenate(keys), return_inverse=True)
    used, covered = (np.bincount(number, np.concatenate([np.frombuffer(x) for x in sent[c]])) for c in ("used", "covered"))
    weights = np.log10((1 - used) / (1 - covered))[number] if len(number) else np.empty(0)
    borders = np.concatenate([[0], np.cumsum([len(k) for k in keys])])
    return pd.DataFrame(
        {"part": sent["part"], "bucket": sent["bucket"], "weights": [weights[a:b].tobytes() for a, b in zip(borders, borders[1:])]}
    )


_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _finish(known: Statistics) -> Callable:
    def run(evaluated: pd.DataFrame, weighed: pd.DataFrame) -> pd.DataFrame:
        row = evaluated.iloc[0]
        weights = np.frombuffer(b"".join(weighed.sort_values("part")["weights"]))
        documents, contexts = (_expand(row[c], np.int32) for c in ("open_documents", "open_contexts"))
        seen = np.frombuffer(row["seen"])
        return pd.DataFrame(
            {
                "doc_id": pd.array(row["doc_ids"], dtype="Int64"),
                "held_out": np.frombuffer(row["held"], dtype=np.uint8).astype(bool),
                "n_tokens": np.frombuffer(row["n_tokens"], dtype=np.int64),
                "n_known": np.frombuffer(row["n_known"], dtype=np.int64),
                "train_tokens": known.tokens,
                "base_score": np.frombuffer(row["base"]),
                "score": seen + np.bincount(documents, weights[contexts], minlength=len(seen)),
            }
        )

    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all texts under the model of those that ``held_out`` is not true for.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Tokens are lower-case words and one end of text.  ``base_score``
    is the sum of the log10 probabilities of single tokens, ``score`` that of
    the backoff model.  A NULL or blank text is only an end.  Repeated rows count
    each time.  Without training texts every token is unknown.  Other columns are
    ignored.
    """
    flag = F.coalesce(held_out, F.lit(False)).alias("held")
    packed = durable(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", flag).mapInArrow(_pack, _PACKED))
    parts = max(1, -(-(packed.agg(F.sum("n_tokens")).first()[0] or 0) // TOKENS_PER_PART))
    sent = packed.mapInArrow(_count(parts), "kind int, part int, bucket long, keys binary, counts binary")
    totals = durable(sent.groupBy("kind", "part").applyInPandas(_total, _TOTALS))
    sums = totals.groupBy("kind").agg(
        F.sum("tokens"), F.sum("types"), *(F.sum(F.col("repeats")[r]) for r in range(GOOD_TURING + 1))
    )
    by_kind = {r[0]: r[1:] for r in sums.collect()}
    nothing = (0,) * (GOOD_TURING + 3)
    known = Statistics(*by_kind.get(0, nothing)[:2], tuple(by_kind.get(1, nothing)[2:]))
    replies = totals.select("kind", "part", "bucket", "totals", "own", "shared")
    evaluated = durable(
        packed.groupBy("bucket").cogroup(replies.groupBy("bucket")).applyInPandas(_evaluate(known), _EVALUATED)
    )
    asked = evaluated.select("bucket", "contexts", "used", "covered").mapInArrow(
        _ask(parts), "part int, bucket long, contexts binary, used binary, covered binary"
    )
    weighed = asked.groupBy("part").applyInPandas(_weigh, "part int, bucket long, weights binary")
    left = evaluated.drop("contexts", "used", "covered").groupBy("bucket")
    return left.cogroup(weighed.groupBy("bucket")).applyInPandas(_finish(known), _SCORED)
