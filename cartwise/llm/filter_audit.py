"""How filters overlap: what each one removes after any others have run.

Every filter judges every document once.  The ids of failing documents are kept as sorted
posting lists, one for each filter, part of the corpus and range of ids.  One galloping merge
over a range's lists gives the size of every set of documents that fail exactly the same
filters.  Those sizes add up over ranges, and all unions and differences of filters follow
from them, so an audit of all orders of filters costs no more than that of one.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.lineage import durable
from cartwise.llm.text_columns import bind, words

#: Filters by letter, in the order of their bits.
FILTERS = "ABCDE"
GOOD, TOXIC = 1 << len(FILTERS), 2 << len(FILTERS)
_LISTS = len(FILTERS) + 2


def text_failures(text: Column) -> Column:
    """Bits of the filters that judge a text by itself.

    A: under 200 words.  B: under half of the words are distinct.  C: over 2 % of the
    characters are A-Z.  D: holds one of ``#$%&*|``.
    """
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return bind(words(text), lambda w: F.when(F.size(w) < 200, 1).otherwise(0) + F.when(100 * F.size(F.array_distinct(w)) < 50 * F.size(w), 2).otherwise(0)) + (
        F.when(100 * capitals > 2 * F.length(text), 4).otherwise(0) + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)
    )


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, doc_id, bits`` of every row: filters that it fails, and its labels.

    Filter E fails texts that equal the text of a smaller id.  Only the smallest id of each
    text is looked up, so thousands of copies never meet in one task.
    """
    text = F.coalesce("text", F.lit(""))
    read = durable(
        docs.select(
            F.coalesce("source", F.lit("")).alias("part"), F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("bits")
        )
    )
    first = read.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0)).alias("toxic")
    )
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 16).otherwise(0)
    return read.join(first, ["doc_id", "digest"], "left").join(known, "doc_id", "left").select(
        "part", "doc_id", (F.col("bits") + copy + F.coalesce("good", F.lit(0)) + F.coalesce("toxic", F.lit(0))).cast("int").alias("bits")
    )


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Posting lists of sorted ``part, id, bits`` rows, for each part in a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = batch.column(0)
        ids, bits = (batch.column(c).to_numpy(zero_copy_only=False) for c in (1, 2))
        codes = parts.dictionary_encode().indices.to_numpy()
        borders = [0, *(np.flatnonzero(np.diff(codes)) + 1), len(codes)]
        rows = []
        for a, b in zip(borders, borders[1:]):
            failing = bits[a:b] % GOOD > 0
            lists = [ids[a:b][failing & (bits[a:b] >> k & 1 == 1)].tolist() for k in range(_LISTS)]
            rows.append({"part": parts[a].as_py(), "n": b - a, "lists": lists})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.string()), ("n", pa.int64()), ("lists", pa.list_(pa.list_(pa.int64())))]))


def posting_lists(judgements: DataFrame) -> DataFrame:
    """``part, n, lists`` for ranges of ids: the number of rows and the sorted lists of failing ones.

    There is one list for each filter, then one for good and one for toxic documents.  An id is
    a row's number in order of ``doc_id``, so that repeated and missing ``doc_id`` count as well.
    """
    keys = ("part", "doc_id", "bits")
    ordered = judgements.repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = ordered.select("part", F.monotonically_increasing_id().alias("id"), "bits")
    return durable(numbered.mapInArrow(_lists, "part string, n long, lists array<array<long>>"))


def gallop(ids: list[int], start: int, target: int) -> int:
    """The first place from ``start`` on whose id is not below ``target``, found in growing steps."""
    step = 1
    while start + step < len(ids) and ids[start + step] < target:
        start += step
        step *= 2
    return bisect_left(ids, target, start, min(start + step, len(ids)))


def exact_sizes(lists: list[list[int]]) -> Counter:
    """For each set of lists, as bits, how many ids are in those lists and in no other."""
    sizes: Counter = Counter()
    at = [0] * len(lists)
    while True:
        heads = [(ids[i], k) for k, (ids, i) in enumerate(zip(lists, at)) if i < len(ids)]
        if not heads:
            return sizes
        low = min(heads)[0]
        holders = [k for head, k in heads if head == low]
        if len(holders) == 1:  # this list alone goes on up to the next head
            (k,) = holders
            ahead = min((head for head, _ in heads if head > low), default=lists[k][-1] + 1)
            stop = gallop(lists[k], at[k], ahead)
            sizes[1 << k] += stop - at[k]
            at[k] = stop
        else:
            sizes[sum(1 << k for k in holders)] += 1
            for k in holders:
                at[k] += 1


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: Counter = Counter()
        for row in batch.to_pylist():
            sizes = exact_sizes(row["lists"])
            sizes[0] += row["n"] - sizes.total()
            for bits, n in sizes.items():
                found[row["part"], bits] += n
        parts, bits = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.string()), pa.array(bits, pa.int32()), pa.array(found.values(), pa.int64())], names=["part", "bits", "n"]
        )


def _orders() -> Column:
    """Every step of every order of the filters, with the bits of its own and of earlier filters."""
    steps = [
        {"filter_order": "".join(order), "step": k + 1, "own": 1 << FILTERS.index(letter), "earlier": sum(1 << FILTERS.index(x) for x in order[:k])}
        for order in permutations(FILTERS)
        for k, letter in enumerate(order)
    ]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, earlier int>>")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of all 120 orders, for each part of the corpus.

    Parts are the values of ``source``; NULL and ``''`` are one part.  A NULL text is empty.
    Returns ``part, filter_order, step`` and the part's numbers of documents: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter, but removed before), ``unique_fails``
    (failing its filter only), ``good_lost`` and ``toxic_lost`` (removed by it, by label), and
    ``shapley``, what its filter removes summed over all orders.  Repeated rows count each time;
    rows without a ``doc_id`` are never copies and have no label.  An empty table gives no rows.
    """
    sizes = posting_lists(durable(judged(docs, labels))).mapInArrow(_sizes, "part string, bits int, n long")
    fails = F.col("bits") % GOOD
    own, earlier = (F.col("at")[c] for c in ("own", "earlier"))
    hit, gone = fails.bitwiseAND(own) > 0, fails.bitwiseAND(earlier) > 0

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    steps = (
        sizes.groupBy("part", "bits").agg(F.sum("n").alias("n"))
        .withColumn("at", F.explode(_orders()))
        .groupBy("part", F.col("at.filter_order").alias("filter_order"), F.col("at.step").alias("step"), own.alias("own"))
        .agg(
            total(~hit & ~gone).alias("kept"),
            total(hit & ~gone).alias("removed"),
            total(hit & gone).alias("redundant"),
            total(fails == own).alias("unique_fails"),
            total(hit & ~gone & (F.col("bits").bitwiseAND(F.lit(GOOD)) > 0)).alias("good_lost"),
            total(hit & ~gone & (F.col("bits").bitwiseAND(F.lit(TOXIC)) > 0)).alias("toxic_lost"),
        )
    )
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
