"""Near-duplicate documents by a MinHash forest with exact confirmation.

Two documents are linked if the Jaccard similarity of their sets of distinct
five-word shingles is at least 75 %; groups are the connected components.

1. Documents with equal shingle sets fall into one class, and only the class
   member with the smallest id goes on.  Thousands of copies cost one row.
2. A forest orders the rest by several independent MinHash sequences.  In each
   order a document's candidates are the neighbours with the longest common
   prefix, so the depth compared adapts to how crowded a region is: a sparse
   region pairs documents on a few equal values, a crowded one on many.
3. A short sketch drops candidates that are clearly dissimilar.
4. The full shingle sets confirm each link.  Members are first compared with
   the smallest document of their candidate group; only those that do not match
   it have all their candidate links confirmed, so large groups of near copies
   cost a comparison per member.  Members that most others link to, such as an
   original with many edited copies, are then compared with the rest of the group.
5. An exact join finds every link that is left between the components so far.  Two
   similar sets share one of their rarest shingles, so texts that share one across
   components are compared in full.  The steps before only save it work.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.lineage import broadcast_if_small, durable
from cartwise.llm.text_columns import bind
from cartwise.llm.words import chunks, mix, shingle_set, small_batches, utf8, word_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Orders of the forest, and MinHash values in each; together 3 x 64 values.
TREES = 24
DEPTH = 8
#: Equal leading values below which neighbours of an order are not candidates.
LEAST_DEPTH = 2
#: Neighbours taken on each side of a document in an order.
NEIGHBOURS = 2
#: Bits of 192 by which two sketches may differ.  A pair of similarity 0.75
#: differs in 24 on average; 44 is over four standard deviations away.
SKETCH_BITS_APART = 44
#: Counters that tell common shingles from rare ones come in blocks.  Their number grows with the
#: texts: with fewer counters each would hold many rare shingles and look as full as a common one.
COUNTER_BLOCK = 1 << 17
LEAST_BLOCKS = 16
TEXT_BYTES_EACH = 256
#: Bits of an outline, a small bitmap of a shingle set that rules out most pairs.
OUTLINE_BITS = 2048
#: Bits for each shared shingle in the filter that keeps others from being moved, and its most bits.
FILTER_BITS_EACH = 8
MOST_FILTER_BITS = 1 << 28

_SEEDS = mix(np.arange(1, 2 * TREES * DEPTH + 1, dtype=np.uint64))
_FLIP = (_SEEDS[: TREES * DEPTH] >> np.uint64(32)).astype(np.uint32)[:, None]
_SCALE = (_SEEDS[TREES * DEPTH :] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``TREES * DEPTH`` hash functions."""
    low = np.full(TREES * DEPTH, 0xFFFFFFFF, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 2048):
        np.minimum(low, ((values[i : i + 2048] ^ _FLIP) * _SCALE).min(axis=1), out=low)
    return low


_DESCRIBED = "doc_id long, n_shingles long, set_a long, set_b long, s0 long, s1 long, s2 long, signature binary"


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        ids, texts = batch.column(0), utf8(batch.column(1))
        for start, stop in chunks(texts):
            hashes, at = word_hashes(texts[start:stop])
            counts, numbers, signatures = [], [], []
            for i in range(stop - start):
                found = shingle_set(hashes[at[i] : at[i + 1]], SHINGLE_WORDS)
                counts.append(len(found))
                if not len(found):
                    numbers.append(np.zeros(5, dtype=np.int64))
                    signatures.append(None)
                    continue
                low = minhash(found)
                bits = np.packbits((low * np.uint32(0x9E3779B1) >> np.uint32(31)).astype(bool)).view(np.int64)
                whole = np.array([mix(found).sum(), mix(~found).sum()], dtype=np.uint64).view(np.int64)
                numbers.append(np.concatenate([whole, bits]))
                signatures.append((low * np.uint32(0x85EBCA6B) >> np.uint32(16)).astype(">u2").tobytes())
            columns = np.array(numbers, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(start, stop - start).cast(pa.int64()),
                    pa.array(counts, pa.int64()),
                    *(pa.array(c) for c in columns),
                    pa.array(signatures, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "s0", "s1", "s2", "signature"],
            )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of close rows in sorted ``tree, path, node`` rows.

    The first and last rows of the partition come out as well, with no ``b``,
    so that pairs across partitions can be found among those.
    """
    names = ["a", "b", "tree", "path"]

    def borders(tree, path, node):
        return pa.RecordBatch.from_arrays(
            [pa.array(node), pa.nulls(len(node), pa.int64()), pa.array(tree), pa.array([p.tobytes() for p in path], pa.binary())],
            names=names,
        )

    tail = None
    for batch in batches:
        if not batch.num_rows:
            continue
        tree = batch.column(0).to_numpy(zero_copy_only=False)
        path = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=">u2").reshape(-1, DEPTH)
        node = batch.column(2).to_numpy(zero_copy_only=False)
        if tail is None:
            yield borders(tree[:NEIGHBOURS], path[:NEIGHBOURS], node[:NEIGHBOURS])
            known = 0
        else:
            known = len(tail[0])
            tree, path, node = (np.concatenate([t, x]) for t, x in zip(tail, (tree, path, node)))
        for step in range(1, NEIGHBOURS + 1):
            first = max(0, known - step)
            if len(node) - first <= step:
                continue
            same = (path[first + step :] == path[first:-step]) & (tree[first + step :] == tree[first:-step])[:, None]
            close = same[:, :LEAST_DEPTH].all(axis=1)
            a, b = node[first:-step][close], node[first + step :][close]
            apart = a != b
            a, b = a[apart], b[apart]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.minimum(a, b)),
                    pa.array(np.maximum(a, b)),
                    pa.nulls(len(a), pa.int32()),
                    pa.nulls(len(a), pa.binary()),
                ],
                names=names,
            )
        tail = tree[-NEIGHBOURS:], path[-NEIGHBOURS:], node[-NEIGHBOURS:]
    if tail is not None:
        yield borders(*tail)


_PAIRED = "a long, b long, tree int, path binary"


def candidate_pairs(described: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` that are close in some order and alike by sketch."""
    width = 2 * DEPTH
    paths = described.select(F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "signature", "doc_id").select(
        "tree", F.expr(f"substring(signature, tree * {width} + 1, {width})").alias("path"), F.col("doc_id").alias("node")
    )
    order = ("tree", "path", "node")
    found = durable(paths.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, _PAIRED))
    borders = found.where("b IS NULL").select("tree", "path", F.col("a").alias("node"))
    across = borders.repartitionByRange(1, *order).sortWithinPartitions(*order).mapInArrow(_neighbours, _PAIRED)
    pairs = found.unionByName(across).where("b IS NOT NULL").select("a", "b").distinct()
    sketch = described.select("doc_id", "n_shingles", "s0", "s1", "s2")

    def of(side: str) -> DataFrame:
        return sketch.select(*(F.col(c).alias(f"{side}_{c}") for c in sketch.columns))

    apart = " + ".join(f"bit_count(l_s{k} ^ r_s{k})" for k in range(3))
    return (
        pairs.join(of("l"), F.col("a") == F.col("l_doc_id"))
        .join(of("r"), F.col("b") == F.col("r_doc_id"))
        .where(f"{apart} <= {SKETCH_BITS_APART}")
        .where(
            f"100 * least(l_n_shingles, r_n_shingles) >= {SIMILAR_PERCENT} * greatest(l_n_shingles, r_n_shingles)"
        )
        .select("a", "b")
    )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        texts = utf8(batch.column(1))
        for start, stop in chunks(texts):
            hashes, at = word_hashes(texts[start:stop])
            found = [shingle_set(hashes[at[i] : at[i + 1]], SHINGLE_WORDS).view(np.int64) for i in range(stop - start)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, stop - start).cast(pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(found))],
                names=["node", "shingles"],
            )


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        texts = utf8(batch.column(1))
        for start, stop in chunks(texts):
            hashes, at = word_hashes(texts[start:stop])
            counts, bits = [], np.zeros((stop - start, OUTLINE_BITS), dtype=bool)
            for i in range(stop - start):
                found = shingle_set(hashes[at[i] : at[i + 1]], SHINGLE_WORDS)
                counts.append(len(found))
                bits[i, (found % np.uint64(OUTLINE_BITS)).astype(np.int64)] = True
            numbers = np.packbits(bits, axis=1).view(np.int64)
            ends = np.arange(0, numbers.size + 1, OUTLINE_BITS // 64, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(start, stop - start).cast(pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.ListArray.from_arrays(ends, numbers.ravel()),
                ],
                names=["node", "n", "bits"],
            )


def possible(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that may be similar enough, judged by small outlines of their texts.

    Every bit that two outlines differ in stands for a shingle that only one set has, so
    no similar pair is lost.  Full sets, many times as large, then move for few pairs.
    """
    nodes = durable(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    outlines = durable(texts_of(texts, nodes).mapInArrow(_outlines, "node long, n long, bits array<long>"))
    left, right = (outlines.select(*(F.col(c).alias(x) for c, x in zip(outlines.columns, (end, f"{end}_n", f"{end}_bits")))) for end in "ab")
    apart = " + ".join(f"bit_count(a_bits[{k}] ^ b_bits[{k}])" for k in range(OUTLINE_BITS // 64))
    near = f"{100 + SIMILAR_PERCENT} * ({apart}) <= {100 - SIMILAR_PERCENT} * (a_n + b_n)"
    return pairs.join(left, "a").join(right, "b").where(near).select("a", "b").distinct()


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough.

    Spark compares the sets row by row, so memory does not grow with the number of pairs.
    """
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    alike = bind(shared, lambda n: 100 * n >= SIMILAR_PERCENT * (F.size("left") + F.size("right") - n))
    return pairs.join(left, "a").join(right, "b").where(alike).select("a", "b")


def texts_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The texts whose ``doc_id`` is a ``node`` of ``nodes``."""
    return texts.join(broadcast_if_small(nodes.select(F.col("node").alias("doc_id"))), "doc_id", "left_semi")


def sets_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Full shingle sets of the texts whose ``doc_id`` is a ``node`` of ``nodes``."""
    return durable(texts_of(texts, nodes).mapInArrow(_sets, "node long, shingles array<long>"))


def hub_links(groups: DataFrame, loose: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of ``loose`` members to the best linked members of their candidate groups.

    In each round the member with most links to loose ones is compared with all of
    them.  A group takes part until its member finds no link that was not known.
    """
    found = links
    while True:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        degree = ends.join(loose.select(F.col("node").alias("b")), "b", "left_semi").groupBy("a").agg(F.count("*").alias("known"))
        hubs = durable(
            groups.join(degree, F.col("node") == F.col("a"))
            .groupBy("component")
            .agg(F.max(F.struct("known", (-F.col("node")).alias("minus"))).alias("top"))
            .select("component", (-F.col("top.minus")).alias("a"), "top.known")
        )
        asked = loose.join(hubs, "component").where("node <> a").select("a", F.col("node").alias("b"))
        new = durable(confirmed(asked, sets).distinct())
        gain = new.groupBy("a").agg(F.count("*").alias("n")).join(hubs, "a").where("n > known").select("component")
        going = durable(gain)
        if going.isEmpty():
            return found
        found = found.unionByName(new)
        settled = new.select(F.col("b").alias("node")).unionByName(hubs.select(F.col("a").alias("node")))
        loose = durable(loose.join(going, "component", "left_semi").join(settled, "node", "left_anti").select("node", "component"))


def counter_blocks(texts: DataFrame) -> int:
    """How many blocks of counters the column ``text`` needs."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(LEAST_BLOCKS, -(-size // (TEXT_BYTES_EACH * COUNTER_BLOCK)))


def _tally(blocks: int) -> Callable:
    """Counts of the texts that have a counter's shingles; a task counts to 65,535 at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(blocks * COUNTER_BLOCK, dtype=np.uint16)
        for batch in small_batches(batches, 0):
            texts = utf8(batch.column(0))
            for start, stop in chunks(texts):
                hashes, at = word_hashes(texts[start:stop])
                found = [shingle_set(hashes[at[i] : at[i + 1]], SHINGLE_WORDS) for i in range(stop - start)]
                place, more = np.unique(_counter(np.concatenate(found), len(counts)), return_counts=True)
                counts[place] = np.minimum(counts[place] + more, 0xFFFF)
        for number, block in enumerate(np.split(counts, blocks)):
            if block.any():
                packed = zlib.compress(block.tobytes(), 1)
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([packed], pa.binary())], names=["block", "counts"])

    return run


def _counter(shingles: np.ndarray, counters: int) -> np.ndarray:
    return (shingles % np.uint64(counters)).astype(np.int64)


def _add_up(sent: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(COUNTER_BLOCK, dtype=np.int64)
    for counts in sent["counts"]:
        total += np.frombuffer(zlib.decompress(counts), dtype=np.uint16)
    return pd.DataFrame({"block": sent["block"][:1], "counts": [np.log2(total + 1).astype(np.uint8).tobytes()]})


def commonness(texts: DataFrame) -> np.ndarray:
    """For each counter the magnitude of the number of texts with its shingles.

    It orders shingles from rare to common.  The exact join is right for any order;
    this one keeps passages that many texts share from pairing all of them.
    """
    kind = "block int, counts binary"
    blocks = counter_blocks(texts)
    common = np.zeros((blocks, COUNTER_BLOCK), dtype=np.uint8)
    for row in texts.select("text").mapInArrow(_tally(blocks), kind).groupBy("block").applyInPandas(_add_up, kind).collect():
        common[row.block] = np.frombuffer(row.counts, dtype=np.uint8)
    return common.ravel()


_RARE = "token long, node long, component long, n long, rest long"


def bit_filter(tokens: DataFrame) -> np.ndarray:
    """Bits that are set for each ``token``, and by chance for about one in eight others.

    A few bits a token come to the driver, however many rows the tokens stand in.
    """
    wanted = max(64, tokens.count() * FILTER_BITS_EACH)
    size = min(1 << (wanted - 1).bit_length(), MOST_FILTER_BITS)
    place = F.col("token").bitwiseAND(F.lit(size - 1))
    words = (
        tokens.groupBy(F.shiftright(place, 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(token & 63 AS int))")).alias("bits"))
        .toPandas()
    )
    table = np.zeros(size // 64, dtype=np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return table


def _rarest(common: np.ndarray, shared: np.ndarray | None = None) -> Callable:
    """The rarest shingles of each text; two similar texts have one of them in common.

    ``rest`` is the number of the text's shingles that are more common.  With ``shared``
    only shingles that this :func:`bit_filter` holds come out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            texts = utf8(batch.column(2))
            for start, stop in chunks(texts):
                hashes, at = word_hashes(texts[start:stop])
                tokens, sizes = [], []
                for i in range(stop - start):
                    found = shingle_set(hashes[at[i] : at[i + 1]], SHINGLE_WORDS)
                    first = len(found) * (100 - SIMILAR_PERCENT) // 100 + 1
                    tokens.append(found[np.argsort(common[_counter(found, len(common))], kind="stable")[:first]])
                    sizes.append(len(found))
                taken = np.array([len(t) for t in tokens])
                text = np.repeat(np.arange(stop - start), taken)
                n = np.array(sizes)[text]
                place = np.arange(len(text)) - np.repeat(np.cumsum(taken) - taken, taken)
                ids, components = (batch.column(c).slice(start, stop - start).to_numpy(zero_copy_only=False)[text] for c in (0, 1))
                token = np.concatenate(tokens)
                columns = (token.view(np.int64), ids, components, n, n - place - 1)
                if shared is not None:
                    word = shared[(token >> np.uint64(6)).astype(np.int64) & (len(shared) - 1)]
                    held = (word >> (token & np.uint64(63)) & np.uint64(1)).astype(bool)
                    columns = tuple(c[held] for c in columns)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["token", "node", "component", "n", "rest"])

    return run


def links_across(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """All links ``a, b`` between texts of different components.

    ``placed`` (``doc_id, component``) names the texts that are not a component of
    their own; those with a NULL component, copies of others, are left out.
    """
    marked = broadcast_if_small(placed.select("doc_id", "component", F.lit(True).alias("placed")))
    known = (
        texts.where("doc_id IS NOT NULL")
        .join(marked, "doc_id", "left")
        .where("placed IS NULL OR component IS NOT NULL")
        .select("doc_id", F.coalesce("component", "doc_id").alias("component"), "text")
    )
    common = commonness(texts)
    ends = known.mapInArrow(_rarest(common), _RARE).groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    shared = durable(ends.where("low < high").select("token"))
    rare = known.mapInArrow(_rarest(common, bit_filter(shared)), _RARE)
    held = durable(rare.join(broadcast_if_small(shared), "token"))
    left, right = (held.select("token", *(F.col(c).alias(f"{side}_{c}") for c in held.columns[1:])) for side in "lr")
    together = 100 + SIMILAR_PERCENT
    pairs = durable(
        left.join(right, "token")
        .where("l_component < r_component")
        .where(f"100 * least(l_n, r_n) >= {SIMILAR_PERCENT} * greatest(l_n, r_n)")
        .where(f"{together} * (1 + least(l_rest, r_rest)) >= {SIMILAR_PERCENT} * (l_n + r_n)")
        .select(F.col("l_node").alias("a"), F.col("r_node").alias("b"))
        .distinct()
    )
    left_over = durable(possible(pairs, texts))
    nodes = durable(left_over.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    return durable(confirmed(left_over, sets_of(texts, nodes)))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its number of shingles and its group.

    Returns ``doc_id, n_shingles, component_id, kept``: ``component_id`` is the
    smallest ``doc_id`` that links lead to, and ``kept`` says that the row is
    that document.  A document without words (NULL, empty or blank text) links
    to nothing and is kept.  Rows without a ``doc_id`` are kept, with no
    component.  Rows that repeat a ``doc_id`` count as one document that has
    the links of all its texts.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = durable(texts.mapInArrow(_describe, _DESCRIBED))
    linkable = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = durable(linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("head")))
    same_set = linkable.join(classes, ["set_a", "set_b"]).select("doc_id", "head")
    heads = linkable.join(classes.select(F.col("head").alias("doc_id")).distinct(), "doc_id", "left_semi")

    pairs = durable(candidate_pairs(heads))
    groups = durable(connected_components(pairs))
    sets = sets_of(texts, groups)

    to_head = durable(
        confirmed(groups.where("node <> component").select(F.col("component").alias("a"), F.col("node").alias("b")), sets)
    )
    settled = to_head.select(F.col("b").alias("node")).unionByName(groups.where("node = component").select("node")).distinct()
    loose = durable(groups.join(settled, "node", "left_anti").select("node", "component"))
    open_pairs = (
        pairs.join(loose.select(F.col("node").alias("a"), F.lit(True).alias("a_loose")), "a", "left")
        .join(loose.select(F.col("node").alias("b"), F.lit(True).alias("b_loose")), "b", "left")
        .where("a_loose OR b_loose")
        .select("a", "b")
    )
    links = hub_links(groups, loose, durable(to_head.unionByName(confirmed(open_pairs, sets))), sets)
    repeated = same_set.groupBy("doc_id").agg(F.min("head").alias("a"), F.max("head").alias("b")).where("a <> b")
    found = connected_components(links.unionByName(repeated.select("a", "b")))
    one_of = classes.select(F.col("head").alias("doc_id"))
    copies = linkable.select("doc_id").distinct().join(one_of, "doc_id", "left_anti").select("doc_id", F.lit(None).cast("long").alias("component"))
    moved = found.where("node <> component").select(F.col("node").alias("doc_id"), "component").join(one_of, "doc_id", "left_semi")
    across = links_across(texts, durable(copies.unionByName(moved)))
    if not across.isEmpty():
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(across))

    heads_to = same_set.groupBy("doc_id").agg(F.min("head").alias("head")).join(
        found.withColumnRenamed("node", "head"), "head", "left"
    )
    component = heads_to.select("doc_id", F.coalesce("component", "head").alias("found"))
    return (
        described.select("doc_id", "n_shingles")
        .join(component, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("found", "doc_id").alias("component_id"),
            F.coalesce(F.coalesce("found", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )
