"""Exact top-k search by sequential reads of sorted lists.

Each component of the vectors is a list sorted by value, which a query reads
from its best end: largest first for a positive weight, smallest first for a
negative one.  The heaviest lists, those that can still change scores most, are
read first, in small steps.  What was read gives every vector a lower bound of its
score, and what the unread rests can add at most gives the upper bound.  Reading
stops when few enough vectors can still be among the best, and only their scores
are resolved in full.

Spark pairs blocks of rows with blocks of queries.  A task that has seen several
blocks leaves out the ones whose best ends cannot reach what it has found before.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.lineage import broadcast_if_small, durable

SCALE = 64
ROWS_PER_BLOCK = 2048
QUERIES_PER_BLOCK = 512
#: Blocks of rows that one task reads, so that later ones profit from earlier ones.
BLOCKS_PER_TASK = 4
#: Blocks of queries that are broadcast at most.
BROADCAST_BLOCKS = 64
#: Steps in which a list is read from end to end.
STEPS = 8
#: Bounds are looked at again once the unread rests are worth this share of what they were.
LOOK_AGAIN = 0.9
#: A query stops reading when at most this share of the rows may still qualify.
FEW = 0.05
#: Query blocks whose best scores a task remembers.
REMEMBERED_BLOCKS = 4096

_PACKED = "dim int, ids binary, numbers binary"


def _pack(rows_per_block: int):
    """Turns rows ``id, vector`` into blocks of integer vectors of one length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(dim: int) -> pa.RecordBatch:
            ids, numbers = (np.concatenate(x) for x in zip(*waiting.pop(dim)))
            return pa.RecordBatch.from_arrays(
                [pa.array([dim], pa.int32()), pa.array([ids.tobytes()], pa.binary()), pa.array([numbers.tobytes()], pa.binary())],
                names=["dim", "ids", "numbers"],
            )

        for batch in batches:
            batch = batch.filter(batch.column(1).is_valid())
            vectors = batch.column(1)
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(lengths)), lengths)
            good = np.bincount(row[~np.isfinite(flat)], minlength=len(lengths)) == 0
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for dim in np.unique(lengths[good]):
                chosen = good & (lengths == dim)
                numbers = np.floor(SCALE * flat[chosen[row]]).reshape(int(chosen.sum()), dim)
                for i in range(0, len(numbers), rows_per_block):
                    waiting.setdefault(int(dim), []).append((ids[chosen][i : i + rows_per_block], numbers[i : i + rows_per_block]))
                    if sum(len(x) for x, _ in waiting[int(dim)]) >= rows_per_block:
                        yield block(int(dim))
        for dim in list(waiting):
            yield block(dim)

    return run


def _largest(queries: np.ndarray, rows: np.ndarray) -> float:
    """What no inner product, nor a bound of one, exceeds."""
    return 2.0 * np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(1, queries.shape[1])


def _fits_double(queries: np.ndarray, rows: np.ndarray) -> bool:
    return _largest(queries, rows) < 1 << 53


def _product(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: in single precision where that holds them, else in double or in integers."""
    most = _largest(queries, rows)
    if most < 1 << 24:
        return queries.astype(np.float32) @ rows.astype(np.float32).T
    if most < 1 << 53:
        return queries @ rows.T
    whole = np.vectorize(int, otypes=[object])
    return whole(queries) @ whole(rows).T


class Found(NamedTuple):
    """For each query the rows that may be among its best, and the share of all list entries it read."""

    rows: list[np.ndarray]
    read: np.ndarray


def best_rows(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, k: int, floor: np.ndarray | None = None) -> Found:
    """For each query the rows that can be among its ``k`` best, ties included.

    ``own[i, j]`` excludes row ``j`` for query ``i``.  Rows that score less than the
    query's ``floor`` may be left out.
    """
    (n, dim), m = rows.shape, len(queries)
    if not _fits_double(queries, rows) or n <= k or not dim:
        return Found([np.flatnonzero(~o) for o in own], np.ones(m))
    kind = np.float32 if _largest(queries, rows) < 1 << 24 else np.float64
    floor = np.full(m, -np.inf) if floor is None else floor
    order = np.argsort(rows, axis=0)
    lists = np.take_along_axis(rows, order, axis=0).T.astype(kind)
    order = np.ascontiguousarray(order.T)
    least, most = lists[:, 0], lists[:, -1]
    found, share = [np.empty(0, dtype=np.int64)] * m, np.zeros(m)

    reading = np.arange(m)
    up, down = np.maximum(queries, 0).T.astype(kind), np.minimum(queries, 0).T.astype(kind)
    rest = (up - down) * (most - least)[:, None]  # what the unread part of each list can add at most
    lower = np.tile(least @ up + most @ down, (n, 1))  # a row that no list has shown yet counts as the last of each
    lower[own.T] = -np.inf
    depth = np.zeros(dim, dtype=np.int64)
    step, few = -(-n // STEPS), max(k, int(FEW * n))
    looked = np.inf
    while len(reading):
        reach, ended = rest.sum(axis=0), depth.min() == n
        if ended or reach.sum() < LOOK_AGAIN * looked:
            looked = reach.sum()
            # Rows within reach of the best lower bound stay open in any case, unless the floor is higher.
            open_rows = (lower >= np.maximum(lower.max(axis=0), floor[reading].astype(kind)) - reach).sum(axis=0)
            maybe = np.flatnonzero((open_rows <= few) | ended)
            needed = np.maximum(np.partition(lower[:, maybe], n - k, axis=0)[n - k], floor[reading[maybe]])
            still = (lower[:, maybe] + reach[maybe] >= needed) & ~own[reading[maybe]].T
            done = (still.sum(axis=0) <= few) | ended
            for i in np.flatnonzero(done):
                q = reading[maybe[i]]
                found[q], share[q] = np.flatnonzero(still[:, i]), depth.mean() / n
            left = np.delete(np.arange(len(reading)), maybe[done])
            if len(left) < len(reading):
                looked = np.inf
                reading, up, down, rest, lower = reading[left], up[:, left], down[:, left], rest[:, left], lower[:, left]
                continue
        heaviest = np.argsort(np.where(depth < n, -rest.sum(axis=1), np.inf), kind="stable")[: -(-dim // STEPS)]
        heaviest = heaviest[depth[heaviest] < n]
        shown = np.zeros((n, 2 * len(heaviest)), dtype=kind)  # what the rows read in this step gain over the last of the list
        for i, j in enumerate(heaviest):
            start, stop = depth[j], min(depth[j] + step, n)
            top, bottom = slice(n - stop, n - start), slice(start, stop)
            shown[order[j, top], 2 * i] = lists[j, top] - least[j]
            shown[order[j, bottom], 2 * i + 1] = lists[j, bottom] - most[j]
            depth[j] = stop
            ahead = (lists[j, n - stop - 1] - least[j], most[j] - lists[j, stop]) if stop < n else (0, 0)
            rest[j] = up[j] * ahead[0] - down[j] * ahead[1]
        lower += shown @ np.stack([up[heaviest], down[heaviest]], axis=1).reshape(-1, len(reading))
    return Found(found, share)


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[int, np.ndarray] = {}
        for batch in batches:
            for b in batch.to_pylist():
                ids, query_ids = (np.frombuffer(b[c], dtype=np.int64) for c in ("ids", "query_ids"))
                rows = np.frombuffer(b["numbers"]).reshape(len(ids), b["dim"])
                queries = np.frombuffer(b["query_numbers"]).reshape(len(query_ids), b["dim"])
                out = []
                floor = floors.get(b["query_block"], np.full(len(queries), -np.inf))
                if len(floors) < REMEMBERED_BLOCKS:
                    floors[b["query_block"]] = floor
                for q, chosen in enumerate(best_rows(queries, rows, query_ids[:, None] == ids, k, floor).rows):
                    scores = _product(queries[q : q + 1], rows[chosen])[0].astype(np.int64)
                    first = np.lexsort((ids[chosen], -scores))[:k]
                    if len(first) == k:
                        floor[q] = max(floor[q], scores[first[-1]])
                    out.append((np.full(len(first), q), np.full(len(first), query_ids[q]), ids[chosen][first], scores[first]))
                place, query, vec, score = (np.concatenate(x).astype(np.int64) for x in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(place), b["query_block"])), *map(pa.array, (place, query, vec, score))],
                    names=["query_block", "place", "query_id", "vec_id", "score"],
                )

    return run


def top_matches(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` says which rows are
    queries as well.  Components count as ``floor(64 * x)``, the score is the inner
    product, and ties go to the smaller ``vec_id``.  A query meets every row but
    those of its own id; with fewer than ``k`` it gets all.  Rows without id or
    vector, and vectors with a NULL or non-finite component, take no part.
    Vectors only meet vectors of their length.  A repeated row is a row of its own,
    as a match and as a query.  Other columns are ignored.
    """
    read = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id IS NOT NULL")

    def packed(part: DataFrame, size: int, blocks: int = 1) -> DataFrame:
        tasks = max(1, -(-part.count() // (size * blocks)))
        return part.repartition(tasks).mapInArrow(_pack(size), _PACKED)

    asked = durable(packed(read.where(queries), QUERIES_PER_BLOCK).withColumn("query_block", F.monotonically_increasing_id()))
    numbered = asked.select("query_block", F.col("dim").alias("query_dim"))
    every = numbered.groupBy(F.col("query_dim").alias("dim")).agg(F.collect_list("query_block").alias("query_blocks"))
    pairs = (
        packed(read, ROWS_PER_BLOCK, BLOCKS_PER_TASK)
        .join(F.broadcast(every), "dim")
        .select("dim", "ids", "numbers", F.explode("query_blocks").alias("query_block"))
        .join(
            broadcast_if_small(
                asked.select("query_block", F.col("ids").alias("query_ids"), F.col("numbers").alias("query_numbers")), BROADCAST_BLOCKS
            ),
            "query_block",
        )
    )
    found = pairs.mapInArrow(_search(k), "query_block long, place long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query_block", "place").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
