"""Quality of whole texts by a small convolutional network over their bytes.

Learned filters slide over all bytes of a text.  Their strongest responses in
each of the overlapping chunks that cover the text describe the chunk; a small
dense layer turns them into a logit, and the chunks' logits combine into one
probability.  The network is trained here, in numpy, on every chunk of a bounded
number of labelled texts; scoring reads every byte of every text in Arrow batches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.lineage import broadcast_if_small, durable
from cartwise.llm.words import chunks, utf8

#: Labelled texts that the network is trained on at most.
TRAINING_TEXTS = 4000
EPOCHS = 4

#: Bytes that two neighbouring chunks share; a chunk has twice as many.
HALF_CHUNK = 128
WIDTH = 5
CHANNELS = 8
FILTERS = 32
HIDDEN = 16
#: Logits of single chunks are held within this range before they are averaged.
LOGIT_RANGE = 6.0
_CHUNK_BYTES = 2 * HALF_CHUNK + WIDTH - 1


class Network(NamedTuple):
    """Weights: byte channels, filters, dense layer, output, and how chunks combine."""

    channels: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    combine: np.ndarray


def _windows(network: Network, data: np.ndarray) -> np.ndarray:
    """Channels of the ``WIDTH`` bytes from each position on; the last axis is flat."""
    seen = network.channels[data]
    n = data.shape[-1] - WIDTH + 1
    return np.concatenate([seen[..., k : k + n, :] for k in range(WIDTH)], axis=-1)


def _chunk_logits(network: Network, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled @ network.dense + network.dense_bias, 0) @ network.out + network.out_bias[0]


def _probability(network: Network, mean_logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(network.combine[0] * mean_logit + network.combine[1])))


def score_bytes(network: Network, texts: list[bytes | None]) -> np.ndarray:
    """Probability of good quality for each text; an empty text is one blank chunk."""
    gap = bytes(WIDTH - 1)
    lengths = np.array([max(1, len(t or b"")) for t in texts])
    data = np.frombuffer(b"".join((t or b"\0") + gap for t in texts), dtype=np.uint8)
    at = np.cumsum(lengths + WIDTH - 1) - lengths - WIDTH + 1
    halves = -(-lengths // HALF_CHUNK)
    first = np.cumsum(halves) - halves
    inside = np.arange(halves.sum()) - np.repeat(first, halves)
    starts = np.repeat(at, halves) + inside * HALF_CHUNK
    stops = np.minimum(starts + HALF_CHUNK, np.repeat(at + lengths, halves))
    pooled = np.empty((len(starts), FILTERS), dtype=np.float32)
    step = 256  # half chunks at a time, so that the windows stay in the cache
    for i in range(0, len(starts), step):
        a, b = starts[i], stops[i : i + step][-1]
        response = _windows(network, data[a : b + WIDTH - 1]) @ network.filters
        borders = np.stack([starts[i : i + step], stops[i : i + step]], axis=1).ravel() - a
        pooled[i : i + step] = np.maximum.reduceat(response, borders[:-1], axis=0)[::2]
    following = np.minimum(np.arange(len(starts)) + 1, np.repeat(first + halves - 1, halves))
    pooled = np.maximum(np.maximum(pooled, pooled[following]) + network.filter_bias, 0)
    logits = np.clip(_chunk_logits(network, pooled), -LOGIT_RANGE, LOGIT_RANGE)
    counted = (inside == 0) | (inside < np.repeat(halves, halves) - 1)  # the last half belongs to the chunk before
    document = np.repeat(np.arange(len(texts)), halves)
    total = np.bincount(document, np.where(counted, logits, 0), minlength=len(texts))
    return _probability(network, total / np.maximum(1, halves - 1))


def overlapping_chunks(text: bytes) -> list[bytes]:
    """All chunks of ``text``, each half a chunk further on; an empty text is one empty chunk."""
    last = max(0, -(-len(text) // HALF_CHUNK) - 2)
    return [text[p * HALF_CHUNK :][:_CHUNK_BYTES] for p in range(last + 1)]


def train(samples: list[tuple[bytes, int]], epochs: int = EPOCHS, seed: int = 5) -> Network:
    """Fits the network to texts with label 0 or 1.

    It learns from all chunks of a text, and each text counts alike however long it is.
    With one label only, every text gets a probability near that label; without
    samples, 0.5.
    """
    random = np.random.default_rng(seed)
    shape = lambda *s: random.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32)
    zeros = lambda n: np.zeros(n, dtype=np.float32)
    channels = random.normal(0, 1, (256, CHANNELS)).astype(np.float32)
    channels[0] = 0
    weights = [channels, shape(WIDTH * CHANNELS, FILTERS), zeros(FILTERS), shape(FILTERS, HIDDEN), zeros(HIDDEN), shape(HIDDEN), zeros(1)]
    labels = [label for _, label in samples]
    if len(set(labels)) < 2:
        sure = 0.0 if not labels else 3.0 if labels[0] else -3.0
        return Network(*weights, np.array([0.0, sure]))

    found = [overlapping_chunks(t) for t, _ in samples]
    pieces = [c for chunks_of_text in found for c in chunks_of_text]
    text = np.repeat(np.arange(len(samples)), [len(f) for f in found])
    data = np.frombuffer(b"".join(c.ljust(_CHUNK_BYTES, b"\0") for c in pieces), dtype=np.uint8).reshape(-1, _CHUNK_BYTES)
    sizes = np.array([min(max(1, len(c)), 2 * HALF_CHUNK) for c in pieces])
    target = np.array(labels, dtype=np.float32)[text]
    share = np.mean(labels)
    balance = np.where(target == 1, 0.5 / share, 0.5 / (1 - share)) / np.bincount(text)[text]
    balance = (balance / balance.mean()).astype(np.float32)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    steps, batch = 0, 128
    logits = np.empty(len(data))

    def forward(rows: np.ndarray):
        network = Network(*weights, None)
        windows = _windows(network, data[rows])
        response = windows @ network.filters
        response[np.arange(2 * HALF_CHUNK) >= sizes[rows][:, None]] = -1e9
        best = response.argmax(axis=1)
        pooled = np.take_along_axis(response, best[:, None], axis=1)[:, 0] + network.filter_bias
        hidden = np.maximum(pooled, 0) @ network.dense + network.dense_bias
        return windows, best, pooled, hidden, np.maximum(hidden, 0) @ network.out + network.out_bias[0]

    for epoch in range(epochs):
        order = random.permutation(len(data))
        for i in range(0, len(order), batch):
            rows = order[i : i + batch]
            windows, best, pooled, hidden, logit = forward(rows)
            error = ((1 / (1 + np.exp(-logit)) - target[rows]) * balance[rows] / len(rows)).astype(np.float32)
            d_hidden = error[:, None] * weights[5] * (hidden > 0)
            d_pooled = (d_hidden @ weights[3].T) * (pooled > 0)
            chosen = windows[np.arange(len(rows))[:, None], best]  # the window that gave each filter its maximum
            d_bytes = (d_pooled[:, :, None] * weights[1].T).reshape(-1, CHANNELS)
            used = data[rows][np.arange(len(rows))[:, None, None], best[:, :, None] + np.arange(WIDTH)].ravel()
            d_channels = np.stack([np.bincount(used, d_bytes[:, c], minlength=256) for c in range(CHANNELS)], axis=1)
            d_channels[0] = 0
            gradients = [
                d_channels,
                np.einsum("bf,bfw->wf", d_pooled, chosen),
                d_pooled.sum(axis=0),
                np.maximum(pooled, 0).T @ d_hidden,
                d_hidden.sum(axis=0),
                np.maximum(hidden, 0).T @ error,
                error.sum(keepdims=True),
            ]
            steps += 1
            rate = 0.004 * (1 - epoch / epochs)
            for w, g, (m, v) in zip(weights, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.99**steps)) + 1e-7)

    for i in range(0, len(data), batch):
        rows = np.arange(i, min(i + batch, len(data)))
        logits[rows] = np.clip(forward(rows)[-1], -LOGIT_RANGE, LOGIT_RANGE)
    mean = np.bincount(text, logits) / np.bincount(text)
    return Network(*weights, _logistic(mean, np.array(labels)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slope and offset of a logistic curve, by Newton steps with a small penalty."""
    fit, inputs = np.array([1.0, 0.0]), np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-inputs @ fit))
        slope = inputs.T @ (p - y) + 0.5 * (fit - [1.0, 0.0])
        fit = fit - np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 0.5 * np.eye(2), slope)
    return fit


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column) -> Network:
    """Trains on up to ``TRAINING_TEXTS`` whole texts whose ``quality`` label is 0 or 1.

    ``learn_from`` is a condition on ``doc_id``.  The texts with the smallest
    hashed ids are taken, so the sample is the same on every run.  Of documents
    that repeat an id the least text is learned, and of labels the higher.
    """
    known = labels.where(learn_from).where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = durable(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))
    rows = docs.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    return train(sorted(((r.text or "").encode(), int(r.quality)) for r in rows.collect()))


def with_quality(docs: DataFrame, network: Network, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` and the ``score`` of its ``text``, from 0 to 1.

    A NULL text counts as empty.  Only texts go to Python, and only scores come back.
    """

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        texts = utf8(text)
        parts = [score_bytes(network, texts[a:b]) for a, b in chunks(texts)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())

    return docs.select(*columns, score("text").alias("score"))
