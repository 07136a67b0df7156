"""Encoding texts with a SentencePiece merge vocabulary, with keyed dropout.

Encoding starts from single characters and keeps joining the neighbours whose
union has the best score.  With dropout, a keyed hash rules out some unions at each
occurrence of a word on its own; decoding gives the same text for all cuts.  An
occurrence that loses none of the unions of the usual cut has that cut, so these
share the work and only the others are cut one by one.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.words import mix, small_batches

DROPOUT = 0.1
#: Longer words are encoded one at a time with a heap.
LONG_WORD = 64
#: Characters whose words are cut together.
CHUNK_CHARACTERS = 1 << 19

_SPACE = "▁"  # how vocabularies write a space


class PieceCodec:
    """Encoder and decoder for one vocabulary file.

    Spaces are part of the pieces, and a text gets one more in front.  Characters
    without a piece become byte pieces, so every text comes back unchanged.
    """

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = model.get_piece_size()
        bytes_of: list[bytes] = [b""] * size
        self._byte = np.zeros(256, dtype=np.int32)
        pieces: dict[str, int] = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self._byte[value], bytes_of[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = piece.replace(_SPACE, " ")
                pieces[text], bytes_of[i] = i, text.encode()
        self.bytes_of = bytes_of
        # Where no piece crosses a border between words, each word is cut on its own.
        if any(" " in p.lstrip(" ") for p in pieces):
            self._words = re.compile(r".+", re.S)
        elif any("\n" in p for p in pieces):
            self._words = re.compile(r" *[^ ]+| +")
        else:
            self._words = re.compile(r" *[^ \n]+| +|\n")
        symbols = dict(pieces)
        for c in sorted({c for p in pieces for c in p}):
            symbols.setdefault(c, len(symbols) + size)  # no piece of its own
        self._size, self._base = size, size + len(symbols) + 1
        unions = sorted(
            (symbols[p[:k]] * self._base + symbols[p[k:]], i, model.get_score(i))
            for p, i in pieces.items()
            for k in range(1, len(p))
            if p[:k] in symbols and p[k:] in symbols
        )
        self._pair = np.array([u[0] for u in unions] + [np.iinfo(np.int64).max], dtype=np.int64)
        self._union = np.array([u[1] for u in unions] + [0], dtype=np.int64)
        self._score = np.array([u[2] for u in unions] + [0.0])
        self._table = dict(zip(self._pair.tolist(), zip(self._union.tolist(), self._score.tolist())))
        characters = sorted((ord(s), i) for s, i in symbols.items() if len(s) == 1)
        self._character = np.array([c for c, _ in characters] + [0x7FFFFFFF])
        self._symbol = np.array([i for _, i in characters] + [0])
        self._point = np.zeros(self._base, dtype=np.int64)
        self._point[self._symbol[:-1]] = self._character[:-1]

    def _unions(self, left, right, key, start, stop, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Piece and score for neighbours ``left, right``; the score is -inf where they do not join."""
        pair = left * self._base + right
        at = np.searchsorted(self._pair, pair)
        joins = (self._pair[at] == pair) & (left >= 0) & (right >= 0)
        if dropout:
            chance = mix(key ^ ((start.astype(np.uint64) << np.uint64(32)) | stop.astype(np.uint64)))
            joins &= chance >= np.uint64(_threshold(dropout))
        return self._union[at], np.where(joins, self._score[at], -np.inf)

    def _short(self, symbol: np.ndarray, key: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Joins neighbours in many words at once, the best two of each word a round.

        ``symbol`` has a row for each word, filled up with -1, and so has the result.
        With it come the row and the span of characters of every union made.
        """
        n, width = symbol.shape
        start = np.tile(np.arange(width + 1), (n, 1))
        out, row = np.full((n, width), -1, dtype=np.int64), np.arange(n)
        rows, spans = [row[:0]], [row[:0]]
        union, score = self._unions(symbol[:, :-1], symbol[:, 1:], key[:, None], start[:, :-2], start[:, 2:], dropout)
        while len(row) and score.shape[1]:
            best = score.argmax(axis=1)
            here = np.arange(len(row))
            joins = score[here, best] > -np.inf
            if not joins.all():
                out[row[~joins], : symbol.shape[1]] = symbol[~joins]
                symbol, start, union, score, row, best, key = (x[joins] for x in (symbol, start, union, score, row, best, key))
                here = here[: len(row)]
                if not len(row):
                    break
            rows.append(row)
            spans.append(start[here, best] << 32 | start[here, best + 2])
            symbol[here, best] = union[here, best]
            symbol, start = _without(best + 1, symbol, start)
            union, score = _without(best, union, score)
            for left in (best - 1, best):
                w = np.flatnonzero((left >= 0) & (left < score.shape[1]))
                at = left[w]
                union[w, at], score[w, at] = self._unions(
                    symbol[w, at], symbol[w, at + 1], key[w], start[w, at], start[w, at + 2], dropout
                )
        out[row, : symbol.shape[1]] = symbol
        return out, np.concatenate(rows), np.concatenate(spans)

    def _long(self, symbol: np.ndarray, key: int, dropout: float) -> np.ndarray:
        """The same for one word of any length, with an agenda of neighbours."""
        n, least = len(symbol), _threshold(dropout)
        symbols, after, before = symbol.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        agenda: list[tuple[float, int, int, int, int]] = []

        def add(i: int) -> None:
            right = after[i] if i >= 0 else n
            if right >= n or symbols[i] < 0 or symbols[right] < 0:
                return
            found = self._table.get(symbols[i] * self._base + symbols[right])
            if found and (not least or _mix_one(key ^ (i << 32 | after[right])) >= least):
                heapq.heappush(agenda, (-found[1], i, right, after[right], found[0]))

        for i in range(n - 1):
            add(i)
        gone = [False] * n
        while agenda:
            _, i, right, stop, union = heapq.heappop(agenda)
            if gone[i] or gone[right] or after[i] != right or after[right] != stop:
                continue  # one of the two has joined another piece since
            symbols[i], gone[right], after[i] = union, True, stop
            if stop < n:
                before[stop] = i
            add(before[i])
            add(i)
        return np.array([s for s, g in zip(symbols, gone) if not g], dtype=np.int64)

    def _cut(self, words: list[str], key: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of all words in order, and where each word's start.

        With them come the word and the span of every union in words of up to
        ``LONG_WORD`` characters, by word.
        """
        if not words:
            none = np.empty(0, dtype=np.int64)
            return none.astype(np.int32), np.zeros(1, dtype=np.int64), none, none
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.int32).astype(np.int64)
        at = np.searchsorted(self._character, points)
        symbol = np.where(self._character[at] == points, self._symbol[at], -2 - points)
        length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        first = np.cumsum(length) - length

        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        joined, spans = [first[:0]], [first[:0]]
        for low, high in ((0, 4), (4, 8), (8, 12), (12, 20), (20, 36), (36, LONG_WORD)):
            chosen = np.flatnonzero((length > low) & (length <= high))
            for i in range(0, len(chosen), 20_000):
                w = chosen[i : i + 20_000]
                cells = np.minimum(first[w][:, None] + np.arange(high), len(symbol) - 1)
                pieces, row, span = self._short(np.where(np.arange(high) < length[w][:, None], symbol[cells], -1), key[w], dropout)
                joined.append(w[row])
                spans.append(span)
                found.append((w, (pieces != -1).sum(axis=1), pieces[pieces != -1]))
        for k in np.flatnonzero(length > LONG_WORD):
            pieces = self._long(symbol[first[k] : first[k] + length[k]], int(key[k]), dropout)
            found.append((np.array([k]), np.array([len(pieces)]), pieces))

        word, count, pieces = (np.concatenate(x) for x in zip(*found))
        owner = np.repeat(word, count)
        pieces = pieces[np.argsort(owner, kind="stable")]
        owner = np.sort(owner, kind="stable")
        plain = (pieces >= 0) & (pieces < self._size)
        point = np.where(pieces < 0, -2 - pieces, self._point[np.maximum(pieces, 0)])
        width = np.where(plain, 1, 1 + (point > 0x7F) + (point > 0x7FF) + (point > 0xFFFF))
        ids = np.repeat(pieces, width)
        spelled = point[~plain].astype(np.int32).tobytes().decode("utf-32-le").encode()
        ids[np.repeat(~plain, width)] = self._byte[np.frombuffer(spelled, dtype=np.uint8)]
        starts = np.concatenate([[0], np.cumsum(np.bincount(owner, width, minlength=len(words)).astype(np.int64))])
        by_word = np.argsort(np.concatenate(joined), kind="stable")
        return ids.astype(np.int32), starts, np.concatenate(joined)[by_word], np.concatenate(spans)[by_word]

    def encode(self, texts: list[str], keys: np.ndarray | None = None, dropout: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in order, and where each text's start.

        ``keys`` are one number for each text; with dropout, texts with different
        keys are cut differently, and equal texts with equal keys alike.
        """
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__  # new words get the next number
        known: list[np.ndarray] = []
        for text in texts:
            found = self._words.findall(" " + text) if text else []
            known.append(np.fromiter(map(numbers.__getitem__, found), dtype=np.int64, count=len(found)))
        sizes = np.array([len(f) for f in known], dtype=np.int64)
        number = np.concatenate(known) if known else np.empty(0, dtype=np.int64)
        if not len(number):
            return np.empty(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
        document = np.repeat(np.arange(len(texts)), sizes)
        words, place = list(numbers), number
        if dropout and keys is not None:
            inside = np.arange(len(number)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            key = mix(mix(keys.astype(np.uint64))[document] + inside.astype(np.uint64))
            short = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) <= LONG_WORD
            usual = [w for w, s in zip(words, short.tolist()) if s]
            ids, starts, joined, spans = self._cut(usual, np.zeros(len(usual), dtype=np.uint64), 0.0)
            place = np.where(short, np.cumsum(short) - 1, -1)[number]
            own = np.flatnonzero((place < 0) | _loses_union(place, key, np.bincount(joined, minlength=len(usual) + 1), spans, dropout))
            others, after, _, _ = self._cut([words[n] for n in number[own].tolist()], key[own], dropout)
            place[own] = len(usual) + np.arange(len(own))
            ids, starts = np.concatenate([ids, others]), np.concatenate([starts, starts[-1] + after[1:]])
        else:
            ids, starts, _, _ = self._cut(words, np.zeros(len(words), dtype=np.uint64), 0.0)
        count = np.diff(starts)[place]
        at = np.cumsum(count)
        out = ids[np.repeat(starts[place] - at + count, count) + np.arange(at[-1])]
        return out, np.concatenate([[0], np.cumsum(np.bincount(document, count, minlength=len(texts)))]).astype(np.int64)

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded as ``ids``."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")[1:]


def _loses_union(word: np.ndarray, key: np.ndarray, unions: np.ndarray, spans: np.ndarray, dropout: float) -> np.ndarray:
    """Whether dropout rules out one of the ``spans`` of the ``word`` at each occurrence.

    ``unions`` counts the spans of each word; the last count is that of word -1.
    """
    n = unions[word]
    occurrence = np.repeat(np.arange(len(word)), n)
    first = (np.cumsum(unions) - unions)[word]
    at = np.arange(len(occurrence)) - np.repeat(np.cumsum(n) - n - first, n)
    lost = mix(key[occurrence] ^ spans[at].astype(np.uint64)) < np.uint64(_threshold(dropout))
    return np.bincount(occurrence[lost], minlength=len(word)) > 0


def _without(column: np.ndarray, *tables: np.ndarray) -> list[np.ndarray]:
    """The tables with one column less: each row loses its own ``column``."""
    out = []
    for table in tables:
        rest = np.ones(table.shape, dtype=bool)
        rest[np.arange(len(table)), column] = False
        out.append(table[rest].reshape(len(table), -1))
    return out


def _threshold(dropout: float) -> int:
    return min(int(dropout * 2**64), 2**64 - 1)


def _mix_one(x: int) -> int:
    """:func:`cartwise.llm.words.mix` of one number."""
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB & 0xFFFFFFFFFFFFFFFF
    return x ^ (x >> 31)


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _encode(model: bytes, dropout: float, seed: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in small_batches(batches, 1, CHUNK_CHARACTERS):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids, copies = (batch.column(c).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.uint64) for c in (0, 2))
            keys = mix(mix(ids + np.uint64(1)) + copies) + np.uint64(seed % 2**64)
            start = size = 0
            for i, text in enumerate(texts):
                size += len(text)
                if size < CHUNK_CHARACTERS and i + 1 < len(texts):
                    continue
                part = texts[start : i + 1]
                ids, at = codec.encode(part, keys[start : i + 1], dropout)
                same = [codec.decode(ids[a:b].tolist()) == t for t, a, b in zip(part, at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(part)),
                        pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids)),
                        pa.array(np.diff(at)),
                        pa.array(same),
                    ],
                    names=["doc_id", "pieces", "n_pieces", "restored"],
                )
                start, size = i + 1, 0

    return run


def encode_documents(docs: DataFrame, model: bytes, dropout: float = DROPOUT, seed: int = 0, copy: str | None = None) -> DataFrame:
    """``doc_id, pieces, n_pieces, restored`` for every row of ``docs``.

    ``model`` is the content of a vocabulary file.  ``restored`` says that decoding
    the pieces gave the text again.  NULL and empty texts have no pieces.  The cut of
    a word depends on ``doc_id``, its place in the text, ``seed`` and the number in
    the column ``copy``, which tells copies of a document apart; rows without an id
    share one key.  Other columns are ignored.
    """
    number = F.col(copy).cast("long") if copy else F.lit(0).cast("long")
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", number.alias("copy"))
    return read.mapInArrow(_encode(model, dropout, seed), "doc_id long, pieces array<int>, n_pieces long, restored boolean")
