"""Words of texts as 64-bit hashes, for whole Arrow batches at once.

A word is a run of characters other than space and ``\\t \\n \\v \\f \\r``;
the letters A-Z count as a-z.  Hashes are the same in every process.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
CHUNK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values, so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_powers_kept: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > CHUNK_BYTES * 2:
        return _powers(_BASE, n), _powers(_BASE_INVERSE, n)
    if not _powers_kept:
        _powers_kept["up"] = _powers(_BASE, CHUNK_BYTES * 2)
        _powers_kept["down"] = _powers(_BASE_INVERSE, CHUNK_BYTES * 2)
    return _powers_kept["up"][:n], _powers_kept["down"][:n]


def utf8(column: pa.Array) -> list[bytes | None]:
    """Cells of a string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def release_memory() -> None:
    """Gives free memory back to the system, as Spark keeps its Python workers for later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], text: int, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices whose texts, in column ``text``, have about ``max_bytes`` together.

    Slices share the memory of their batch, so only one slice at a time is unpacked.
    After the last one, free memory is released.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes, dtype=np.int64) // max_bytes
        borders = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(borders, borders[1:]):
            yield batch.slice(start, stop - start)
    release_memory()


def chunks(texts: list[bytes | None], max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``max_bytes``; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or b"") + 1
        if size and size + n > max_bytes:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[bytes | None], fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words start.

    The second array has one entry more than ``texts``.  Each hash is a
    polynomial in the word's bytes, taken from one running sum over the
    joined texts.  Without ``fold_case`` capitals differ from small letters.
    """
    joined = b"\n".join([b"", *(t or b"" for t in texts), b""])
    if fold_case:
        joined = joined.translate(LOWER)
    data = np.frombuffer(joined, dtype=np.uint8)
    white = _WHITE[data]
    starts = np.flatnonzero(white[:-1] & ~white[1:]) + 1
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up, out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    lengths = np.fromiter((len(t or b"") + 1 for t in texts), dtype=np.int64, count=len(texts))
    borders = np.concatenate([[0], np.cumsum(lengths)])
    return hashes, np.searchsorted(starts, borders + 1)


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * _BASE + words[k : k + n]
    return mix(out)


def shingle_set(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all ``size``-word shingles of one text.

    A text of fewer words is a single shingle; one without words has none.
    """
    if len(words) == 0:
        return words
    return np.unique(ngram_hashes(words, min(size, len(words))))
