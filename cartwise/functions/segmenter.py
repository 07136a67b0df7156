"""Least-cost dictionary segmentation of one run of letters and digits.

This is the per-row helper that the Spark segmentation stage calls on each
run of a text.  Runs are cut and lower-cased on the JVM side; this module
only splits a run into pieces and, in index mode, adds dictionary sub-words.

The model (minimum-cost segmentation, as in Sproat, Shih, Gale and Chang,
Computational Linguistics 22(3), 1996):

* ``N`` is the total frequency of the lexicon.  A word costs
  ``round(1e6 * ln(N / freq))``; a single character that is not a word
  costs ``round(1e6 * ln(2 * N))``.  Integer costs make ties exact.
* A run is split into words or single characters of least total cost; on a
  tie the longer first piece wins.
* Adjacent one-character pieces that are not Han characters are merged, so
  Latin words and numbers (``vip``, ``99``) stay whole.
* In index mode each piece is preceded by its lexicon sub-words of 2 and
  then 3 characters that are shorter than the piece, left to right.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import regex

_HAN = regex.compile(r"\p{Han}")


def _cost(value: float) -> int:
    return int(math.floor(value + 0.5))


class Lexicon:
    """Word costs and the longest word length, prepared once per task."""

    __slots__ = ("costs", "unknown_cost", "max_len")

    def __init__(self, freqs: Mapping[str, int]):
        if not freqs:
            raise ValueError("the lexicon must hold at least one word")
        total = float(sum(freqs.values()))
        self.costs = {w: _cost(1e6 * math.log(total / f)) for w, f in freqs.items() if f > 0}
        self.unknown_cost = _cost(1e6 * math.log(2.0 * total))
        self.max_len = max(len(w) for w in self.costs)

    def __contains__(self, word: str) -> bool:
        return word in self.costs


def split_run(run: str, lexicon: Lexicon) -> list[str]:
    """Least-cost pieces of one run, with non-Han single characters merged."""
    n = len(run)
    if n == 0:
        return []
    costs = lexicon.costs
    unknown = lexicon.unknown_cost
    max_len = lexicon.max_len
    best = [0] * (n + 1)
    step = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        best_cost = -1
        best_end = i + 1
        # Longest candidates first: a later candidate must be strictly
        # cheaper to win, so ties keep the longer first piece.
        for end in range(min(n, i + max_len), i, -1):
            c = costs.get(run[i:end])
            if c is None:
                if end != i + 1:
                    continue
                c = unknown
            total = c + best[end]
            if best_cost < 0 or total < best_cost:
                best_cost = total
                best_end = end
        best[i] = best_cost
        step[i] = best_end
    pieces: list[str] = []
    pending: list[str] = []
    i = 0
    while i < n:
        piece = run[i : step[i]]
        i = step[i]
        if len(piece) == 1 and not _HAN.match(piece):
            pending.append(piece)
            continue
        if pending:
            pieces.append("".join(pending))
            pending = []
        pieces.append(piece)
    if pending:
        pieces.append("".join(pending))
    return pieces


def index_terms(pieces: Iterable[str], lexicon: Lexicon) -> list[str]:
    """Each piece preceded by its 2- and then 3-character dictionary sub-words."""
    costs = lexicon.costs
    terms: list[str] = []
    for piece in pieces:
        size = len(piece)
        for width in (2, 3):
            if width < size:
                for start in range(size - width + 1):
                    sub = piece[start : start + width]
                    if sub in costs:
                        terms.append(sub)
        terms.append(piece)
    return terms


class RunCache:
    """Bounded per-task memo of run results; texts repeat many runs.

    ``capacity`` is the number of characters and tokens held, not of runs, so
    long runs take no more memory than short ones.  Equal tokens are one string.
    """

    def __init__(self, lexicon: Lexicon, index_mode: bool, capacity: int = 200_000):
        self.lexicon = lexicon
        self.index_mode = index_mode
        self.capacity = capacity
        self.held = 0
        self.memo: dict[str, list[str]] = {}
        self.words: dict[str, str] = {}

    def tokens(self, run: str) -> list[str]:
        hit = self.memo.get(run)
        if hit is not None:
            return hit
        pieces = split_run(run, self.lexicon)
        terms = index_terms(pieces, self.lexicon) if self.index_mode else pieces
        size = len(run) + len(terms)
        if self.held + size > self.capacity:
            self.memo.clear()
            self.words.clear()
            self.held = 0
        result = [self.words.setdefault(t, t) for t in terms]
        self.memo[run] = result
        self.held += size
        return result

    def segment(self, runs: Iterable[str] | None) -> list[str] | None:
        if runs is None:
            return None
        out: list[str] = []
        for run in runs:
            out.extend(self.tokens(run))
        return out
