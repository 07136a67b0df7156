"""Quality rules that clean a text line by line before judging it as a whole.

A line fails if symbols or exclamation marks crowd out its words, if it is a menu of short
items, if it is boilerplate, or if it repeats an earlier line.  Failed lines are removed.  A
document is rejected if that takes too much of its text, or if it is very short or largely
made of repeated passages.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwise.llm.words import chunks, ngram_hashes, utf8, word_hashes

#: A document has to have this many words, and at most this share of them in repeated windows.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
#: Share of its words' characters that a document may lose with its failed lines.
MOST_LOST_PERCENT = 50

#: Share of a line's characters that may be symbols.
MOST_SYMBOLS_PERCENT = 10
#: Separated items from which a line can be a menu, and words of an item on average at most.
MENU_ITEMS = 4
MENU_ITEM_WORDS = 4
#: Words of a line from which a boilerplate phrase in it is taken as a part of prose.
NOTICE_WORDS = 40

WHITE = b" \t\n\x0b\f\r"
_LATER_BYTES = bytes(range(0x80, 0xC0))
_COUNTED_SYMBOLS = b"#*$%&|<>"
_SYMBOLS = b"#*$%&|<>=~^_{}[]\\@+"
_SEPARATOR = re.compile(rb"[|>]|\s/\s|\xc2\xb7|\xc2\xbb|\xe2\x80\xa2|\xe2\x80\xba")
_SHOUT = re.compile(rb"[!?]{2}(?:\s|$)")
_NOTICE = re.compile(
    rb"all rights reserved|privacy policy|cookie policy|accept (?:all )?cookies|uses cookies|terms of (?:use|service)"
    rb"|enable javascript|(?:sign up|subscribe) (?:for|to) (?:our|the) newsletter|click here to|skip to (?:main )?content"
    rb"|licensed under the|lorem ipsum|share (?:this )?on (?:facebook|twitter)",
    re.IGNORECASE,
)


def line_fails(line: bytes) -> bool:
    """Whether the punctuation, navigation or boilerplate rule removes a line with words."""
    words = len(line.split())
    size = len(line.translate(None, WHITE + _LATER_BYTES))
    symbols = len(line) - len(line.translate(None, _SYMBOLS))
    if 100 * symbols > MOST_SYMBOLS_PERCENT * size or 2 * len(_SHOUT.findall(line)) > words > 2:
        return True
    items = len(_SEPARATOR.findall(line)) + 1
    if items >= MENU_ITEMS and words <= MENU_ITEM_WORDS * items:
        return True
    return words < NOTICE_WORDS and _NOTICE.search(line) is not None


def clean_text(text: bytes) -> tuple[bytes, int, int]:
    """``text`` without its failed lines, how many those are, and how many lines repeat one.

    Lines without words stay as they are.
    """
    seen, left, failed, repeated = set(), [], 0, 0
    for line in text.split(b"\n"):
        if line.strip(WHITE):
            again = line in seen
            seen.add(line)
            repeated += again
            if again or line_fails(line):
                failed += 1
                continue
        left.append(line)
    return (b"\n".join(left), failed, repeated) if failed else (text, 0, 0)


def repeated_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """For each text its number of words, and of those in windows that it holds twice or more."""
    hashes, at = word_hashes(texts, fold_case=False)
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    windows = ngram_hashes(hashes, WINDOW_WORDS)
    inside = np.flatnonzero(text[: len(windows)] == text[WINDOW_WORDS - 1 :])
    order = inside[np.lexsort((windows[inside], text[inside]))]
    same = (windows[order][1:] == windows[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    cover = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + WINDOW_WORDS, -1)
    covered = np.cumsum(cover[:-1]) > 0
    return np.diff(at), np.bincount(text[covered], minlength=len(texts))


def _characters(text: bytes) -> int:
    """Code points other than white space."""
    return len(text.translate(None, WHITE + _LATER_BYTES))


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines_removed", "chars_removed")


def _clean(with_text: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in utf8(batch.column(1))]
            for start, stop in chunks(texts):
                part = texts[start:stop]
                n_words, again = repeated_words(part)
                cleaned = [clean_text(t) for t in part]
                size = np.array([_characters(t) for t in part])
                lost = size - np.array([_characters(c) if failed else n for n, (c, failed, _) in zip(size, cleaned)])
                symbols = np.array([len(t) - len(t.translate(None, _COUNTED_SYMBOLS)) for t in part])
                failed, repeated = (np.array([c[k] for c in cleaned]) for k in (1, 2))
                base_failed = (n_words < LEAST_WORDS) | (100 * again > MOST_REPEATED_PERCENT * n_words)
                kept = ~base_failed & (100 * lost <= MOST_LOST_PERCENT * size)
                counts = (n_words, size, symbols, repeated, again, failed, lost)
                columns = [batch.column(0).slice(start, stop - start), *(pa.array(c, pa.int64()) for c in counts), pa.array(base_failed), pa.array(kept)]
                names = ["doc_id", *_COUNTS, "base_failed", "kept"]
                if with_text:
                    columns.append(pa.array([c[0] for c in cleaned], pa.binary()).cast(pa.string()))
                    names.append("text")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def clean_lines(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """One row per row of ``docs``: its verdict, what the rules counted, and the cleaned text.

    Returns ``doc_id, n_words, word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in five-word
    windows found twice or more), ``lines_removed, chars_removed`` (from words), ``base_failed``
    (too short or too repetitive), ``kept`` and, if asked for, ``text`` without failed lines.
    A NULL text is empty: it has no words and is rejected.  Other columns are ignored.
    """
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    kind = f"doc_id long, {counts}, base_failed boolean, kept boolean" + (", text string" if with_text else "")
    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(_clean(with_text), kind)
