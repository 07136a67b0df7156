"""Column expressions on whole texts, evaluated by Spark without Python.

Words are runs of characters other than space and ``\\t \\n \\v \\f \\r``;
only the letters A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also inside nested lambdas."""
    return F.transform(F.array(value), use)[0]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z as a-z and every other character unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """Array of the words of ``text``; NULL and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return bind(
        trimmed,
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, WHITE_RUN)),
    )


def word_count(text: Column) -> Column:
    """Number of words of ``text``, 0 for NULL."""
    return F.size(words(text)).cast("long")
