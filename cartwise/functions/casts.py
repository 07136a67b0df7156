"""Lenient readers for text-typed columns.

The shop tables arrive as text exported from files, so ids, flags and gaps
are strings that may carry spaces, a leaked header, ``''`` or junk.  Every
reader here trims ASCII spaces and uses ``try_cast``: a value that does not
parse becomes NULL instead of failing the job, whatever the session's ANSI
setting.  All of them are plain Catalyst expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(number: Column) -> Column:
    """NULL for NaN and infinities, which text like ``'NaN'`` reads as."""
    return F.when(F.abs(number) < float("inf"), number)


def as_int(c: ColumnOrName) -> Column:
    """Trimmed text read as a 32-bit integer; ``'1.0'`` and junk give NULL."""
    return F.trim(_col(c)).try_cast("int")


def as_long(c: ColumnOrName) -> Column:
    """Trimmed text read as a 64-bit integer; junk gives NULL."""
    return F.trim(_col(c)).try_cast("bigint")


def as_double(c: ColumnOrName) -> Column:
    """Trimmed text read as a double; ``''`` and junk give NULL."""
    return _finite(F.trim(_col(c)).try_cast("double"))


def as_float(c: ColumnOrName) -> Column:
    """Trimmed text read as a 32-bit float; ``''`` and junk give NULL."""
    return _finite(F.trim(_col(c)).try_cast("float"))


def truncated_int(c: ColumnOrName) -> Column:
    """Text read as a number and truncated toward zero (``'1.0'`` gives 1)."""
    return as_double(c).try_cast("int")


def is_reordered(c: ColumnOrName) -> Column:
    """True when the flag reads as a number equal to 1 (``'1'``, ``' 1'``, ``'1.0'``).

    NULL, ``''``, header text and other values give False, never NULL, so the
    result can feed ``count_if`` and filters directly.
    """
    return F.coalesce(as_double(c) == F.lit(1.0), F.lit(False))


def blank_to_zero(c: ColumnOrName) -> Column:
    """Gap in days as a 32-bit float: NULL or ``''`` count as 0, junk gives NULL."""
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(0.0).cast("float")).otherwise(
        as_float(c)
    )


def is_header(c: ColumnOrName, name: str) -> Column:
    """True on a leaked CSV header row, whose value equals the column name."""
    return F.coalesce(_col(c) == F.lit(name), F.lit(False))
