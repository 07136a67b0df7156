"""Ratios computed in 32-bit floats and printed with two decimals.

The project's reports print ratios the way a float-based job does: the
quotient is rounded to the nearest 32-bit float, and that float's exact
value is rounded half up to two decimals.  So 7/40 prints ``0.17`` (the
float is 0.17499999...) and 201/200 prints ``1.00``.

The quotient is taken in double precision from the exact operands and then
rounded to float; for operands below 2**24 this equals the correctly rounded
float quotient, and for larger counts it is closer to it than a division of
operands first rounded to float.  Java's
``%.2f`` on a float widens it to double and rounds the digits half up, which
for float values equals rounding the exact value.  ``format_number`` is
avoided because it inserts thousands separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwise.functions.casts import ColumnOrName, _col


def div32(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b`` rounded to a 32-bit float; NULL when ``b`` is 0 or NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double")).cast("float")


def fmt2(x: ColumnOrName) -> Column:
    """Float or double as text with two decimals; NULL stays NULL."""
    x = _col(x)
    return F.when(x.isNotNull(), F.format_string("%.2f", x))


def format_ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole`` as two-decimal text, computed in 32-bit floats."""
    return fmt2(div32(part, whole))


def format_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole * 100`` as two-decimal text without a percent sign.

    Both the quotient and the product are rounded to 32-bit floats; the 100
    is a float literal so the product is not widened to double.
    """
    return fmt2((div32(part, whole) * F.lit(100.0).cast("float")).cast("float"))


def format_mean(count: ColumnOrName, total: ColumnOrName) -> Column:
    """``total / count`` as two-decimal text (the count comes first)."""
    return fmt2(div32(total, count))
