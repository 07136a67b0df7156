"""Readers for the free-form time texts of exported payment records.

``createTime`` is usually ``yyyy-MM-dd HH:mm:ss`` but may be date-only,
slash-separated, an impossible date, epoch seconds or empty.  These readers
accept only real calendar dates and times and give NULL for the rest.  They
work on wall-clock values (``DATE`` and ``TIMESTAMP_NTZ``), so the session
time zone never moves a record across a day or year boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwise.functions.casts import ColumnOrName, _col

DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def leading_date(c: ColumnOrName) -> Column:
    """The date at the start of the text when it is a valid ``yyyy-MM-dd``."""
    c = _col(c)
    return F.when(c.rlike(DATE_PREFIX), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def leading_year(c: ColumnOrName) -> Column:
    """Calendar year of :func:`leading_date`, as an integer."""
    return F.year(leading_date(c))


def leading_month(c: ColumnOrName) -> Column:
    """First day of the month of :func:`leading_date`."""
    return F.trunc(leading_date(c), "month")


def _local_timestamp(c: Column, fmt: str) -> Column:
    # try_to_timestamp rejects impossible values; the NTZ parse then gives the
    # wall-clock value without any time-zone conversion.
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def local_datetime(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as ``TIMESTAMP_NTZ``; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TIME), _local_timestamp(c, "yyyy-MM-dd HH:mm:ss"))


def local_datetime_or_date(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` text as ``TIMESTAMP_NTZ``."""
    c = _col(c)
    return (
        F.when(c.rlike(DATE_TIME), _local_timestamp(c, "yyyy-MM-dd HH:mm:ss"))
        .when(c.rlike(DATE_ONLY), _local_timestamp(c, "yyyy-MM-dd"))
    )


def utc_instant(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as the instant it names in UTC; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TIME), F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
