"""Weekday code tables and their recoding as a native map lookup.

The lookup is a literal ``map`` column, so recoding is one hash probe per
row inside generated code, with no Python in the plan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwise.functions.casts import ColumnOrName, _col

# The shop's own weekday code table, as used by its order reports.  It has
# eight codes and names Tuesday for both '1' and '5'; reports keep it as is.
SHOP_WEEKDAY_NAMES: dict[str, str] = {
    "0": "Monday",
    "1": "Tuesday",
    "2": "Wednesday",
    "3": "Thursday",
    "4": "Friday",
    "5": "Tuesday",
    "6": "Saturday",
    "7": "Sunday",
}

# Monday-to-Sunday names for the codes 0 to 6.
ISO_WEEKDAY_NAMES: dict[str, str] = {
    "0": "Monday",
    "1": "Tuesday",
    "2": "Wednesday",
    "3": "Thursday",
    "4": "Friday",
    "5": "Saturday",
    "6": "Sunday",
}

UNKNOWN_WEEKDAY = "none"


def recode_weekday(
    c: ColumnOrName,
    names: Mapping[str, str] = SHOP_WEEKDAY_NAMES,
    unknown: str = UNKNOWN_WEEKDAY,
) -> Column:
    """Replace a weekday code by its name, by exact text match.

    Any other value, NULL, ``' 1'`` and ``'01'`` included, gives ``unknown``.
    """
    lookup = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, _col(c)), F.lit(unknown))
