"""Keys that turn the overlap of time ranges into an equality.

Days are the leaves of a binary tree.  A range of days is covered by the few largest
blocks that lie inside it, and a day lies in one block of each size.  A range and a day
inside it have exactly one block in common, so an equijoin on block numbers finds each
such pair once, whether a range lasts a day or has no end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Halvings of the tree; its days reach from the year 1 past the year 9999.
LEVELS = 22


def day_number(time: Column) -> Column:
    """Days from the start of the year 1 to the day of ``time``."""
    return F.datediff(time.cast("date"), F.lit("0001-01-01").cast("date")).cast("long")


def blocks_over(day: Column) -> Column:
    """Numbers of all blocks that hold ``day``, from the whole tree down to the day."""
    leaf = day + (1 << LEVELS)
    return F.array(*(F.shiftright(leaf, k) for k in range(LEVELS + 1)))


def blocks_within(first: Column, last: Column | None = None) -> Column:
    """Numbers of the largest blocks inside ``first`` to ``last``; without ``last``, to the end.

    ``last`` may be NULL for ranges without end.
    """
    end = F.lit((1 << LEVELS) - 1).cast("long") if last is None else F.coalesce(last, F.lit((1 << LEVELS) - 1).cast("long"))
    found = []
    for k in range(LEVELS + 1):
        low = F.shiftright(first + ((1 << k) - 1), k)
        high = F.shiftright(end + 1, k) - 1
        node = 1 << (LEVELS - k)
        fits = low <= high
        found.append(F.when(fits & (low % 2 == 1), low + node))
        found.append(F.when(fits & (high % 2 == 0), high + node))
    return F.array_compact(F.array(*found))
