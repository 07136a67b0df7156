"""Mergeable frequency summaries used inside Spark tasks.

A Misra-Gries summary with ``k`` counters underestimates every count by at
most ``n / (k + 1)``, where ``n`` is the weight it has seen, and summaries
of different partitions add up with the same bound over the total weight
(Agarwal et al., "Mergeable Summaries", PODS 2012).  Memory per task is
``k`` counters plus one Arrow batch, whatever the data size.
"""

from __future__ import annotations

import pandas as pd


def misra_gries_merge(summary: pd.Series, counts: pd.Series, k: int) -> pd.Series:
    """Add exact ``counts`` to ``summary`` and shrink back to ``k`` counters.

    Shrinking subtracts the (k+1)-th largest counter from all counters and
    drops those that reach zero, as in the classic algorithm.
    """
    merged = summary.add(counts, fill_value=0) if len(summary) else counts.astype("int64")
    if len(merged) > k:
        cut = merged.nlargest(k + 1).iloc[-1]
        merged = merged[merged > cut] - cut
    return merged.astype("int64")
