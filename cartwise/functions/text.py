"""Spark column functions for dictionary segmentation of text columns.

Steps that Spark expresses natively stay on the JVM: lower-casing, cutting
a text into runs of letters and digits (at most 256 characters each),
dropping one-character tokens and joining tokens with ``/``.  Only the
least-cost split of each run runs in Python, in an iterator pandas UDF: the
lexicon is broadcast once, each task prepares it once, and Arrow carries
whole batches of run arrays to and from the Python worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.functions.casts import ColumnOrName, _col
from cartwise.functions import segmenter
from cartwise.functions.segmenter import Lexicon, RunCache

# The Python stage ships the segmenter's code with the task, so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(segmenter)

RUN_PATTERN = r"[\p{L}\p{N}]{1,256}"
TOKEN_SEPARATOR = "/"

#: Texts whose tokens a Python worker holds together at most.
SLICE_ROWS = 1000

# A lexicon is a dictionary, not data that grows with the corpus.  It is
# shipped to every executor, so its size is checked before broadcasting.
MAX_LEXICON_WORDS = 5_000_000


def text_runs(text: ColumnOrName) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits, cut every 256."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(RUN_PATTERN), 0)


def broadcast_lexicon(
    lexicon: DataFrame, max_words: int = MAX_LEXICON_WORDS
) -> Broadcast:
    """Collect the (word, freq) lexicon once, check its size and broadcast it."""
    words = lexicon.where(F.col("word").isNotNull() & (F.col("freq") > 0)).select("word", "freq")
    count = words.count()
    if count == 0:
        raise ValueError("the lexicon is empty")
    if count > max_words:
        raise ValueError(f"the lexicon has {count} words, more than the {max_words} allowed")
    freqs = dict(words.toPandas().itertuples(index=False, name=None))
    spark: SparkSession = lexicon.sparkSession
    return spark.sparkContext.broadcast(freqs)


def _segment_udf(lexicon_bc: Broadcast, index_mode: bool):
    @F.pandas_udf(T.ArrayType(T.StringType()))
    def segment(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache = RunCache(Lexicon(lexicon_bc.value), index_mode)
        for runs in batches:
            for start in range(0, len(runs), SLICE_ROWS):
                yield pd.Series([cache.segment(r) for r in runs.iloc[start : start + SLICE_ROWS]], dtype=object)

    # Spark copies a deterministic column into each filter on it, such as the one that
    # explode() implies, and would then segment every text once more in further workers.
    return segment.asNondeterministic()


def segment_pieces(text: ColumnOrName, lexicon_bc: Broadcast) -> Column:
    """Ordered pieces of a text: no sub-words, nothing dropped; NULL stays NULL."""
    return _segment_udf(lexicon_bc, index_mode=False)(text_runs(text))


def segment_terms(text: ColumnOrName, lexicon_bc: Broadcast) -> Column:
    """Ordered index terms: each piece preceded by its dictionary sub-words."""
    return _segment_udf(lexicon_bc, index_mode=True)(text_runs(text))


def drop_short_tokens(tokens: ColumnOrName) -> Column:
    """Tokens longer than one character, order and repeats kept."""
    return F.filter(_col(tokens), lambda t: F.length(t) > 1)


def join_tokens(tokens: ColumnOrName, sep: str = TOKEN_SEPARATOR) -> Column:
    """Tokens joined by ``sep``; no tokens gives ``''``, NULL stays NULL."""
    return F.array_join(_col(tokens), sep)


def segmented_text(text: ColumnOrName, lexicon_bc: Broadcast) -> Column:
    """Index-mode tokens of more than one character joined by ``/``."""
    return join_tokens(drop_short_tokens(segment_terms(text, lexicon_bc)))


def spread_for_python(df: DataFrame) -> DataFrame:
    """Give a Python stage at least one partition per core.

    Small inputs often sit in a single file split, which would leave one
    task doing all the work; large inputs already have many splits and are
    left untouched, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
