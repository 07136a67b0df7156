"""Ranked search over a saved inverted index of the segmented news."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.text import TOKEN_SEPARATOR

#: How soon repeats of a term stop counting, and how much long texts are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def _terms(segmented: DataFrame, key: str) -> DataFrame:
    """``key, term`` for each token of column ``segmented``; texts without tokens have none."""
    tokens = segmented.where("segmented <> ''").select(key, F.explode(F.split("segmented", TOKEN_SEPARATOR)).alias("term"))
    return tokens.where("term <> ''")


def index_postings(segmented: DataFrame) -> DataFrame:
    """``term, news_id, occurrences`` of all segmented texts, sorted by term.

    Sorted files let a search read only the row groups of its terms; a common term spreads
    over several files.
    """
    postings = _terms(segmented, "news_id").groupBy("term", "news_id").agg(F.count(F.lit(1)).alias("occurrences"))
    return postings.repartitionByRange("term", "news_id").sortWithinPartitions("term", "news_id")


def text_lengths(postings: DataFrame) -> DataFrame:
    """``news_id, terms``: the number of terms in each indexed text."""
    return postings.groupBy("news_id").agg(F.sum("occurrences").alias("terms"))


def search_postings(postings: DataFrame, lengths: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` texts for each query: ``query, rank, news_id, score``.

    ``queries`` has the columns ``query`` and ``segmented``.  Terms score by how rare they are
    among the texts, and more if they stand often in a short text.  A text needs one query term at
    least.  Ties go to the smaller id.
    """
    texts, mean_terms = lengths.agg(F.count(F.lit(1)), F.avg("terms")).first()
    asked = _terms(queries, "query").distinct()
    wanted = [r.term for r in asked.select("term").distinct().collect()]  # a few words of each query
    hits = postings.where(F.col("term").isin(wanted))
    holding = hits.groupBy("term").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log1p((texts - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("terms") / (mean_terms or 1)
    weight = rarity * (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + SATURATION * length)
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "news_id")
    return (
        hits.join(F.broadcast(holding), "term")
        .join(lengths, "news_id")
        .join(F.broadcast(asked), "term")
        .groupBy("query", "news_id")
        .agg(F.round(F.sum(weight), 6).alias("score"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= best)
        .select("query", "rank", "news_id", "score")
    )
