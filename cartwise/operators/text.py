"""Corpus jobs over segmented news texts and deposit-order notes.

Segmentation runs once per row in a Python stage (see
:mod:`cartwise.functions.text`); everything after it -- exploding tokens,
counting, ranking, joining the lexicon -- is native Spark.  Counts per word
are taken in two grouped steps, on (word, row) and then on word, so a word
that appears in nearly every text is combined map-side instead of landing
whole in one task.  Per-group top-k filters use ``row_number() <= k``,
which Spark turns into a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.text import (
    drop_short_tokens,
    join_tokens,
    segment_pieces,
    segment_terms,
    spread_for_python,
)
from cartwise.operators.cleaning import drop_missing_text

_WHITESPACE_EDGES = r"(?U)^\s+|\s+$"


def strip_whitespace(c: Column) -> Column:
    """Text without surrounding Unicode white space (ASCII and full-width)."""
    return F.regexp_replace(c, _WHITESPACE_EDGES, "")


def normalize_label(c: Column) -> Column:
    """Category label trimmed of surrounding spaces and lower-cased."""
    return F.lower(strip_whitespace(c))


def with_segmented(
    df: DataFrame, text: str, lexicon_bc: Broadcast, out: str = "segmented"
) -> DataFrame:
    """Append ``out``: index-mode tokens longer than one character, joined by ``/``."""
    return spread_for_python(df).withColumn(
        out, join_tokens(drop_short_tokens(segment_terms(text, lexicon_bc)))
    )


def news_segmentation(news: DataFrame, lexicon_bc: Broadcast) -> DataFrame:
    """Every news row with its segmented text; NULL text gives NULL."""
    return with_segmented(news.select("news_id", "sentence", "label"), "sentence", lexicon_bc)


def description_segmentation(deposits: DataFrame, lexicon_bc: Broadcast) -> DataFrame:
    """Deposit-order notes that are not missing, with their segmented text."""
    notes = drop_missing_text(deposits, "description").select("description")
    return with_segmented(notes, "description", lexicon_bc)


def segment_corpus(news: DataFrame, lexicon_bc: Broadcast) -> DataFrame:
    """Ordered pieces of every news text, no sub-words, nothing dropped."""
    return spread_for_python(news.select("news_id", "sentence")).select(
        "news_id", segment_pieces("sentence", lexicon_bc).alias("tokens")
    )


def segment_index_terms(news: DataFrame, lexicon_bc: Broadcast) -> DataFrame:
    """Ordered index terms of every news text, one-character terms kept."""
    return spread_for_python(news.select("news_id", "sentence")).select(
        "news_id", segment_terms("sentence", lexicon_bc).alias("terms")
    )


def _news_tokens(news: DataFrame, lexicon_bc: Broadcast, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``tokens``: the segmented column's tokens as an array."""
    return spread_for_python(news.select(*keep, "sentence")).select(
        *keep, drop_short_tokens(segment_terms("sentence", lexicon_bc)).alias("tokens")
    )


def token_counts(rows: DataFrame, token_col: str = "tokens") -> DataFrame:
    """``word, occurrences, rows``: how often a token appears, and in how many rows.

    Each row sends its tokens and, marked, its distinct tokens, so that one
    grouping by word, combined before the shuffle, gives both counts.
    """
    seen = F.transform(token_col, lambda t: F.struct(t.alias("word"), F.lit(1).alias("n"), F.lit(0).alias("first")))
    distinct = F.transform(
        F.array_distinct(token_col), lambda t: F.struct(t.alias("word"), F.lit(0).alias("n"), F.lit(1).alias("first"))
    )
    return (
        rows.select(F.inline(F.concat(seen, distinct)))
        .groupBy("word")
        .agg(F.sum("n").alias("occurrences"), F.sum("first").alias("rows"))
    )


def news_word_counts(news: DataFrame, lexicon_bc: Broadcast) -> DataFrame:
    """Corpus frequency and document count of every segmented word."""
    counts = token_counts(_news_tokens(news, lexicon_bc, []))
    return counts.withColumnRenamed("rows", "documents")


def description_word_counts(deposits: DataFrame, lexicon_bc: Broadcast) -> DataFrame:
    """Word frequencies over the segmented deposit-order notes."""
    notes = drop_missing_text(deposits, "description").select("deposit_id", "description")
    tokens = spread_for_python(notes).select(
        "deposit_id", drop_short_tokens(segment_terms("description", lexicon_bc)).alias("tokens")
    )
    return token_counts(tokens).withColumnRenamed("rows", "notes")


def news_label_top_words(news: DataFrame, lexicon_bc: Broadcast, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each category, ties by word."""
    labelled = news.withColumn("category", normalize_label(F.col("label"))).where(
        F.col("category").isNotNull() & (F.col("category") != "")
    )
    counts = (
        _news_tokens(labelled, lexicon_bc, ["category"])
        .select("category", F.explode("tokens").alias("word"))
        .groupBy("category", "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    w = Window.partitionBy("category").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", "rank", "word", "occurrences")
    )


def news_tfidf_keywords(news: DataFrame, lexicon_bc: Broadcast, k: int = 5) -> DataFrame:
    """The ``k`` highest TF-IDF words of each news row, ties by word.

    The number of rows with tokens enters as a scalar subquery, so no row
    of the corpus passes through the driver.  The tokens are checkpointed,
    so texts are segmented once.
    """
    tokens = _news_tokens(news, lexicon_bc, ["news_id"]).where(F.size("tokens") > 0).checkpoint()
    per_row = (
        tokens.select("news_id", F.size("tokens").alias("row_tokens"), F.explode("tokens").alias("word"))
        .groupBy("news_id", "word")
        .agg(F.count(F.lit(1)).alias("tf_count"), F.first("row_tokens").alias("row_tokens"))
    )
    doc_freq = per_row.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    docs = tokens.select(F.count(F.lit(1))).scalar()
    scored = per_row.join(doc_freq, "word").select(
        "news_id",
        "word",
        (F.col("tf_count") / F.col("row_tokens") * F.log(docs / F.col("df"))).alias("score"),
    )
    w = Window.partitionBy("news_id").orderBy(F.col("score").desc(), F.col("word").asc())
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("news_id", "rank", "word", "score")
    )


def news_label_counts(news: DataFrame) -> DataFrame:
    """Rows, distinct texts and raw spellings per normalized category."""
    return (
        news.select(normalize_label(F.col("label")).alias("category"), "label", "sentence")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("news"),
            F.count_distinct("sentence").alias("distinct_texts"),
            F.sort_array(F.collect_set("label")).alias("spellings"),
        )
    )


def news_duplicate_sentences(news: DataFrame) -> DataFrame:
    """Texts stored two or more times, with their ids and category count."""
    text = F.col("sentence")
    kept = news.where(text.isNotNull() & (strip_whitespace(text) != ""))
    return (
        kept.groupBy("sentence")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("news_id")).alias("news_ids"),
            F.count_distinct(normalize_label(F.col("label"))).alias("categories"),
        )
        .where(F.col("copies") >= 2)
    )


def _piece_counts(news: DataFrame, lexicon_bc: Broadcast) -> DataFrame:
    pieces = segment_corpus(news, lexicon_bc)
    return token_counts(pieces).withColumnRenamed("word", "piece")


def lexicon_unknown_pieces(news: DataFrame, lexicon: DataFrame, lexicon_bc: Broadcast) -> DataFrame:
    """Corpus pieces that are not lexicon words, with counts and a Han marker.

    The lexicon side of the anti join is the size-checked dictionary that
    is already broadcast for segmentation.
    """
    words = F.broadcast(lexicon.select(F.col("word").alias("piece")))
    return (
        _piece_counts(news, lexicon_bc)
        .join(words, "piece", "left_anti")
        .select(
            "piece",
            "occurrences",
            F.col("rows").alias("documents"),
            F.col("piece").rlike(r"^\p{IsHan}+$").alias("han"),
        )
    )


def lexicon_coverage(news: DataFrame, lexicon: DataFrame, lexicon_bc: Broadcast) -> DataFrame:
    """How often each lexicon word is a piece of the news corpus."""
    counts = _piece_counts(news, lexicon_bc).withColumnRenamed("piece", "word")
    return (
        lexicon.select("word", "freq")
        .join(counts, "word", "left")
        .select(
            "word",
            "freq",
            F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("documents"),
        )
    )


# Reference SQL (DuckDB) for the reports above that need no segmentation.
_STRIP_SQL = r"regexp_replace({c}, '^[\s\pZ\x{{0b}}\x{{85}}]+|[\s\pZ\x{{0b}}\x{{85}}]+$', '', 'g')"

NEWS_LABEL_COUNTS_SQL = f"""
SELECT lower({_STRIP_SQL.format(c="label")}) AS category, count(*) AS news,
       count(DISTINCT sentence) AS distinct_texts, list_sort(list_distinct(list(label))) AS spellings
FROM news GROUP BY 1
"""

NEWS_DUPLICATE_SENTENCES_SQL = f"""
SELECT sentence, count(*) AS copies, list_sort(list(news_id)) AS news_ids,
       count(DISTINCT lower({_STRIP_SQL.format(c="label")})) AS categories
FROM news WHERE sentence IS NOT NULL AND {_STRIP_SQL.format(c="sentence")} <> ''
GROUP BY sentence HAVING count(*) >= 2
"""
