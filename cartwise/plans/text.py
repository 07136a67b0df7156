"""Runnable text reports over the news corpus and deposit-order notes.

Each function takes ``(spark, data_dir)`` and reads ``news``,
``deposit_orders`` and ``lexicon`` from the folder.  The lexicon is read,
size-checked and broadcast once per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.functions.text import broadcast_lexicon
from cartwise.operators import search, text
from cartwise.session import ensure_checkpoint_dir
from cartwise.sources.tables import overwrite_result_table, read_table

NEWS_SEGMENTED_TABLE = "news_segmented"
NEWS_INDEX_TABLE = "news_index"
NEWS_LENGTHS_TABLE = "news_index_lengths"
#: Searches that editors make every day.
DAILY_SEARCHES = ("比赛冠军", "手机芯片价格", "房价 学区", "医院疫苗", "VIP会员退款")


def _news(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news")


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def _deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deposit_orders")


def news_segmentation_job(
    spark: SparkSession,
    news: DataFrame,
    lexicon: DataFrame,
    target_table: str = NEWS_SEGMENTED_TABLE,
    preview_rows: int = 0,
) -> DataFrame:
    """Segment every news text, replace ``target_table`` and return the saved rows.

    The preview reads the saved table, so the segmentation runs once.
    """
    segmented = text.news_segmentation(news, broadcast_lexicon(lexicon))
    saved = overwrite_result_table(segmented, target_table)
    if preview_rows:
        saved.show(preview_rows, truncate=40)
    return saved


def news_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmented news, saved as the ``news_segmented`` table; previews five saved rows."""
    return news_segmentation_job(
        spark, _news(spark, data_dir), _lexicon(spark, data_dir), preview_rows=5
    )


def description_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmented deposit-order notes, missing notes dropped."""
    lexicon_bc = broadcast_lexicon(_lexicon(spark, data_dir))
    return text.description_segmentation(_deposits(spark, data_dir), lexicon_bc)


def segment_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pieces of every news text."""
    return text.segment_corpus(_news(spark, data_dir), broadcast_lexicon(_lexicon(spark, data_dir)))


def segment_index_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered index terms of every news text."""
    return text.segment_index_terms(
        _news(spark, data_dir), broadcast_lexicon(_lexicon(spark, data_dir))
    )


def news_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus word frequencies."""
    return text.news_word_counts(_news(spark, data_dir), broadcast_lexicon(_lexicon(spark, data_dir)))


def news_label_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty most frequent words per category."""
    return text.news_label_top_words(
        _news(spark, data_dir), broadcast_lexicon(_lexicon(spark, data_dir))
    )


def news_tfidf_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five TF-IDF keywords per news text."""
    ensure_checkpoint_dir(spark)
    return text.news_tfidf_keywords(
        _news(spark, data_dir), broadcast_lexicon(_lexicon(spark, data_dir))
    )


def news_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct texts and spellings per category."""
    return text.news_label_counts(_news(spark, data_dir))


def news_duplicate_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """News texts stored more than once."""
    return text.news_duplicate_sentences(_news(spark, data_dir))


def description_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over deposit-order notes."""
    return text.description_word_counts(
        _deposits(spark, data_dir), broadcast_lexicon(_lexicon(spark, data_dir))
    )


def lexicon_unknown_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus pieces missing from the lexicon."""
    lexicon = _lexicon(spark, data_dir)
    return text.lexicon_unknown_pieces(_news(spark, data_dir), lexicon, broadcast_lexicon(lexicon))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use of each lexicon word as a corpus piece."""
    lexicon = _lexicon(spark, data_dir)
    return text.lexicon_coverage(_news(spark, data_dir), lexicon, broadcast_lexicon(lexicon))


def build_news_index(spark: SparkSession, data_dir: str) -> None:
    """Replace the saved search index of all news, and the lengths of its texts."""
    segmented = text.news_segmentation(_news(spark, data_dir), broadcast_lexicon(_lexicon(spark, data_dir)))
    index = overwrite_result_table(search.index_postings(segmented), NEWS_INDEX_TABLE)
    overwrite_result_table(search.text_lengths(index), NEWS_LENGTHS_TABLE)


def search_news(spark: SparkSession, data_dir: str, queries: tuple[str, ...]) -> DataFrame:
    """The ten best texts for each of ``queries``, from the saved index."""
    asked = spark.createDataFrame([(q,) for q in queries], "query string")
    segmented = text.with_segmented(asked, "query", broadcast_lexicon(_lexicon(spark, data_dir)))
    return search.search_postings(spark.table(NEWS_INDEX_TABLE), spark.table(NEWS_LENGTHS_TABLE), segmented)


def news_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the news index and answers the daily searches from it."""
    build_news_index(spark, data_dir)
    return search_news(spark, data_dir, DAILY_SEARCHES)
