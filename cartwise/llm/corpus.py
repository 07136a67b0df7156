"""Runnable corpus jobs over a folder of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.filter_audit import audit_filters
from cartwise.llm.fingerprints import fingerprint_documents
from cartwise.llm.language_model import score_texts
from cartwise.llm.line_rules import clean_lines
from cartwise.llm.merkle import lower_cased_third, verify_rows
from cartwise.llm.near_duplicates import near_duplicate_groups
from cartwise.llm.page_text import extract_articles
from cartwise.llm.piece_codec import encode_documents
from cartwise.llm.quality_model import fit_quality, with_quality
from cartwise.llm.secret_scan import scan_secrets
from cartwise.llm.source_mix import mix_sources
from cartwise.llm.vector_search import top_matches
from cartwise.sources.tables import read_table

#: Probability of good quality from which a document counts as good.
GOOD = 0.3


def in_fifth(remainder: int) -> Column:
    """Whether a document is in one of five fixed parts of the corpus."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == remainder


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced text."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of all sources takes each document."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with copied examples told apart."""
    return scan_secrets(read_table(spark, data_dir, "documents")).drop("live")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of them is held out of the model."""
    return score_texts(read_table(spark, data_dir, "documents"), in_fifth(1))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    network = fit_quality(docs, read_table(spark, data_dir, "labels"), ~in_fifth(0))
    return with_quality(docs, network, "doc_id").select(
        "doc_id",
        F.coalesce(in_fifth(0), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def piece_model(folder: str | None = None) -> bytes:
    """The piece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, cut with dropout and decoded again."""
    return encode_documents(read_table(spark, data_dir, "documents"), piece_model())


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_articles(read_table(spark, data_dir, "pages"))


def filter_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each quality filter removes in every order of filters, for each source."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the line rules on every document, without its text."""
    return clean_lines(read_table(spark, data_dir, "documents"), with_text=False)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked against a copy in which some lost their capitals."""
    return verify_rows(read_table(spark, data_dir, "documents"), lower_cased_third())
