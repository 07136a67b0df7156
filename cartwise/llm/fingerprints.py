"""Bottom-k fingerprints of documents, by Spark functions alone.

A fingerprint is the sorted array of the ``k`` smallest hashes among a text's
distinct five-word shingles.  Fingerprints of parts merge into that of the
whole, and estimate resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.lineage import broadcast_if_small, durable
from cartwise.llm.text_columns import bind, lower_ascii, words

SHINGLE_WORDS = 5
K = 128


def fingerprint(text: Column, k: int = K) -> Column:
    """The ``k`` smallest shingle hashes, ascending.

    A text of fewer than five words is one shingle; NULL and blank texts have
    an empty fingerprint.
    """

    def smallest(ws: Column) -> Column:
        n = F.size(ws)
        runs = F.transform(
            F.sequence(F.lit(0), n - SHINGLE_WORDS), lambda i: F.xxhash64(*(F.get(ws, i + j) for j in range(SHINGLE_WORDS)))
        )
        many = F.slice(F.sort_array(F.array_distinct(runs)), 1, k)
        return F.when(n >= SHINGLE_WORDS, many).when(n > 0, F.array(F.xxhash64(ws))).otherwise(F.array().cast("array<bigint>"))

    return bind(words(lower_ascii(text)), smallest)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """Fingerprint of the union of two shingle sets."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    reach = (F.element_at(a, k).cast("double") + float(1 << 63)) / float(1 << 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def _shared(a: Column, b: Column, k: int) -> Column:
    """Share of the union's fingerprint that both sets have."""
    return bind(
        merged(a, b, k), lambda u: F.size(F.array_intersect(u, F.array_intersect(a, b))) / F.greatest(F.size(u), F.lit(1))
    )


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity, from 0 to 1; two empty fingerprints are equal."""
    return F.when(a == b, F.lit(1.0)).otherwise(_shared(a, b, k))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, from 0 to 1."""
    both = _shared(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def merge_fingerprints(parts: DataFrame, *keys: str, k: int = K) -> DataFrame:
    """One ``fingerprint`` for each combination of ``keys`` from many.

    Ranks single hashes, so no task holds more than ``k`` of a key at once.
    """
    hashes = parts.select(*keys, F.explode("fingerprint").alias("hash")).distinct()
    first = hashes.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))).where(f"rank <= {k}")
    return first.groupBy(*keys).agg(F.sort_array(F.collect_list("hash")).alias("fingerprint"))


def as_text(a: Column) -> Column:
    """The fingerprint as hexadecimal text, 16 digits a hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def lenders(docs: DataFrame) -> DataFrame:
    """``doc_id, borrower, wanted``: who takes text from each document.

    Documents stand in descending order of ``doc_id`` in a ring; each borrows as
    many characters from the next one as half its own length.  Ids are sorted in
    ranges, and only each range's first id is compared across ranges.
    """
    ids = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.length(F.coalesce("text", F.lit("")))).alias("n"))
    placed = durable(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()))
    inside = Window.partitionBy("part").orderBy("doc_id")
    parts = placed.groupBy("part").agg(F.min(F.struct("doc_id", "n")).alias("head"))
    ring = Window.partitionBy(F.lit(0))
    after = parts.select(
        "part",
        F.coalesce(F.lead("head").over(Window.orderBy("part")), F.min("head").over(ring)).alias("across"),
    )
    return (
        placed.withColumn("following", F.lead(F.struct("doc_id", "n")).over(inside))
        .join(F.broadcast(after), "part")
        .withColumn("next", F.coalesce("following", "across"))
        .select("doc_id", F.col("next.doc_id").alias("borrower"), F.floor(F.col("next.n") / 2).cast("int").alias("wanted"))
    )


def fingerprint_documents(docs: DataFrame, k: int = K) -> DataFrame:
    """Fingerprints of every document and of its edited text.

    The edited text replaces the last half of the characters by the beginning
    of the next document, see :func:`lenders`.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next,
    n_shingles``; the last is an estimate.  A NULL text is empty.  Rows without a
    ``doc_id`` have no next document: their last half is only removed, and they
    are like no next one.  Of rows that repeat an id, the smallest text is lent.
    Other columns are ignored.
    """
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    to = broadcast_if_small(durable(lenders(read)))
    lent = (
        read.join(to, "doc_id")
        .select(
            F.col("borrower").alias("doc_id"),
            F.struct(F.expr("substring(text, 1, wanted)").alias("head"), fingerprint(F.col("text"), k).alias("own")).alias("lent"),
        )
        .groupBy("doc_id")
        .agg(F.min("lent").alias("lent"))
    )
    n = F.length("text")
    kept = F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) AS int))")
    added = F.expr("substring(coalesce(lent.head, ''), 1, cast(floor(length(text) / 2) AS int))")
    made = (
        read.join(lent, "doc_id", "left")
        .select("doc_id", n.cast("long").alias("n_chars"), "text", F.concat(kept, added).alias("edited"), F.col("lent.own").alias("next"))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprint(F.col("text"), k).alias("own"),
            fingerprint(F.col("edited"), k).alias("other"),
            "next",
        )
    )
    return made.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("other")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("other"), k).alias("near_edited"),
        F.coalesce(resemblance(F.col("own"), F.col("next"), k), F.lit(0.0)).alias("near_next"),
        distinct_shingles(F.col("own"), k).alias("n_shingles"),
    )
