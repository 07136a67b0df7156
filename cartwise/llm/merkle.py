"""Merkle tree over a dataset's rows, with a proof for every row.

Each row is hashed into a leaf.  The leaves of one part, in order, are hashed eight
by eight until one digest is left; the parts' digests form a last tree in the same
way, and its top digest stands for the whole dataset.  Anyone who holds that root
can check a single row against it with the row's proof: the digests beside its path.

A node finds its siblings by an equijoin on their computed positions: it is sent to
the seven other slots of its run.  The nodes in slot 0 then emit the next level.  Paths
are handed down again from the root, one join per level, and levels shrink by eight,
so both ways cost little more than the leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.lineage import broadcast_if_small, durable
from cartwise.llm.text_columns import lower_ascii

#: Consecutive nodes that are hashed into one node of the next level.
FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<before string, after string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as ``-`` if NULL, else UTF-8 length, ``:`` and value."""

    def framed(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(framed(f.cast("string")) for f in fields)), 256)


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with each one's ``position`` in its ``tree`` from 0, and the tree's ``total``.

    Rows are sorted over all partitions.  Only the number of rows per partition and tree is
    summed up, so a tree may hold any share of the rows.
    """
    keys = (tree, *order)
    placed = durable(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    spans = placed.groupBy(tree, part.alias("its_part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(tree)
    starts = durable(
        spans.select(
            F.col(tree).alias("its_tree"),
            "its_part",
            "first",
            (F.sum("n").over(whole.orderBy("its_part")) - F.col("n")).alias("start"),
            F.sum("n").over(whole).alias("total"),
        )
    )
    return placed.join(broadcast_if_small(starts), (F.col(tree) == F.col("its_tree")) & (part == F.col("its_part"))).select(
        *rows.columns, (F.col("at") - F.col("first") + F.col("start")).alias("position"), "total"
    )


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the digests ``before`` and ``after`` theirs in their run, joined."""
    slot = F.col("position") % FANOUT
    sent = (
        nodes.where("total > 1")
        .select("tree", "position", "total", "digest", F.explode(F.sequence(F.lit(1), F.lit(FANOUT - 1))).alias("shift"))
        .select("tree", "total", "digest", slot.alias("slot"), (F.col("position") - slot + (slot + F.col("shift")) % FANOUT).alias("position"))
        .where("position < total")
    )
    own = F.col("position") % FANOUT
    siblings = sent.groupBy("tree", "position").agg(F.sort_array(F.collect_list(F.struct("slot", "digest"))).alias("others"))

    def joined(side) -> Column:
        chosen = F.filter("others", lambda s: side(s["slot"]))
        return F.coalesce(F.array_join(F.transform(chosen, lambda s: s["digest"]), ""), F.lit(""))

    return nodes.join(siblings, ["tree", "position"], "left").select(
        *nodes.columns, joined(lambda s: s < own).alias("before"), joined(lambda s: s > own).alias("after")
    )


def grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``leaves``, and the top ``digest`` of each ``tree``.

    ``leaves`` has ``tree, position, total, digest`` and maybe more columns.
    """
    levels = []
    level, most = leaves, leaves.agg(F.max("total")).first()[0] or 0
    while True:
        levels.append(durable(_with_siblings(level)))
        if most <= 1:
            break
        level = levels[-1].where(f"total > 1 AND position % {FANOUT} = 0").select(
            "tree",
            (F.col("position") / FANOUT).cast("long").alias("position"),
            F.ceil(F.col("total") / FANOUT).alias("total"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
        )
        most = -(-most // FANOUT)
    tops = levels[0].where("total = 1").select("tree", "digest")
    for level in levels[1:]:
        tops = tops.unionByName(level.where("total = 1").select("tree", "digest"))
    return levels, tops


def hand_down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their ``path``: siblings from their own level up to the root.

    ``above`` has a row for each ``tree`` with the ``path`` that begins over its top, and
    more columns that every leaf gets as well.
    """
    own = F.array(F.struct("before", "after"))
    given = [F.col(c) for c in above.columns if c not in ("tree", "path")]
    parents = None
    for level in reversed(levels):
        found = level.where("total = 1").join(above, "tree").select(*level.columns, "path", *given)
        if parents is not None:
            keys = parents.select("tree", F.col("position").alias("parent"), F.col("path").alias("rest"), *given)
            below = level.where("total > 1").withColumn("parent", (F.col("position") / FANOUT).cast("long"))
            found = found.unionByName(
                below.join(keys, ["tree", "parent"]).select(*level.columns, F.concat(own, "rest").alias("path"), *given)
            )
        parents = found if level is levels[0] else durable(found)
    return parents


def folded(digest: Column, path: Column) -> Column:
    """The root that ``digest`` leads to along ``path``."""
    return F.aggregate(path, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def verify_rows(docs: DataFrame, received_text: Column) -> DataFrame:
    """Leaf, part digest, root and proof of every row, and whether a received copy fits.

    ``received_text`` is the row's text as it came back.  Returns ``doc_id, leaf, subroot,
    root, proof_sha256`` (the digest of all digests in the proof), ``folded_root`` (what the
    received row and the proof lead to) and ``verified``.  Parts are the values of ``lang``,
    NULL first; rows are in order of ``doc_id``, NULL first, and rows with equal ids in order
    of their leaves.  NULL fields differ from empty ones.  Repeated rows are leaves of their
    own.  An empty table gives no rows.  Columns other than :data:`FIELDS` are ignored.
    """
    original = [F.col(f) for f in FIELDS]
    leaf = leaf_digest(*original)
    received = F.when(received_text.eqNullSafe(F.col("text")), F.lit(None)).otherwise(leaf_digest(*original[:-1], received_text))
    hashed = durable(
        docs.select(*FIELDS).select(
            "doc_id",
            F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit("="), "lang")).alias("tree"),
            leaf.alias("digest"),
            received.alias("received"),
        )
    )
    levels, parts = grow(numbered(hashed, "tree", "doc_id", "digest"))
    tops = durable(parts.select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest"))
    top_levels, root = grow(numbered(tops, "tree", "part"))
    over = hand_down(top_levels, root.select("tree", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root")))
    above = durable(over.select(F.col("part").alias("tree"), "path", F.col("digest").alias("subroot"), "root"))
    leaves = hand_down(levels, broadcast_if_small(above, 10_000))
    proof = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    return leaves.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(proof, 256).alias("proof_sha256"),
        folded(F.coalesce("received", "digest"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def lower_cased_third() -> Column:
    """``text`` as after a faulty copy: a third of the rows, chosen by id, lost its capitals."""
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return F.when(chosen, lower_ascii(F.col("text"))).otherwise(F.col("text"))
