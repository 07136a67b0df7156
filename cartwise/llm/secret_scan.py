"""Secrets in texts, judged by how widely their values are copied.

Three kinds of spans always count: values assigned to a name like ``password``,
cloud access keys and long hexadecimal strings.  Other long mixed strings are
only candidates.  The values of all of them are hashed and counted over the whole
corpus by distinct owners and texts: a value that many owners or many different texts
have is a copied example, one that stays with few of both looks like a live credential.
Candidates that look live are added as spans of kind ``owned``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.lineage import broadcast_if_small, durable
from cartwise.llm.text_columns import bind

#: Kinds in the order in which spans with one start are listed, and their patterns.
KINDS = ("assign", "access", "hex", "owned")
ASSIGN = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LONG = r"[A-Za-z0-9+/_-]{20,}"
SHORTEST_ASSIGNED = 12
#: A value that more owners than this have is a copied example.
MOST_OWNERS = 2
#: So is a value in more different texts than this, even if they all have one owner.
MOST_TEXTS = 5
#: Matches of a text that are listed at a time, so that long lists are not copied for each.
BLOCK = 256

_SPAN = "array<struct<start:int,kind:int,stop:int,value:bigint>>"


def _no_spans() -> Column:
    return F.array().cast(_SPAN)


def _spans(text: Column, pattern: str, kind: int, keep) -> Column:
    """Matches of ``pattern`` with their places, from the text between the matches.

    ``keep`` takes a match and says whether it counts.  Places are code points.
    """

    def place(found: Column, between: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            begin = state["at"] + F.length(between[i])
            end = begin + F.length(found[i])
            value = F.xxhash64(F.regexp_extract(found[i], ASSIGN, 1) if kind == 0 else found[i])
            span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("stop"), value.alias("value"))
            spans = F.when(keep(found[i]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            return F.struct(end.alias("at"), spans.cast(_SPAN).alias("spans"))

        def add_block(state: Column, first: Column) -> Column:
            places = F.sequence(first, F.least(first + BLOCK, F.size(found)) - 1)
            listed = F.aggregate(places, F.struct(state["at"].alias("at"), _no_spans().alias("spans")), add)
            return bind(listed, lambda s: F.struct(s["at"].alias("at"), F.concat(state["blocks"], F.array(s["spans"])).alias("blocks")))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("blocks"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1, F.lit(BLOCK)), start, add_block, lambda s: F.flatten(s["blocks"]))

    located = bind(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: bind(F.split(text, pattern, -1), lambda between: place(found, between)),
    )
    return F.when(text.rlike(pattern), located).otherwise(_no_spans())


def base_spans(text: Column) -> Column:
    """Spans of the three certain kinds, leftmost and without overlap within a kind."""
    always = lambda found: F.lit(True)
    return F.concat(
        _spans(text, ASSIGN, 0, lambda found: F.length(F.regexp_extract(found, ASSIGN, 1)) >= SHORTEST_ASSIGNED),
        _spans(text, ACCESS, 1, always),
        _spans(text, HEX, 2, always),
    )


def candidate_spans(text: Column) -> Column:
    """Long strings that mix digits, capitals and small letters."""
    mixed = lambda found: found.rlike("[0-9]") & found.rlike("[A-Z]") & found.rlike("[a-z]")
    return _spans(text, LONG, 3, mixed)


def _listing(spans: Column) -> Column:
    """``kind:start:end`` of the spans by start, then kind, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ","
    )


def scan_secrets(
    docs: DataFrame, owner: str = "source", most_owners: int = MOST_OWNERS, most_texts: int = MOST_TEXTS
) -> DataFrame:
    """One row per row of ``docs`` with its secrets.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_owned,
    n_copied, live``: counts of the certain kinds, a digest of their listing, the
    listing of all spans, the number of added spans, the number of certain spans
    whose value is a copied example, and the other spans as an array.  A NULL text is
    empty; a NULL owner is an owner of its own.  A copy of a text has the same
    spans and adds at most an owner.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    read = durable(
        docs.select("doc_id", F.col(owner).alias("owner"), text.alias("text")).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "owner",
            F.xxhash64("text").alias("copy_of"),
            base_spans(F.col("text")).alias("base"),
            candidate_spans(F.col("text")).alias("more"),
        )
    )
    free = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["stop"]) & (m["start"] < b["stop"])))
    spans = read.select("row", "owner", "copy_of", F.explode(F.concat("base", free)).alias("span"))
    # Distinct owners and texts are grouped first and counted then, so a value in many spreads over tasks.
    held = (
        spans.groupBy(F.col("span.value").alias("value"))
        .agg(F.count_distinct(F.struct("owner")).alias("owners"), F.count_distinct("copy_of").alias("texts"))
        .where((F.col("owners") <= most_owners) & (F.col("texts") <= most_texts))
        .select("value", F.lit(True).alias("live"))
    )
    judged = (
        spans.withColumn("value", F.col("span.value"))
        .join(broadcast_if_small(durable(held)), "value", "left")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("live"), F.col("span")))).alias("live"),
            F.count_if(F.col("live").isNull() & (F.col("span.kind") < 3)).alias("n_copied"),
        )
    )
    live = F.coalesce("live", _no_spans())
    owned = F.filter(live, lambda s: s["kind"] == 3)
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return (
        read.join(judged, "row", "left")
        .select(
            "doc_id",
            count(0).alias("n_assign"),
            count(1).alias("n_access"),
            count(2).alias("n_hex"),
            F.sha2(_listing(F.col("base")), 256).alias("base_sha256"),
            _listing(F.concat("base", owned)).alias("spans"),
            F.size(owned).cast("long").alias("n_owned"),
            F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
            live.alias("live"),
        )
    )


def masked(text: Column, spans: Column, by: str = "[secret]") -> Column:
    """``text`` with each of the sorted ``spans`` replaced; overlapping ones as one."""

    def replace(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], between, F.lit(by))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["stop"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, replace, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
