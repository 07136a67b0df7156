"""URL verdicts from host rules and a large list of blocked addresses.

Rules are few and become one expression.  The list may hold billions of
addresses: a blocked Bloom filter, built and probed with bitwise SQL functions,
lets only possible hits through to an exact hash join with the list, which
removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.lineage import broadcast_if_small, durable
from cartwise.llm.text_columns import lower_ascii

#: Addresses for each 512-bit block, about 16 bits each: one bit of each of 8 words is set.
ADDRESSES_PER_BLOCK = 32
WORDS = 8
#: Filter blocks (80 bytes each) that are broadcast at most.
BROADCAST_BLOCKS = 250_000

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """``verdict`` for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """Lower-case host after the first ``://``; empty if there is none or ``url`` is NULL."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, _PARTS, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """Path after the host, up to the query or fragment; empty as for :func:`host_of`."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """The address without what does not choose the page.

    Drops scheme, letter case of the host, ``www.``, the default port, the
    fragment, ``utm_`` and ``ref`` parameters and a closing slash.  NULL without ``://``.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.rlike(r"^(utm_[^=]*|ref)(=|$)") & (p != "")), "&")
    host = F.regexp_replace(host_of(url), r"^www\.|:(80|443)$", "")
    address = F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))
    return F.when(F.contains(url, F.lit("://")), address)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits; NULL if none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def _block(address: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(address, F.lit(1)), F.lit(blocks))


def _bits(address: Column) -> list[Column]:
    """The bit that ``address`` has in each word of its block."""
    number = F.xxhash64(address)
    one = F.lit(1).cast("long")
    return [
        F.call_function("shiftleft", one, F.shiftrightunsigned(number, 6 * k).bitwiseAND(63).cast("int"))
        for k in range(WORDS)
    ]


def bloom_filter(addresses: DataFrame, blocks: int) -> DataFrame:
    """``block, w0 .. w7``: the filter of column ``address``, one row per used block."""
    bits = [bit.alias(f"bit{k}") for k, bit in enumerate(_bits(F.col("address")))]
    return (
        addresses.select(_block(F.col("address"), blocks).alias("block"), *bits)
        .groupBy("block")
        .agg(*(F.bit_or(f"bit{k}").alias(f"w{k}") for k in range(WORDS)))
    )


def judge_urls(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict, listed`` for every row of ``pages``.

    ``listed`` has a column ``url`` of blocked addresses.  The longest rule that
    fits decides; without one, a listed address is blocked and any other
    allowed.  URLs that are NULL or lack ``://`` have an empty host and path and
    are allowed.  Repeated pages and repeated list entries change nothing; other
    columns are ignored.
    """
    addresses = durable(listed.select(canonical_url(F.col("url")).alias("address")).dropna().distinct())
    blocks = max(1, -(-addresses.count() // ADDRESSES_PER_BLOCK))
    bloom = broadcast_if_small(durable(bloom_filter(addresses, blocks)), BROADCAST_BLOCKS)

    read = pages.select("page_id", "url", canonical_url(F.col("url")).alias("address"))
    hit = F.lit(True)
    for k, bit in enumerate(_bits(F.col("address"))):
        hit &= F.col(f"w{k}").bitwiseAND(bit) != 0
    probed = (
        read.withColumn("block", _block(F.col("address"), blocks))
        .join(bloom, "block", "left")
        .select("page_id", "url", "address", F.coalesce(hit & F.col("address").isNotNull(), F.lit(False)).alias("possible"))
    )
    exact = broadcast_if_small(addresses).hint("shuffle_hash").withColumn("on_list", F.lit(True))
    sure = probed.where("possible").join(exact, "address", "left").select("page_id", "url", F.coalesce("on_list", F.lit(False)).alias("listed"))
    rest = probed.where("NOT possible").select("page_id", "url", F.lit(False).alias("listed"))
    found = sure.unionByName(rest).select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "listed")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    otherwise = F.when(F.col("listed"), "block").otherwise("allow")
    return found.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, otherwise).alias("verdict"), "listed")
