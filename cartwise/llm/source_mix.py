"""Mixing documents of several sources to target weights.

Every source gets a target in words.  Its documents enter the mix in certain
whole copies first; Pareto order sampling then picks which of them enter once
more: each has a probability of inclusion, documents are ranked by random odds
divided by the odds of that probability, and the first ones that fill the rest of
the target are taken.  The sample has a fixed size in words and unequal
probabilities, and is the same on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.lineage import broadcast_if_small, durable
from cartwise.llm.text_columns import word_count

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Steps of the ranking that are summed before single documents are looked at.
RANK_BINS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from rows ``source, size``.

    Sources in code point order, NULL last, have the weights in turn and share
    the words of all sources.  No target exceeds ``most_copies`` times its
    source; what is above is shared again by weight.  That is
    ``least(cap, level * weight)`` with the level at which the targets use all
    words: with the sources that reach their caps soonest taken out one by one,
    the level left for the others rises until only uncapped ones remain, so it is
    the highest of these levels.  The windows run over one row per source.
    """
    turn = F.array(*(F.lit(w) for w in weights))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    )
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(ordered))
        .withColumn("weight", turn[F.pmod(F.col("place") - 1, F.lit(len(weights)))])
        .withColumn("cap", most_copies * F.col("source_size"))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def _highest_level(whole: Column, cap: str, weight: str, group: list[str], order: str) -> Column:
    """The level at which all ``least(cap, level * weight)`` of a group add up to ``whole``."""
    by_need = Window.partitionBy(*group).orderBy(F.col(cap) / F.col(weight), order)
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    left = whole - F.coalesce(F.sum(cap).over(earlier), F.lit(0))
    return left / (F.sum(weight).over(Window.partitionBy(*group)) - F.coalesce(F.sum(weight).over(earlier), F.lit(0)))


def _plan(sized: DataFrame, weights: Sequence[int], most_copies: int) -> DataFrame:
    """For each source its target, whole copies, the ``rest`` in words, and the ``level`` of inclusion.

    A document enters once more with probability ``least(1, level * preference)``, so that the
    expected words are the rest.  Preferences are whole numbers, a few dozen for a source.
    """
    share = F.col("target") / F.greatest("source_size", F.lit(1))
    targets = (
        source_targets(sized.select("source", "size"), weights, most_copies)
        .withColumn("whole", F.least(F.floor(share + 1e-9), F.lit(most_copies)).cast("long"))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    )
    classes = sized.where("size > 0").groupBy(F.col("source").alias("s"), "preference").agg(F.sum("size").alias("words"))
    spread = targets.join(classes, F.col("source").eqNullSafe(F.col("s")), "left").withColumn("pull", F.col("words") * F.col("preference"))
    level = _highest_level(F.col("rest"), "words", "pull", ["source"], "preference")
    return durable(
        spread.withColumn("level", level)
        .groupBy("source", "source_size", "target", "whole", "rest")
        .agg(F.coalesce(F.max("level"), F.lit(0.0)).alias("level"))
        .withColumnRenamed("source", "s")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 7
) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies, inclusion`` for every row of ``docs``.

    ``size`` is the number of words, ``copies`` how often the mix takes the
    document, and ``taken`` the words that makes.  ``inclusion`` is the probability
    that it is taken once more than its source's whole copies; it grows with the
    logarithm of the size, so that one-line texts are repeated less.  A source's
    taken words differ from its target by half a document at most.  Texts that are
    NULL or blank have size 0 and take no words; a NULL source is a source of its
    own.  Rows that repeat an id are ranked as documents of their own.  Other
    columns are ignored.
    """
    number = F.xxhash64("doc_id", "text", F.lit(seed))
    chance = (F.shiftrightunsigned(number, 11).cast("double") + 0.5) / float(1 << 53)
    read = durable(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), chance.alias("chance"), number.alias("tie"))
        .withColumn("preference", F.floor(F.log2(F.col("size") + 2.0)))
    )
    plan = broadcast_if_small(_plan(read, weights, most_copies))
    odds = lambda p: p / (1 - p)
    inclusion = F.least(F.lit(1.0), F.col("level") * F.col("preference"))
    rank = F.when(F.col("inclusion") >= 1, 0.0).when(F.col("inclusion") > 0, odds(F.col("chance")) / odds(F.col("inclusion"))).otherwise(float("inf"))
    ranked = (
        read.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("inclusion", inclusion)
        .withColumn("rank", rank)
        .withColumn("bin", F.when(F.col("rank") < float("inf"), F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BINS)).otherwise(RANK_BINS).cast("int"))
    )
    bins = ranked.groupBy("source", "rest", "bin").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(
        Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    )
    cut = (
        bins.withColumn("before", F.coalesce(before, F.lit(0)))
        .where("before <= rest")
        .groupBy(F.col("source").alias("s"))
        .agg(F.max(F.struct("before", "bin")).alias("last"))
        .select("s", F.col("last.bin").alias("cut_bin"), F.col("last.before").alias("filled"))
    )
    placed = ranked.join(broadcast_if_small(durable(cut)), F.col("source").eqNullSafe(F.col("s")))
    in_bin = Window.partitionBy("source", "bin").orderBy("rank", "tie").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("filled") + F.coalesce(F.sum("size").over(in_bin), F.lit(0)) + F.col("size") / 2
    at_cut = placed.where("bin = cut_bin").withColumn("once_more", (reached <= F.col("rest")).cast("long"))
    others = placed.where("bin <> cut_bin").withColumn("once_more", (F.col("bin") < F.col("cut_bin")).cast("long"))
    copies = F.least(F.col("whole") + F.col("once_more"), F.lit(most_copies))
    return (
        at_cut.unionByName(others)
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "inclusion")
    )
