"""Basket analysis: order baskets, size distributions and product co-occurrence.

A basket is the set of distinct product ids of one order id, leaving out
leaked header rows and NULL products.  Pair counting prunes first: a pair
can only reach ``min_orders`` baskets if both products do, so baskets are
cut down to frequent products before pairs are made (the Apriori property).
Pairs are made inside each sorted basket and combined map-side before their
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.functions import sketches
from cartwise.functions.casts import is_header
from cartwise.functions.partitions import by_rows, tasks_for

#: Products of a basket whose pairs one row makes.
PAIR_BLOCK = 64
#: Most products that are sent to every executor with their numbers.
BROADCAST_PRODUCTS = 500_000

cloudpickle.register_pickle_by_value(sketches)


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) rows of real lines."""
    real = lines.where(~is_header("order_id", "order_id") & F.col("product_id").isNotNull())
    return by_rows(real.select("order_id", "product_id"), "order_id").distinct()


def order_baskets(lines: DataFrame) -> DataFrame:
    """Each order's distinct products as a list sorted as text, with its size."""
    return (
        basket_items(lines)
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("product_id")).alias("products"))
        .withColumn("n_products", F.size("products"))
    )


def _basket_sizes(lines: DataFrame) -> DataFrame:
    return (
        lines.where(~is_header("order_id", "order_id"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("basket_size"))
    )


def order_size_histogram(lines: DataFrame) -> DataFrame:
    """How many orders have each number of lines (repeated lines count)."""
    return _basket_sizes(lines).groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"))


def basket_size_quantiles_approx(
    lines: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of basket size from one mergeable summary."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    return (
        _basket_sizes(lines)
        .agg(F.percentile_approx("basket_size", list(quantiles), accuracy).alias("v"))
        .select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("basket_size"))).alias("z"))
        .select(
            F.col("z.q").cast("double").alias("q"),
            F.col("z.basket_size").cast("bigint").alias("basket_size"),
        )
    )


def _frequent_items(items: DataFrame, min_orders: int) -> DataFrame:
    return (
        items.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def _numbered_products(lines: DataFrame, min_orders: int) -> DataFrame:
    """``product_id, number`` of the products on at least ``min_orders`` lines.

    No other product can be in so many baskets.  The numbers are checkpointed, as they
    would change if they were given again.
    """
    products = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= min_orders)
    return products.select("product_id", F.monotonically_increasing_id().alias("number")).checkpoint()


def _pair_counts(lines: DataFrame, min_orders: int) -> DataFrame:
    """Pairs ``product_a < product_b`` by number of baskets.

    Products are numbered, so that baskets and pairs are short to move and to count,
    and only the pairs that are returned get their names back.  A basket is expanded in
    blocks of :data:`PAIR_BLOCK` products, each paired with the products that follow it,
    so a huge basket never stands as one list of pairs.  The blocks are dealt out before
    that, so its pairs are made in many tasks.  Lines without an order id share no basket.
    """
    real = lines.where(~is_header("order_id", "order_id")).where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id")
    products = _numbered_products(real, min_orders)
    known = F.broadcast(products) if products.count() <= BROADCAST_PRODUCTS else products
    tasks = tasks_for(real)
    baskets = (
        real.join(known, "product_id")
        .select("order_id", "number")
        .repartition(tasks, "order_id")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("number")).alias("ps"))
        .where(F.size("ps") > 1)
    )
    blocks = baskets.select("order_id", "ps", F.explode(F.sequence(F.lit(0), F.floor((F.size("ps") - 1) / PAIR_BLOCK).cast("int"))).alias("b")).repartition(tasks, "order_id", "b")
    left = F.slice("ps", F.col("b") * PAIR_BLOCK + 1, PAIR_BLOCK)
    pairs = (
        blocks.select("ps", "b", F.posexplode(left).alias("i", "one"))
        .select("one", F.explode(F.slice("ps", F.col("b") * PAIR_BLOCK + F.col("i") + 2, F.size("ps"))).alias("other"))
        .groupBy("one", "other")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    names = [known.select(F.col("number").alias(end), F.col("product_id").alias(f"{end}_id")) for end in ("one", "other")]
    return pairs.join(names[0], "one").join(names[1], "other").select(
        F.least("one_id", "other_id").alias("product_a"), F.greatest("one_id", "other_id").alias("product_b"), "orders"
    )


def product_pair_cooccurrence(lines: DataFrame, min_orders: int = 10) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` baskets."""
    return _pair_counts(lines, min_orders)


def lift(together: Column, baskets: Column, a: Column, b: Column) -> Column:
    """How much likelier two products meet than by chance; in doubles, as products of counts overflow."""
    return together.cast("double") * baskets.cast("double") / (a.cast("double") * b.cast("double"))


def product_pair_rules(lines: DataFrame, min_orders: int = 10) -> DataFrame:
    """Rules a -> b with support, confidence and lift, both directions.

    The basket count enters as a scalar subquery; item counts are joined
    from the per-product aggregate, one row per frequent product.
    """
    items = basket_items(lines)
    frequent = _frequent_items(items, min_orders)
    pairs = _pair_counts(lines, min_orders)
    baskets = items.select(F.count_distinct("order_id")).scalar()
    ways = F.array(
        *(F.struct(F.col(x).alias("from"), F.col(y).alias("to")) for x, y in (("product_a", "product_b"), ("product_b", "product_a")))
    )
    both = pairs.select("orders", F.inline(ways).alias("antecedent", "consequent"))
    n_a = frequent.select(F.col("product_id").alias("antecedent"), F.col("orders").alias("n_a"))
    n_b = frequent.select(F.col("product_id").alias("consequent"), F.col("orders").alias("n_b"))
    return (
        both.join(n_a, "antecedent")
        .join(n_b, "consequent")
        .select(
            "antecedent",
            "consequent",
            "orders",
            (F.col("orders") / baskets).alias("support"),
            (F.col("orders") / F.col("n_a")).alias("confidence"),
            lift(F.col("orders"), baskets, F.col("n_a"), F.col("n_b")).alias("lift"),
        )
    )


def frequent_product_sets(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """All product sets in at least ``min_support`` of baskets, any size.

    Spark's parallel FP-growth ships each basket's frequent-item prefixes to
    item groups and grows a local tree per group, so it never enumerates
    the subsets of a basket.  It goes through the baskets several times, the last
    time for the sets themselves, so the baskets are kept until those are saved.
    """
    baskets = order_baskets(lines).select(F.col("products").alias("items")).persist()
    try:
        model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
        return model.freqItemsets.select(
            F.sort_array("items").alias("items"),
            F.size("items").alias("size"),
            F.col("freq").cast("bigint").alias("orders"),
        ).checkpoint()
    finally:
        baskets.unpersist()


_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("counted", T.LongType()),
        T.StructField("lines", T.LongType()),
    ]
)


def _misra_gries_partitions(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            ids = batch["product_id"]
            seen += len(ids)
            summary = sketches.misra_gries_merge(summary, ids.value_counts(), k)
        rows = pd.DataFrame(
            {"product_id": summary.index.astype(object), "counted": summary.values, "lines": None}
        )
        total = pd.DataFrame({"product_id": [None], "counted": [0], "lines": [seen]})
        yield pd.concat([rows, total], ignore_index=True)

    return summarize


def top_products_heavy_hitters(
    lines: DataFrame, share: float = 0.01, counters: int = 2000
) -> DataFrame:
    """Products with about ``share`` of all lines or more, in one bounded-memory pass.

    Each task keeps a Misra-Gries summary of ``counters`` entries, and the
    summaries are summed per product.  Estimates fall short of the true
    count by at most ``L / (counters + 1)`` lines, so products are reported
    from ``share - 1 / (2 * counters)`` of the ``L`` lines up, which keeps
    every product at ``share + 0.001`` and none below ``share - 0.001``.
    """
    real = lines.where(~is_header("order_id", "order_id") & F.col("product_id").isNotNull())
    summaries = real.select("product_id").mapInPandas(_misra_gries_partitions(counters), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("product_id").agg(
        F.sum("counted").alias("lines_est"), F.sum("lines").alias("lines")
    )
    # The summaries also carry the number of lines; the window runs over their few rows,
    # so the table is read once.
    total = F.sum("lines").over(Window.partitionBy(F.lit(0)))
    threshold = share - 1.0 / (2 * counters)
    return (
        merged.withColumn("total", total)
        .where(F.col("product_id").isNotNull() & (F.col("lines_est") >= F.col("total") * threshold))
        .select("product_id", "lines_est", (F.col("lines_est") / F.col("total")).alias("share"))
    )


# Reference SQL (DuckDB) for the exact reports above.
_BASKET_ITEMS_SQL = """
SELECT DISTINCT order_id, product_id FROM order_lines
WHERE order_id <> 'order_id' AND product_id IS NOT NULL
"""

ORDER_BASKETS_SQL = f"""
SELECT order_id, list_sort(list(product_id)) AS products, count(*)::INT AS n_products
FROM ({_BASKET_ITEMS_SQL}) GROUP BY order_id
"""

ORDER_SIZE_HISTOGRAM_SQL = """
SELECT basket_size, count(*) AS orders
FROM (SELECT order_id, count(*) AS basket_size FROM order_lines
      WHERE order_id <> 'order_id' GROUP BY order_id)
GROUP BY basket_size
"""

PRODUCT_PAIR_COOCCURRENCE_SQL = f"""
WITH b AS ({_BASKET_ITEMS_SQL})
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 10
"""

PRODUCT_PAIR_RULES_SQL = f"""
WITH b AS ({_BASKET_ITEMS_SQL}),
     n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
     t AS (SELECT count(DISTINCT order_id) AS total FROM b),
     p AS (SELECT x.product_id AS antecedent, y.product_id AS consequent, count(*) AS orders
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
           GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT antecedent, consequent, orders, orders / total AS support, orders / na.n AS confidence,
       orders * total / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.product_id = antecedent JOIN n nb ON nb.product_id = consequent, t
"""
