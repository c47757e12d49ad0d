"""Market basket analysis: frequent pairs, frequent itemsets and product families.

A basket is the set of distinct products in one order. All counts are exact and basket size is not
capped; candidates are pruned only when they provably cannot reach the threshold.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.baskets import basket_text
from cartcast.operators.combinations import (
    slice_after_position,
    count_cooccurrences,
    explode_and_repartition,
)
from cartcast.operators.graph import connected_components
from cartcast.operators.joins import broadcast_if_small
from cartcast.operators.reshape import union_all
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import materialise, scratch_table

_MAX_EXCLUDED_BASKETS = 32


def _build_baskets(lines: DataFrame) -> DataFrame:
    """Collect the distinct ``products`` of each ``order_id`` into a scratch table."""
    distinct_products = F.collect_set("product_id").alias("products")
    return scratch_table(lines.groupBy("order_id").agg(distinct_products))


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.select("order_id", F.explode("products").alias("product_id"))


def _sort_items_by_support(
    basket_items: DataFrame, product_counts: DataFrame
) -> DataFrame:
    """Return each basket as the parallel arrays ``items`` and ``supports``, by ascending support.

    Only products in ``product_counts`` are kept, and baskets left with fewer than two are dropped.
    """
    return (
        basket_items.join(product_counts, "product_id")
        .groupBy("order_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("baskets", "product_id"))).alias(
                "sorted"
            )
        )
        .where("size(sorted) > 1")
        .selectExpr("sorted.product_id AS items", "sorted.baskets AS supports")
    )


def find_frequent_pairs(
    baskets: DataFrame, min_together: int, min_overlap: float = 0.0
) -> DataFrame:
    """Find the product pairs that meet the co-occurrence and Jaccard similarity thresholds.

    Three optimisations prune most candidates without changing the result. Infrequent products are
    filtered out first. A product is not paired with one whose support is too much higher to reach
    ``min_overlap``. And since a frequent pair occurs in at least ``min_together`` baskets, the few
    largest baskets are never expanded into pairs; a bitmask adds their counts to the candidates
    generated from the other baskets.

    Args:
        baskets: One row per ``order_id`` with its distinct ``products``. Scanned several times.
        min_together: Minimum number of baskets containing both products.
        min_overlap: Minimum ratio of baskets containing both products to those containing either.

    Returns:
        ``product_a``, ``product_b``, ``together``, ``baskets_a`` and ``baskets_b``, where
        ``product_a < product_b``.
    """
    basket_items = _explode_baskets(baskets)
    sizes = baskets.selectExpr("order_id", "size(products) AS n").orderBy(
        F.desc("n"), "order_id"
    )
    largest_order_ids = [
        row.order_id for row in sizes.take(min(min_together - 1, _MAX_EXCLUDED_BASKETS))
    ]
    is_large = F.col("order_id").isin(largest_order_ids)
    frequent_products = broadcast_if_small(
        basket_items.groupBy("product_id")
        .agg(
            F.count("*").alias("baskets"),
            F.expr(_membership_bitmask_expr(largest_order_ids)).alias("large"),
        )
        .where(F.col("baskets") >= min_together)
    )
    anchors = explode_and_repartition(
        _sort_items_by_support(basket_items.where(~is_large), frequent_products),
        "items",
    )
    partners = slice_after_position("items")
    if min_overlap:
        last_position = (
            f"size(filter(supports, n -> supports[place - 1] / n >= {min_overlap!r}D))"
        )
        partners = F.expr(f"slice(items, place + 1, {last_position} - place)")

    def products_with_suffix(suffix: str) -> DataFrame:
        return frequent_products.toDF(
            f"product_{suffix}", f"baskets_{suffix}", f"large_{suffix}"
        )

    return (
        count_cooccurrences(anchors, partners)
        .withColumn("product_a", F.least("item", "partner"))
        .withColumn("product_b", F.greatest("item", "partner"))
        .join(products_with_suffix("a"), "product_a")
        .join(products_with_suffix("b"), "product_b")
        .withColumn("together", F.expr("n + bit_count(large_a & large_b)"))
        .where(F.col("together") >= min_together)
        .where(F.expr("together / (baskets_a + baskets_b - together)") >= min_overlap)
        .select("product_a", "product_b", "together", "baskets_a", "baskets_b")
    )


def _membership_bitmask_expr(order_ids: list[int]) -> str:
    """Build a SQL aggregate that sets one bit for each of ``order_ids`` present in the group."""
    bits = [
        f"if(order_id = {order_id}L, {1 << i}L, 0L)"
        for i, order_id in enumerate(order_ids)
    ]
    return f"bit_or({' | '.join(bits) or '0L'})"


def mine_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return every ``itemset`` (an array) in at least ``min_baskets`` baskets, with ``n_baskets``.

    Itemsets grow by one product per pass. Each occurrence of a frequent itemset keeps as
    candidates only those higher-support products in its basket that were frequent extensions of
    its parent, so the occurrences shrink quickly and no task has to hold an FP-tree in memory.
    """
    frequent_products = materialise(
        basket_items.groupBy("product_id")
        .agg(F.count("*").alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )
    itemsets_by_size = [
        frequent_products.selectExpr(
            "array(product_id) AS itemset", "baskets AS n_baskets"
        )
    ]
    occurrences = _sort_items_by_support(
        basket_items, broadcast_if_small(frequent_products, frequent_products.count())
    ).selectExpr("cast(array() AS array<bigint>) AS itemset", "items")
    while True:
        prefixes = materialise(
            explode_and_repartition(occurrences, "items")
            .where("place < size(items)")
            .select(
                F.array_append("itemset", F.col("item")).alias("item"),
                slice_after_position("items").alias("items"),
            )
        )
        frequent_counts = materialise(
            count_cooccurrences(prefixes, "items").where(F.col("n") >= min_baskets)
        )
        n_frequent = frequent_counts.count()
        if not n_frequent:
            return union_all(itemsets_by_size)
        itemsets_by_size.append(
            frequent_counts.selectExpr(
                "array_append(item, partner) AS itemset", "n AS n_baskets"
            )
        )
        extensions = (
            frequent_counts.groupBy("item")
            .agg(F.collect_list("partner").alias("frequent"))
            .where("size(frequent) > 1")
        )
        occurrences = (
            prefixes.where("size(items) > 1")
            .join(broadcast_if_small(extensions, n_frequent), "item")
            .selectExpr("item AS itemset", "array_intersect(items, frequent) AS items")
            .where("size(items) > 1")
        )


def product_pair_lift(
    spark: SparkSession, source: Source, min_together: int = 5
) -> DataFrame:
    """Compute lift and confidence in both directions for products frequently bought together."""
    baskets = _build_baskets(InputTables(spark, source).prior_lines)
    together, baskets_a, baskets_b = (
        F.col(name).cast("double") for name in ("together", "baskets_a", "baskets_b")
    )
    return find_frequent_pairs(baskets, min_together).withColumns(
        {
            "confidence_a_to_b": together / baskets_a,
            "confidence_b_to_a": together / baskets_b,
            "lift": together * baskets.count() / (baskets_a * baskets_b),
        }
    )


def frequent_itemsets(
    spark: SparkSession,
    source: Source,
    min_baskets: int = 20,
    min_support: float = 0.001,
) -> DataFrame:
    """Find all itemsets that meet both the ``min_baskets`` count and the ``min_support`` ratio."""
    baskets = _build_baskets(InputTables(spark, source).prior_lines)
    total_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))
    return mine_frequent_itemsets(_explode_baskets(baskets), min_count).select(
        basket_text(F.col("itemset")).alias("itemset"),
        F.size("itemset").alias("n_items"),
        "n_baskets",
        F.try_divide("n_baskets", F.lit(total_baskets)).alias("support"),
    )


def product_families(
    spark: SparkSession, source: Source, min_together: int = 5, min_overlap: float = 0.1
) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_together`` baskets with a Jaccard
    similarity of at least ``min_overlap``. A family's id is its smallest product id.
    """
    pairs = find_frequent_pairs(
        _build_baskets(InputTables(spark, source).prior_lines),
        min_together,
        min_overlap,
    )
    edges = materialise(pairs.selectExpr("product_a AS src", "product_b AS dst"))
    components = connected_components(edges)
    family_sizes = components.groupBy("component").agg(
        F.count("*").alias("family_size")
    )
    degrees = (
        edges.selectExpr("explode(array(src, dst)) AS node").groupBy("node").count()
    )
    return (
        components.join(degrees, "node")
        .join(broadcast_if_small(family_sizes), "component")
        .selectExpr(
            "node AS product_id",
            "component AS family_id",
            "family_size",
            "count AS links",
        )
    )
