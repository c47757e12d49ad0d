"""Sequence analysis: add-to-cart transitions and substitutions between consecutive baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.baskets import products_where
from cartcast.history.timeline import ORDER_SEQUENCE, busy_users
from cartcast.operators.combinations import count_cooccurrences, explode_and_repartition
from cartcast.operators.graph import page_rank
from cartcast.operators.ranking import top_k
from cartcast.operators.reshape import sum_by_key
from cartcast.operators.scans import detect_hot_keys, add_window_columns
from cartcast.sources.schemas import ORDER_PRODUCT_KEYS
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import materialise


def count_cart_transitions(lines: DataFrame) -> DataFrame:
    """Count how often (``weight``) ``dst`` was added to a cart directly after ``src``.

    A null ``dst`` means that ``src`` was the last product in the cart.
    """
    cart_positions = lines.groupBy(*ORDER_PRODUCT_KEYS).agg(
        F.min("add_to_cart_order").alias("position")
    )
    transitions = add_window_columns(
        cart_positions,
        ["order_id"],
        ["position", "product_id"],
        following={"dst": "product_id"},
        hot=detect_hot_keys(lines, "order_id"),
    )
    return transitions.groupBy(F.col("product_id").alias("src"), "dst").agg(
        F.count("*").alias("weight")
    )


def diff_consecutive_baskets(
    lines: DataFrame, orders: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the catalogue products ``dropped`` and ``added`` between a user's consecutive baskets.

    ``aisles`` lists the aisles common to both baskets, the only ones where a substitution can occur.
    """
    baskets = (
        lines.join(categories, "product_id", "left")
        .groupBy("order_id")
        .agg(
            products_where(F.col("aisle_id").isNotNull()).alias("products"),
            F.collect_set("aisle_id").alias("aisles"),
        )
        .join(orders.select("user_id", *ORDER_SEQUENCE), "order_id")
    )
    lead_columns = {"next_products": "products", "next_aisles": "aisles"}
    basket_pairs = add_window_columns(
        baskets,
        ["user_id"],
        ORDER_SEQUENCE,
        following=lead_columns,
        hot=busy_users(orders),
    )
    return basket_pairs.where("next_products IS NOT NULL").selectExpr(
        "order_id",
        "array_except(products, next_products) AS dropped",
        "array_except(next_products, products) AS added",
        "array_intersect(aisles, next_aisles) AS aisles",
    )


def count_substitutions(basket_diffs: DataFrame, categories: DataFrame) -> DataFrame:
    """Count how often (``n``) ``partner`` was added when ``item`` was dropped from the same aisle."""
    diffs_by_aisle = (
        basket_diffs.selectExpr(
            "*", "stack(2, true, dropped, false, added) AS (is_dropped, changed)"
        )
        .withColumn("product_id", F.explode("changed"))
        .join(categories, "product_id")
        .where("array_contains(aisles, aisle_id)")
        .groupBy("order_id", "aisle_id")
        .agg(
            F.expr(
                "sort_array(collect_list(if(is_dropped, product_id, NULL))) AS dropped"
            ),
            F.expr(
                "sort_array(collect_list(if(is_dropped, NULL, product_id))) AS added"
            ),
        )
    )
    return count_cooccurrences(
        explode_and_repartition(diffs_by_aisle.where("size(added) > 0"), "dropped"),
        "added",
    )


def cart_flow_rank(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the graph of add-to-cart transitions.

    Edges lead from each product to the next one added, so a high rank marks a product that many
    add-to-cart sequences pass through.
    """
    transitions = materialise(
        count_cart_transitions(InputTables(spark, source).prior_lines)
    )
    edges = transitions.where("dst IS NOT NULL")
    ranks = page_rank(transitions.selectExpr("src AS node").distinct(), edges, damping)
    in_weights = edges.selectExpr("dst AS node", "weight AS in_weight")
    out_weights = transitions.selectExpr(
        "src AS node", "if(dst IS NULL, 0, weight) AS out_weight"
    )
    return (
        sum_by_key([in_weights, out_weights], ["node"], ["in_weight", "out_weight"])
        .join(ranks, "node")
        .withColumnsRenamed({"node": "product_id", "rank": "flow_rank"})
    )


def product_substitutes(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Find the top ``k`` same-aisle products added when a product is not reordered."""
    tables = InputTables(spark, source)
    basket_diffs = materialise(
        diff_consecutive_baskets(tables.prior_lines, tables.orders, tables.categories)
    )
    drop_counts = (
        basket_diffs.select(F.explode("dropped").alias("item")).groupBy("item").count()
    )
    substitution_counts = count_substitutions(basket_diffs, tables.categories)
    return (
        top_k(substitution_counts, ["item"], [F.desc("n"), "partner"], k)
        .join(drop_counts, "item")
        .selectExpr(
            "item AS product_id",
            "rank AS substitute_rank",
            "partner AS substitute_id",
            "n AS swaps",
            "count AS drops",
            "n / count AS swap_rate",
        )
    )
