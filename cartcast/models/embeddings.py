"""Product embeddings learnt from baskets, as finer-grained features than aisle and department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.features.holdout import SEED
from cartcast.models.factors import factorise, add_sequential_id
from cartcast.operators.joins import broadcast_if_small
from cartcast.sources.schemas import ORDER_PRODUCT_KEYS
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import materialise

_CONFIDENCE = 40.0


def count_cart_cooccurrences(cart_items_df: DataFrame, window: int) -> DataFrame:
    """Count the carts in which products ``user`` and ``item`` are at most ``window`` items apart.

    ``cart_items_df`` holds each order's distinct products as ``id``, with their ``position``. A
    product co-occurs with itself, and the number of pairs is linear in the cart size. Each pair is
    counted in one direction and then mirrored. Returns ``user``, ``item`` and ``count``.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "id")))["id"]
    neighbours_expr = f"slice(cart, place + 1, {window} + 1)"
    return (
        cart_items_df.groupBy("order_id")
        .agg(ordered_ids.alias("cart"))
        .selectExpr(
            f"inline(transform(cart, (id, place) -> struct(id, {neighbours_expr} AS near)))"
        )
        .select("id", F.explode("near").alias("other"))
        .groupBy(
            F.least("id", "other").alias("low"), F.greatest("id", "other").alias("high")
        )
        .count()
        .withColumn(
            "user", F.expr("explode(if(low = high, array(low), array(low, high)))")
        )
        .selectExpr("`user`", "if(`user` = low, high, low) AS item", "count")
    )


def product_embeddings(
    spark: SparkSession,
    source: Source,
    dimensions: int = 32,
    passes: int = 6,
    window: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Learn an L2-normalised ``embedding`` for each purchased product from its baskets.

    Factorises the cart co-occurrence matrix, so products that appear in similar baskets have a high
    dot product. ``n_baskets`` is the number of baskets supporting each embedding.
    """
    prior_lines_df = InputTables(spark, source).prior_lines
    position = F.min("add_to_cart_order").alias("position")
    cart_items_df = materialise(
        prior_lines_df.groupBy(*ORDER_PRODUCT_KEYS).agg(position)
    )
    basket_counts_df = cart_items_df.groupBy("product_id").agg(
        F.count("*").alias("n_baskets")
    )
    products_df = add_sequential_id(basket_counts_df, ["product_id"], "products")
    cart_items_df = cart_items_df.join(
        broadcast_if_small(products_df, products_df.count()), "product_id"
    )
    ratings_df = count_cart_cooccurrences(cart_items_df, window).withColumn(
        "rating", F.log1p("count")
    )
    _, item_factors_df = factorise(ratings_df, dimensions, _CONFIDENCE, passes, seed)
    l2_norm = F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    return products_df.join(
        item_factors_df.withColumn("length", l2_norm), "id"
    ).selectExpr(
        "product_id",
        "n_baskets",
        "transform(vector, x -> coalesce(try_divide(x, length), 0D)) AS embedding",
    )
