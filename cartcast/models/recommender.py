"""Recommend products a user has never bought, which a reorder model cannot do."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from cartcast.features.holdout import SEED
from cartcast.functions.metrics import count_thresholds_below
from cartcast.limits import GROUP_ROWS, collect_model_rows
from cartcast.models.factors import factorise, add_sequential_id
from cartcast.operators.joins import broadcast_if_small
from cartcast.operators.partitioning import get_shuffle_partitions
from cartcast.operators.ranking import top_k
from cartcast.operators.reshape import union_all
from cartcast.sources.schemas import USER_PRODUCT_KEYS
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import resolve_job_folder, scratch_table, store_table

# Number of users and products per matrix multiplication.
_USER_BATCH_SIZE = 256
_PRODUCT_BATCH_SIZE = 1024

_NORM_EXPR = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
_ROUNDING_MARGIN = 1e-9


def top_k_new_products(users: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` products by dot product, excluding those already purchased.

    Products are split into blocks by descending vector norm. Every user is scored against the first
    block to get a score threshold, then only against blocks whose maximum norm could exceed it.
    """
    ranked = products.select(
        "product_id", "vector", F.expr(f"-{_NORM_EXPR} AS shortness")
    )
    ranked = add_sequential_id(ranked, ["shortness", "product_id"], "products")
    blocks = ranked.withColumn(
        "block", F.expr(f"int((id - 1) div {GROUP_ROWS.of(products)})")
    )
    max_norms = collect_model_rows(
        blocks.groupBy("block").agg(F.expr("-min(shortness) AS length"))
    )
    initial_top_k = scratch_table(
        _search_blocks(users.withColumn("block", F.lit(0)), blocks, k)
    )

    thresholds = initial_top_k.groupBy("user_id").agg(
        F.expr(f"if(count(*) = {k}, min(score), NULL) AS bar")
    )
    min_norm = F.expr(
        f"coalesce(try_divide(bar, {_NORM_EXPR}) * (1 - {_ROUNDING_MARGIN}D), -1D)"
    )
    num_candidate_blocks = len(max_norms) - count_thresholds_below(
        "needed", sorted(row["length"] for row in max_norms)
    )
    remaining_user_blocks = (
        users.join(thresholds, "user_id", "left")
        .withColumn("needed", min_norm)
        .where(num_candidate_blocks > 1)
        .withColumn("block", F.explode(F.sequence(F.lit(1), num_candidate_blocks - 1)))
    )
    return _top_k_per_user(
        initial_top_k.union(_search_blocks(remaining_user_blocks, blocks, k)), k
    )


def most_popular_new_products(
    users: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unpurchased ``products``, using ``id`` as popularity rank."""
    ranked = broadcast_if_small(products.select("product_id", "id"), products.count())
    max_rank_expr = f"size(products) + {k} AS reach"
    unpurchased_ranks_expr = f"slice(array_except(sequence(1, reach), taken), 1, {k})"
    return (
        users.selectExpr(
            "user_id", max_rank_expr, "explode_outer(products) AS product_id"
        )
        .join(ranked, "product_id", "left")
        .groupBy("user_id", "reach")
        .agg(F.expr("collect_list(if(id <= reach, id, NULL)) AS taken"))
        .selectExpr("user_id", f"posexplode({unpurchased_ranks_expr}) AS (place, id)")
        .join(ranked, "id")
        .selectExpr("user_id", "place + 1 AS list_rank", "product_id", "-id AS score")
    )


def _top_k_per_user(scored: DataFrame, k: int) -> DataFrame:
    ranked = top_k(scored, ["user_id"], [F.desc("score"), "product_id"], k, "list_rank")
    return ranked.select("user_id", "list_rank", "product_id", "score")


def _search_blocks(users: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` products per user and ``block``, cogrouping by block and user bucket."""
    users = scratch_table(users.select("user_id", "products", "vector", "block"))
    bucket_counts = users.groupBy("block").agg(
        F.ceil(F.count("*") / GROUP_ROWS.of(users)).alias("n")
    )
    bucket_counts = broadcast_if_small(
        bucket_counts, math.ceil(blocks.count() / GROUP_ROWS.of(blocks))
    )

    def group_by_bucket(df: DataFrame, bucket_expr: str) -> GroupedData:
        bucketed = (
            df.join(bucket_counts, "block")
            .withColumn("party", F.expr(bucket_expr))
            .drop("n")
        )
        return bucketed.repartition(get_shuffle_partitions(df), *group_keys).groupBy(
            *group_keys
        )

    def search(user_bucket: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if block.empty:
            return pd.DataFrame()
        block = block.sort_values("id")
        ids = pd.Index(block["product_id"])
        vectors = np.stack(block["vector"]).astype(float)
        offsets = range(0, len(user_bucket), _USER_BATCH_SIZE)
        return pd.concat(
            _search_with_norm_pruning(
                user_bucket[i : i + _USER_BATCH_SIZE], ids, vectors, k
            )
            for i in offsets
        )

    group_keys = ["block", "party"]
    cogrouped = group_by_bucket(users, "pmod(xxhash64(user_id), n)").cogroup(
        group_by_bucket(blocks, "explode(sequence(0, n - 1))")
    )
    return cogrouped.applyInPandas(
        search, "user_id bigint, product_id bigint, score double"
    )


def _search_with_norm_pruning(
    users: pd.DataFrame, ids: pd.Index, vectors: np.ndarray, k: int
) -> pd.DataFrame:
    """Scan ``vectors`` in descending norm order, stopping once none can enter the top ``k``."""
    user_vectors = np.stack(users["vector"]).astype(float)
    user_norms = np.linalg.norm(user_vectors, axis=1)
    buyer_idx = np.repeat(np.arange(len(users)), users["products"].map(len))
    purchased_idx = ids.get_indexer(np.concatenate(users["products"].to_numpy()))
    top_scores = np.full((len(users), k), -np.inf)
    top_idx = np.zeros(top_scores.shape, dtype=int)
    for start in range(0, len(ids), _PRODUCT_BATCH_SIZE):
        if (
            top_scores.min(axis=1) >= user_norms * np.linalg.norm(vectors[start])
        ).all():
            break
        scores = user_vectors @ vectors[start : start + _PRODUCT_BATCH_SIZE].T
        in_batch = (purchased_idx >= start) & (
            purchased_idx < start + _PRODUCT_BATCH_SIZE
        )
        scores[buyer_idx[in_batch], purchased_idx[in_batch] - start] = -np.inf
        candidate_scores = np.hstack([top_scores, scores])
        selected = np.argpartition(candidate_scores, -k, axis=1)[:, -k:]
        previous_idx = np.take_along_axis(top_idx, selected.clip(max=k - 1), axis=1)
        top_idx = np.where(selected < k, previous_idx, start + selected - k)
        top_scores = np.take_along_axis(candidate_scores, selected, axis=1)
    is_valid = np.isfinite(top_scores)
    user_ids = users["user_id"].to_numpy()[is_valid.nonzero()[0]]
    product_ids = ids[top_idx[is_valid]]
    return pd.DataFrame(
        {"user_id": user_ids, "product_id": product_ids, "score": top_scores[is_valid]}
    )


def count_hits(
    recommendations_by_method: dict[str, DataFrame], purchases: DataFrame
) -> DataFrame:
    """Count each method's recommendations and how many of them appear in ``purchases``."""
    purchased_pairs = (
        purchases.select(USER_PRODUCT_KEYS).distinct().withColumn("hit", F.lit(1))
    )
    return union_all(
        recommendations.join(purchased_pairs, USER_PRODUCT_KEYS, "left").select(
            F.lit(method).alias("method"),
            F.count("*").alias("suggested"),
            F.count("hit").alias("hits"),
        )
        for method, recommendations in recommendations_by_method.items()
    )


def recommend_new_products(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    k: int = 10,
    dimensions: int = 12,
    seed: int = SEED,
) -> DataFrame:
    """Recommend ``k`` unpurchased catalogue products per user with collaborative filtering.

    The model is trained on prior order lines only. The ``hit_report`` table counts recommendations
    found in the labelled orders, alongside a popularity baseline (products with the most buyers).
    """
    tables = InputTables(spark, source)
    folder = resolve_job_folder(spark, "recommend_new_products", output_dir)
    lines = tables.prior_lines.join(tables.categories, "product_id").join(
        tables.orders, "order_id"
    )
    purchased_products = F.sort_array(F.collect_set("product_id")).alias("products")
    users = add_sequential_id(
        lines.groupBy("user_id").agg(purchased_products), ["user_id"], "users"
    )
    interactions = users.select(
        F.col("id").alias("user"), F.explode("products").alias("product_id")
    )
    negated_buyer_counts = interactions.groupBy("product_id").agg(
        (-F.count("*")).alias("rarity")
    )
    products = add_sequential_id(
        negated_buyer_counts, ["rarity", "product_id"], "products"
    )

    items = broadcast_if_small(
        products.withColumnRenamed("id", "item"), products.count()
    )
    ratings = interactions.join(items, "product_id").withColumn("rating", F.lit(1.0))
    user_factors, item_factors = factorise(
        ratings, dimensions, confidence=3.0, seed=seed
    )
    recommendations = top_k_new_products(
        users.join(user_factors, "id"), products.join(item_factors, "id"), k
    )
    recommendations = store_table(recommendations, folder, "suggestions")
    baseline = most_popular_new_products(users, products, k)
    purchases = tables.train_lines.join(tables.orders_in("train"), "order_id")
    store_table(
        count_hits({"tastes": recommendations, "most_buyers": baseline}, purchases),
        folder,
        "hit_report",
    )
    return recommendations
