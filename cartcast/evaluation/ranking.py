"""Threshold-independent ranking metrics: ROC AUC and top-k metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.evaluation.scores import labelled_scores
from cartcast.operators.auc import auc_from_counts, roc_auc
from cartcast.operators.joins import broadcast_if_small
from cartcast.operators.ranking import top_k
from cartcast.operators.reshape import union_all
from cartcast.operators.scans import detect_hot_keys
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import materialise

TOP_K_VALUES = (1, 5, 10, 20)
_AUC_BINS = 16_384


def compute_overall_and_order_auc(scores: DataFrame) -> DataFrame:
    """Return a single row with the overall AUC and the mean per-order AUC."""
    scores = materialise(scores.select("order_id", "score", "label"))
    order_auc = roc_auc(
        scores, ["order_id"], hot=detect_hot_keys(scores, "order_id")
    ).agg(F.count("auc").alias("rated_orders"), F.avg("auc").alias("mean_order_auc"))
    combined = union_all([roc_auc(scores), order_auc])
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def compute_binned_auc(
    scores: DataFrame, group_col: str, max_error: float
) -> DataFrame:
    """Approximate each group's AUC to within ``max_error`` using a fixed-size histogram.

    Error comes only from positive-negative pairs with different scores in the same bin. Each such
    pair is miscounted by 0.5, which gives an error bound. Groups whose bound exceeds
    ``max_error`` fall back to the exact AUC.
    """
    clamped = F.greatest(F.lit(-1 / _AUC_BINS), F.least("score", F.lit(1.0)))
    histogram = scores.groupBy(
        group_col, F.floor(clamped * _AUC_BINS).alias("bin")
    ).agg(
        F.sum("label").alias("positives"),
        F.sum(1 - F.col("label")).alias("negatives"),
        (F.min("score") < F.max("score")).alias("is_mixed"),
    )
    error_bound = F.expr("sum(if(is_mixed, 0.5D * positives * negatives, 0)) AS doubt")
    counts = histogram.withColumnRenamed("bin", "score")
    estimates = auc_from_counts(counts, [group_col], error_bound, hot=False)
    within_tolerance = F.col("doubt") <= max_error * F.col("positives") * F.col(
        "negatives"
    )
    estimates = materialise(estimates)
    accepted = estimates.where(within_tolerance).drop("doubt")
    fallback_groups = estimates.where(~within_tolerance).select(group_col)
    n_fallback = fallback_groups.count()
    if not n_fallback:
        return accepted
    return accepted.unionByName(
        roc_auc(
            scores.join(broadcast_if_small(fallback_groups, n_fallback), group_col),
            [group_col],
        )
    )


def compute_ranking_metrics(
    scores: DataFrame, k_values: Sequence[int] = TOP_K_VALUES
) -> DataFrame:
    """Compute mean per-order precision, recall, hit rate and NDCG at each k in ``k_values``."""
    top_products = top_k(
        scores, ["order_id"], [F.desc("score"), "product_id"], max(k_values)
    )
    rank, is_hit = F.col("rank"), F.col("label") == 1
    order_stats = (
        union_all(
            [
                top_products.where(is_hit).select("order_id", "rank"),
                scores.select("order_id", "label"),
            ]
        )
        .groupBy("order_id")
        .agg(
            F.sum("label").alias("positives"),
            *(F.count_if(rank <= k).alias(f"hits_{k}") for k in k_values),
            *(
                F.sum(F.when(rank <= k, 1 / F.log2(rank + 1))).alias(f"gain_{k}")
                for k in k_values
            ),
        )
        .where("positives > 0")
    )
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(r + 2) for r in range(max(k_values))))
    )

    def build_metrics(k: int) -> Column:
        hits = F.col(f"hits_{k}")
        dcg = F.coalesce(f"gain_{k}", F.lit(0.0))
        ideal_dcg = F.element_at(ideal_dcgs, F.least("positives", F.lit(k)).cast("int"))
        return F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("n_orders"),
            F.avg(hits / k).alias("precision_at_k"),
            F.avg(hits / F.col("positives")).alias("recall_at_k"),
            F.avg((hits > 0).cast("int")).alias("hit_rate"),
            F.avg(dcg / ideal_dcg).alias("ndcg_at_k"),
        )

    return order_stats.agg(
        F.array(*map(build_metrics, k_values)).alias("report")
    ).select(F.inline("report"))


def score_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact ROC AUC of the logged scores, overall and averaged across orders."""
    return compute_overall_and_order_auc(labelled_scores(InputTables(spark, source)))


def approx_auc_by_aisle(
    spark: SparkSession, source: Source, max_error: float = 0.005
) -> DataFrame:
    """Approximate the ROC AUC of the logged scores per aisle, for low-cost daily monitoring."""
    tables = InputTables(spark, source)
    scores = labelled_scores(tables).join(tables.categories, "product_id")
    return compute_binned_auc(scores, "aisle_id", max_error)


def ranking_metrics(
    spark: SparkSession, source: Source, lengths: Sequence[int] = TOP_K_VALUES
) -> DataFrame:
    """Evaluate the logged scores as top-k "buy it again" recommendations for several k."""
    return compute_ranking_metrics(
        labelled_scores(InputTables(spark, source)), sorted(set(lengths))
    )
