"""Per-order F1 metrics, where an empty basket can be a correct prediction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.evaluation.baskets import optimal_baskets
from cartcast.evaluation.scores import EXPORT_THRESHOLD, get_max_scores
from cartcast.features.candidates import candidates, flag_repeat_purchases, with_label
from cartcast.functions.metrics import (
    basket_f1,
    confusion_counts,
    passes,
    count_thresholds_below,
)
from cartcast.history.statistics import compute_order_frequency, get_prior_user_products
from cartcast.operators.reshape import create_parameter_df, union_all
from cartcast.sources.schemas import ORDER_PRODUCT_KEYS, USER_PRODUCT_KEYS
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import materialise

ORDER_THRESHOLDS = tuple(step / 100 for step in range(10, 51))


def compute_order_f1_by_threshold(
    targets: DataFrame,
    scores: DataFrame,
    ground_truth: DataFrame,
    thresholds: Sequence[float] = ORDER_THRESHOLDS,
) -> DataFrame:
    """Compute the mean per-order F1 of the target orders at each threshold.

    ``scores`` and ``ground_truth`` must have at most one row per target order and product. Each
    order is aggregated into a histogram of threshold bins before it is evaluated at each threshold.
    """
    grid = sorted({float(threshold) for threshold in thresholds})
    binned_scores = scores.select(
        *ORDER_PRODUCT_KEYS, count_thresholds_below("score", grid).alias("level")
    )
    labels = ground_truth.select(*ORDER_PRODUCT_KEYS, F.lit(1).alias("label"))
    pairs = binned_scores.join(labels, ORDER_PRODUCT_KEYS, "full")
    histograms = (
        union_all([pairs, targets.select("order_id")])
        .groupBy("order_id", "level")
        .agg(F.count("level").alias("scored"), F.count("label").alias("bought"))
        .groupBy("order_id")
        .agg(
            F.sum("bought").alias("n_true"),
            F.collect_list(F.struct("level", "scored", "bought")).alias("bars"),
        )
    )

    def sum_above_threshold(field: str) -> Column:
        return F.expr(
            f"aggregate(bars, 0L, (n, bar) -> n + if(bar.level > step, bar.{field}, 0))"
        )

    metrics = (
        histograms.select("*", F.posexplode(F.lit(grid)).alias("step", "threshold"))
        .withColumns(
            {
                "predicted": sum_above_threshold("scored"),
                "hits": sum_above_threshold("bought"),
            }
        )
        .groupBy("threshold")
        .agg(
            F.count("*").alias("n_orders"),
            F.expr("count_if(predicted = 0) AS none_predicted"),
            F.expr("count_if(predicted = 0 AND n_true = 0) AS none_correct"),
            F.avg(basket_f1(F.col("hits"), F.col("predicted"), F.col("n_true"))).alias(
                "mean_f1"
            ),
        )
    )
    return (
        create_parameter_df(targets.sparkSession, "threshold", grid)
        .join(metrics, "threshold", "left")
        .fillna(0, ["n_orders", "none_predicted", "none_correct"])
    )


def evaluate_basket_rules(
    targets: DataFrame, labelled: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    """Compute micro F1 and mean per-order F1 for each rule, a predicate on labelled candidates."""
    is_positive = F.col("label") == 1
    count_cols = (
        F.struct(*confusion_counts(rule, is_positive)).alias(name)
        for name, rule in rules.items()
    )
    order_counts = (
        union_all([labelled, targets.select("order_id")])
        .groupBy("order_id")
        .agg(*count_cols)
    )

    def build_metrics(name: str) -> Column:
        tp, fp, fn = (F.col(name)[field] for field in ("tp", "fp", "fn"))
        return F.struct(
            F.lit(name).alias("rule"),
            F.coalesce(F.sum(tp), F.lit(0)).alias("tp"),
            F.coalesce(F.sum(fp), F.lit(0)).alias("fp"),
            F.coalesce(F.sum(fn), F.lit(0)).alias("fn"),
            F.try_divide(F.sum(2 * tp), F.sum(2 * tp + fp + fn)).alias("micro_f1"),
            F.avg(basket_f1(tp, tp + fp, tp + fn)).alias("mean_f1"),
        )

    return order_counts.agg(F.array(*map(build_metrics, rules)).alias("report")).select(
        F.inline("report")
    )


def mean_order_f1(
    spark: SparkSession, source: Source, thresholds: Sequence[float] = ORDER_THRESHOLDS
) -> DataFrame:
    """Compute the mean per-order F1 of the baskets that would be exported at each threshold.

    An order's ground truth is the set of products its user has bought before, which may be empty.
    Only products actually in the order count.
    """
    tables = InputTables(spark, source)
    targets = tables.orders_in("train")
    user_products = materialise(
        get_prior_user_products(tables, targets=targets).select(USER_PRODUCT_KEYS)
    )
    ground_truth = flag_repeat_purchases(
        targets, tables.train_lines, user_products
    ).where("is_repeat")
    scores = get_max_scores(
        tables.score_log.where(passes("pred", min(thresholds))), targets
    )
    return compute_order_f1_by_threshold(targets, scores, ground_truth, thresholds)


def baseline_comparison(
    spark: SparkSession, source: Source, threshold: float = EXPORT_THRESHOLD
) -> DataFrame:
    """Evaluate three rule-based baselines that a trained model should outperform.

    The baselines predict all previously purchased products, the last basket, and the products
    whose share of the user's orders exceeds ``threshold``.
    """
    tables = InputTables(spark, source)
    targets = tables.orders_in("train")
    candidates_df = candidates(
        targets,
        get_prior_user_products(tables),
        compute_order_frequency(tables.orders).withColumnRenamed(
            "nb_orders", "user_total_orders"
        ),
    )
    rules = {
        "all_history": F.lit(True),
        "last_basket": F.col("in_last_basket"),
        "frequent": F.col("nb_orders") / F.col("user_total_orders") > threshold,
    }
    metrics = evaluate_basket_rules(
        targets, with_label(candidates_df, tables.train_lines), rules
    )
    return metrics.withColumnRenamed("rule", "baseline")


def basket_rule_comparison(
    spark: SparkSession, source: Source, threshold: float = EXPORT_THRESHOLD
) -> DataFrame:
    """Compare three basket selection rules on the logged scores, to choose one for export.

    The rules select the products scoring above ``threshold``, the top k products where k is the
    rounded sum of the scores, or the basket with the highest expected F1. The ground truth
    includes only scored products.
    """
    tables = InputTables(spark, source)
    targets = tables.orders_in("train")
    ranked_products = (
        optimal_baskets(get_max_scores(tables.score_log, targets), targets)
        .withColumn(
            "expected", F.expr("aggregate(ranked.chance, 0D, (total, x) -> total + x)")
        )
        .selectExpr(
            "order_id",
            "basket_size",
            "expected",
            "posexplode(ranked) AS (ahead, entry)",
        )
        .select("*", "entry.*")
    )
    rules = {
        "threshold": F.col("chance") > threshold,
        "expected_size": F.col("ahead") + 0.5 < F.col("expected"),
        "expected_f1": F.col("ahead") < F.col("basket_size"),
    }
    return evaluate_basket_rules(
        targets, with_label(ranked_products, tables.train_lines), rules
    )
