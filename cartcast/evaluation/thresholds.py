"""Micro-averaged precision, recall and F1 across score thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.evaluation.scores import EXPORT_THRESHOLD, labelled_scores
from cartcast.functions.metrics import (
    confusion_counts,
    precision_recall_f1,
    count_thresholds_below,
)
from cartcast.history.statistics import compute_order_frequency
from cartcast.operators.auc import label_counts
from cartcast.operators.joins import salted_join
from cartcast.operators.ranking import flag_best_row
from cartcast.operators.reshape import sum_by_key
from cartcast.operators.scans import add_window_columns
from cartcast.sources.tables import Source, InputTables

SWEEP_THRESHOLDS = tuple(step / 100 for step in range(1, 100))
_SEGMENT_DIMENSIONS = ["department_id", "order_hour_of_day", "user_total_orders"]


def compute_confusion_by_threshold(
    scores: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``tn`` of ``score`` against ``label`` at each threshold.

    Rows are aggregated once, binned by the number of thresholds they exceed, so later steps
    process only one row per threshold.
    """
    grid = sorted({float(threshold) for threshold in thresholds})
    bin_counts = label_counts(
        scores.withColumn("score", count_thresholds_below("score", grid))
    )
    all_bins = scores.sparkSession.range(len(grid), numPartitions=1).toDF("score")
    score_window = Window.orderBy("score")
    above = score_window.rowsBetween(1, Window.unboundedFollowing)
    at_or_below = score_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        sum_by_key([bin_counts, all_bins], ["score"], ["positives", "negatives"])
        .select(
            F.get(F.lit(grid), F.col("score").cast("int")).alias("threshold"),
            F.sum("positives").over(above).alias("tp"),
            F.sum("negatives").over(above).alias("fp"),
            F.sum("positives").over(at_or_below).alias("fn"),
            F.sum("negatives").over(at_or_below).alias("tn"),
        )
        .where("threshold IS NOT NULL")
        .fillna(0)
    )


def sweep_thresholds(
    scores: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute confusion counts and metrics at each threshold.

    ``is_best`` flags the threshold with the highest F1, with ties going to the lowest threshold.
    """
    metrics = compute_confusion_by_threshold(scores, thresholds).withColumns(
        precision_recall_f1()
    )
    # Compute F1 with a single division so that floating-point rounding cannot break exact ties.
    with_sort_key = metrics.withColumn(
        "merit", F.expr("try_divide(2 * tp, 2 * tp + fp + fn)")
    )
    return flag_best_row(with_sort_key, "merit", "threshold").drop("merit", "tn")


def compute_pr_roc_curve(scores: DataFrame) -> DataFrame:
    """Compute precision, recall and false positive rate with each distinct score as threshold."""
    running_sums = {"missed": "positives", "rejected": "negatives"}
    return (
        add_window_columns(label_counts(scores), [], ["score"], sums=running_sums)
        .withColumn("tp", F.col("missed_total") - F.col("missed"))
        .withColumn("fp", F.col("rejected_total") - F.col("rejected"))
        .selectExpr(
            "score AS threshold",
            "tp",
            "fp",
            "try_divide(tp, tp + fp) AS precision",
            "try_divide(tp, missed_total) AS recall",
            "try_divide(fp, rejected_total) AS false_positive_rate",
        )
    )


def compute_metrics_by_segment(
    scores: DataFrame, dimensions: Sequence[str], threshold: float = EXPORT_THRESHOLD
) -> DataFrame:
    """Compute confusion counts and metrics per non-null value of each column in ``dimensions``."""
    return (
        scores.unpivot(["score", "label"], list(dimensions), "dimension", "segment")
        .where("segment IS NOT NULL")
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("n_pairs"),
            *confusion_counts(F.col("score") > threshold, F.col("label") == 1),
        )
        .withColumns(precision_recall_f1())
    )


def threshold_sweep(
    spark: SparkSession, source: Source, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Evaluate a grid of confidence thresholds on the logged scores and flag the best by F1."""
    return sweep_thresholds(labelled_scores(InputTables(spark, source)), thresholds)


def precision_recall_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the full precision-recall and ROC curves of the logged scores, without binning."""
    return compute_pr_roc_curve(labelled_scores(InputTables(spark, source)))


def segment_metrics(
    spark: SparkSession, source: Source, threshold: float = EXPORT_THRESHOLD
) -> DataFrame:
    """Evaluate the logged scores by department, hour of day and user order count."""
    tables = InputTables(spark, source)
    order_counts = compute_order_frequency(tables.orders).selectExpr(
        "user_id", "nb_orders AS user_total_orders"
    )
    orders = salted_join(tables.orders_in("train"), order_counts, "user_id", "order_id")
    scores = (
        labelled_scores(tables)
        .join(orders, "order_id")
        .join(tables.categories, "product_id", "left")
    )
    return compute_metrics_by_segment(scores, _SEGMENT_DIMENSIONS, threshold)
