"""Column expressions for model evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def confusion_counts(predicted: Column, actual: Column) -> list[Column]:
    """Count true positives (``tp``), false positives (``fp``) and false negatives (``fn``)."""
    return [
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & actual).alias("fn"),
    ]


def precision_recall_f1() -> dict[str, Column]:
    """Compute precision, recall and F1 from ``tp``, ``fp`` and ``fn``; null where undefined."""
    precision = F.expr("try_divide(tp, tp + fp)")
    recall = F.expr("try_divide(tp, tp + fn)")
    f1 = F.try_divide(2 * precision * recall, precision + recall)
    return {"precision": precision, "recall": recall, "f1": f1}


def basket_f1(
    true_positives: Column, predicted_count: Column, actual_count: Column
) -> Column:
    """Compute a basket's F1 score from item counts. A correctly predicted empty basket scores 1."""
    return F.coalesce(
        F.try_divide(2 * true_positives, predicted_count + actual_count), F.lit(1.0)
    )


def sigmoid(margin: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(F.negative(margin)))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + e^value)`` without overflow.

    This is the log loss of a negative example whose predicted log-odds are ``value``.
    """
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def passes(score_col: str, threshold: float | Column) -> Column:
    """Check whether a score exceeds ``threshold``, excluding NaN, which Spark sorts highest."""
    return (F.col(score_col) > threshold) & ~F.isnan(score_col)


def count_thresholds_below(score_col: str, thresholds: Sequence[float]) -> Column:
    """Count the ``thresholds`` (sorted ascending) strictly below a score, using binary search."""

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        condition = f"{score_col} > {float(thresholds[mid])!r}D"
        return f"if({condition}, {build_search_expr(mid + 1, high)}, {build_search_expr(low, mid)})"

    return F.expr(build_search_expr(0, len(thresholds)))
