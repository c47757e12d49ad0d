"""Exact area under the ROC curve (AUC) for groups of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.operators.scans import HotKeyCondition, add_window_columns

# Target scores per slice (one stage's score range, sorted in one task), and the number of rows
# sampled per slice to estimate the slice boundaries.
_SLICE_ROWS = 1_000_000
_SAMPLES_PER_SLICE = 100


def label_counts(
    df: DataFrame, group_cols: Sequence[str] = (), score_col: str = "score"
) -> DataFrame:
    """Count ``positives`` and ``negatives`` of the 0/1 ``label`` per group and distinct score."""
    return df.groupBy(*group_cols, F.col(score_col).alias("score")).agg(
        F.sum("label").alias("positives"), F.sum(1 - F.col("label")).alias("negatives")
    )


def auc_from_counts(
    counts: DataFrame,
    group_cols: Sequence[str] = (),
    *extra_aggs: Column,
    hot: HotKeyCondition = True,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` per group from :func:`label_counts` output.

    The AUC is the probability that a positive scores above a negative, with ties counting as half.
    It is null if either class is absent. ``extra_aggs`` are evaluated over the same rows.
    """
    cumulative = add_window_columns(
        counts, group_cols, ["score"], sums={"negatives_so_far": "negatives"}, hot=hot
    )
    u_statistic = F.sum(
        F.col("positives") * (F.col("negatives_so_far") - F.col("negatives") / 2)
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return cumulative.groupBy(*group_cols).agg(
        F.coalesce(positives, F.lit(0)).alias("positives"),
        F.coalesce(negatives, F.lit(0)).alias("negatives"),
        F.try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
        *extra_aggs,
    )


def roc_auc(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score_col: str = "score",
    hot: HotKeyCondition = True,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and exact ``auc`` of ``score_col`` against ``label``."""
    return auc_from_counts(label_counts(df, group_cols, score_col), group_cols, hot=hot)


def staged_auc(
    df: DataFrame, scores_col: str, num_stages: int, num_rows: int
) -> DataFrame:
    """Compute the exact ROC AUC per ``stage``, the index into the array column ``scores_col``.

    Each row must have a 0/1 ``label`` and ``num_stages`` non-null scores; ``num_rows`` may be
    approximate. The scores are not exploded: each batch pre-aggregates its label counts and emits
    one packed row per stage and slice of the score range.
    """
    df = df.select("label", F.col(scores_col).alias("scores"))
    boundaries = _slice_boundaries(df, num_rows)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            scores_by_stage = (
                batch["scores"].flatten().to_numpy().reshape(-1, num_stages).T
            )
            for stage, scores in enumerate(scores_by_stage):
                counts = _sum_counts_by_score(scores, labels, 1 - labels)
                chunks = np.split(
                    counts, counts[:, 0].searchsorted(boundaries.get(stage, []))
                )
                serialised = {
                    slice_id: chunk.tobytes()
                    for slice_id, chunk in enumerate(chunks)
                    if len(chunk)
                }
                columns = [
                    [stage] * len(serialised),
                    list(serialised),
                    list(serialised.values()),
                ]
                yield pa.record_batch(columns, ["stage", "slice", "tallies"])

    def aggregate_slice(table: pa.Table) -> pa.Table:
        partial_counts = np.frombuffer(b"".join(table["tallies"].to_pylist())).reshape(
            -1, 3
        )
        _, positives, negatives = _sum_counts_by_score(*partial_counts.T).T
        concordant_pairs = positives * (negatives.cumsum() - negatives / 2)
        totals = {
            "positives": positives,
            "negatives": negatives,
            "wins": concordant_pairs,
        }
        keys = {name: table[name][:1] for name in ("stage", "slice")}
        return pa.table(
            keys | {name: [values.sum()] for name, values in totals.items()}
        )

    slices = (
        df.mapInArrow(emit_partial_counts, "stage long, slice long, tallies binary")
        .groupBy("stage", "slice")
        .applyInArrow(
            aggregate_slice,
            "stage long, slice long, positives double, negatives double, wins double",
        )
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("stage").orderBy("slice")
    )
    concordant_pairs = F.col("wins") + F.col("positives") * (
        cumulative_negatives - F.col("negatives")
    )
    auc = F.try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives"))
    return (
        slices.withColumn("wins", concordant_pairs)
        .groupBy("stage")
        .agg(auc.alias("auc"))
    )


def _slice_boundaries(df: DataFrame, num_rows: int) -> dict[int, np.ndarray]:
    """Estimate per-stage score quantiles that give even slices. They do not affect the AUC."""
    num_slices = math.ceil(num_rows / _SLICE_ROWS)
    if num_slices < 2:
        return {}
    sample = df.sample(min(1.0, _SAMPLES_PER_SLICE / _SLICE_ROWS), seed=0)
    stage_scores = sample.select(F.posexplode("scores").alias("stage", "score"))
    quantiles = F.percentile_approx(
        "score", [i / num_slices for i in range(1, num_slices)]
    )
    # Approximate quantiles can be out of order when the scores contain NaNs.
    return {
        stage: np.sort(bounds)
        for stage, bounds in stage_scores.groupBy("stage").agg(quantiles).collect()
    }


def _sum_counts_by_score(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> np.ndarray:
    """Return one row per distinct score, ascending, with its summed positives and negatives."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    return np.column_stack(
        [unique_scores, *(np.bincount(inverse, n) for n in (positives, negatives))]
    )
