"""Top-k selection, ranking and deterministic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, numbered from 1 in ``rank_col``.

    Spark plans this as a window group limit: every task keeps ``k`` rows per group before the
    shuffle, so the size of a group does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def hash_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` rows with the lowest hash of ``keys``.

    Rows far above the expected hash cutoff are filtered out first; otherwise every task would send
    up to ``max_rows`` rows to a single partition.
    """
    unit_hash = F.xxhash64(*keys) / 2.0**64 + 0.5
    candidates = df.where(unit_hash <= (2 * max_rows + 100) / max(df.count(), 1))
    return candidates.orderBy(unit_hash, *df.columns).limit(max_rows)


def flag_best_row(report: DataFrame, metric: str, *tie_breakers: str) -> DataFrame:
    """Add ``is_best``, true for the single row with the highest ``metric`` if that is above 0.

    Ranking runs in one task, so use this only for reports with a row per model, trial or threshold.
    """
    row_number = F.row_number().over(
        Window.orderBy(F.desc_nulls_last(metric), *tie_breakers)
    )
    is_best = (row_number == 1) & (F.coalesce(metric, F.lit(0)) > 0)
    return report.withColumn("is_best", is_best)
