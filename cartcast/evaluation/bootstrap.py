"""Poisson bootstrap confidence intervals for F1.

For large n, sampling n orders with replacement is equivalent to giving each order an independent
Poisson(1) weight, which needs no coordination between tasks. Orders with identical counts are
interchangeable, so a group of m orders takes a single Poisson(m) weight and the resampling cost
barely grows with data size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.evaluation.scores import (
    DEFAULT_THRESHOLD,
    EXPORT_THRESHOLD,
    SHORTLIST_THRESHOLD,
    labelled_scores,
)
from cartcast.features.holdout import SEED
from cartcast.operators.reshape import create_parameter_df
from cartcast.sources.tables import Source, InputTables

THRESHOLDS_IN_USE = (SHORTLIST_THRESHOLD, EXPORT_THRESHOLD, DEFAULT_THRESHOLD)
DEFAULT_RESAMPLES = 2000


def compute_f1_intervals(
    scores: DataFrame,
    thresholds: Sequence[float] = THRESHOLDS_IN_USE,
    resamples: int = DEFAULT_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute micro F1 and its 95% confidence interval per threshold, resampling by order."""
    grid = sorted({float(threshold) for threshold in thresholds})
    is_positive = F.col("label") == 1
    predictions = [F.col("score") > threshold for threshold in grid]
    order_groups = (
        scores.groupBy("order_id")
        .agg(
            F.array(*(F.count_if(pred & is_positive) for pred in predictions)).alias(
                "hits"
            ),
            F.array(
                *(F.count_if(pred) + F.count_if(is_positive) for pred in predictions)
            ).alias("sizes"),
        )
        .groupBy("hits", "sizes")
        .agg(F.count("*").alias("orders"))
    )

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield this partition's partial totals for each resample. Draw 0 is the original data."""
        totals = np.zeros((3, len(grid), resamples + 1), dtype=np.int64)
        for batch in batches:
            for hits, sizes, n_orders in batch.itertuples(index=False):
                weights = np.random.default_rng([seed, *hits, *sizes]).poisson(
                    n_orders, resamples
                )
                counts = np.array([hits, sizes, np.ones_like(hits)])
                totals += counts[:, :, None] * np.append(n_orders, weights)
        index = pd.MultiIndex.from_product([grid, range(resamples + 1)])
        totals_pdf = pd.DataFrame(
            totals.reshape(3, -1).T, index, ["hits", "sizes", "orders"]
        )
        yield totals_pdf.reset_index(names=["threshold", "draw"])

    schema = "threshold double, draw bigint, hits bigint, sizes bigint, orders bigint"
    intervals = (
        order_groups.mapInPandas(resample_partition, schema)
        .groupBy("threshold", "draw")
        .agg(
            F.sum("orders").alias("orders"),
            F.expr("coalesce(try_divide(2 * sum(hits), sum(sizes)), 0) AS f1"),
        )
        .groupBy("threshold")
        .agg(
            F.expr("max(orders) FILTER (WHERE draw = 0) AS n_orders"),
            F.expr("max(f1) FILTER (WHERE draw = 0) AS f1"),
            F.expr("percentile(f1, 0.025) FILTER (WHERE draw > 0) AS f1_low"),
            F.expr("percentile(f1, 0.975) FILTER (WHERE draw > 0) AS f1_high"),
        )
    )
    thresholds_df = create_parameter_df(scores.sparkSession, "threshold", grid)
    return thresholds_df.join(intervals, "threshold", "left").fillna(0)


def bootstrap_f1_interval(
    spark: SparkSession,
    source: Source,
    thresholds: Sequence[float] = THRESHOLDS_IN_USE,
    resamples: int = DEFAULT_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute F1 of the logged scores with a 95% interval, to distinguish real gains from noise."""
    return compute_f1_intervals(
        labelled_scores(InputTables(spark, source)), thresholds, resamples, seed
    )
