"""Forecast product demand and required stock from purchase probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.evaluation.scores import EXPORT_THRESHOLD
from cartcast.functions.metrics import passes
from cartcast.models.ensemble import CURRENT_MODEL
from cartcast.operators.success_counts import success_quantiles
from cartcast.plans.saved_models import saved_model_scores
from cartcast.sources.tables import Source
from cartcast.workspace import scratch_table

COVERAGE = 0.95


def aggregate_product_demand(
    scored_df: DataFrame, threshold: float, coverage: float
) -> DataFrame:
    """Aggregate demand per product.

    Each row is treated as an independent purchase of one unit with probability ``pred``.
    """
    scored_df = scratch_table(scored_df.select("product_id", "pred"))
    stats_df = scored_df.groupBy("product_id").agg(
        F.count("*").alias("n_candidates"),
        F.count_if(passes("pred", threshold)).alias("predicted_units"),
        F.sum("pred").alias("expected_units"),
        F.expr("sqrt(sum(pred * (1 - pred))) AS std_units"),
    )
    stock_df = success_quantiles(scored_df, "product_id", "pred", coverage)
    return stats_df.join(
        stock_df.withColumnRenamed("quantile", "stock_units"), "product_id"
    )


def forecast_reorder_demand(
    spark: SparkSession,
    source: Source,
    model_name: str = CURRENT_MODEL,
    threshold: float = EXPORT_THRESHOLD,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Forecast each product's expected reorders and required stock for the 'test' orders.

    ``predicted_units`` counts the exported baskets that contain the product. ``stock_units`` is the
    minimum stock that meets demand with probability ``coverage``. It uses the exact distribution
    because most products have too few buyers for a normal approximation. First-time purchases are
    not forecast.
    """
    return aggregate_product_demand(
        saved_model_scores(spark, source, model_name), threshold, coverage
    )
