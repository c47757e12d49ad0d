"""Profiling and drift monitoring for numeric features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.features.matrix import (
    NUMERIC_FEATURES,
    build_feature_matrix,
    train_features,
)
from cartcast.history.statistics import Statistics
from cartcast.operators.reshape import create_parameter_df
from cartcast.operators.scans import add_window_columns
from cartcast.sources.tables import Source, InputTables

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2500


def _unpivot_features(
    matrix: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot the matrix to long format with columns ``id_cols``, ``feature`` and ``value``."""
    cast_df = matrix.selectExpr(
        *id_cols, *(f"double(`{name}`) AS `{name}`" for name in features)
    )
    return cast_df.unpivot(list(id_cols), list(features), "feature", "value")


def _fill_missing_features(
    report: DataFrame, features: Sequence[str], *count_cols: str
) -> DataFrame:
    feature_names_df = create_parameter_df(report.sparkSession, "feature", features)
    return feature_names_df.join(report, "feature", "left").fillna(0, list(count_cols))


def profile(matrix: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Compute null counts, range, mean, standard deviation and label correlation per feature."""
    value = F.col("value")
    label = F.when(value.isNotNull(), F.col("label"))
    both_have_variance = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    correlation = F.try_divide(
        F.covar_samp(value, label), F.stddev(value) * F.stddev(label)
    )
    report = (
        _unpivot_features(matrix, features, "label")
        .groupBy("feature")
        .agg(
            F.count(value).alias("n_present"),
            F.count_if(value.isNull()).alias("n_missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev(value).alias("std_value"),
            F.when(both_have_variance, correlation).alias("label_corr"),
        )
    )
    return _fill_missing_features(report, features, "n_present", "n_missing")


def compute_ks_drift(
    matrix: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance between 'train' and 'test' rows."""
    value_counts = (
        _unpivot_features(
            matrix.withColumn("is_train", F.col("eval_set") == "train"),
            features,
            "is_train",
        )
        .where("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(
            F.expr("count_if(is_train) AS train"),
            F.expr("count_if(NOT is_train) AS test"),
        )
    )
    cumulative_counts = add_window_columns(
        value_counts, ["feature"], ["value"], sums={"trains": "train", "tests": "test"}
    )
    cdf_diff_expr = (
        "abs(try_divide(trains, trains_total) - try_divide(tests, tests_total))"
    )
    report = cumulative_counts.groupBy("feature").agg(
        F.sum("train").alias("n_train"),
        F.sum("test").alias("n_test"),
        F.expr("try_divide(sum(value * train), sum(train)) AS mean_train"),
        F.expr("try_divide(sum(value * test), sum(test)) AS mean_test"),
        F.max(F.expr(cdf_diff_expr)).alias("ks_distance"),
    )
    return _fill_missing_features(report, features, "n_train", "n_test")


def compute_approx_percentiles(
    matrix: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Estimate percentiles 1 to 99 of each feature in one pass, using mergeable sketches."""
    probabilities_sql = ", ".join(f"{pct / 100}D" for pct in range(1, 100))
    percentiles = F.expr(
        f"percentile_approx(value, array({probabilities_sql}), {_QUANTILE_ACCURACY})"
    )
    return (
        _unpivot_features(matrix, features)
        .groupBy("feature")
        .agg(F.count("value").alias("n_values"), percentiles.alias("cuts"))
        .select(
            "feature", "n_values", F.posexplode("cuts").alias("position", "cut_value")
        )
        .selectExpr("feature", "position + 1 AS pct", "n_values", "cut_value")
    )


def feature_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the numeric training features to help detect broken or uninformative ones."""
    return profile(train_features(spark, source))


def feature_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the drift of each numeric feature between the training and scoring rows."""
    tables = InputTables(spark, source)
    target_orders = tables.orders_in("train", "test")
    return compute_ks_drift(
        build_feature_matrix(Statistics.of(tables), target_orders, carry=["eval_set"])
    )


def approx_feature_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of the numeric training features for binning and outlier thresholds."""
    tables = InputTables(spark, source)
    return compute_approx_percentiles(
        build_feature_matrix(Statistics.of(tables), tables.orders_in("train"))
    )
