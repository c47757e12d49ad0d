"""Probability calibration: compare scores with observed purchase rates and correct them."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.evaluation.scores import labelled_scores
from cartcast.operators.auc import label_counts
from cartcast.operators.scans import add_window_columns
from cartcast.sources.schemas import ORDER_PRODUCT_KEYS
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import resolve_job_folder, materialise, publish

_CALIBRATION_MODEL_NAME = "calibration_map"
_FINITE_SCORE = "greatest(-1e300D, least(score, 1e300D))"


def compute_score_deciles(scores: DataFrame) -> DataFrame:
    """Compute purchase rate, lift and cumulative gain per decile. Decile 1 has the top scores."""
    ranked = add_window_columns(
        scores.withColumn("descending", -F.col("score")),
        [],
        ["descending", *ORDER_PRODUCT_KEYS],
        sums={"place": F.lit(1)},
    )
    deciles = ranked.groupBy(
        F.expr("int(1 + 10 * (place - 1) div place_total) AS decile")
    ).agg(
        F.count("*").alias("n_pairs"),
        F.sum("label").alias("positives"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("positive_rate"),
    )
    cumulative_window = Window.orderBy("decile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_positives = F.sum("positives").over(full_window)
    return deciles.withColumns(
        {
            "lift": F.try_divide(
                "positive_rate", total_positives / F.sum("n_pairs").over(full_window)
            ),
            "cumulative_gain": F.try_divide(
                F.sum("positives").over(cumulative_window), total_positives
            ),
        }
    )


def fit_calibration(counts: DataFrame) -> IsotonicRegressionModel:
    """Fit a weighted isotonic regression of ``positives / n_pairs`` on each distinct ``score``.

    MLlib pools adjacent violators within each range partition and merges only the pooled results.
    """
    rates = counts.selectExpr(
        f"{_FINITE_SCORE} AS finite_score", "positives / n_pairs AS label", "n_pairs"
    )
    estimator = IsotonicRegression(
        featuresCol="finite_score", weightCol="n_pairs", predictionCol="calibrated"
    )
    return estimator.fit(rates)


def load_calibration(model_dir: str) -> IsotonicRegressionModel:
    """Load the calibration model from the output directory of ``isotonic_calibration``."""
    return IsotonicRegressionModel.load(f"{model_dir}/{_CALIBRATION_MODEL_NAME}")


def calibrate(scores: DataFrame, model: IsotonicRegressionModel) -> DataFrame:
    """Add a ``calibrated`` column with the expected purchase rate for each row's ``score``."""
    clamped = scores.withColumn("finite_score", F.expr(_FINITE_SCORE))
    return model.transform(clamped).drop("finite_score")


def calibration_table(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the mean logged score with the observed purchase rate in each score decile."""
    return compute_score_deciles(labelled_scores(InputTables(spark, source)))


def isotonic_calibration(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an isotonic model that maps logged scores to observed purchase rates.

    Returns the calibrated value of each distinct logged score. Use :func:`calibrate` to apply the
    model to new scores.
    """
    counts = label_counts(labelled_scores(InputTables(spark, source)))
    counts = counts.selectExpr("score", "positives + negatives AS n_pairs", "positives")
    counts = materialise(counts)
    if counts.isEmpty():
        return counts.withColumn("calibrated", F.lit(None).cast("double"))
    model = fit_calibration(counts)
    model_dir = resolve_job_folder(spark, "isotonic_calibration", output_dir)
    publish(spark, model_dir, _CALIBRATION_MODEL_NAME, model.save)
    return calibrate(counts, model)
