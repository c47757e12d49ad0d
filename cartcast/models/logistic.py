"""An interpretable logistic regression reorder model with five predictors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.features.matrix import build_train_test_matrix
from cartcast.functions.metrics import sigmoid, softplus
from cartcast.operators.reshape import report
from cartcast.sources.schemas import ORDER_PRODUCT_KEYS
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import resolve_job_folder, materialise, store_table

# Predictor names and their SQL expressions over the feature matrix. Nulls are treated as 0.
PREDICTORS = {
    "purchase_share": "UP_orders_ratio",
    "log_purchases": "ln(UP_orders)",
    "log_orders_since_last": "ln(greatest(1, UP_orders_since_last))",
    "product_reorder_rate": "product_reorder_rate",
    "gap_in_months": "days_since_prior_order / 30",
}

_MAX_ITERATIONS = 60
_STEP_TOLERANCE = 1e-6


def fit_weights(df: DataFrame, penalty: float) -> np.ndarray:
    """Fit the intercept and weights that minimise mean log loss plus ``penalty`` x squared weights.

    With six parameters, each Newton step is a single aggregation. It reaches the exact optimum in
    about seven passes, whereas MLlib's quasi-Newton solver takes dozens and stops short of it.
    """
    ridge = np.diag([0.0] + [2 * penalty] * len(PREDICTORS))
    weights = step = np.zeros(len(ridge))
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        trial_weights = weights + step
        loss, gradient, hessian = _loss_and_derivatives(df, trial_weights)
        loss += trial_weights @ ridge @ trial_weights / 2
        if loss > best_loss + 1e-12:
            step = step / 2
            continue
        weights, best_loss = trial_weights, loss
        step = -np.linalg.solve(hessian + ridge, gradient + ridge @ weights)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return weights + step
    raise ArithmeticError(
        f"The logistic model did not converge in {_MAX_ITERATIONS} passes"
    )


def _margin(weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(f"{float(w)!r}D * {x}" for w, x in zip(weights, ["1", *PREDICTORS]))
    )


def _loss_and_derivatives(
    df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, gradient and Hessian at ``weights``."""
    terms = ["1", *PREDICTORS]
    upper_indices = np.triu_indices(len(terms))
    term_products = [f"{terms[i]} * {terms[j]}" for i, j in zip(*upper_indices)]
    scored_df = df.withColumn("margin", _margin(weights)).withColumns(
        {"p": sigmoid("margin"), "loss": softplus(F.expr("margin * (1 - 2 * label)"))}
    )
    loss, gradient, hessian_upper = scored_df.selectExpr(
        "avg(loss)",
        f"array({', '.join(f'avg((p - label) * {x})' for x in terms)})",
        f"array({', '.join(f'avg(p * (1 - p) * {x})' for x in term_products)})",
    ).first()
    hessian = np.zeros((len(terms), len(terms)))
    hessian[upper_indices] = hessian.T[upper_indices] = hessian_upper
    return loss, np.array(gradient), hessian


def logistic_reorder_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    penalty: float = 0.0005,
) -> DataFrame:
    """Score the 'test' candidates with logistic regression, as a baseline for the boosted trees.

    The intercept and weights are written to the ``weights`` table. If the training data does not
    contain both classes, no model is fitted and the result is empty.
    """
    predictor_exprs = (
        f"coalesce({formula}, 0D) AS {name}" for name, formula in PREDICTORS.items()
    )
    matrix_df = build_train_test_matrix(InputTables(spark, source))
    features_df = materialise(
        matrix_df.selectExpr(*ORDER_PRODUCT_KEYS, "label", *predictor_exprs)
    )
    labelled_df = features_df.where("label IS NOT NULL")
    unlabelled_df = features_df.where("label IS NULL")
    if not labelled_df.agg(F.min("label") < F.max("label")).first()[0]:
        return unlabelled_df.select(
            *ORDER_PRODUCT_KEYS, F.lit(0.0).alias("pred")
        ).limit(0)

    weights = fit_weights(labelled_df, penalty)
    folder = resolve_job_folder(spark, "logistic_reorder_model", output_dir)
    weight_rows = list(zip(["intercept", *PREDICTORS], weights))
    store_table(
        report(spark, weight_rows, "term string, weight double"), folder, "weights"
    )
    return unlabelled_df.select(
        *ORDER_PRODUCT_KEYS, sigmoid(_margin(weights)).alias("pred")
    )
