"""Order-level models that predict whether an order contains reorders, and how many."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.features.candidates import candidates
from cartcast.features.holdout import SEED, HoldoutSplitter
from cartcast.history.statistics import compute_order_frequency, get_prior_user_products
from cartcast.sources.schemas import ORDER_GAP_COLUMN
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import materialise

# Heuristic purchase probability: the candidate's share of the user's orders, decayed by the number
# of orders since its last purchase. The models use its per-order sums as features.
_PURCHASE_SHARE = "least(nb_orders / user_total_orders, 0.95D)"
_DECAYED_SHARE = (
    f"{_PURCHASE_SHARE} / sqrt(greatest(1, user_total_orders - last_order_number))"
)
_GAP_MONTHS = f"least(greatest(coalesce({ORDER_GAP_COLUMN}, average_days_between_orders, 0), 0), 60) / 30"

_ORDER_AGGREGATES = {
    "candidates": "count(*)",
    "lines_per_order": "sum(nb_orders / user_total_orders)",
    "faded": f"sum({_DECAYED_SHARE})",
    "staples": f"sum({_PURCHASE_SHARE} * {_DECAYED_SHARE})",
    "repeats_per_order": "sum((nb_orders - 1) / user_total_orders)",
    "last_basket": "count_if(in_last_basket)",
    "repeats_in_last_basket": "count_if(in_last_basket AND nb_orders > 1)",
}
_PREDICTORS = [
    *(f"log1p({name})" for name in _ORDER_AGGREGATES),
    "ln(user_total_orders)",
    "months",
]


def build_order_features(tables: InputTables, holdout: HoldoutSplitter) -> DataFrame:
    """Build features, label and ``held_out`` for each 'train' or 'test' order with prior purchases.

    Only the label, ``reordered_items``, uses the labelled order lines; it is null for 'test' orders.
    """
    candidates_df = candidates(
        tables.orders_in("train", "test"),
        get_prior_user_products(tables, with_times=False),
        compute_order_frequency(tables.orders).withColumnRenamed(
            "nb_orders", "user_total_orders"
        ),
        tables.train_lines,
    )
    is_train = F.col("eval_set") == "train"
    return (
        candidates_df.groupBy(
            "order_id",
            "eval_set",
            "user_total_orders",
            F.expr(f"{_GAP_MONTHS} AS months"),
        )
        .agg(
            F.sum("label").alias("hits"),
            *(F.expr(f"{expr} AS {name}") for name, expr in _ORDER_AGGREGATES.items()),
        )
        .withColumn("reordered_items", F.when(is_train, F.col("hits")))
        .withColumn("held_out", is_train & holdout.is_validation())
        .drop("hits")
    )


def _add_glm_prediction(df: DataFrame, label_col: str, family: str) -> DataFrame:
    """Add ``pred`` from a generalised linear model fitted on labelled rows outside the holdout."""
    feature_cols = {
        f"x{i}": F.expr(predictor) for i, predictor in enumerate(_PREDICTORS)
    }
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    df = assembler.transform(materialise(df.withColumns(feature_cols)))
    train_df = df.where(F.col(label_col).isNotNull() & ~F.col("held_out"))
    min_label, max_label = train_df.agg(F.min(label_col), F.max(label_col)).first()
    if min_label == max_label:
        return df.withColumn("pred", F.lit(float(min_label or 0)))
    glm = GeneralizedLinearRegression(
        family=family, labelCol=label_col, predictionCol="pred", regParam=0.01, tol=1e-4
    )
    return glm.fit(train_df).transform(df)


def no_reorder_model(
    spark: SparkSession, source: Source, val_size: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Estimate the probability that an order has no reorders, to predict 'None' explicitly."""
    orders_df = build_order_features(
        InputTables(spark, source), HoldoutSplitter(val_size, seed, ("order_id",))
    )
    orders_df = orders_df.withColumn(
        "no_reorder", (F.col("reordered_items") == 0).cast("int")
    )
    predictions_df = _add_glm_prediction(orders_df, "no_reorder", "binomial")
    return predictions_df.select("order_id", "no_reorder", "held_out", "pred")


def basket_size_model(
    spark: SparkSession, source: Source, val_size: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Estimate the number of reordered products in each order, to size its predicted basket."""
    orders_df = build_order_features(
        InputTables(spark, source), HoldoutSplitter(val_size, seed, ("order_id",))
    )
    predictions_df = _add_glm_prediction(orders_df, "reordered_items", "poisson")
    return predictions_df.selectExpr(
        "order_id",
        "candidates",
        "reordered_items",
        "held_out",
        "least(pred, candidates) AS pred",
    )
