"""Build the feature matrix, with one row per order and candidate product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.features.candidates import candidates
from cartcast.history.statistics import Statistics, get_prior_user_products
from cartcast.operators.joins import broadcast_if_small
from cartcast.sources.schemas import ORDER_PRODUCT_KEYS
from cartcast.sources.tables import Source, InputTables

_HOUR_DIFF_EXPR = "abs(order_hour_of_day - last_order_hour_of_day)"

# SQL expressions keyed by the feature names used in saved models. A user's order count and mean
# days between orders include the target order, while the item counts cover prior orders only.
_DEFAULT_FEATURE_EXPRS = {
    "user_total_orders": "user_total_orders",
    "user_total_items": "user_total_items",
    "total_distinct_items": "total_distinct_items",
    "user_average_days_between_orders": "average_days_between_orders",
    "user_average_basket": "user_total_items / user_total_orders",
    "order_hour_of_day": "order_hour_of_day",
    "days_since_prior_order": "days_since_prior_order",
    "days_since_ratio": "try_divide(days_since_prior_order, average_days_between_orders)",
    "aisle_id": "aisle_id",
    "department_id": "department_id",
    "product_orders": "orders",
    "product_reorders": "reorders",
    "product_reorder_rate": "reorder_rate",
    "UP_orders": "nb_orders",
    "UP_orders_ratio": "nb_orders / user_total_orders",
    "UP_average_pos_in_cart": "sum_pos_in_cart / nb_orders",
    "UP_reorder_rate": "nb_orders / user_total_orders",
    "UP_orders_since_last": "user_total_orders - last_order_number",
    "UP_delta_hour_vs_last": f"least({_HOUR_DIFF_EXPR}, 24 - {_HOUR_DIFF_EXPR})",
}
_WEEKDAY_FEATURE_EXPRS = {
    "dow": "order_dow",
    "UP_same_dow_as_last_order": "int(order_dow = last_order_dow)",
}
_FEATURE_EXPRS = _DEFAULT_FEATURE_EXPRS | _WEEKDAY_FEATURE_EXPRS

FEATURES = tuple(_DEFAULT_FEATURE_EXPRS)
WEEKDAY_FEATURES = tuple(_WEEKDAY_FEATURE_EXPRS)
ALL_FEATURES = tuple(_FEATURE_EXPRS)
CATEGORICAL_FEATURES = ("aisle_id", "department_id")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)


def build_feature_matrix(
    statistics: Statistics,
    target_orders: DataFrame,
    label_lines: DataFrame | None = None,
    features: Sequence[str] = FEATURES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute features for every reorder candidate of each target order.

    Args:
        statistics: Order history aggregates. No time cutoff is applied, so the target orders
            should be later than this history.
        target_orders: Orders to build features for. Users with no history produce no rows.
        label_lines: Actual lines of the target orders. If given, a ``label`` column is appended.
        features: Names from ``ALL_FEATURES``, in output order.
        carry: Passthrough columns from ``target_orders``, placed after the two key columns.
    """
    columns = [*ORDER_PRODUCT_KEYS, *carry, *_get_select_exprs(features)]
    order_frequency = statistics.rhythm.withColumnRenamed(
        "nb_orders", "user_total_orders"
    )
    candidates_df = candidates(
        target_orders, statistics.user_products, order_frequency, label_lines
    )
    if label_lines is not None:
        columns.append("label")
    products = broadcast_if_small(statistics.products, statistics.catalogue_size)
    return candidates_df.join(products, "product_id", "left").selectExpr(*columns)


def build_train_test_matrix(
    tables: InputTables, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Build the train and test matrices in one pass over the history, tagged by ``eval_set``.

    ``label`` is null on the 'test' rows.
    """
    target_orders = tables.orders_in("train", "test")
    statistics = Statistics.of(tables)
    matrix = build_feature_matrix(
        statistics, target_orders, tables.train_lines, features, carry=["eval_set"]
    )
    return matrix.withColumn(
        "label", F.when(F.col("eval_set") == "train", F.col("label"))
    )


def _get_select_exprs(features: Sequence[str]) -> list[str]:
    unknown = [name for name in features if name not in _FEATURE_EXPRS]
    if unknown:
        raise ValueError(f"Unknown feature(s): {', '.join(unknown)}")
    return [f"{_FEATURE_EXPRS[name]} AS {name}" for name in features]


def train_features(
    spark: SparkSession, source: Source, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Build the labelled training matrix from all candidates of the 'train' orders."""
    tables = InputTables(spark, source)
    target_orders = tables.orders_in("train")
    return build_feature_matrix(
        Statistics.of(tables, target_orders),
        target_orders,
        tables.train_lines,
        features,
    )


def test_features(
    spark: SparkSession, source: Source, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Build the unlabelled scoring matrix from all candidates of the 'test' orders."""
    tables = InputTables(spark, source)
    target_orders = tables.orders_in("test")
    return build_feature_matrix(
        Statistics.of(tables, target_orders), target_orders, features=features
    )


def weekday_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each candidate's order weekday and whether it matches that of the last purchase.

    To add these columns to a feature matrix, include ``WEEKDAY_FEATURES`` in its ``features``.
    """
    tables = InputTables(spark, source)
    user_products = get_prior_user_products(tables)
    candidates_df = candidates(tables.orders_in("train", "test"), user_products)
    return candidates_df.selectExpr(
        *ORDER_PRODUCT_KEYS, "eval_set", *_get_select_exprs(WEEKDAY_FEATURES)
    )
