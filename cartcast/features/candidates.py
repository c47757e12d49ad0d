"""Generate and label reorder candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.history.statistics import get_prior_user_products
from cartcast.operators.joins import SALT, KeySalter, salted_join
from cartcast.sources.schemas import ORDER_PRODUCT_KEYS, USER_PRODUCT_KEYS
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import materialise


def candidates(
    targets: DataFrame,
    user_products: DataFrame,
    users: DataFrame | None = None,
    bought_lines: DataFrame | None = None,
) -> DataFrame:
    """Return one row per target order and product previously purchased by its user.

    The output includes the columns of ``targets``, ``user_products`` and the optional ``users``
    table (one row per user). It also adds ``user_total_items``, ``total_distinct_items`` and
    ``in_last_basket``, which flags products in the user's latest basket. These are computed with
    a window over each user's products, reusing the shuffle required by the join.

    If ``bought_lines`` is given, a ``label`` is added as in :func:`with_label`. Each order's
    products are collected into a set before the join to avoid shuffling the wide rows again.
    """
    salter = KeySalter(targets, "user_id", "order_id")
    user_window = Window.partitionBy(salter.keys)
    last_order = F.struct("last_order_number", "last_order_id")
    history = salter.copied(user_products).withColumns(
        {
            "user_total_items": F.sum("nb_orders").over(user_window),
            "total_distinct_items": F.count("*").over(user_window),
            "in_last_basket": last_order == F.max(last_order).over(user_window),
        }
    )
    orders = salter.dealt()
    if bought_lines is not None:
        baskets = bought_lines.groupBy("order_id").agg(
            F.collect_set("product_id").alias("basket")
        )
        orders = orders.join(baskets, "order_id", "left")
    if users is not None:
        orders = orders.join(salter.copied(users), salter.keys, "left")
    candidates_df = history.join(orders, salter.keys).drop(SALT)
    if bought_lines is None:
        return candidates_df
    label = F.expr("if(array_contains(basket, product_id), 1, 0)")
    return candidates_df.withColumn("label", label).drop("basket")


def with_label(df: DataFrame, bought_lines: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the row's order and product appear in ``bought_lines``, otherwise 0."""
    labels = (
        bought_lines.select(ORDER_PRODUCT_KEYS).distinct().withColumn("label", F.lit(1))
    )
    return df.join(labels, ORDER_PRODUCT_KEYS, "left").fillna({"label": 0})


def build_labelled_candidates(tables: InputTables) -> DataFrame:
    """Build labelled candidates for the 'train' orders."""
    targets = tables.orders_in("train")
    user_products = get_prior_user_products(tables, targets=targets)
    return candidates(targets, user_products, bought_lines=tables.train_lines)


def flag_repeat_purchases(
    targets: DataFrame, bought_lines: DataFrame, user_products: DataFrame
) -> DataFrame:
    """Return each target order's distinct products, with ``is_repeat`` flagging reorders.

    Lines are deduplicated before the join, so each order contributes at most one row per product.
    """
    prior_purchases = user_products.select(
        *USER_PRODUCT_KEYS, F.lit(True).alias("is_repeat")
    )
    return (
        bought_lines.select(ORDER_PRODUCT_KEYS)
        .distinct()
        .join(targets.select("order_id", "user_id"), "order_id")
        .join(prior_purchases, USER_PRODUCT_KEYS, "left")
        .fillna({"is_repeat": False})
    )


def candidate_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each labelled basket that its user had purchased before.

    Only previously purchased products are candidates, so this is an upper bound on the recall of
    a reorder model.
    """
    tables = InputTables(spark, source)
    targets = tables.orders_in("train").select("order_id", "user_id")
    user_products = materialise(
        get_prior_user_products(tables, targets=targets).select(USER_PRODUCT_KEYS)
    )
    candidate_counts = user_products.groupBy("user_id").agg(
        F.count("*").alias("candidates")
    )
    purchase_counts = (
        flag_repeat_purchases(targets, tables.train_lines, user_products)
        .groupBy("order_id")
        .agg(F.count("*").alias("bought"), F.count_if("is_repeat").alias("covered"))
    )
    return (
        salted_join(targets, candidate_counts, "user_id", "order_id", "left")
        .join(purchase_counts, "order_id", "left")
        .fillna(0, ["candidates", "bought", "covered"])
        .select(
            "order_id",
            "user_id",
            "candidates",
            "bought",
            "covered",
            (F.col("bought") - F.col("covered")).alias("first_time"),
            F.try_divide("covered", "bought").alias("recall_ceiling"),
        )
    )
