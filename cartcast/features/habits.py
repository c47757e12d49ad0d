"""User behaviour features: recency, streaks, aisle affinity and point-in-time candidates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.history.statistics import compute_order_frequency
from cartcast.history.timeline import (
    busy_users,
    history_before,
    orders_with_lines,
    purchases,
    sequence_orders,
)
from cartcast.operators.joins import broadcast_if_small
from cartcast.operators.scans import add_window_columns
from cartcast.sources.schemas import ORDER_PRODUCT_KEYS, USER_PRODUCT_KEYS
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import scratch_table


def point_in_time_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Build labelled candidates for each 'prior' order, with features from earlier orders only.

    This prevents data leakage in backtests: adding later orders does not change existing rows.
    """
    tables = InputTables(spark, source)
    history = history_before(
        tables.orders, tables.prior_lines, F.col("eval_set") == "prior"
    )
    return history.selectExpr(
        *ORDER_PRODUCT_KEYS,
        "order_seq",
        "lines_so_far AS UP_orders",
        "lines_so_far / order_seq AS UP_orders_ratio",
        "positions_so_far / lines_so_far AS UP_average_pos_in_cart",
        "order_seq - last_seq AS UP_orders_since_last",
        "int(bought) AS label",
    )


def purchase_recency_days(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the days since each candidate's last purchase with its mean repurchase interval."""
    tables = InputTables(spark, source)
    is_target = F.col("eval_set").isin("train", "test")
    return (
        history_before(tables.orders, tables.prior_lines, is_target)
        .selectExpr(
            *ORDER_PRODUCT_KEYS,
            "purchases",
            "day - last_day AS days_since_last",
            "try_divide(last_day - first_day, purchases - 1) AS mean_days_between",
        )
        .withColumn(
            "overdue_ratio", F.try_divide("days_since_last", "mean_days_between")
        )
    )


def summarise_streaks(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarise streaks of consecutive baskets containing a product, per user and product."""
    hot_users = busy_users(orders)
    baskets = sequence_orders(orders_with_lines(orders, lines), hot_users).selectExpr(
        "order_id", "user_id", "order_seq", "order_seq_total AS baskets"
    )
    purchases_df = purchases(lines, baskets, hot_users).select(
        *USER_PRODUCT_KEYS, "order_seq", "baskets"
    )
    numbered = add_window_columns(
        purchases_df,
        USER_PRODUCT_KEYS,
        ["order_seq"],
        sums={"purchase_no": F.lit(1)},
        hot=hot_users,
    )
    # Gaps and islands: order_seq - purchase_no is constant within a streak.
    streaks = numbered.groupBy(
        *USER_PRODUCT_KEYS, "baskets", F.expr("order_seq - purchase_no")
    ).agg(F.count("*").alias("length"), F.min("order_seq").alias("start"))
    return streaks.groupBy(*USER_PRODUCT_KEYS).agg(
        F.count("*").alias("streaks"),
        F.max("length").alias("longest_streak"),
        F.expr("max(if(start + length > baskets, length, 0)) AS current_streak"),
        F.expr("sum(length) / max(baskets - start + 1) AS rate_since_first"),
    )


def purchase_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the streak count and the longest and current streak per user and product."""
    tables = InputTables(spark, source)
    return summarise_streaks(tables.prior_lines, tables.orders)


def aggregate_aisle_purchases(
    lines: DataFrame, orders: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate line, order, product and reorder counts and last order number per user and aisle.

    Two distinct counts in one aggregation would shuffle every line three times. Instead, lines are
    repartitioned once by user and aisle, and orders are counted by flagging their first line. Only
    hot users, whose lines must be spread across many tasks, use the costlier double distinct count.
    """
    group_keys = ["user_id", "aisle_id"]

    def aggregate_lines(df: DataFrame, n_orders: Column) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.count("*").alias("n_lines"),
            n_orders.alias("n_orders"),
            F.count_distinct("product_id").alias("n_products"),
            F.sum("reordered").alias("reorders"),
            F.max("order_number").alias("last_number"),
        )

    enriched_lines = lines.join(categories, "product_id").join(orders, "order_id")
    is_hot_user = F.coalesce(F.lit(busy_users(orders)), F.lit(False))
    row_num = F.row_number().over(
        Window.partitionBy(*group_keys, "order_id").orderBy("product_id")
    )
    flagged_lines = (
        enriched_lines.where(~is_hot_user)
        .repartition(*group_keys)
        .withColumn("is_first", row_num == 1)
    )
    return aggregate_lines(flagged_lines, F.count_if("is_first")).union(
        aggregate_lines(enriched_lines.where(is_hot_user), F.count_distinct("order_id"))
    )


def summarise_user_aisles(
    lines: DataFrame, orders: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute each aisle's share of a user's purchases and its ratio to the shop-wide share."""
    user_aisles = scratch_table(aggregate_aisle_purchases(lines, orders, categories))
    aisle_shares = (
        user_aisles.groupBy("aisle_id")
        .agg(F.sum("n_lines").alias("aisle_lines"))
        .selectExpr("aisle_id", "aisle_lines / sum(aisle_lines) OVER () AS shop_share")
    )
    user_share = F.col("n_lines") / F.sum("n_lines").over(Window.partitionBy("user_id"))
    return (
        user_aisles.withColumn("user_share", user_share)
        .join(compute_order_frequency(orders), "user_id")
        .join(broadcast_if_small(aisle_shares), "aisle_id")
        .selectExpr(
            "user_id",
            "aisle_id",
            "n_lines",
            "n_orders",
            "n_products",
            "reorders / n_lines AS reorder_rate",
            "user_share",
            "user_share / shop_share AS affinity",
            "nb_orders - last_number AS orders_since_last",
        )
    )


def user_aisle_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute purchase features per user and aisle, including affinity relative to all users."""
    tables = InputTables(spark, source)
    return summarise_user_aisles(tables.prior_lines, tables.orders, tables.categories)
