"""Sales and reorder reports by product, category and order context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.history.statistics import product_sales
from cartcast.history.timeline import busy_users, purchases, sequence_orders
from cartcast.operators.ranking import top_k
from cartcast.operators.reshape import sum_by_key
from cartcast.operators.scans import add_window_columns
from cartcast.sources.schemas import ORDER_GAP_COLUMN, USER_PRODUCT_KEYS
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import materialise

_CATEGORY_COLUMNS = ["department_id", "aisle_id"]
_ORDER_DIMENSIONS = ["order_dow", "order_hour_of_day", "order_number", ORDER_GAP_COLUMN]

# A theta sketch retaining the 2^12 smallest hashes is exact up to that many distinct users, and
# has a relative error of about 1.6% beyond that.
_HLL_LG_CONFIG_K = 12


def roll_up_categories(
    lines: DataFrame, orders: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute sales and exact distinct counts per aisle, per department and overall.

    Each distinct count uses a separate rollup, because counting three columns in a single rollup
    would expand every line into twelve rows.
    """
    categorised_lines = lines.join(categories, "product_id")
    sales = (
        product_sales(lines)
        .join(categories, "product_id")
        .rollup(*_CATEGORY_COLUMNS)
        .agg(
            F.sum("orders").alias("n_lines"),
            F.sum("reorders").alias("reorders"),
            F.count("*").alias("n_products"),
        )
    )
    basket_counts = categorised_lines.rollup(*_CATEGORY_COLUMNS).agg(
        F.count_distinct("order_id").alias("n_baskets")
    )
    matched_lines = categorised_lines.join(orders, "order_id")
    buyer_counts = matched_lines.rollup(*_CATEGORY_COLUMNS).agg(
        F.count_distinct("user_id").alias("n_buyers")
    )
    count_cols = ["n_lines", "reorders", "n_products", "n_baskets", "n_buyers"]
    return sum_by_key(
        [sales, basket_counts, buyer_counts], _CATEGORY_COLUMNS, count_cols
    ).selectExpr(
        "CASE WHEN aisle_id IS NOT NULL THEN 'aisle' "
        "WHEN department_id IS NOT NULL THEN 'department' ELSE 'all' END AS grain",
        *_CATEGORY_COLUMNS,
        *count_cols[:2],
        "reorders / n_lines AS reorder_rate",
        *count_cols[2:],
    )


def estimate_distinct_buyers(
    lines: DataFrame, orders: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count lines and estimate distinct users per product, aisle and department.

    Theta sketches are built once per product and merged for the coarser grains. Estimates depend
    only on the set of users, so duplicates and row order do not affect them.
    """
    product_sketches = (
        lines.join(orders, "order_id")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.theta_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
        )
        .join(categories, "product_id")
    )
    grain_cols = [
        F.col(f"{grain}_id").alias(grain)
        for grain in ("product", "aisle", "department")
    ]
    return (
        product_sketches.unpivot(["n_lines", "users"], grain_cols, "grain", "group_id")
        .groupBy("grain", "group_id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.theta_sketch_estimate(F.theta_union_agg("users", _HLL_LG_CONFIG_K)).alias(
                "buyers"
            ),
        )
    )


def aggregate_reorders_by_context(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute line count, basket count and reorder rate by order dimension and cart position."""
    agg_exprs = F.count("*").alias("lines"), F.sum("reordered").alias("flags")
    by_order = lines.groupBy("order_id").agg(*agg_exprs).join(orders, "order_id")
    position_counts = lines.groupBy("order_id", "add_to_cart_order").agg(*agg_exprs)
    by_position = position_counts.join(orders, "order_id")

    def unpivot_dimensions(df: DataFrame, dimensions: list[str]) -> DataFrame:
        return df.unpivot(["lines", "flags"], dimensions, "dimension", "context_value")

    return (
        unpivot_dimensions(by_order, _ORDER_DIMENSIONS)
        .union(unpivot_dimensions(by_position, ["add_to_cart_order"]))
        .where("context_value IS NOT NULL")
        .groupBy("dimension", "context_value")
        .agg(
            F.sum("lines").alias("n_lines"),
            F.count("*").alias("n_baskets"),
            F.sum("flags").alias("reorders"),
        )
        .withColumn("reorder_rate", F.col("reorders") / F.col("n_lines"))
    )


def compute_repurchase_intervals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute buyers, repeat buyers and mean and exact median days between purchases per product.

    The median is derived from a histogram of the intervals, which avoids collecting all of a
    product's purchases in one task.
    """
    hot_users = busy_users(orders)
    sequenced_orders = sequence_orders(orders, hot_users).select(
        "order_id", "user_id", "order_seq", "day"
    )
    purchases_df = add_window_columns(
        purchases(lines, sequenced_orders).select(
            *USER_PRODUCT_KEYS, "order_seq", "day"
        ),
        USER_PRODUCT_KEYS,
        ["order_seq"],
        sums={"purchase_no": F.lit(1)},
        following={"next_day": "day"},
        hot=hot_users,
    )
    histogram = purchases_df.groupBy(
        "product_id", F.expr("coalesce(next_day - day, 0) AS days")
    ).agg(
        F.count("next_day").alias("intervals"),
        F.expr("count_if(purchase_no = 1) AS firsts"),
        F.expr("count_if(purchase_no = 2) AS seconds"),
    )
    cumulative_counts = add_window_columns(
        histogram, ["product_id"], ["days"], sums={"so_far": "intervals"}
    )
    lower_median_expr = (
        "min(days) FILTER (WHERE intervals > 0 AND 2 * so_far >= so_far_total)"
    )
    upper_median_expr = "min(days) FILTER (WHERE 2 * so_far > so_far_total)"
    return cumulative_counts.groupBy("product_id").agg(
        F.sum("firsts").alias("buyers"),
        F.sum("seconds").alias("repeat_buyers"),
        F.expr("sum(seconds) / sum(firsts) AS repeat_share"),
        F.sum("intervals").alias("n_intervals"),
        F.expr("try_divide(sum(days * intervals), sum(intervals)) AS mean_days"),
        F.expr(f"({lower_median_expr} + {upper_median_expr}) / 2 AS median_days"),
    )


def category_reorder_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Report sales, reorder rate, products, baskets and buyers by aisle, department and overall."""
    tables = InputTables(spark, source)
    return roll_up_categories(tables.prior_lines, tables.orders, tables.categories)


def approx_distinct_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct buyers per product, aisle and department."""
    tables = InputTables(spark, source)
    return estimate_distinct_buyers(
        tables.prior_lines, tables.orders, tables.categories
    )


def reorder_rate_by_context(spark: SparkSession, source: Source) -> DataFrame:
    """Report reorder rate by weekday, hour, days between orders, order number and cart position."""
    tables = InputTables(spark, source)
    return aggregate_reorders_by_context(tables.prior_lines, tables.orders)


def product_repeat_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report repeat buyers and days between purchases for each product."""
    tables = InputTables(spark, source)
    return compute_repurchase_intervals(tables.prior_lines, tables.orders)


def top_products_per_aisle(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the ``k`` most reordered products per aisle, with their share of its reorders."""
    tables = InputTables(spark, source)
    catalogue = tables.products.drop("department_id")
    sales = materialise(catalogue.join(product_sales(tables.prior_lines), "product_id"))
    aisle_totals = sales.groupBy("aisle_id").agg(
        F.sum("reorders").alias("aisle_reorders")
    )
    sort_order = [F.desc("reorders"), F.desc("orders"), "product_id"]
    return (
        top_k(sales, ["aisle_id"], sort_order, k, "aisle_rank")
        .join(aisle_totals, "aisle_id")
        .select(
            "aisle_id",
            "aisle_rank",
            "product_id",
            "product_name",
            "orders",
            "reorders",
            F.try_divide("reorders", "aisle_reorders").alias("aisle_share"),
        )
    )
