"""Data quality checks for key uniqueness, referential integrity, value ranges and flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.history.timeline import ORDER_SEQUENCE, busy_users
from cartcast.operators.joins import broadcast_if_small
from cartcast.operators.reshape import union_all
from cartcast.operators.scans import add_window_columns
from cartcast.sources.schemas import (
    ORDER_GAP_COLUMN,
    ORDER_PRODUCT_KEYS,
    USER_PRODUCT_KEYS,
)
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import run_concurrently, resolve_job_folder, store_table

# Each rule name maps to a SQL predicate that is true when a row violates the rule.
ORDER_RULES = {
    "bad_eval_set": "eval_set IS NULL OR eval_set NOT IN ('prior', 'train', 'test')",
    "bad_dow": "order_dow NOT BETWEEN 0 AND 6",
    "bad_hour": "order_hour_of_day NOT BETWEEN 0 AND 23",
    "bad_gap": f"coalesce({ORDER_GAP_COLUMN} < 0, order_number > 1)",
    "shared_order_number": "is_repeated",
}
LINE_RULES = {
    "unknown_order": "in_expected_set IS NULL",
    "unknown_product": "aisle_id IS NULL",
    "wrong_eval_set": "NOT in_expected_set",
    "repeated_pair": "is_repeated",
    "bad_flag": "reordered NOT IN (0, 1)",
    "bad_position": "add_to_cart_order < 1",
}


def find_invalid_orders(orders: DataFrame) -> DataFrame:
    """Return orders that violate any of ``ORDER_RULES``, with a ``broken_rules`` array column."""
    return _filter_rule_violations(
        _flag_duplicates(orders, ["user_id", "order_number"]), orders, ORDER_RULES
    )


def find_invalid_lines(
    lines: DataFrame, orders: DataFrame, categories: DataFrame, eval_set: str
) -> DataFrame:
    """Return lines that violate any of ``LINE_RULES``, given their expected ``eval_set``."""
    in_expected_set = F.col("eval_set").eqNullSafe(eval_set).alias("in_expected_set")
    flagged_df = (
        _flag_duplicates(lines, ORDER_PRODUCT_KEYS)
        .join(orders.select("order_id", in_expected_set), "order_id", "left")
        .join(categories, "product_id", "left")
    )
    return _filter_rule_violations(flagged_df, lines, LINE_RULES)


def _flag_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add an ``is_repeated`` flag to rows with duplicate keys.

    Uses an aggregation and a join because a window would shuffle all rows of a key to one task.
    """
    duplicate_keys = (
        df.groupBy(*keys)
        .agg((F.count("*") > 1).alias("is_repeated"))
        .where("is_repeated")
    )
    return df.join(broadcast_if_small(duplicate_keys), list(keys), "left")


def _filter_rule_violations(
    flagged_df: DataFrame, original_df: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    violated_rules = F.array(
        *(F.when(F.expr(predicate), name) for name, predicate in rules.items())
    )
    any_violation_expr = " OR ".join(f"({predicate})" for predicate in rules.values())
    return flagged_df.where(any_violation_expr).select(
        *original_df.columns, F.array_compact(violated_rules).alias("broken_rules")
    )


def validate_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count the orders and lines that violate each integrity rule, and quarantine them.

    Invalid rows are copied to ``quarantine/<table>`` along with the rules they violate. The input
    tables are not modified.
    """
    tables = InputTables(spark, source)
    quarantine_dir = (
        f"{resolve_job_folder(spark, 'validate_history', output_dir)}/quarantine"
    )
    orders = tables.orders
    categories = tables.categories
    expected_eval_sets = {"prior_lines": "prior", "train_lines": "train"}

    def validate_table(table_name: str) -> DataFrame:
        df = tables.read(table_name)
        if table_name in expected_eval_sets:
            rules = LINE_RULES
            invalid_df = find_invalid_lines(
                df, orders, categories, expected_eval_sets[table_name]
            )
        else:
            rules, invalid_df = ORDER_RULES, find_invalid_orders(df)
        violation_counts = (
            F.count_if(F.array_contains("broken_rules", name)).alias(name)
            for name in rules
        )
        return (
            store_table(invalid_df, quarantine_dir, table_name)
            .agg(*violation_counts)
            .unpivot([], list(rules), "rule_name", "bad_rows")
            .select(
                F.lit(table_name).alias("table_name"),
                "rule_name",
                F.lit(df.count()).cast("bigint").alias("checked_rows"),
                "bad_rows",
            )
        )

    return union_all(
        run_concurrently(spark, validate_table, ["basket_orders", *expected_eval_sets])
    )


def find_inconsistent_reorder_flags(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order-product pairs with a ``reordered`` flag that contradicts the order history."""
    flag_counts = lines.groupBy(*ORDER_PRODUCT_KEYS).agg(
        F.count_if(F.col("reordered") != 0).alias("not_zero"),
        F.count_if(F.col("reordered") != 1).alias("not_one"),
    )
    with_first_order = add_window_columns(
        flag_counts.join(orders.select("user_id", *ORDER_SEQUENCE), "order_id"),
        USER_PRODUCT_KEYS,
        ORDER_SEQUENCE,
        first={"first_number": "order_number"},
        hot=busy_users(orders),
    )
    return with_first_order.selectExpr(
        *ORDER_PRODUCT_KEYS,
        "user_id",
        "int(order_number > first_number) AS expected",
        "if(order_number > first_number, not_one, not_zero) AS wrong_lines",
    ).where("wrong_lines > 0")


def reordered_flag_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find prior lines where a reorder is flagged as a first purchase, or vice versa.

    Product reorder rates use the source flag as is, so this audit shows how reliable they are.
    """
    tables = InputTables(spark, source)
    return find_inconsistent_reorder_flags(tables.prior_lines, tables.orders)
