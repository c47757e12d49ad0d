"""Schemas of the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_GAP_COLUMN = "days_since_prior_order"
ORDER_PRODUCT_KEYS = ["order_id", "product_id"]
USER_PRODUCT_KEYS = ["user_id", "product_id"]

_ORDER_LINE_SCHEMA = {
    "order_id": "bigint",
    "product_id": "bigint",
    "add_to_cart_order": "int",
    "reordered": "int",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "basket_orders": {
        "order_id": "bigint",
        "user_id": "bigint",
        "eval_set": "string",
        "order_number": "int",
        "order_dow": "int",
        "order_hour_of_day": "int",
        ORDER_GAP_COLUMN: "double",
    },
    "products": {
        "product_id": "bigint",
        "product_name": "string",
        "aisle_id": "int",
        "department_id": "int",
    },
    "prior_lines": _ORDER_LINE_SCHEMA,
    "train_lines": _ORDER_LINE_SCHEMA,
    "score_log": {"order_id": "bigint", "product_id": "bigint", "pred": "double"},
    "line_feed": {
        "event_id": "bigint",
        "order_id": "bigint",
        "user_id": "bigint",
        "order_number": "int",
        "product_id": "bigint",
        "add_to_cart_order": "int",
        "reordered": "int",
        "placed_at": "timestamp",
        "received_at": "timestamp",
    },
    "csv_drops": {
        "file_id": "bigint",
        "file_kind": "string",
        "received_at": "timestamp",
        "csv_text": "string",
    },
    "saved_models": {
        "model_name": "string",
        "num_leaves": "int",
        "best_iteration": "int",
        "saved_at": "timestamp",
    },
    "saved_trees": {
        "model_name": "string",
        "tree_no": "int",
        "node_no": "int",
        "feature": "string",
        "threshold": "double",
        "categories": "array<int>",
        "missing_left": "boolean",
        "left_no": "int",
        "right_no": "int",
        "node_value": "double",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return the schema of ``table`` as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the columns of ``table`` by name and cast them to their declared types.

    A missing column raises immediately; a value that cannot be cast fails the job that reads it.
    NaN in ``days_since_prior_order`` is converted to null so that averages ignore it.
    """
    actual_types = dict(df.dtypes)
    missing = [name for name in SCHEMAS[table] if name not in actual_types]
    if missing:
        raise ValueError(f"{table} lacks the column(s) {', '.join(missing)}")
    columns = {
        name: (
            name
            if actual_types[name] == dtype
            else _strict_cast(table, name, dtype).alias(name)
        )
        for name, dtype in SCHEMAS[table].items()
    }
    if ORDER_GAP_COLUMN in columns:
        columns[ORDER_GAP_COLUMN] = F.nanvl(
            columns[ORDER_GAP_COLUMN], F.lit(None)
        ).alias(ORDER_GAP_COLUMN)
    return df.select(*columns.values())


def _strict_cast(table: str, name: str, dtype: str) -> Column:
    """Cast a column, raising on invalid values whether or not ANSI mode is enabled."""
    value = F.col(name)
    error_message = F.concat(
        F.lit(f"{table}.{name} is not a valid {dtype}: "), value.cast("string")
    )
    return F.when(
        value.isNotNull(),
        F.coalesce(value.try_cast(dtype), F.raise_error(error_message)),
    )
