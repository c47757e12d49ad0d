"""Idempotent merge of raw exports into the stored history: a redelivered file changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.intake.records import (
    TABLE_BY_FILE_KIND,
    get_accepted_records,
    parse_exports,
    get_latest_records,
    rejected_records,
)
from cartcast.operators.joins import aggregate_for_join
from cartcast.operators.reshape import union_all
from cartcast.sources.tables import InputTables
from cartcast.workspace import run_concurrently, store_table, store_tables

_EXPORT_KINDS = ("orders", "priors", "products")


def get_lines_from_latest_files(parsed: DataFrame) -> DataFrame:
    """Return each order's accepted lines from the latest file that has any, keeping duplicates."""
    lines = get_accepted_records(parsed, "prior_lines", "received_at")
    file_version = F.struct("received_at", "file_id")
    latest_versions = aggregate_for_join(
        lines, "order_id", F.max(file_version).alias("latest")
    )
    return lines.join(latest_versions, "order_id").where(
        file_version >= F.col("latest")
    )


def replace_rows_by_key(stored: DataFrame, exported: DataFrame, key: str) -> DataFrame:
    """Return the ``exported`` rows plus the ``stored`` rows whose ``key`` is not in the export.

    The added ``from_export`` column flags the rows that came from ``exported``.
    """
    exported_keys = aggregate_for_join(exported, key, F.count("*"))
    unchanged = stored.join(exported_keys, key, "left_anti").withColumn(
        "from_export", F.lit(False)
    )
    return unchanged.unionByName(
        exported.select(*stored.columns, F.lit(True).alias("from_export"))
    )


def merge_exports(tables: InputTables, folder: str) -> dict[str, DataFrame]:
    """Merge the exports into the orders, prior lines and catalogue, and write them to ``folder``.

    The latest record of each order or product is upserted. An order's lines are all replaced by
    those in the latest file that has lines for it. Invalid records go to the ``rejected`` table.
    """
    if folder == (tables.inputs.folder or "").rstrip("/"):
        raise ValueError(
            "The merged tables need a folder other than that of the inputs"
        )
    parsed = run_concurrently(
        tables.spark, lambda kind: parse_exports(tables, kind), _EXPORT_KINDS
    )
    orders, lines, products = parsed
    merged = [
        replace_rows_by_key(
            tables.orders,
            get_latest_records(orders, "basket_orders", "order_id"),
            "order_id",
        ),
        replace_rows_by_key(
            tables.prior_lines, get_lines_from_latest_files(lines), "order_id"
        ),
        replace_rows_by_key(
            tables.products,
            get_latest_records(products, "products", "product_id"),
            "product_id",
        ),
    ]
    store_table(union_all(map(rejected_records, parsed)), folder, "rejected")
    table_names = [TABLE_BY_FILE_KIND[kind] for kind in _EXPORT_KINDS]
    stored = store_tables(
        {f"{name}.parquet": df for name, df in zip(table_names, merged)}, folder
    )
    return dict(zip(table_names, stored.values()))
