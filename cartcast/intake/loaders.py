"""Batch loaders for raw exports. Each writes invalid records to a ``rejected_<entity>`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.intake.records import (
    get_accepted_records,
    parse_exports,
    get_latest_records,
    rejected_records,
)
from cartcast.sources.keyed_table import KeyedTable, fingerprint
from cartcast.sources.schemas import get_schema_ddl
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import resolve_job_folder, store_table, store_tables

_ORIGIN_SCHEMA = "struct<received_at: timestamp, file_id: bigint, line_no: int>"


def load_orders_csv(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load the order exports into the typed table ``basket_orders``."""
    parsed = parse_exports(InputTables(spark, source), "orders")
    outputs = {
        "basket_orders": get_accepted_records(parsed, "basket_orders"),
        "rejected_orders": rejected_records(parsed),
    }
    return store_tables(
        outputs, resolve_job_folder(spark, "load_orders_csv", output_dir)
    )["basket_orders"]


def load_order_lines_csv(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load the order line exports into the typed tables ``prior_lines`` and ``train_lines``."""
    parsed = parse_exports(InputTables(spark, source), "priors", "train")
    lines = get_accepted_records(parsed, "prior_lines", "file_kind")
    outputs = {
        "prior_lines": lines.where("file_kind = 'priors'"),
        "train_lines": lines.where("file_kind = 'train'"),
        "rejected_lines": rejected_records(parsed),
    }
    stored = store_tables(
        outputs, resolve_job_folder(spark, "load_order_lines_csv", output_dir)
    )
    return stored["prior_lines"].union(stored["train_lines"])


def get_catalogue_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the stored catalogue table. ``origin`` identifies a row's source record, if any."""
    schema = f"{get_schema_ddl('products')}, action string, origin {_ORIGIN_SCHEMA}"
    return KeyedTable(spark, f"{folder}/products", ["product_id"], schema)


def upsert_product_records(catalogue: KeyedTable, parsed: DataFrame) -> None:
    """Upsert each product's latest record, unless the stored row has the same or a later origin."""
    latest_records = get_latest_records(parsed, "products", "product_id")
    existing = catalogue.read().selectExpr(
        "product_id", "action AS was", "origin AS stored_origin"
    )
    changes = (
        latest_records.join(existing, "product_id", "left")
        .where("stored_origin IS NULL OR stored_origin < origin")
        .withColumn(
            "action", F.expr("if(was IN ('kept', 'replaced'), 'replaced', 'inserted')")
        )
    )
    catalogue.upsert(fingerprint(latest_records), changes)


def upsert_catalogue_csv(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert the product exports into a stored copy of the catalogue.

    ``action`` records whether a product was 'kept', 'replaced' or 'inserted' since the copy was
    made. The upsert is idempotent, and the order in which files are applied does not matter.
    """
    tables = InputTables(spark, source)
    folder = resolve_job_folder(spark, "upsert_catalogue_csv", output_dir)
    catalogue = get_catalogue_table(spark, folder)
    initial_metadata = {
        "action": F.lit("kept"),
        "origin": F.lit(None).cast(_ORIGIN_SCHEMA),
    }
    catalogue.seed(tables.products.withColumns(initial_metadata))
    parsed = parse_exports(tables, "products")
    store_table(rejected_records(parsed), folder, "rejected_products")
    upsert_product_records(catalogue, parsed)
    return catalogue.read().drop("origin")
