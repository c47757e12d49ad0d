"""Parse and validate the records of raw CSV exports, which arrive as one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.csv_text import (
    fields,
    is_null_literal,
    split_non_empty_lines,
    cast_field,
)
from cartcast.operators.partitioning import spread
from cartcast.operators.ranking import top_k
from cartcast.sources.schemas import SCHEMAS
from cartcast.sources.tables import InputTables
from cartcast.workspace import materialise

# Maps each kind of export file to the table whose schema it follows.
TABLE_BY_FILE_KIND = {
    "orders": "basket_orders",
    "products": "products",
    "priors": "prior_lines",
    "train": "train_lines",
}

_FILE_COLUMNS = ["file_id", "file_kind", "received_at"]
_IS_ACCEPTED = "line_no > 0 AND reason IS NULL"
_IS_REJECTED = "line_no > 0 AND reason IS NOT NULL"


def parse_exports(tables: InputTables, *file_kinds: str) -> DataFrame:
    """Run :func:`parse_and_validate_lines` on all files of ``file_kinds``, which must share a schema.

    The result is materialised so that the files are parsed only once.
    """
    files = tables.read("csv_drops").where(F.col("file_kind").isin(*file_kinds))
    return materialise(
        parse_and_validate_lines(files, TABLE_BY_FILE_KIND[file_kinds[0]])
    )


def parse_and_validate_lines(files: DataFrame, table: str) -> DataFrame:
    """Parse every line of ``files`` into the schema of ``table``, matching columns by file header.

    Each row has its file's metadata and ``status``, its ``line_no`` among the non-empty lines (0
    for the header, null for the single row of an empty file) and the typed columns. An invalid line
    also has its raw ``text`` and a ``reason``: 'missing_column', 'field_count' or 'bad_<column>'.
    """
    schema = SCHEMAS[table]
    lines = _split_numbered_lines(files, list(schema)).withColumn(
        "fields", fields(F.col("text"))
    )
    raw_fields = {
        name: F.get("fields", F.col("places")[i] - 1) for i, name in enumerate(schema)
    }
    typed_lines = lines.withColumns(
        {name: cast_field(raw_fields[name], dtype) for name, dtype in schema.items()}
    )

    reason = F.when(F.col("status") == "bad_header", "missing_column")
    reason = reason.when(F.size("fields") != F.col("width"), "field_count")
    for name, dtype in schema.items():
        reason = reason.when(
            F.col(name).isNull() & ~is_null_literal(raw_fields[name], dtype),
            f"bad_{name}",
        )
    return typed_lines.withColumn("reason", reason).selectExpr(
        *_FILE_COLUMNS,
        "status",
        "line_no",
        *schema,
        "if(reason IS NULL, NULL, text) AS text",
        "reason",
    )


def _split_numbered_lines(files: DataFrame, required_columns: list[str]) -> DataFrame:
    """Explode ``files`` into one row per non-empty line.

    ``width`` is the header's field count and ``places`` holds the 1-based header positions of
    ``required_columns``.
    """
    positions = F.array(
        *(F.array_position("header", name).cast("int") for name in required_columns)
    )
    status = (
        F.when(F.col("header").isNull(), "empty")
        .when(F.array_contains(positions, 0), "bad_header")
        .otherwise("loaded")
    )
    lines = (
        files.withColumn("lines", split_non_empty_lines(F.col("csv_text")))
        .withColumn("header", fields(F.get("lines", 0)))
        .withColumns({"places": positions, "width": F.size("header"), "status": status})
        .selectExpr(
            *_FILE_COLUMNS,
            "places",
            "width",
            "status",
            "posexplode_outer(lines) AS (line_no, text)",
        )
    )
    return spread(lines, "file_id", "line_no")


def get_accepted_records(
    judged: DataFrame, table: str, *extra_columns: str
) -> DataFrame:
    """Return the valid records with ``file_id``, ``extra_columns`` and the columns of ``table``."""
    return judged.where(_IS_ACCEPTED).select("file_id", *extra_columns, *SCHEMAS[table])


def get_latest_records(judged: DataFrame, table: str, key: str) -> DataFrame:
    """Return the latest accepted record per ``key``, by ``origin``: arrival time, file and line."""
    records = get_accepted_records(judged, table, "received_at", "line_no").select(
        *SCHEMAS[table], F.struct("received_at", "file_id", "line_no").alias("origin")
    )
    return top_k(records, [key], [F.desc("origin")], 1).drop("rank")


def rejected_records(judged: DataFrame) -> DataFrame:
    """Return the invalid records with their file, line number, raw text and rejection reason."""
    return judged.where(_IS_REJECTED).select(
        "file_id", "file_kind", "line_no", "text", "reason"
    )


def summarise_file_ingestion(judged: DataFrame) -> DataFrame:
    """Return each file's status and its counts of accepted and rejected records."""
    return judged.groupBy("file_id", "file_kind", "status").agg(
        F.count_if(F.expr(_IS_ACCEPTED)).alias("accepted"),
        F.count_if(F.expr(_IS_REJECTED)).alias("rejected"),
    )
