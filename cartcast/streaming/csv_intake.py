"""Streaming ingestion of CSV export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.intake.records import (
    TABLE_BY_FILE_KIND,
    get_accepted_records,
    summarise_file_ingestion,
    parse_and_validate_lines,
    rejected_records,
)
from cartcast.operators.reshape import union_all
from cartcast.sources.tables import Source, InputTables
from cartcast.streaming.runner import (
    TriggerConfig,
    append_batch,
    read_appended,
    run_stream,
)
from cartcast.workspace import run_concurrently, resolve_job_folder

_LEDGER_SCHEMA = (
    "file_id bigint, file_kind string, status string, accepted bigint, rejected bigint"
)


def load_files(files: DataFrame, folder: str, batch_id: int) -> None:
    """Append a micro-batch of files to the typed tables, then ``rejected``, then ``ledger``."""
    validated_by_table = {
        table: parse_and_validate_lines(
            files.where(F.col("file_kind") == file_kind), table
        ).persist()
        for file_kind, table in TABLE_BY_FILE_KIND.items()
    }

    def append_accepted(table: str) -> None:
        append_batch(
            get_accepted_records(validated_by_table[table], table),
            f"{folder}/{table}",
            batch_id,
        )

    try:
        run_concurrently(files.sparkSession, append_accepted, validated_by_table)
        lines = union_all(validated_by_table.values())
        append_batch(rejected_records(lines), f"{folder}/rejected", batch_id)
        append_batch(summarise_file_ingestion(lines), f"{folder}/ledger", batch_id)
    finally:
        for cached_df in validated_by_table.values():
            cached_df.unpersist()


def stream_csv_intake(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest each incoming export exactly once into the table for its ``file_kind``.

    The ``ledger`` table records each file's status: 'loaded', 'empty' or 'bad_header'. Files with
    an unknown ``file_kind`` are skipped.
    """
    folder = resolve_job_folder(spark, "stream_csv_intake", output_dir)
    files = (
        InputTables(spark, source)
        .stream("csv_drops", pace.files_per_batch)
        .where(F.col("file_kind").isin(*TABLE_BY_FILE_KIND))
        .dropDuplicates(["file_id"])
    )
    run_stream(
        files,
        folder,
        pace,
        lambda batch_df, batch_id: load_files(batch_df, folder, batch_id),
    )
    return read_appended(spark, f"{folder}/ledger", _LEDGER_SCHEMA)
