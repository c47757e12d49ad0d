"""Helpers for running streaming queries with exactly-once semantics.

Three mechanisms provide that guarantee across restarts and failures. Spark's checkpoint replays a
micro-batch with the same rows and batch ID. Every write is keyed by that batch ID, so it is
idempotent. Events are deduplicated using state without a watermark, because a duplicate may arrive
days late and a late first delivery must still be counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartcast.operators.reshape import report
from cartcast.session import set_defaults
from cartcast.sources.tables import InputTables
from cartcast.workspace import list_complete_folders, store_table

# State is unbounded without a watermark, so use RocksDB unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum input files per micro-batch; defaults to all available files.
        interval: Processing-time trigger interval, such as '1 minute', for a long-running query.
            By default the job stops after processing the available input, and a later run with
            the same output folder resumes from the checkpoint.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first occurrence.

    Spark's streaming deduplication has no map-side step, so all duplicates of a hot key would be
    shuffled to one task. To limit that skew, identical rows are first dropped per Arrow batch.
    """
    return stream_df.mapInArrow(_deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def read_line_events(
    tables: InputTables, trigger_config: TriggerConfig, *required_columns: str
) -> DataFrame:
    """Stream deduplicated line events with non-null ``event_id`` and ``required_columns``."""
    feed = tables.stream("line_feed", trigger_config.files_per_batch)
    return deduplicate_stream(
        feed.dropna(subset=["event_id", *required_columns]), ["event_id"]
    )


def append_batch(df: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Write ``df`` as the ``batch_id`` partition of a Parquet table, replacing it on replay."""
    return store_table(df, table_path, f"batch_id={batch_id}")


def read_appended(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """Read all batches written by :func:`append_batch`, or an empty DataFrame if there are none."""
    if not list_complete_folders(spark, table_path):
        return report(spark, [], schema)
    return spark.read.schema(schema).parquet(table_path).drop("batch_id")


def run_stream(
    stream_df: DataFrame,
    folder: str,
    trigger_config: TriggerConfig,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``handler`` with each micro-batch and its ID, resuming from ``folder``'s checkpoint.

    Each micro-batch is first staged under ``received``. The handler can then read it repeatedly,
    with adaptive query execution and accurate size statistics, while the stateful operator runs
    only once.
    """
    spark = stream_df.sparkSession

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, f"{folder}/received", batch_id)
        staged_path = f"{folder}/received/batch_id={batch_id}"
        handler(spark.read.schema(stream_df.schema).parquet(staged_path), batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(stage_and_process).trigger(**trigger)
    with _temporary_defaults(spark, _STATE_SETTINGS):
        query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Apply session defaults temporarily, so that a query can copy them when it starts."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
