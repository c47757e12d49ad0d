"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from cartcast.cli import find_jobs
from cartcast.intake.records import TABLE_BY_FILE_KIND
from cartcast.sources.schemas import SCHEMAS
from cartcast.streaming.baskets import stream_order_scoring
from cartcast.streaming.csv_intake import stream_csv_intake
from cartcast.streaming.monitors import stream_hourly_demand
from cartcast.streaming.runner import TriggerConfig, run_stream
from tests.shops import generate_skewed_shop
from tests.slow_trees import ReferenceTreeScorer
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    assert_tables_equal,
    run_sql_definition,
    to_pandas,
)

JOBS = find_jobs()
INPUT_TABLE_BY_JOB = {name: "line_feed" for name in JOBS if name.startswith("stream_")}
INPUT_TABLE_BY_JOB |= {"stream_csv_intake": "csv_drops"}
del INPUT_TABLE_BY_JOB["stream_order_scoring"]
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


class StreamFileFeeder:
    """Write the skewed dataset, with one table shuffled and delivered in three files on demand."""

    def __init__(self, input_dir: Path, streaming_table: str):
        tables = generate_skewed_shop()
        self.folder = str(input_dir)
        self._table = streaming_table
        self._rows = tables.pop(streaming_table)
        random.Random(1).shuffle(self._rows)
        (input_dir / f"{streaming_table}.parquet").mkdir(parents=True)
        for table, rows in tables.items():
            pq.write_table(
                make_arrow_table(table, rows), input_dir / f"{table}.parquet"
            )

    def deliver(self, *parts: int, name: str = "part") -> None:
        for part in parts:
            path = f"{self.folder}/{self._table}.parquet/{name}-{part}.parquet"
            pq.write_table(make_arrow_table(self._table, self._rows[part::3]), path)


def run_until_crash(job, monkeypatch, *job_args):
    """Run ``job`` and fail it after its second micro-batch is written but before it is committed."""

    def run_stream_with_crash(stream_df, path, trigger_config, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("power cut")

        run_stream(stream_df, path, trigger_config, process_then_crash)

    expect_crash = pytest.raises(StreamingQueryException, match="power cut")
    with monkeypatch.context() as patcher, expect_crash:
        patcher.setattr(f"{job.__module__}.run_stream", run_stream_with_crash)
        job(*job_args)


@pytest.mark.parametrize("name", INPUT_TABLE_BY_JOB)
def test_restart_counts_replayed_batch_and_new_files_exactly_once(
    spark, lopsided, tmp_path, monkeypatch, name
):
    feeder = StreamFileFeeder(tmp_path / "in", INPUT_TABLE_BY_JOB[name])
    job_args = spark, feeder.folder, str(tmp_path / "out"), ONE_FILE_PER_BATCH
    feeder.deliver(2, 0)
    run_until_crash(JOBS[name], monkeypatch, *job_args)
    feeder.deliver(1)
    assert_tables_equal(JOBS[name](*job_args), run_sql_definition(lopsided, name))


def test_order_scoring_deduplicates_replayed_and_redelivered_orders(
    spark, lopsided, tmp_path, monkeypatch
):
    feeder = StreamFileFeeder(tmp_path / "in", "basket_orders")
    job_args = spark, feeder.folder, str(tmp_path / "out"), ONE_FILE_PER_BATCH
    feeder.deliver(0, 1, 2)
    run_until_crash(stream_order_scoring, monkeypatch, *job_args)
    feeder.deliver(0, name="again")
    assert_rows_equal(
        stream_order_scoring(*job_args), ReferenceTreeScorer(lopsided).likeliest(10)
    )


def test_order_scoring_matches_reference_on_sample_tables(spark, sample):
    assert_rows_equal(
        stream_order_scoring(spark, sample), ReferenceTreeScorer(sample).likeliest(10)
    )


@pytest.mark.parametrize("name", ["stream_csv_intake", "stream_order_baskets"])
def test_stream_starts_with_empty_source_directory(spark, tmp_path, name):
    assert_rows_equal(
        JOBS[name](spark, StreamFileFeeder(tmp_path, INPUT_TABLE_BY_JOB[name]).folder),
        [],
    )


def test_stream_fails_on_missing_source_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_csv_intake(spark, str(tmp_path))


def test_late_events_are_written_to_side_table(spark, lopsided, tmp_path):
    hourly_demand = to_pandas(stream_hourly_demand(spark, lopsided, str(tmp_path)))
    late_events = to_pandas(spark.read.parquet(f"{tmp_path}/late_events"))
    assert (
        len(late_events)
        == late_events.event_id.nunique()
        == hourly_demand.late_lines.sum()
        > 0
    )
    assert (
        (late_events.received_at - late_events.placed_at).dt.total_seconds() > 7200
    ).all()


def test_csv_intake_writes_typed_tables_and_rejected_records(spark, lopsided, tmp_path):
    intake_summary = to_pandas(stream_csv_intake(spark, lopsided, str(tmp_path)))
    orders_df = spark.read.parquet(f"{tmp_path}/basket_orders").drop("batch_id")
    assert_tables_equal(orders_df, run_sql_definition(lopsided, "load_orders_csv"))
    for file_kind, table in TABLE_BY_FILE_KIND.items():
        stored_df = spark.read.parquet(f"{tmp_path}/{table}")
        assert stored_df.dtypes[1:-1] == list(SCHEMAS[table].items())
        assert (
            stored_df.count()
            == intake_summary.accepted[intake_summary.file_kind == file_kind].sum()
        )

    rejected_rows = spark.read.parquet(f"{tmp_path}/rejected").collect()
    text_by_file_id = {file[0]: file[3] for file in generate_skewed_shop()["csv_drops"]}
    assert len(rejected_rows) == intake_summary.rejected.sum()
    assert all(
        row.text in text_by_file_id[row.file_id].splitlines() for row in rejected_rows
    )
    assert {"missing_column", "field_count", "bad_order_id"} <= {
        row.reason for row in rejected_rows
    }
