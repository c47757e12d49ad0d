"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from cartcast.cli import find_jobs
from cartcast.limits import BROADCAST_ROWS, FAN_OUT_ROWS, GROUP_ROWS
from cartcast.sources.schemas import SCHEMAS
from cartcast.sql_definitions import load_sql_definition

# Lower the limits so that small test tables exercise the large-data code paths.
LARGE_DATA_SETTINGS = {
    BROADCAST_ROWS.setting: 7,
    GROUP_ROWS.setting: 12,
    FAN_OUT_ROWS.setting: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
}


def get_sample_tables_dir(scale: str) -> str:
    """Return the directory of the sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(table: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of the named input table."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the SQL definition ``name`` against the tables in ``data_dir``."""
    return run_sql(data_dir, load_sql_definition(name))


def run_jobs(
    spark: SparkSession, data_dir: str, job_names: Sequence[str]
) -> dict[str, Future]:
    """Run the jobs and return a future of each result as an Arrow table, keyed by job name.

    Jobs run concurrently because they spend most of their time waiting on small inputs.
    """
    jobs = find_jobs()

    def run_job(name: str) -> pa.Table:
        return jobs[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted by non-float columns then float columns, nulls first."""
    return _sort_rows(
        list(zip(*(column.to_pylist() for column in _to_arrow(result).columns)))
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Sequence[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = _sort_rows([tuple(row) for row in expected])
    for got, want in zip(actual_rows, expected_rows):
        assert (
            got == want or all(map(_is_close, got, want)) and len(got) == len(want)
        ), (got, want)
    assert len(actual_rows) == len(expected_rows)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match."""
    actual_table = _to_arrow(actual)
    expected_table = _to_arrow(expected)
    assert _columns(actual_table) == _columns(expected_table), (
        _columns(actual_table),
        _columns(expected_table),
    )
    assert_rows_equal(actual_table, to_sorted_rows(expected_table))


def assert_nearest_neighbours(
    actual: DataFrame, sets: dict[int, set], k: int, min_similarity: float
) -> None:
    """Assert that each set's neighbours have its top ``k`` Jaccard scores and correct overlaps."""
    neighbours: dict[int, dict[int, float]] = {set_id: {} for set_id in sets}
    for set_id, neighbour_id, overlap, similarity in actual.collect():
        assert neighbour_id != set_id and neighbour_id not in neighbours[set_id]
        assert overlap == len(sets[set_id] & sets[neighbour_id])
        assert similarity == overlap / len(sets[set_id] | sets[neighbour_id])
        neighbours[set_id][neighbour_id] = similarity
    assert any(neighbours.values())
    for set_id, items in sets.items():
        similarities = (
            len(items & s) / len(items | s)
            for other_id, s in sets.items()
            if other_id != set_id
        )
        top_k = sorted(
            similarity for similarity in similarities if similarity >= min_similarity
        )[-k:]
        assert sorted(neighbours[set_id].values()) == top_k, set_id


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def python_workers_per_task(df: DataFrame) -> int:
    """Return the maximum number of Python operators chained without an exchange between them."""
    chain_lengths = [0]

    def visit(node: JavaObject, parent_length: int) -> None:
        name, children = node.nodeName(), node.children()
        is_python = any(keyword in name for keyword in ("Python", "Arrow", "Pandas"))
        chain_length = 0 if name.endswith("Exchange") else parent_length + is_python
        chain_lengths.append(chain_length)
        for i in range(children.size()):
            visit(children.apply(i), chain_length)

    plan = df._jdf.queryExecution().executedPlan()
    visit(plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan, 0)
    return max(chain_lengths)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows its file scans read. It must be planned without AQE."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    file_scans = (
        scan
        for scan in scans
        if scan.getClass().getSimpleName() == "FileSourceScanExec"
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in file_scans)


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the ROC AUC from ranks, using the average rank for ties."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_pos = is_positive.sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~is_positive).sum()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    has_floats = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    sort_indices = sorted(range(len(has_floats)), key=has_floats.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _is_close(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, (int, float)):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_list(arrow_type):
            return f"list of {format_type(arrow_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)

    return [(field.name, format_type(field.type)) for field in table.schema]
