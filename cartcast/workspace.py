"""Helpers for the shared folder that holds checkpoints and default job output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import TypeVar
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_CONCURRENT_STEPS = 8
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

T = TypeVar("T")
R = TypeVar("R")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cartcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_job_folder(
    spark: SparkSession, job: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/cartcast/{job}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class RollingCheckpoint:
    """Checkpoints an iterative job, retaining only the latest checkpoint in the shared folder."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` with :func:`materialise`, then delete the previous checkpoint.

        DataFrames returned by earlier calls can no longer be read afterwards.
        """
        checkpointed_df = materialise(rows)
        previous_path = self._latest
        self._latest = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        if previous_path:
            fs, hadoop_path = _get_fs_and_path(rows.sparkSession, previous_path)
            fs.delete(hadoop_path, True)
        return checkpointed_df


def scratch_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like :func:`materialise`, but as Parquet, for column pruning and accurate size statistics."""
    path = resolve_job_folder(rows.sparkSession, "scratch")
    write_new_table(rows, path, *partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` as the Parquet table ``name`` in ``folder`` and read it back.

    Any existing table with that name is replaced, as described in :func:`publish`.
    """
    path = publish(
        rows.sparkSession, folder, name, lambda target: write_new_table(rows, target)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` with a new path, publish the result as ``folder/name`` and return that path.

    Nothing is deleted. Existing output stays in place until the new output is complete, so a failed
    write leaves it intact, and is then archived under ``_replaced``. Spark's readers skip folders
    that start with an underscore.
    """
    recover_interrupted_publish(spark, folder, name)
    path = f"{folder}/{name}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        write(path)
        return path
    archive_path = f"{folder}/_replaced/{name}-{uuid.uuid4().hex}"
    write(f"{archive_path}-next")
    _move(spark, path, archive_path)
    _move(spark, f"{archive_path}-next", path)
    spark.catalog.refreshByPath(path)
    return path


def recover_interrupted_publish(spark: SparkSession, folder: str, name: str) -> None:
    """Complete a :func:`publish` of ``name`` that was interrupted between its two renames."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{name}")
    if not fs.exists(hadoop_path):
        candidates = glob_paths(
            spark, f"{folder}/_replaced/{name}-{'?' * 32}{{,-next}}"
        )
        for staged_path in {f"{path}-next" for path in candidates}.intersection(
            candidates
        ):
            _move(spark, staged_path, f"{folder}/{name}")


def write_new_table(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``rows`` as Parquet with a ``_SUCCESS`` marker, failing if ``path`` already exists."""
    rows.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(*partition_by).parquet(
        path
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path qualified with its file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rows_per_byte(spark: SparkSession, uri: str) -> float:
    """Return the footer row count of the Parquet file at ``uri`` divided by its size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRecordCount() / input_file.getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob, on any file system that Spark can read."""
    fs, glob = _get_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(glob) or [])


def list_complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the folders in ``parent`` that have a ``_SUCCESS`` marker."""
    return [
        marker.split("/")[-2] for marker in glob_paths(spark, f"{parent}/*/_SUCCESS")
    ]


def store_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several named tables concurrently with :func:`store_table`."""
    spark = next(iter(tables.values())).sparkSession
    stored_dfs = run_concurrently(
        spark, lambda name: store_table(tables[name], folder, name), tables
    )
    return dict(zip(tables, stored_dfs))


def run_concurrently(
    spark: SparkSession, step: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run ``step`` on each item as concurrent Spark jobs and return the results in input order."""
    with ThreadPoolExecutor(_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step), item) for item in items
        ]
        return [future.result() for future in futures]


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _move(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"Could not move {source} to {target}")
