"""Partitioning helpers for cases where Spark's byte-based partition sizing is a poor fit."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartcast.workspace import materialise

_MIN_PARTITION_ROWS = 10_000
_MIN_PASS_ROWS = 50_000
_MAX_PARTITION_ROWS = 1_000_000
_SMALL_FIT_PARTITIONS = 8


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it to ``repartition`` stops adaptive query execution from coalescing partitions that
    are small only because their rows have not fanned out yet.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` across all cores if it has too few input splits to use them.

    Use this directly after a file scan, before expensive work. A large input is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if 2 * df.rdd.getNumPartitions() < num_cores
        else df
    )


def num_fit_partitions(num_rows: int) -> int:
    """Return the number of partitions for fitting a model to ``num_rows`` rows.

    Small inputs get few partitions because a fit has many stages. MLlib samples per partition, so
    the number depends only on the row count, never on the cluster size.
    """
    base_partitions = min(
        _SMALL_FIT_PARTITIONS, math.ceil(num_rows / _MIN_PARTITION_ROWS)
    )
    return max(1, base_partitions, math.ceil(num_rows / _MAX_PARTITION_ROWS))


def num_tasks_per_pass(df: DataFrame, num_rows: int, fits: int = 1) -> int:
    """Return the task count per short pass over ``num_rows`` rows, given ``fits`` concurrent fits.

    Launching a task costs as much as summing tens of thousands of rows, so a fit gets only enough
    tasks to keep its share of the cores busy, unless that would make the partitions too large.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # Oversubscribe so that other fits can use the idle cores while one fit selects its splits.
    cores_per_fit = min(num_cores, math.ceil(1.5 * num_cores / fits))
    return max(
        1,
        min(cores_per_fit, num_rows // _MIN_PASS_ROWS),
        math.ceil(num_rows / _MAX_PARTITION_ROWS),
    )


def checkpoint_deterministically(
    df: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Checkpoint ``df`` with its partitioning and row order determined by the unique ``keys``.

    MLlib samples by partition and row position, so this makes a fit reproducible, even when a
    lost task is retried.
    """
    num_partitions = num_fit_partitions(num_rows)
    return materialise(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )
