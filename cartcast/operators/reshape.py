"""Helpers for building report DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_parameter_df(spark: SparkSession, name: str, values: Iterable) -> DataFrame:
    """Create a one-column DataFrame of ``values``. Left-join a report to it for a row per value."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def report(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame of ``rows`` (e.g. one per trial), readable without Python workers."""
    struct = StructType.fromDDL(schema)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pa.table(columns), struct).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_by_key(
    dfs: Iterable[DataFrame], keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Sum ``count_cols`` per key across all ``dfs``, treating nulls as 0."""
    sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    return union_all(dfs).groupBy(*keys).agg(*sums)
