"""Parquet folders that use Spark bucketing and are optimised for selective key lookups.

Any reader can load these folders as plain Parquet. :func:`read_bucketed` also registers the bucket
spec with Spark, so grouping or joining on the bucket key needs no shuffle. The bucket count is
stored in the key column's metadata, so no persistent metastore is required.

Rows are sorted and written in small row groups. Each row group has a key dictionary or, for
high-cardinality keys, a Bloom filter, which lets Parquet skip those with no requested key.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cartcast.limits import BUCKET_ROWS, MAX_PUSHDOWN_KEYS, ROW_GROUP_ROWS
from cartcast.operators.reshape import union_all
from cartcast.workspace import (
    SUCCESS_MARKER_OPTIONS,
    qualify_path,
    glob_paths,
    rows_per_byte,
)

Transform = Callable[[DataFrame], DataFrame]

_BUCKETS_KEY = "cartcast.buckets"
_MIN_BUCKET_ROWS = 10_000
# Parquet tests every pushed-down key against every row group, so long key lists are split across
# scans, and the Bloom filter must produce far less than one false positive per list.
_KEYS_PER_SCAN = 4096
_BLOOM_ERROR_RATE = 1e-6
_CHEAP_KEYS = 1000
# Approximate distinct counts are off by a few percent, well within this safety factor.
_ESTIMATE_MARGIN = 2
_FILE_BUCKET_ID_EXPR = "int(regexp_extract(_metadata.file_name, '_([0-9]+)[.]', 1))"


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged (the identity transform)."""
    return rows


def choose_num_buckets(rows: DataFrame, row_count: int) -> int:
    """Choose a bucket count for up to ``row_count`` rows, capping bucket size and using the cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    min_buckets = math.ceil(row_count / BUCKET_ROWS.of(rows))
    return max(1, min_buckets, min(num_cores, row_count // _MIN_BUCKET_ROWS))


def size_estimate(table: DataFrame) -> int:
    """Estimate a stored table's row count on the high side, to size buckets without a Spark job.

    Parquet is assumed to hold one row per byte, or more if its first file is denser than that.
    Other tables are counted instead, because their byte size would overestimate too much.
    """
    files = table.inputFiles()
    if not files or not all(file.endswith(".parquet") for file in files):
        return table.count()
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes * max(1, math.ceil(rows_per_byte(table.sparkSession, min(files))))


def get_num_buckets(df: DataFrame, key: str) -> int | None:
    """Return the bucket count from the ``key`` column metadata of a loaded table, if present."""
    return df.schema[key].metadata.get(_BUCKETS_KEY)


def write_bucketed(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
    observe: Transform = unchanged,
) -> None:
    """Write a new folder bucketed by the first key and sorted by all ``keys``, one file per bucket.

    ``observe`` is applied within the write stage, so it sees each row exactly once.
    """
    spark, bucket_key = rows.sparkSession, keys[0]
    partitioned_df = observe(rows.repartition(num_buckets, bucket_key)).withMetadata(
        bucket_key, {_BUCKETS_KEY: num_buckets}
    )
    writer = (
        _lookup_optimised_writer(partitioned_df, bucket_key)
        .bucketBy(num_buckets, bucket_key)
        .sortBy(*keys)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, path))
    if not glob_paths(spark, f"{path}/part-*"):
        # Empty input produces no bucket files, so a plain reader could not infer the schema.
        rows.limit(0).withMetadata(bucket_key, {}).write.parquet(path, mode="append")


def write_sorted(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write a new sorted, lookup-optimised folder with files split by size rather than bucket."""
    rebalanced_df = rows.withMetadata(keys[0], {}).hint("rebalance", keys[0])
    _lookup_optimised_writer(
        rebalanced_df.sortWithinPartitions(*keys), keys[0]
    ).parquet(path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` and expose its bucket spec, if any, to the planner."""
    df = spark.read.parquet(path)
    key = next((column for column in df.columns if get_num_buckets(df, column)), None)
    # The metadata also propagates to unbucketed copies, whose file names have no bucket id.
    if key is None or not glob_paths(spark, f"{path}/part-*_[0-9]*"):
        return df.withMetadata(key, {}) if key else df
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY (`{key}`) INTO {get_num_buckets(df, key)} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name).withMetadata(key, df.schema[key].metadata)


class KeyLookup:
    """Pushes a batch's integer ``key`` values down into table scans to prune row groups.

    Keys are sorted by bucket and pushed down in chunks, each of which opens only its own buckets'
    files. Pushdown is skipped above the key limit, or when there are so many keys relative to the
    row groups in ``table_bytes`` that nothing would be pruned, so callers must still apply a join.
    The batch is not read at all if ``estimated_keys`` is far above the limit.
    """

    def __init__(
        self,
        batch_df: DataFrame,
        key: str,
        num_buckets: int | None,
        table_bytes: int,
        estimated_keys: int,
    ):
        max_useful_keys = max(table_bytes // ROW_GROUP_ROWS.of(batch_df), _CHEAP_KEYS)
        limit = min(MAX_PUSHDOWN_KEYS.of(batch_df), max_useful_keys)
        bucket_id = F.pmod(F.hash(key), F.lit(num_buckets or 1))
        self._key = key
        self._has_buckets = bool(num_buckets)
        self._found = None
        if estimated_keys > _ESTIMATE_MARGIN * limit:
            return
        key_rows = (
            batch_df.dropna(subset=key)
            .select(bucket_id, key)
            .distinct()
            .limit(limit + 1)
            .collect()
        )
        self._found = sorted(key_rows) if len(key_rows) <= limit else None

    def narrow(self, scan: DataFrame, in_buckets: bool = False) -> DataFrame:
        """Filter a plain Parquet ``scan`` to a superset of the rows that match the batch's keys.

        Buckets are pruned by file name because Spark's own bucket pruning generates code per key.
        """
        if self._found is None:
            return scan
        conditions = []
        for start in range(0, len(self._found), _KEYS_PER_SCAN):
            bucket_ids, keys = zip(*self._found[start : start + _KEYS_PER_SCAN])
            condition = f"`{self._key}` IN ({', '.join(f'{key}L' for key in keys)})"
            if in_buckets and self._has_buckets:
                condition += f" AND {_FILE_BUCKET_ID_EXPR} IN ({', '.join(map(str, set(bucket_ids)))})"
            conditions.append(condition)
        return union_all(map(scan.where, conditions or ["false"]))


def _lookup_optimised_writer(rows: DataFrame, key: str) -> DataFrameWriter:
    rows_per_group = ROW_GROUP_ROWS.of(rows)
    parquet_options = {
        "parquet.block.row.count.limit": rows_per_group,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.expected.ndv#{key}": rows_per_group,
        f"parquet.bloom.filter.fpp#{key}": _BLOOM_ERROR_RATE,
    }
    return rows.write.options(**SUCCESS_MARKER_OPTIONS, **parquet_options)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    table_name = f"cartcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
