"""Exactly-once upserts into Parquet, for clusters without a transactional table format."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from cartcast.operators.joins import build_key_filter
from cartcast.operators.ranking import top_k
from cartcast.operators.reshape import report
from cartcast.sources import bucketed
from cartcast.sources.bucketed import Transform, unchanged
from cartcast.workspace import (
    list_complete_folders,
    glob_paths,
    publish,
    get_size_in_bytes,
    write_new_table,
)

# Version kinds: a full snapshot, all changes since the snapshot, or the changes of a single batch.
_SNAPSHOT = "snapshot"
_MERGED = "merged"
_CHANGES = "changes"
_BATCH_NAME_PATTERN = r"[A-Za-z0-9_.-]+"
_VERSION_NAME_PATTERN = re.compile(
    rf"\d+-({_SNAPSHOT}|{_MERGED}|{_CHANGES})-({_BATCH_NAME_PATTERN})?-[0-9a-f]+"
)
# Compaction writes a new snapshot once the changes exceed this fraction of the current one.
_REWRITE_FRACTION = 0.1


class _Version(NamedTuple):
    kind: str
    batch: str | None
    path: str


def fingerprint(df: DataFrame) -> str:
    """Derive a batch name from the row count and an order-independent checksum of ``df``."""
    checksum_expr = F.sum(F.xxhash64(*df.columns).cast("decimal(20, 0)"))
    row_count, checksum = df.agg(F.count("*"), checksum_expr).first()
    return f"{row_count}x{int(checksum or 0) % 2**64:016x}"


def validate_batch_name(batch_id: str | int) -> str:
    """Check that ``batch_id`` is safe to use in a folder name and return it as a string."""
    if not re.fullmatch(_BATCH_NAME_PATTERN, str(batch_id)):
        raise ValueError(
            f"A batch name takes letters, digits, '_', '.' and '-', not {batch_id!r}"
        )
    return str(batch_id)


class BatchKeys:
    """A materialised batch, profiled in one pass for lookups in tables whose first key is ``key``.

    The row count determines whether its keys are broadcast, and the approximate distinct count of
    ``key`` whether they are collected for predicate pushdown. Neither affects results.
    """

    def __init__(self, df: DataFrame, key: str):
        self.rows = df
        self._size, self.estimate = df.agg(
            F.count("*"), F.approx_count_distinct(key)
        ).first()
        self._filters: dict[tuple[str, ...], Transform] = {}

    def filter_on(self, *keys: str) -> Transform:
        """Return the batch's :func:`build_key_filter` transform for ``keys``, cached on first use."""
        if keys not in self._filters:
            self._filters[keys] = build_key_filter(self.rows, *keys, size=self._size)
        return self._filters[keys]


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus per-batch changes.

    Each batch writes one new Parquet folder, which becomes visible once Spark marks it complete.
    An interrupted write therefore leaves the table unchanged, and applied batches are skipped.

    The snapshot is bucketed by the first key. Once there are ``max_changes`` change folders, the
    next batch compacts them, and also rewrites the snapshot if they exceed a tenth of its size.
    Cleanup of old folders is left to the storage retention policy. A single writer is assumed, and
    an instance sees the table as of its first access, plus its own writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | StructType,
        max_changes: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._max_changes = max_changes
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def seeded(
        cls,
        df: DataFrame,
        path: str,
        keys: Sequence[str],
        like: DataFrame | None = None,
    ) -> KeyedTable:
        """Return the table at ``path``, initialising it from ``df`` if it does not exist."""
        table = cls(df.sparkSession, path, keys, df.schema.toNullable())
        table.seed(df, like)
        return table

    def exists(self) -> bool:
        """Return whether any version has been written."""
        return bool(self._versions)

    def has(self, batch_id: str | int) -> bool:
        """Return whether ``batch_id`` has already been applied."""
        return any(version.batch == str(batch_id) for version in self._versions)

    def seed(self, df: DataFrame, like: DataFrame | int | None = None) -> None:
        """Write ``df`` as the initial snapshot, unless the table already exists.

        The number of buckets is based on the row count of ``df``, or on ``like`` if given: either a
        DataFrame that is cheaper to count or an explicit row count.
        """
        if not self.exists():
            row_count = (
                like
                if isinstance(like, int)
                else (df if like is None else like).count()
            )
            self._start(df.to(self._schema), bucketed.choose_num_buckets(df, row_count))

    def upsert(self, batch_id: str | int, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key, unless ``batch_id`` is already applied."""
        if self.has(validate_batch_name(batch_id)):
            return
        kind = _CHANGES
        df = df.to(self._schema)
        num_buckets = None
        if len(self._change_paths()) >= self._max_changes:
            snapshot_count = self._snapshot().count()
            change_count = self._changes().count()
            kind = _MERGED
            existing_df = self._latest(self._changes())
            if change_count > _REWRITE_FRACTION * snapshot_count:
                kind, existing_df = _SNAPSHOT, self.read()
                num_buckets = bucketed.choose_num_buckets(
                    df, snapshot_count + change_count
                )
            df = df.unionByName(existing_df.join(df, self.keys, "left_anti"))
        self._write(kind, str(batch_id), df, num_buckets)

    def read(self) -> DataFrame:
        """Return the current rows.

        Changes are repartitioned to match the snapshot's buckets, so the snapshot is not shuffled.
        """
        snapshot = self._snapshot()
        bucket_key = self.keys[0]
        num_buckets = bucketed.get_num_buckets(snapshot, bucket_key)
        copartition = (
            (lambda df: df.repartition(num_buckets, bucket_key))
            if num_buckets
            else unchanged
        )
        return self._with_changes(snapshot, copartition)

    def rows_matching(self, batch: DataFrame | BatchKeys, *join_keys: str) -> DataFrame:
        """Return the current rows whose key, or key prefix ``join_keys``, appears in ``batch``.

        The batch's ids are pushed down into the scans to prune buckets and row groups. The keys of
        a small batch are broadcast to avoid shuffling the stored rows. Pass a :class:`BatchKeys` to
        reuse this preparation across lookups of the same batch.
        """
        key_field = self._schema[self.keys[0]]
        path = self._snapshot_path()
        if not self.exists():
            return self._snapshot()
        if not isinstance(batch, BatchKeys):
            batch = BatchKeys(batch, key_field.name)
        key_filter = batch.filter_on(*(join_keys or self.keys))
        if not isinstance(key_field.dataType, IntegralType):
            return self._with_changes(key_filter(self._snapshot()), key_filter)
        table_bytes = sum(
            get_size_in_bytes(self.spark, folder)
            for folder in [path, *self._change_paths()]
            if folder
        )
        num_buckets = bucketed.get_num_buckets(self._snapshot(), key_field.name)
        ids_df = batch.rows.select(F.col(key_field.name).cast(key_field.dataType))
        lookup = bucketed.KeyLookup(
            ids_df, key_field.name, num_buckets, table_bytes, batch.estimate
        )
        snapshot = (
            lookup.narrow(self._scan(path), in_buckets=True)
            if path
            else self._snapshot()
        )
        return self._with_changes(
            key_filter(snapshot), lambda df: key_filter(lookup.narrow(df))
        )

    def _with_changes(
        self, snapshot: DataFrame, transform_changes: Transform
    ) -> DataFrame:
        if not self._change_paths():
            return snapshot
        return self._latest(
            snapshot.withColumn("file", F.lit("")).union(
                transform_changes(self._changes())
            )
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return top_k(df, self.keys, [F.desc("file")], 1).select(self._schema.names)

    def _snapshot(self) -> DataFrame:
        path = self._snapshot_path()
        if not path:
            return report(self.spark, [], self._schema.toDDL())
        if path not in self._opened:
            self._opened = {path: bucketed.read_bucketed(self.spark, path)}
        return self._opened[path]

    def _changes(self) -> DataFrame:
        """Read the changes since the snapshot with their source ``file``; newer files sort higher."""
        return self._scan(*self._change_paths()).withColumn(
            "file", F.col("_metadata.file_path")
        )

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _snapshot_path(self) -> str | None:
        return next(
            (v.path for v in reversed(self._versions) if v.kind == _SNAPSHOT), None
        )

    def _change_paths(self) -> list[str]:
        paths = []
        for version in reversed(self._versions):
            if version.kind != _SNAPSHOT:
                paths.append(version.path)
            if version.kind != _CHANGES:
                break
        return paths

    def _start(self, df: DataFrame, num_buckets: int) -> None:
        self._write(_SNAPSHOT, None, df, num_buckets)

    def _write(
        self, kind: str, batch_id: str | None, df: DataFrame, num_buckets: int | None
    ) -> None:
        folder_name = (
            f"{len(self._versions):08d}-{kind}-{batch_id or ''}-{uuid.uuid4().hex[:8]}"
        )
        version = _Version(kind, batch_id, f"{self._home}/{folder_name}")
        if num_buckets:
            bucketed.write_bucketed(df, version.path, self.keys, num_buckets)
        else:
            bucketed.write_sorted(df, version.path, self.keys)
        self._versions.append(version)

    @property
    def _home(self) -> str:
        return self.path

    @cached_property
    def _versions(self) -> list[_Version]:
        return self._find_versions(list_complete_folders(self.spark, self._home))

    def _find_versions(self, folders: list[str]) -> list[_Version]:
        matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, folders))
        return [
            _Version(match[1], match[2], f"{self._home}/{match[0]}")
            for match in matches
        ]


class PublishedTable(KeyedTable):
    """A keyed table whose path is also readable as plain Parquet, as of the last :meth:`publish`."""

    def replace(
        self, df: DataFrame, num_buckets: int, observe: Transform = unchanged
    ) -> None:
        """Overwrite the table with ``df`` and reset the record of applied batches."""
        self._swap_in(df.to(self._schema), num_buckets, [], observe)

    def publish(self) -> None:
        """Rewrite the plain Parquet table to include unpublished batches, if there are any."""
        if self._versions[-1].path == self.path:
            return
        batch_ids = [version.batch for version in self._versions if version.batch]
        self._swap_in(self.read(), self._next_buckets(), batch_ids)

    def _next_buckets(self) -> int:
        """Return the bucket count for the next snapshot.

        The current count is kept to avoid a shuffle, unless more than twice as many are required.
        Rows are only counted if a high-side estimate exceeds that limit.
        """
        snapshot = self._snapshot()
        change_paths = self._change_paths()
        dfs = [snapshot, self._scan(*change_paths)] if change_paths else [snapshot]
        current_buckets = bucketed.get_num_buckets(snapshot, self.keys[0]) or 0
        required_buckets = bucketed.choose_num_buckets(
            snapshot, sum(map(bucketed.size_estimate, dfs))
        )
        if required_buckets > 2 * current_buckets:
            required_buckets = bucketed.choose_num_buckets(
                snapshot, sum(df.count() for df in dfs)
            )
        return (
            current_buckets
            if required_buckets <= 2 * current_buckets
            else required_buckets
        )

    def _start(self, df: DataFrame, num_buckets: int) -> None:
        self.replace(df, num_buckets)

    def _swap_in(
        self,
        df: DataFrame,
        num_buckets: int,
        batch_ids: list[str],
        observe: Transform = unchanged,
    ) -> None:
        def write_snapshot(target_path: str) -> None:
            bucketed.write_bucketed(df, target_path, self.keys, num_buckets, observe)
            if batch_ids:
                applied_df = report(self.spark, list(zip(batch_ids)), "batch string")
                write_new_table(applied_df, f"{target_path}/_versions/applied")

        publish(self.spark, *self.path.rsplit("/", 1), write_snapshot)
        self._versions, self._opened = self._plain_versions(batch_ids), {}

    @property
    def _home(self) -> str:
        return f"{self.path}/_versions"

    def _find_versions(self, folders: list[str]) -> list[_Version]:
        if not glob_paths(self.spark, f"{self.path}/_SUCCESS"):
            return []
        applied_ids = []
        if "applied" in folders:
            applied_ids = (
                self.spark.read.parquet(f"{self._home}/applied")
                .toArrow()[0]
                .to_pylist()
            )
        return self._plain_versions(applied_ids) + super()._find_versions(folders)

    def _plain_versions(self, batch_ids: list[str]) -> list[_Version]:
        return [
            _Version(_SNAPSHOT, batch_id, self.path) for batch_id in [None, *batch_ids]
        ]
