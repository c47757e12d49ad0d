"""Distributed detection of duplicate fingerprints across a large corpus.

One row per fingerprint would be several times the size of the text, so fingerprints are shuffled
in packed binary blocks instead, at about ten bytes each:

1. Each task splits its rows into chunks and finds the duplicates within each chunk. It emits each
   distinct fingerprint once, so even a heavily skewed one costs only one entry per chunk.
2. The blocks are grouped by hash bucket, and fingerprints that occur in multiple chunks are
   reported as duplicates.
3. The reports are grouped by chunk and mapped back to rows and positions using the chunk's
   manifest, which lists its row names and the number of fingerprints in each row.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartcast.llm.batches import iter_chunk_slices
from cartcast.llm.ragged import RaggedArray, mark_run_starts
from cartcast.operators.partitioning import get_shuffle_partitions

# Maps a column of values to each value's 64-bit fingerprints, plus a second hash per fingerprint
# that selects its bucket. Fingerprints are only compared within a bucket, and the bucket size is
# fixed, so the false positive rate stays near 1e-13 per fingerprint regardless of corpus size.
Fingerprinter = Callable[[pa.Array], tuple[RaggedArray, np.ndarray]]

_CHUNK_SIZE = 4 << 20
_FINGERPRINTS_PER_BUCKET = 2_000_000


def find_duplicate_fingerprints(
    rows: DataFrame,
    fingerprinter: Fingerprinter,
    expected: int,
    chunk_size: int = _CHUNK_SIZE,
) -> DataFrame:
    """Find the positions of each row's fingerprints that occur more than once in the corpus.

    Args:
        rows: Rows with an identifier ``name`` and a binary ``value``, both non-null.
        fingerprinter: Computes the fingerprints for a column of values.
        expected: Estimated total number of fingerprints. Used only to size the buckets.
        chunk_size: Number of bytes of ``value`` that a task fingerprints at a time.

    Returns:
        ``name`` and ``places`` (the positions in ascending order) for each row with duplicates.
    """
    name_type = rows.schema["name"].dataType.simpleString()
    manifest_schema = f"names array<{name_type}>, counts array<bigint>"
    n_partitions = get_shuffle_partitions(rows)
    n_buckets = n_partitions * math.ceil(
        max(expected, 1) / _FINGERPRINTS_PER_BUCKET / n_partitions
    )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["value"], chunk_size):
                yield from _partition_chunk(batch[chunk], fingerprinter, n_buckets)

    # Sort so that a retried task produces the same chunks.
    blocks = rows.select("name", "value").sortWithinPartitions("name", "value")
    positions_schema = "chunk binary, low binary, high binary"
    blocks = blocks.mapInArrow(
        partition_batches,
        f"bucket int, prints binary, {positions_schema}, {manifest_schema}",
    )
    by_bucket = blocks.repartitionById(n_partitions, "bucket").groupBy("bucket")
    reports = by_bucket.applyInArrow(
        _find_bucket_duplicates, f"{positions_schema}, {manifest_schema}"
    )
    return reports.groupBy("chunk").applyInArrow(
        _map_positions_to_rows, f"name {name_type}, places array<int>"
    )


def _partition_chunk(
    rows: pa.RecordBatch, fingerprinter: Fingerprinter, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's manifest and local duplicate positions, then its block for each bucket."""
    fingerprints, bucket_hashes = fingerprinter(rows["value"])
    bucket_ids = ((bucket_hashes >> np.uint64(24)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    is_duplicate, is_representative = _mark_duplicates(fingerprints.values)
    hasher = hashlib.sha1(repr(rows["name"].to_pylist()).encode())
    hasher.update(fingerprints.values)
    chunk_id = hasher.digest()[:12]
    manifest = {
        "names": pa.ListArray.from_arrays([0, len(rows)], rows["name"]),
        "counts": pa.array([fingerprints.lengths]),
    }
    local_duplicates = np.flatnonzero(is_duplicate)
    yield pa.record_batch(
        {
            "bucket": np.array([int.from_bytes(chunk_id, "big") % n_buckets], np.int32),
            "prints": pa.nulls(1, pa.binary()),
            **_pack_positions(
                [chunk_id],
                RaggedArray.of_lengths(local_duplicates, [len(local_duplicates)]),
            ),
            **manifest,
        }
    )

    distinct_indices = np.flatnonzero(is_representative)
    distinct_indices = distinct_indices[
        np.argsort(bucket_ids[distinct_indices], kind="stable")
    ]
    bucket_starts = np.flatnonzero(mark_run_starts(bucket_ids[distinct_indices]))
    positions = RaggedArray(
        distinct_indices, np.append(bucket_starts, len(distinct_indices))
    )
    if len(positions):
        yield pa.record_batch(
            {
                "bucket": bucket_ids[distinct_indices[bucket_starts]].astype(np.int32),
                "prints": positions.holding(
                    fingerprints.values[distinct_indices]
                ).to_binary(),
                **_pack_positions(pa.repeat(chunk_id, len(positions)), positions),
                **{
                    name: pa.nulls(len(positions), column.type)
                    for name, column in manifest.items()
                },
            }
        )


def _find_bucket_duplicates(rows: pa.Table) -> pa.Table:
    """Return a bucket's manifests and the positions of fingerprints found in multiple chunks."""
    manifests = rows.filter(rows["prints"].is_null()).drop_columns(["bucket", "prints"])
    blocks = rows.filter(rows["prints"].is_valid())
    is_duplicate, _ = _mark_duplicates(
        RaggedArray.of_bytes(blocks["prints"], np.uint64).values
    )
    positions = _unpack_positions(blocks).where(is_duplicate)
    reports = pa.table(_pack_positions(blocks["chunk"], positions)).filter(
        positions.lengths > 0
    )
    return pa.concat_tables([manifests, reports], promote_options="default")


def _map_positions_to_rows(reports: pa.Table) -> pa.Table:
    """Map a chunk's duplicate positions to rows. Identical chunks share an id and count once."""
    manifest = reports.filter(reports["names"].is_valid())
    counts = manifest["counts"][0].values.to_numpy()
    is_duplicate = RaggedArray.of_lengths(np.zeros(counts.sum(), bool), counts)
    is_duplicate.values[_unpack_positions(reports).values] = True
    positions = is_duplicate.holding(is_duplicate.places().astype(np.int32)).where(
        is_duplicate.values
    )
    result = pa.table(
        {"name": manifest["names"][0].values, "places": positions.to_lists()}
    )
    return result.filter(positions.lengths > 0)


def _mark_duplicates(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for all duplicated fingerprints and for one occurrence per distinct value."""
    order = np.argsort(fingerprints)
    is_run_start = mark_run_starts(fingerprints[order])
    is_duplicate = np.zeros(len(fingerprints), bool)
    is_representative = np.ones(len(fingerprints), bool)
    repeat_indices = np.flatnonzero(~is_run_start)
    is_duplicate[order[repeat_indices]] = is_duplicate[order[repeat_indices - 1]] = True
    is_representative[order[repeat_indices]] = False
    return is_duplicate, is_representative


def _pack_positions(chunk_ids: pa.Array | list[bytes], positions: RaggedArray) -> dict:
    """Split sorted positions into 16-bit halves; runs of high halves compress well in a shuffle."""
    return {
        "chunk": chunk_ids,
        "low": positions.holding(positions.values.astype(np.uint16)).to_binary(),
        "high": positions.holding(
            (positions.values >> 16).astype(np.uint16)
        ).to_binary(),
    }


def _unpack_positions(rows: pa.Table) -> RaggedArray:
    low, high = (
        RaggedArray.of_bytes(rows[half], np.uint16) for half in ("low", "high")
    )
    return low.holding(high.values.astype(np.uint32) << 16 | low.values)
