"""A bounded-size Bloom filter that lets most rows skip the shuffle in a selective join.

The filter has no false negatives, so it never affects results. Exceeding its capacity only raises
the false positive rate, which sends more rows to the join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.workspace import scratch_table

# The filter allocates one 64-bit cell for every two to four keys, up to a maximum of 32 MB.
_LEAST_CELL_BITS, _MOST_CELL_BITS = 14, 22


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: a key's high bits select a cell, and its low 12 two bits in it."""

    cells: np.ndarray
    shift: int

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> BloomFilter:
        """Build a filter on a uniform 64-bit hash ``key``. ``df`` should be cheap to scan twice."""
        cell_bits = min(
            max(df.count().bit_length() - 2, _LEAST_CELL_BITS), _MOST_CELL_BITS
        )
        bitmask = F.expr(
            "bit_or(shiftleft(1L, int(key & 63)) | shiftleft(1L, int(key >> 6 & 63)))"
        )
        keys = df.select(key.alias("key"))
        cell_masks = (
            keys.groupBy(F.shiftrightunsigned("key", 64 - cell_bits))
            .agg(bitmask)
            .toArrow()
        )
        cells = np.zeros(1 << cell_bits, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells.view(np.uint64), 64 - cell_bits)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``keys`` that may be in the filter."""
        cells = self.cells[(keys >> self.shift).view(np.int64)]
        indices = np.flatnonzero(cells >> (keys & 63) & 1)
        return indices[cells[indices] >> (keys[indices] >> 6 & 63) & 1 == 1]


def might_contain(df: DataFrame, column: str, value: Column) -> Column:
    """Build a predicate for whether ``value`` is in ``df[column]``, with a few false positives."""
    bloom_filter = BloomFilter.of(df, F.xxhash64(column))

    def probe_filter(keys: pa.Array) -> pa.Array:
        is_candidate = np.zeros(len(keys), bool)
        is_candidate[bloom_filter.passing(keys.to_numpy().view(np.uint64))] = True
        return pa.array(is_candidate)

    return F.arrow_udf(probe_filter, "boolean")(
        F.xxhash64(value.cast(df.schema[column].dataType))
    )


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` is not in ``excluded``."""
    ids = scratch_table(excluded.select("doc_id").distinct())
    is_candidate = might_contain(ids, "doc_id", F.col("doc_id"))
    false_positives = docs.where(is_candidate).join(
        ids, docs["doc_id"] == ids["doc_id"], "left_anti"
    )
    return docs.where(~is_candidate).union(false_positives)
