"""Helpers for applying NumPy functions to a column in chunks of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.ragged import lengths_to_offsets

# Kept small because intermediate arrays are many times the size of the input text.
DEFAULT_CHUNK_SIZE = 1 << 20

ColumnArrays = dict[str, np.ndarray | pa.Array]


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> Iterator[slice]:
    """Yield consecutive slices of ``values`` with up to ``chunk_size`` bytes or list items each.

    A value larger than ``chunk_size`` gets its own slice.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(pc.fill_null(length_fn(values), 0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1, offsets.searchsorted(offsets[start] + chunk_size, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def apply_in_chunks(
    func: Callable[[pa.Array], ColumnArrays],
    schema: str,
    column: Column,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> Column:
    """Apply ``func`` to chunks of ``column`` in an Arrow UDF, returning a struct of ``schema``."""

    def apply(values: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(func(values[chunk]))
            for chunk in iter_chunk_slices(values, chunk_size)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF per field used.
    return F.arrow_udf(apply, schema).asNondeterministic()(column)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a column, replacing any column of the same name."""
    struct_col = temp_column_name()
    df = df.withColumn(struct_col, struct)
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def left_join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Left join ``df`` on ``key`` to ``lookup_df``, which must be unique on ``lookup_key``.

    The lookup's non-key columns replace any columns of the same name and are null for unmatched
    rows.
    """
    key_col = temp_column_name()
    struct_col = temp_column_name()
    value_columns = lookup_df.drop(lookup_key).columns
    packed = lookup_df.select(
        F.col(lookup_key).alias(key_col), F.struct(*value_columns).alias(struct_col)
    )
    joined = df.join(packed, key == F.col(key_col), "left")
    return joined.withColumns(
        {name: F.col(struct_col)[name] for name in value_columns}
    ).drop(key_col, struct_col)


def temp_column_name() -> str:
    """Generate a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
