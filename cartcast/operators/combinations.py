"""Count item co-occurrences without a self-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.limits import FAN_OUT_ROWS
from cartcast.operators.partitioning import get_shuffle_partitions


def explode_and_repartition(df: DataFrame, items_col: str) -> DataFrame:
    """Explode the array ``items_col`` into ``item`` and its 1-based ``place``, keeping all columns.

    Use this when downstream work per item is proportional to the array length. Long arrays are
    split into chunks across tasks, so that no task processes all of a huge group. Arrays must be
    in a deterministic order, so that a retried task produces the same chunks.
    """
    num_partitions = get_shuffle_partitions(df)
    chunk_size = F.expr(
        f"int(greatest({FAN_OUT_ROWS.of(df)}, size({items_col}) div {8 * num_partitions}))"
    )
    chunks = (
        df.where(F.size(items_col) > 0)
        .withColumn(
            "run_start", F.explode(F.sequence(F.lit(1), F.size(items_col), chunk_size))
        )
        .repartition(num_partitions)
    )
    exploded = F.posexplode(F.slice(items_col, F.col("run_start"), chunk_size)).alias(
        "offset", "item"
    )
    return chunks.select("*", exploded).select(
        *df.columns, "item", (F.col("run_start") + F.col("offset")).alias("place")
    )


def slice_after_position(items_col: str) -> Column:
    """Return the array elements after the ``place`` added by :func:`explode_and_repartition`."""
    return F.slice(items_col, F.col("place") + 1, F.size(items_col) - F.col("place"))


def count_cooccurrences(df: DataFrame, partners_col: Column | str) -> DataFrame:
    """Count occurrences (``n``) of each ``partner`` in the array ``partners_col`` per ``item``.

    The pairs feed directly into each task's partial aggregation and are never materialised.
    """
    return (
        df.select("item", F.explode(partners_col).alias("partner"))
        .groupBy("item", "partner")
        .agg(F.count("*").alias("n"))
    )
