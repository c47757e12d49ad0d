"""Size-balanced sharding in which each shard covers one bounding box of the metadata space.

A k-d tree is built level by level. Each node is split along its widest dimension, at the exact
weighted median of its rows, until the leaves reach the target size. Readers that filter on those
dimensions can then skip most shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cartcast.operators.joins import broadcast_if_small
from cartcast.operators.scans import add_window_columns
from cartcast.workspace import scratch_table

BALANCE_TOLERANCE = 0.05

_NODE_COLUMNS = ("node", "leaves", "divided")


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    size: Column | str,
    n_shards: int | None = None,
    target_bytes: int | None = None,
    group: Column | str = "doc_id",
    tolerance: float = BALANCE_TOLERANCE,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``divided`` flag, overwriting columns with those names.

    Args:
        docs: Rows with a ``doc_id``. The tree is fitted on a narrow projection, and the full rows
            are only routed through it.
        dimensions: Metadata columns to split on. Numeric columns are used by value, with null, NaN
            and infinity treated as 0; other types are treated as categorical and hashed. A node's
            width in a dimension is normalized by that dimension's full range, and ties go to the
            first dimension.
        size: Row size in bytes. Nulls and values below 1 are treated as 1.
        n_shards: Number of shards. It need not be a power of two.
        target_bytes: Maximum mean shard size, used to derive the number of shards. Mutually
            exclusive with ``n_shards``.
        group: Grouping key. Rows with the same key and dimension values are co-located in one
            shard. A group is split by ``doc_id`` and flagged as ``divided`` only if it straddles a
            median and fits on neither side within the tolerance. Duplicate rows are never split.
        tolerance: Allowed deviation from the mean shard size to keep groups intact, as a fraction
            of that mean. The allowance is never smaller than the largest row.

    Empty shards occur only when there are very few rows. Empty input produces empty output.
    """
    if (n_shards is None) == (target_bytes is None) or (
        n_shards or target_bytes or 0
    ) < 1:
        raise ValueError(
            "Give either a positive number of shards or positive target_bytes"
        )
    if not dimensions or tolerance <= 0:
        raise ValueError(
            "A k-d tree needs at least one dimension and a positive tolerance"
        )
    rows = docs.select(
        F.struct("*").alias("row"),
        F.array(*(_coordinate(docs, dimension) for dimension in dimensions)).alias(
            "point"
        ),
        F.xxhash64(group).alias("group"),
        F.xxhash64("doc_id").alias("member"),
        F.greatest(size, F.lit(1)).cast("bigint").alias("weight"),
    )
    points = scratch_table(rows.drop("row"))
    total_bytes, max_row_bytes = (
        value or 1 for value in points.agg(F.sum("weight"), F.max("weight")).first()
    )
    n_shards = n_shards or math.ceil(total_bytes / target_bytes)
    tree = _KdTree(
        points,
        len(dimensions),
        n_shards,
        max(max_row_bytes, tolerance * total_bytes / n_shards),
    )
    row = (
        F.col("row")
        .withField("shard", F.col("node"))
        .withField("divided", F.col("divided"))
    )
    return tree.route(rows).select(row.alias("row")).select("row.*")


def assign_slots(sharded: DataFrame) -> DataFrame:
    """Add ``slot``, a zero-based row number within each ``shard``, ordered by ``doc_id``.

    An existing ``slot`` column is overwritten. Null ids sort first, and rows with the same id get
    consecutive slots. The sort is distributed, so no shard has to be sorted in a single task.
    """
    keyed = sharded.select(
        "shard", F.struct("doc_id").alias("id"), F.struct("*").alias("row")
    )
    numbered = add_window_columns(keyed, ["shard"], ["id"], sums={"place": F.lit(1)})
    with_slots = numbered.select(
        F.col("row").withField("slot", F.col("place") - 1).alias("row")
    )
    return with_slots.select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows to a new Parquet table partitioned by ``shard``."""
    partitioned = sharded.repartitionByRange("shard", "doc_id").sortWithinPartitions(
        "shard", "doc_id"
    )
    partitioned.write.partitionBy("shard").parquet(path)


class _KdTree:
    """A k-d tree stored as one DataFrame of splits per level.

    Each node is represented by the index of its first leaf and its number of ``leaves``. A split
    may deviate from the median by half of ``tolerance_bytes``. That error is spread over the leaves
    below it, so the total error across all levels stays under ``tolerance_bytes`` for every leaf.
    """

    def __init__(
        self, rows: DataFrame, n_dimensions: int, n_shards: int, tolerance_bytes: float
    ):
        groups = rows.groupBy("point", "group")
        groups = groups.agg(
            F.sum("weight").alias("weight"), F.min("member").alias("first_member")
        )
        large_groups = scratch_table(
            groups.where(F.col("weight") > tolerance_bytes).drop("weight")
        )
        self._heavy = broadcast_if_small(large_groups, large_groups.count())
        self._shards = n_shards
        self._cuts: list[DataFrame] = []

        self._widths = [
            F.expr(f"max(point[{d}]) - min(point[{d}])") for d in range(n_dimensions)
        ]
        self._ranges = [width or 1.0 for width in rows.agg(*self._widths).first()]
        points = self._at_root(rows).groupBy(
            "point", "group", "member", "opens", *_NODE_COLUMNS
        )
        points = scratch_table(points.agg(F.sum("weight").alias("weight")))
        for level in range((n_shards - 1).bit_length()):
            keyed = self._along_widest(points.where("leaves > 1"), 2**level)
            running_totals = add_window_columns(
                keyed, ["node"], ["key"], sums={"below": "weight"}
            )
            self._cuts.append(
                broadcast_if_small(
                    scratch_table(_find_median_splits(running_totals, tolerance_bytes)),
                    2**level,
                )
            )
            points = _assign_child_nodes(points, self._cuts[-1])

    def route(self, rows: DataFrame) -> DataFrame:
        """Route each row to its leaf and store the leaf index in ``node``."""
        rows = self._at_root(rows)
        for splits in self._cuts:
            rows = _assign_child_nodes(rows, splits)
        return rows

    def _at_root(self, rows: DataFrame) -> DataFrame:
        """Assign all rows to the root. Only large groups keep distinct ``member`` values."""
        return rows.join(self._heavy, ["group", "point"], "left").withColumns(
            {
                "member": F.expr("if(first_member IS NULL, 0, member)"),
                "opens": F.expr("coalesce(member = first_member, true)"),
                "divided": F.lit(False),
                "node": F.lit(0),
                "leaves": F.lit(self._shards),
            }
        )

    def _along_widest(self, points: DataFrame, n_nodes: int) -> DataFrame:
        """Add each node's widest dimension as ``axis``, and each point's sort ``key`` along it."""
        relative_widths = F.array(
            *(
                width / full_range
                for width, full_range in zip(self._widths, self._ranges)
            )
        )
        axis = (
            F.array_position(relative_widths, F.array_max(relative_widths)) - 1
        ).cast("int")
        axes = broadcast_if_small(
            points.groupBy("node").agg(axis.alias("axis")), n_nodes
        )
        keyed = points.join(axes, "node").withColumn("key", _key())
        return keyed.select("node", "leaves", "axis", "key", "opens", "weight")


def _coordinate(docs: DataFrame, dimension: Column | str) -> Column:
    value = F.col(dimension) if isinstance(dimension, str) else dimension
    if not isinstance(docs.select(value).schema[0].dataType, NumericType):
        return F.xxhash64(value).cast("double")
    numeric_value = value.cast("double")
    return F.when(F.abs(numeric_value) < math.inf, numeric_value).otherwise(0.0)


def _key() -> Column:
    """Build the sort key along a node's ``axis``, with ``group`` and ``member`` as tiebreakers."""
    return F.struct(F.get("point", "axis").alias("at"), "group", "member")


def _find_median_splits(running_totals: DataFrame, tolerance_bytes: float) -> DataFrame:
    """Find each node's ``cut`` (the right child's first key) and the ``cut_group`` it splits.

    Use the group boundary nearest to the weighted median if it is within tolerance. Otherwise, use
    the nearest split point even though it falls inside a group.
    """
    median_offset = F.expr("below - weight - (leaves div 2) / leaves * below_total")
    nearest_split = F.min(
        F.when(median_offset + F.col("weight") / 2 > 0, F.struct("key", "opens"))
    )
    group_boundary = F.when(
        F.col("opens") & (F.abs(median_offset) <= tolerance_bytes / 2),
        F.struct(F.abs(median_offset), "key"),
    )
    candidates = nearest_split.alias("nearest"), F.min(group_boundary)["key"].alias(
        "whole"
    )
    nodes = (
        running_totals.groupBy("node", "axis")
        .agg(*candidates)
        .where("nearest IS NOT NULL")
    )
    return nodes.selectExpr(
        "node",
        "axis",
        "if(nearest.opens, nearest.key, coalesce(whole, nearest.key)) AS cut",
        "if(nearest.opens OR whole IS NOT NULL, NULL, nearest.key.group) AS cut_group",
    )


def _assign_child_nodes(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """Move each row in a non-leaf node to that node's left or right child."""
    n_left_leaves = F.expr("int(leaves div 2)")
    goes_right = _key() >= F.col("cut")
    child_columns = {
        "node": F.col("node") + F.when(goes_right, n_left_leaves).otherwise(0),
        "divided": F.col("divided") | F.col("group").eqNullSafe(F.col("cut_group")),
        "leaves": F.when(goes_right, F.col("leaves") - n_left_leaves).otherwise(
            F.greatest(n_left_leaves, F.lit(1))
        ),
    }
    return (
        rows.join(splits, "node", "left")
        .withColumns(child_columns)
        .drop("axis", "cut", "cut_group")
    )
