"""Ordered window calculations over groups of any size.

A plain window sorts each group in one task. :func:`add_window_columns` gives the same results for
groups too large for that: it range-partitions them into slices, applies the window within each
slice, and corrects the results using a summary with one row per slice and group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartcast.limits import GROUP_ROWS, MAX_HOT_KEYS
from cartcast.workspace import materialise

HotKeyCondition = Column | bool

_SLICE_COLUMN = "scan_slice"


def detect_hot_keys(df: DataFrame, key: str) -> HotKeyCondition:
    """Return a predicate for the largest keys with too many rows for one task, or False if none."""
    oversized_keys = df.groupBy(key).count().where(F.col("count") > GROUP_ROWS.of(df))
    hot_keys = oversized_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    return F.col(key).isin([row[key] for row in hot_keys]) if hot_keys else False


def add_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column | str] | None = None,
    first: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    hot: HotKeyCondition = True,
) -> DataFrame:
    """Add running sums, first values and lead values to the rows of each group.

    Args:
        df: The input. The columns and values referenced below must not be null.
        group_cols: Grouping columns; if empty, all rows form one group.
        order_by: Ascending sort columns that uniquely identify a row within its group.
        sums: Maps output column to the value to sum. Adds the running sum including the current
            row, and the group total as ``<name>_total``.
        first: Maps output column to source column. Adds the value from the group's first row.
        following: Maps output column to source column. Adds the next row's value, null if last.
        hot: Which groups to slice: all (True), none (False), or those matching a predicate on the
            group columns, as from :func:`detect_hot_keys`. Sliced rows are checkpointed eagerly.
    """
    plan = _WindowScan(
        list(group_cols), list(order_by), sums or {}, first or {}, following or {}
    )
    if hot is True:
        return plan.sliced(df)
    if hot is False:
        return plan.windowed(df, plan.group)
    return plan.windowed(df.where(~hot), plan.group).unionByName(
        plan.sliced(df.where(hot))
    )


@dataclass(frozen=True)
class _WindowScan:
    group: list[str]
    order: list[str]
    sums: Mapping[str, Column | str]
    first: Mapping[str, str]
    following: Mapping[str, str]

    def windowed(self, df: DataFrame, keys: list[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        columns = {}
        for name, value in self.sums.items():
            columns[name] = F.sum(value).over(
                _cumulative_window(window, Window.currentRow)
            )
            columns[f"{name}_total"] = F.sum(value).over(
                _cumulative_window(window, Window.unboundedFollowing)
            )
        for name, value in self.first.items():
            columns[name] = F.first(value).over(
                _cumulative_window(window, Window.currentRow)
            )
        for name, value in self.following.items():
            columns[name] = F.lead(value).over(window)
        return df.withColumns(columns)

    def sliced(self, df: DataFrame) -> DataFrame:
        # Range boundaries are sampled, so checkpoint to give both consumers below the same slices.
        partitioned = df.repartitionByRange(*self.group, *self.order)
        slices = materialise(
            partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
        keys = [_SLICE_COLUMN, *self.group]
        local_results = self.windowed(slices, keys)
        corrected = {}
        for name in self.sums:
            corrected[name] = F.coalesce(f"outside.{name}", F.lit(0)) + F.col(name)
            corrected[f"{name}_total"] = F.col(f"outside.{name}_total")
        for name in self.first:
            corrected[name] = F.col(f"outside.{name}")
        for name in self.following:
            corrected[name] = F.coalesce(name, f"outside.{name}")
        joined = local_results.join(self._outside(slices, keys), keys)
        return (
            joined.withColumns(corrected)
            .select(local_results.columns)
            .drop(_SLICE_COLUMN)
        )

    def _outside(self, slices: DataFrame, keys: list[str]) -> DataFrame:
        """Compute each slice's prefix sums, group totals, group first values and lead values."""
        first_row_cols = {**self.first, **self.following}
        summary = slices.groupBy(*keys).agg(
            *(F.sum(value).alias(name) for name, value in self.sums.items()),
            *(
                F.min_by(value, F.struct(*self.order)).alias(n)
                for n, value in first_row_cols.items()
            ),
        )
        window = Window.partitionBy(*self.group).orderBy(_SLICE_COLUMN)
        full_window = _cumulative_window(window, Window.unboundedFollowing)
        corrections = F.struct(
            *(
                F.sum(name).over(_cumulative_window(window, -1)).alias(name)
                for name in self.sums
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in self.sums
            ),
            *(F.first(name).over(full_window).alias(name) for name in self.first),
            *(F.lead(name).over(window).alias(name) for name in self.following),
        )
        return summary.select(*keys, corrections.alias("outside"))


def _cumulative_window(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)
