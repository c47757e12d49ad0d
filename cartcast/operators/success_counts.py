"""Exact distribution of the number of successes in independent trials per key (Poisson binomial).

Count distributions are summed by convolution, so each task first combines its own rows and the
partial results are merged by tree aggregation. Tails further than ten standard deviations plus 35
from the mean are truncated. By Bernstein's inequality their mass is below 1e-21, far below double
precision. A key with n rows therefore needs at most about 10 * sqrt(n) values.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cartcast.limits import FAN_OUT_ROWS

# A cumulative probability within this tolerance of the target counts as reaching it.
_ROUNDING_TOLERANCE = 1e-13
_MAX_DIRECT_CONVOLVE_OPS = 1 << 22
_ROWS_PER_BATCH = 1024


class _CountDistribution(NamedTuple):
    """A probability mass function where ``masses[i]`` is the probability of count ``low + i``."""

    low: int
    mean: float
    variance: float
    masses: Sequence[float]

    def plus(self, other: _CountDistribution) -> _CountDistribution:
        low = self.low + other.low
        mean = self.mean + other.mean
        variance = self.variance + other.variance
        half_width = 10 * math.sqrt(variance) + 35
        min_count = max(math.floor(mean - half_width), low)
        max_count = math.ceil(mean + half_width)
        masses = _convolve(self.masses, other.masses)[
            min_count - low : max_count - low + 1
        ]
        return _CountDistribution(min_count, mean, variance, masses)


def success_quantiles(
    df: DataFrame, key: str, prob_col: str, coverage: float
) -> DataFrame:
    """Return the ``quantile`` per ``key``: the smallest success count with CDF >= ``coverage``.

    ``df`` must be a materialised table with one trial per row and its success probability, from
    0 to 1, in ``prob_col``.
    """
    if not 0 < coverage < 1:
        raise ValueError(
            f"The covering probability must lie between 0 and 1, not {coverage}"
        )
    pmf_df = df.selectExpr(
        key,
        "bigint(spark_partition_id()) AS part",
        "0L AS low",
        f"{prob_col} AS mean",
        f"{prob_col} * (1 - {prob_col}) AS variance",
        f"array(1 - {prob_col}, {prob_col}) AS masses",
    )
    pmf_df = _combine_within_partitions(pmf_df)
    num_parts = df.rdd.getNumPartitions()
    fan_in = max(FAN_OUT_ROWS.of(df), 2)
    while num_parts > 0:
        num_parts //= fan_in
        parent_part = F.expr(f"part div {fan_in}" if num_parts else "0L")
        pmf_df = _combine_within_partitions(
            pmf_df.withColumn("part", parent_part).repartition(key, "part")
        )
    offset_expr = (
        "aggregate(masses, (0D AS mass, 0L AS short), (s, m) -> (s.mass + m AS mass, "
        f"s.short + int(s.mass + m < {coverage - _ROUNDING_TOLERANCE!r}D) AS short)).short"
    )
    return pmf_df.selectExpr(
        key, f"low + least({offset_expr}, size(masses) - 1) AS quantile"
    )


def _combine_within_partitions(pmf_df: DataFrame) -> DataFrame:
    """Combine the distributions in each partition into one row per key and ``part``."""
    schema = to_arrow_schema(pmf_df.schema)

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        groups = groupby(rows, itemgetter(0, 1))
        totals = (
            (*keys, *_total(_CountDistribution(*row[2:]) for row in group))
            for keys, group in groups
        )
        while chunk := list(islice(totals, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)

    return pmf_df.sortWithinPartitions(pmf_df.columns[:2]).mapInArrow(
        combine_batches, pmf_df.schema
    )


def _total(distributions: Iterable[_CountDistribution]) -> _CountDistribution:
    """Sum a stream of distributions by pairwise reduction, merging partial sums of equal size."""
    stack: list[_CountDistribution] = []
    for index, distribution in enumerate(distributions, 1):
        while index % 2 == 0:
            distribution = stack.pop().plus(distribution)
            index = index // 2
        stack.append(distribution)
    return reduce(_CountDistribution.plus, reversed(stack))


def _convolve(left: Sequence[float], right: Sequence[float]) -> np.ndarray:
    if len(left) * len(right) <= _MAX_DIRECT_CONVOLVE_OPS:
        return np.convolve(left, right)
    output_size = len(left) + len(right) - 1
    fft_size = 1 << output_size.bit_length()
    return np.fft.irfft(np.fft.rfft(left, fft_size) * np.fft.rfft(right, fft_size))[
        :output_size
    ]
