"""Size thresholds that control how work is partitioned. They never affect results.

Each ``RowLimit`` can be overridden through its Spark configuration key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class RowLimit:
    """A row count threshold read from the Spark session configuration, with a default."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the Spark session of ``df``."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum rows in a narrow lookup table for it to be broadcast.
BROADCAST_ROWS = RowLimit("spark.cartcast.broadcastRows", 1_000_000)

# Maximum rows per group that a single task sorts or searches; larger groups are split into slices.
GROUP_ROWS = RowLimit("spark.cartcast.groupRows", 20_000)

# Maximum rows per key that a single task pairs with the other side of a many-to-many operation.
FAN_OUT_ROWS = RowLimit("spark.cartcast.fanOutRows", 64)

# Rows per bucket and per row group of a stored table. A lookup reads at least one row group.
BUCKET_ROWS = RowLimit("spark.cartcast.bucketRows", 10_000_000)
ROW_GROUP_ROWS = RowLimit("spark.cartcast.rowGroupRows", 4096)

# Maximum keys per batch to push down into a stored table's scan; larger batches only use a join.
MAX_PUSHDOWN_KEYS = RowLimit("spark.cartcast.pushedKeys", 100_000)

# Only this many of the most frequent keys get skew handling. Any other key takes the regular path,
# which is equally exact, and accounts for less than 1/4000 of the rows.
MAX_HOT_KEYS = 4096

# Maximum rows of a fitted model, such as tree nodes or categories, that may be sent to every task.
MODEL_ROWS = RowLimit("spark.cartcast.modelRows", 2_000_000)


def collect_model_rows(df: DataFrame) -> list[dict]:
    """Collect a model's rows to the driver, raising ``ValueError`` if they exceed ``MODEL_ROWS``."""
    limit = MODEL_ROWS.of(df)
    arrow_table = df.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        raise ValueError(
            f"The model has over {limit} parts; see the setting {MODEL_ROWS.setting}"
        )
    return arrow_table.to_pylist()
