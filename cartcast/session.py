"""Create and tune the Spark session for cartcast jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# By default Spark does not split a skewed key if the next step could reuse the join's partitioning.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# These do not affect results. They split every skewed join and let similar stages reuse generated
# code.
TUNING_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.session.timeZone": "UTC",
}

# An order line takes a few bytes in Parquet or a shuffle, but over a hundred in a hash table.
# Spark's default partition sizes would put tens of millions of them in one task.
_TASK_BYTES = 16 * 2**20
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(_TASK_BYTES),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_TASK_BYTES),
}
_STORED_BYTES_PER_PARTITION = 3 * 2**20
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

# Have Spark clean up its checkpoints as soon as no DataFrame references them, and disable the
# web UI.
_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    ``settings`` and ``spark-submit`` options take precedence over ``TUNING_SETTINGS``.
    """
    builder = SparkSession.builder.appName("cartcast")
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    set_defaults(spark, TUNING_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        num_cores = spark.sparkContext.defaultParallelism
        set_defaults(spark, {"spark.sql.shuffle.partitions": str(num_cores)})
    return spark


def tune_partition_sizes(spark: SparkSession, table_bytes: int) -> None:
    """Tune the session so that a large Parquet table produces more tasks rather than larger ones.

    Explicitly configured partition sizes are preserved. The initial number of shuffle partitions is
    only ever increased; adaptive query execution coalesces any that turn out small.
    """
    if table_bytes <= _TASK_BYTES:
        return
    set_defaults(spark, _SMALL_TASK_SETTINGS)
    required_partitions = table_bytes // _STORED_BYTES_PER_PARTITION
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    if required_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None) or shuffle_partitions
    ):
        spark.conf.set(_INITIAL_PARTITIONS_SETTING, str(required_partitions))


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
