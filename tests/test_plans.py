"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from cartcast.cli import find_jobs
from cartcast.features.candidates import flag_repeat_purchases
from cartcast.features.matrix import train_features
from cartcast.history.statistics import enriched_prior_lines, product_stats
from cartcast.limits import MAX_HOT_KEYS
from cartcast.session import SKEW_JOIN_SETTINGS
from cartcast.sources.keyed_table import KeyedTable
from tests.support import get_physical_plan, session_settings

JOBS = find_jobs()


@pytest.mark.parametrize(
    "name",
    [
        "train_features",
        "user_stats",
        "threshold_sweep",
        "ranking_metrics",
        "baseline_comparison",
    ],
)
def test_relational_jobs_use_only_equi_joins_and_builtin_functions(spark, sample, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_physical_plan(JOBS[name](spark, sample))
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_physical_plan(train_features(spark, sample), "formatted")
    assert "EqualTo(eval_set,train)" in plan and "product_name" not in plan
    assert "struct<product_id:bigint,reordered:int>" in get_physical_plan(
        product_stats(spark, sample)
    )


def find_unbounded_broadcasts(plan):
    """Return the root operator of each broadcast side, excluding the size-limited hot key list."""
    operators = re.findall(r"BroadcastExchange.*\n.*?\+- (.*)", plan)
    return [
        op
        for op in operators
        if not op.startswith(f"TakeOrderedAndProject(limit={MAX_HOT_KEYS},")
    ]


def test_features_broadcast_only_size_checked_catalogue_and_hot_keys(spark, sample):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        (broadcast_side,) = find_unbounded_broadcasts(
            get_physical_plan(train_features(spark, sample))
        )
    assert "aisle_id" in broadcast_side and "user_id" not in broadcast_side


def test_oversized_catalogue_is_not_broadcast(spark, sample, as_if_large):
    assert not find_unbounded_broadcasts(
        get_physical_plan(train_features(spark, sample))
    )


def test_small_batch_lookup_does_not_shuffle_stored_table(spark, as_if_large, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["stored_key"], "stored_key bigint")
    table.seed(spark.range(1000).toDF("stored_key"))
    plan = get_physical_plan(table.rows_matching(spark.range(3).toDF("stored_key")))
    assert "Exchange" not in plan[: plan.index("FileScan")]


def test_skewed_order_lines_are_deduplicated_before_join(spark):
    lines_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id div 6) AS order_id", "id % 50 AS product_id"
    )
    target_orders_df = spark.range(15_000).selectExpr("id AS order_id", "id AS user_id")
    prior_purchases_df = spark.sql("SELECT 0L AS user_id, 0L AS product_id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(
            flag_repeat_purchases(target_orders_df, lines_df, prior_purchases_df)
        )
    lines_subplan = plan[
        re.search(r"Exchange hashpartitioning\(order_id#\d+L, \d", plan).end() :
    ]
    assert "HashAggregate(keys=[order_id" in lines_subplan.splitlines()[1]


@pytest.fixture(scope="module")
def giant_order(spark, tmp_path_factory):
    """Write a skewed dataset where one order has a third of the lines in each of 16 files."""
    data_dir = tmp_path_factory.mktemp("giant_order")
    spark.range(0, 240_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id div 6) AS order_id",
        "xxhash64(id) AS product_id",
        "1 AS add_to_cart_order",
        "0 AS reordered",
    ).write.parquet(f"{data_dir}/prior_lines.parquet")
    spark.range(40_000).selectExpr(
        "id AS order_id",
        "id AS user_id",
        "'prior' AS eval_set",
        "1 AS order_number",
        "0 AS order_dow",
        "0 AS order_hour_of_day",
        "1D AS days_since_prior_order",
    ).write.parquet(f"{data_dir}/basket_orders.parquet")
    return str(data_dir)


@pytest.mark.parametrize("refused", [False, True])
def test_default_session_splits_skewed_partition_unless_skew_join_is_disabled(
    spark, giant_order, refused
):
    scaled_down_settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.files.minPartitionNum": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        **(dict.fromkeys(SKEW_JOIN_SETTINGS, "false") if refused else {}),
    }
    session = spark.newSession()
    with session_settings(session, scaled_down_settings):
        lines_df = enriched_prior_lines(session, giant_order).withColumn(
            "task", F.spark_partition_id()
        )
        # Grouping by the join key stops AQE from splitting the skewed partition unless forced to.
        counts = lines_df.groupBy("order_id", "task").agg(
            F.expr("count(user_id, product_id) AS n")
        )
        counts = counts.toPandas()
    max_partition_share = counts.groupby("task")["n"].sum().max() / counts["n"].sum()
    lower_bound, upper_bound = (1 / 3, 1) if refused else (0, 0.1)
    assert lower_bound < max_partition_share < upper_bound
