"""Histogram-based tree training matches MLlib and takes one pass per level."""

import math
import uuid

import numpy as np
import pytest
from cartcast.models.scoring import score
from cartcast.operators.partitioning import num_tasks_per_pass

FEATURES = ["UP_orders", "user_total_orders"]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(4000).selectExpr(
        "id AS order_id",
        "1L AS product_id",
        "id % 40 AS UP_orders",
        "id % 23 AS user_total_orders",
        "int(pmod(xxhash64(id), 1000) < 350 + 300 * sin(id % 40 / 3) + id % 23 * 12) AS label",
    )


def test_concurrent_fits_share_cores_with_bounded_task_size(spark, rows):
    num_cores = spark.sparkContext.defaultParallelism
    assert num_tasks_per_pass(rows, 100_000 * num_cores) == num_cores
    assert num_tasks_per_pass(rows, 100_000 * num_cores, fits=6) == math.ceil(
        num_cores / 4
    )
    assert num_tasks_per_pass(rows, 10_000_000 * num_cores, fits=6) == 10 * num_cores
