"""User and product latent factors from implicit-feedback ALS (Hu et al., 2008)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.features.holdout import SEED
from cartcast.operators.partitioning import (
    num_fit_partitions,
    checkpoint_deterministically,
)
from cartcast.operators.reshape import report
from cartcast.operators.scans import add_window_columns
from cartcast.workspace import materialise, scratch_table

# MLlib uses 32-bit integer ids.
MAX_IDS = 2**31 - 1

_BASE_ITEM_BLOCKS = 4
_RATINGS_PER_VECTOR_COPY = 8
_MAX_BLOCK_RATINGS = 32_000_000


def add_sequential_id(
    df: DataFrame, order_by: Sequence[str], entity_name: str
) -> DataFrame:
    """Materialise ``df`` with a 1-based sequential ``id``, ordered by the unique key ``order_by``."""
    indexed_df = scratch_table(
        add_window_columns(df, [], order_by, sums={"id": F.lit(1)}).drop("id_total")
    )
    if indexed_df.count() > MAX_IDS:
        raise ValueError(f"MLlib cannot factorise more than {MAX_IDS} {entity_name}")
    return indexed_df.withColumn("id", F.col("id").cast("int"))


def choose_num_item_blocks(num_ratings: int, num_users: int) -> int:
    """Choose the number of ALS item blocks from the rating and user counts.

    Each iteration shuffles a copy of a user's vector to every block containing one of their items.
    Fewer ratings per user therefore means fewer blocks, provided each block still fits in a task.
    """
    target_blocks = max(
        _BASE_ITEM_BLOCKS, num_ratings // (_RATINGS_PER_VECTOR_COPY * num_users)
    )
    return min(
        num_fit_partitions(num_ratings),
        max(target_blocks, math.ceil(num_ratings / _MAX_BLOCK_RATINGS)),
    )


def factorise(
    ratings_df: DataFrame,
    dimensions: int,
    confidence: float,
    iterations: int = 8,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the user and item factors, each with ``id`` and ``vector`` columns.

    ``ratings_df`` holds distinct ``(user, item)`` pairs. A pair's score is the dot product of its
    vectors. An observed pair has weight ``1 + confidence * rating`` relative to an unobserved one.
    """
    ratings_df = scratch_table(ratings_df.select("user", "item", "rating"))
    num_ratings, num_users = ratings_df.agg(
        F.count("*"), F.approx_count_distinct("user")
    ).first()
    if not num_ratings:
        empty_df = report(ratings_df.sparkSession, [], "id int, vector array<float>")
        return empty_df, empty_df
    als = ALS(
        rank=dimensions,
        maxIter=iterations,
        implicitPrefs=True,
        alpha=confidence,
        seed=seed,
    )
    als.setNumUserBlocks(num_fit_partitions(num_ratings)).setNumItemBlocks(
        choose_num_item_blocks(num_ratings, num_users)
    )
    model = als.fit(
        checkpoint_deterministically(ratings_df, ["user", "item"], num_ratings)
    )
    user_factors_df, item_factors_df = (
        df.toDF("id", "vector") for df in (model.userFactors, model.itemFactors)
    )
    return materialise(user_factors_df), materialise(item_factors_df)
