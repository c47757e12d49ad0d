"""User segmentation and similarity search based on purchase history."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.features.holdout import SEED
from cartcast.limits import collect_model_rows
from cartcast.operators.joins import broadcast_if_small
from cartcast.operators.partitioning import checkpoint_deterministically
from cartcast.operators.set_similarity import find_nearest_sets
from cartcast.sources.schemas import USER_PRODUCT_KEYS
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import resolve_job_folder, materialise, store_table

_KMEANS_MAX_ITER = 50


def find_regular_products(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the products that each user has bought in two or more orders."""
    return (
        lines.join(orders, "order_id")
        .groupBy(*USER_PRODUCT_KEYS)
        .agg((F.min("order_id") < F.max("order_id")).alias("is_regular"))
        .where("is_regular")
        .select(USER_PRODUCT_KEYS)
    )


def build_department_profiles(
    categorised_lines: DataFrame, department_ids: list[int]
) -> DataFrame:
    """Compute each user's ``n_lines`` and ``profile``, their share of lines per department.

    The ``profile`` array follows the order of ``department_ids``.
    """
    counts = F.map_from_entries(F.collect_list(F.struct("department_id", "count")))
    shares = F.transform(
        F.lit(department_ids).cast("array<int>"),
        lambda department_id: F.coalesce(F.col("counts")[department_id], F.lit(0))
        / F.col("n_lines"),
    )
    return (
        categorised_lines.groupBy("user_id", "department_id")
        .count()
        .groupBy("user_id")
        .agg(F.sum("count").alias("n_lines"), counts.alias("counts"))
        .select("user_id", "n_lines", shares.alias("profile"))
    )


def assign_segments(
    profiles: DataFrame, n_segments: int, seed: int = SEED
) -> DataFrame:
    """Add each profile's k-means cluster as a 1-based ``segment`` column.

    Identical profiles are deduplicated into one weighted point, so that a common profile cannot be
    chosen as several of the initial centroids.
    """
    points = materialise(profiles.groupBy("profile").count())
    n_points = points.count()
    if n_points < 2:
        return profiles.withColumn("segment", F.lit(1))
    features = array_to_vector(F.col("profile"))
    kmeans = KMeans(
        k=n_segments, weightCol="count", maxIter=_KMEANS_MAX_ITER, seed=seed
    )
    model = kmeans.fit(
        checkpoint_deterministically(points, ["profile"], n_points).withColumn(
            "features", features
        )
    )
    predictions = model.transform(profiles.withColumn("features", features))
    return predictions.select(
        *profiles.columns, (F.col("prediction") + 1).alias("segment")
    )


def user_segments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    segments: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """Cluster users by department mix and compute each user's distance to the segment centroid.

    Each segment's size and mean share per department are written to ``segment_profiles``.
    """
    tables = InputTables(spark, source)
    department_rows = collect_model_rows(
        tables.products.select("department_id").distinct()
    )
    department_ids = sorted(row["department_id"] for row in department_rows)
    lines = tables.prior_lines.join(tables.orders, "order_id")
    categorised_lines = lines.join(tables.categories, "product_id")
    users = assign_segments(
        materialise(build_department_profiles(categorised_lines, department_ids)),
        segments,
        seed,
    )

    shares = F.explode(
        F.map_from_arrays(F.lit(department_ids).cast("array<int>"), "profile")
    )
    segment_profiles = (
        users.select("segment", shares.alias("department_id", "share"))
        .groupBy("segment", "department_id")
        .agg(F.count("*").alias("n_users"), F.avg("share").alias("mean_share"))
    )
    segment_profiles = store_table(
        segment_profiles,
        resolve_job_folder(spark, "user_segments", output_dir),
        "segment_profiles",
    )
    sorted_shares = F.sort_array(
        F.collect_list(F.struct("department_id", "mean_share"))
    )
    centroids = segment_profiles.groupBy("segment").agg(
        sorted_shares["mean_share"].alias("centre")
    )
    squared_diffs = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    return users.join(broadcast_if_small(centroids, segments), "segment").selectExpr(
        "user_id",
        "n_lines",
        "segment",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )


def similar_users(
    spark: SparkSession,
    source: Source,
    k: int = 5,
    min_similarity: float = 0.3,
    min_regulars: int = 5,
) -> DataFrame:
    """Find each user's ``k`` nearest neighbours by Jaccard similarity of their regular products."""
    tables = InputTables(spark, source)
    regular_products = find_regular_products(tables.prior_lines, tables.orders).toDF(
        "id", "token"
    )
    neighbours = find_nearest_sets(regular_products, k, min_similarity, min_regulars)
    return neighbours.withColumnRenamed("id", "user_id")
