"""Helpers for reading corpus tables and selecting classifier training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators.ranking import hash_sample
from cartcast.session import SKEW_JOIN_SETTINGS, set_defaults

# Spark's default Arrow batch of 10,000 documents would use tens of megabytes in every worker.
_TEXT_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet``.

    Also applies session defaults for long texts and skewed joins, unless already configured.
    """
    set_defaults(spark, _TEXT_SPARK_CONF | SKEW_JOIN_SETTINGS)
    return spark.read.parquet(f"{str(base_dir).rstrip('/')}/{table}.parquet")


def read_labels(spark: SparkSession, base_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the ``labels`` table."""
    return read_table(spark, base_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def clean_labels(labels_df: DataFrame) -> DataFrame:
    """Deduplicate to one 0/1 ``label`` per ``doc_id``.

    Nulls and other label values are dropped. Conflicting labels resolve to 1.
    """
    label = F.col("label").cast("int")
    valid_df = labels_df.where(F.col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max(label).alias("label"))


def sample_texts(
    docs_df: DataFrame, candidates_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` candidates and join each to its ``text`` on ``doc_id``.

    Sampling is by hash of the id, so it is deterministic. Only the sampled rows are broadcast,
    and the documents are not shuffled.
    """
    sampled_df = hash_sample(candidates_df, ["doc_id"], max_rows)
    return docs_df.select("doc_id", "text").join(F.broadcast(sampled_df), "doc_id")
