"""Deterministic train/validation split of labelled rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.features.candidates import build_labelled_candidates
from cartcast.functions.hashing import hash_to_uniform
from cartcast.sources.schemas import ORDER_PRODUCT_KEYS
from cartcast.sources.tables import Source, InputTables

VAL_SIZE = 0.05
SEED = 42


@dataclass(frozen=True)
class HoldoutSplitter:
    """Hold out approximately ``val_size`` of the rows, based on a hash of ``seed`` and ``keys``.

    Each row is assigned independently, so every job reproduces the same split without storing it.
    """

    val_size: float = VAL_SIZE
    seed: int = SEED
    keys: tuple[str, ...] = tuple(ORDER_PRODUCT_KEYS)

    def __post_init__(self) -> None:
        if not 0 <= self.val_size <= 1:
            raise ValueError(
                f"The holdout share must lie from 0 to 1, not {self.val_size}"
            )

    def is_validation(self) -> Column:
        """Return a boolean column that is true for rows in the validation set."""
        return hash_to_uniform(self.seed, *self.keys) >= 1 - self.val_size

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into training and validation DataFrames."""
        return df.where(~self.is_validation()), df.where(self.is_validation())


def train_val_split(
    spark: SparkSession, source: Source, val_size: float = VAL_SIZE, seed: int = SEED
) -> DataFrame:
    """Assign each labelled candidate to the 'train' or 'validation' split."""
    split_name = F.when(
        HoldoutSplitter(val_size, seed).is_validation(), "validation"
    ).otherwise("train")
    candidates_df = build_labelled_candidates(InputTables(spark, source))
    return candidates_df.select(*ORDER_PRODUCT_KEYS, "label", split_name.alias("side"))
