"""Deduplicate logged scores and label them with actual purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.features.candidates import with_label
from cartcast.sources.schemas import ORDER_PRODUCT_KEYS
from cartcast.sources.tables import InputTables

# Scores a product must exceed to be, respectively: shortlisted, exported by the model jobs, and
# included in a basket when the caller does not specify a threshold.
SHORTLIST_THRESHOLD = 0.01
EXPORT_THRESHOLD = 0.22
DEFAULT_THRESHOLD = 0.25


def get_max_scores(score_log: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the highest non-null, non-NaN ``pred`` as ``score`` for each product of ``orders``.

    Duplicate log entries are collapsed to one row per order and product.
    """
    return (
        score_log.where(F.col("pred").isNotNull() & ~F.isnan("pred"))
        .groupBy(*ORDER_PRODUCT_KEYS)
        .agg(F.max("pred").alias("score"))
        .join(orders.select("order_id"), "order_id")
    )


def labelled_scores(tables: InputTables) -> DataFrame:
    """Return ``order_id``, ``product_id``, ``score`` and ``label`` for the 'train' orders."""
    return with_label(
        get_max_scores(tables.score_log, tables.orders_in("train")), tables.train_lines
    )
