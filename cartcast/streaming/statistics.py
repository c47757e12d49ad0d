"""Streaming jobs that incrementally update history statistics from the order line feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.history.statistics import (
    get_history_size_proxy,
    merge_user_products,
    get_prior_user_products,
    product_sales,
    product_stats,
)
from cartcast.operators.reshape import sum_by_key
from cartcast.sources.bucketed import size_estimate
from cartcast.sources.keyed_table import BatchKeys, KeyedTable
from cartcast.sources.schemas import USER_PRODUCT_KEYS
from cartcast.sources.tables import Source, InputTables
from cartcast.streaming.runner import TriggerConfig, read_line_events, run_stream
from cartcast.workspace import resolve_job_folder

_PRODUCT_SCHEMA = "product_id bigint, feed_lines bigint, orders bigint, reorders bigint, reorder_rate double"
_USER_PRODUCT_SCHEMA = (
    "user_id bigint, product_id bigint, nb_orders bigint, sum_pos_in_cart bigint, "
    "last_order_number int, last_order_id bigint"
)


def user_product_table(tables: InputTables, folder: str) -> KeyedTable:
    """Return the user-product statistics table, seeding it from the prior lines on first use."""
    path = f"{folder}/user_product_stats"
    stats_table = KeyedTable(
        tables.spark, path, USER_PRODUCT_KEYS, _USER_PRODUCT_SCHEMA
    )
    if not stats_table.exists():
        prior_stats = get_prior_user_products(tables, with_times=False)
        stats_table.seed(
            prior_stats, like=size_estimate(get_history_size_proxy(tables))
        )
    return stats_table


def add_user_lines(
    stored: KeyedTable, events: DataFrame, batch_id: int, keys: BatchKeys | None = None
) -> None:
    """Upsert ``events`` into the user-product statistics, counting each as one order line.

    Pass ``keys`` to reuse the batch's lookup keys when also querying other tables with them.
    """
    lines = events.selectExpr(
        *USER_PRODUCT_KEYS,
        "1L AS nb_orders",
        "add_to_cart_order AS sum_pos_in_cart",
        "order_number AS last_order_number",
        "order_id AS last_order_id",
    )
    stored.upsert(
        batch_id, merge_user_products(stored.rows_matching(keys or events), lines)
    )


def stream_user_product_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert incoming order lines into a stored copy of the user-product statistics.

    A late event from an older order is counted but never overwrites the latest order.
    """
    tables = InputTables(spark, source)
    folder = resolve_job_folder(spark, "stream_user_product_upsert", output_dir)
    stats_table = user_product_table(tables, folder)
    events = read_line_events(tables, pace, *USER_PRODUCT_KEYS)
    run_stream(events, folder, pace, partial(add_user_lines, stats_table))
    return stats_table.read()


def stream_product_stats(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each catalogue product's purchase count and reorder rate, including guest orders."""
    tables = InputTables(spark, source)
    folder = resolve_job_folder(spark, "stream_product_stats", output_dir)
    stats_table = KeyedTable(
        spark, f"{folder}/product_stats", ["product_id"], _PRODUCT_SCHEMA
    )
    initial_stats = product_stats(spark, source).withColumn("feed_lines", F.expr("0L"))
    stats_table.seed(initial_stats, like=tables.products)

    def upsert_batch(events: DataFrame, batch_id: int) -> None:
        sales = product_sales(events).withColumn("feed_lines", F.col("orders"))
        matched_sales = sales.join(tables.products, "product_id", "left_semi")
        count_columns = ["feed_lines", "orders", "reorders"]
        totals = sum_by_key(
            [stats_table.rows_matching(events), matched_sales],
            ["product_id"],
            count_columns,
        )
        stats_table.upsert(
            batch_id, totals.withColumn("reorder_rate", F.expr("reorders / orders"))
        )

    run_stream(read_line_events(tables, pace, "product_id"), folder, pace, upsert_batch)
    return stats_table.read()
