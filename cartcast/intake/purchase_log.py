"""Derive the model's input tables from a timestamped log of purchase events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.functions.clock import utc_day
from cartcast.history.timeline import busy_users
from cartcast.operators.reshape import report
from cartcast.operators.scans import HotKeyCondition, add_window_columns
from cartcast.sources.schemas import (
    ORDER_GAP_COLUMN,
    ORDER_PRODUCT_KEYS,
    SCHEMAS,
    USER_PRODUCT_KEYS,
    get_schema_ddl,
)
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import resolve_job_folder, scratch_table, store_tables

MAX_GAP_DAYS = 30

_REQUIRED_COLUMNS = ("user_id", "product_id", "placed_at")


def rejection_reason() -> Column:
    """Return 'missing_<column>' for an event's first null required column, or null if it has none."""
    return F.coalesce(
        *(F.when(F.col(name).isNull(), f"missing_{name}") for name in _REQUIRED_COLUMNS)
    )


def extract_checkouts(events: DataFrame) -> DataFrame:
    """Return one row per order with the ``user_id`` and ``placed_at`` of its earliest event."""
    earliest = F.min(F.struct("placed_at", "event_id", "user_id")).alias("earliest")
    return events.groupBy("order_id").agg(earliest).select("order_id", "earliest.*")


def build_order_headers(
    orders: DataFrame, hot_users: HotKeyCondition, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Convert the output of :func:`extract_checkouts` to the ``basket_orders`` schema.

    The last order of a user with several orders is labelled 'train'; all others are 'prior'.
    """
    # add_window_columns supports lead but not lag, so sort newest first to get the prior order's day.
    descending_keys = {
        "age": -F.unix_micros("placed_at"),
        "tie": F.bitwise_not("order_id"),
    }
    sequenced_orders = add_window_columns(
        orders.withColumns({**descending_keys, "day": utc_day("placed_at")}),
        ["user_id"],
        list(descending_keys),
        sums={"from_end": F.lit(1)},
        following={"day_before": "day"},
        hot=hot_users,
    )
    gap_days = "datediff(day, day_before)"
    return sequenced_orders.selectExpr(
        "order_id",
        "user_id",
        "if(from_end = 1 AND from_end_total > 1, 'train', 'prior') AS eval_set",
        "int(from_end_total - from_end + 1) AS order_number",
        "dayofweek(day) - 1 AS order_dow",
        "int(pmod(unix_seconds(placed_at), 86400) div 3600) AS order_hour_of_day",
        f"double(if({gap_days} > {max_gap_days}, {max_gap_days}, {gap_days})) AS {ORDER_GAP_COLUMN}",
    )


def build_order_lines(
    events: DataFrame, headers: DataFrame, hot_users: HotKeyCondition
) -> DataFrame:
    """Return one row per order and product, with header columns, cart position and reorder flag.

    Products are deduplicated before the shuffle, so the number of distinct products bounds the
    size of each sorted window partition.
    """
    cart_window = Window.partitionBy("order_id").orderBy("added", "product_id")
    lines = (
        events.groupBy(*ORDER_PRODUCT_KEYS)
        .agg(F.min("add_to_cart_order").alias("added"))
        .withColumn("add_to_cart_order", F.row_number().over(cart_window))
        .join(headers, "order_id")
    )
    numbered_purchases = add_window_columns(
        lines,
        USER_PRODUCT_KEYS,
        ["order_number"],
        sums={"purchase": F.lit(1)},
        hot=hot_users,
    )
    header_columns = headers.drop("order_id").columns
    return numbered_purchases.selectExpr(
        *ORDER_PRODUCT_KEYS,
        *header_columns,
        "add_to_cart_order",
        "int(purchase > 1) AS reordered",
    )


def history_from_feed(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    max_gap_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Build the orders, prior lines and train lines from the raw purchase event log.

    Order number, weekday, hour, day gap and reorder flag are all derived from the checkout times in
    UTC, so out-of-order and duplicate events do not affect the result. Events missing a user,
    product or timestamp go to ``rejected_events``. The catalogue is also written to ``output_dir``
    (an empty one if neither folder has a catalogue), so that it can serve as the data folder of the
    feature and training jobs. Returns every order line joined with its order header.
    """
    tables = InputTables(spark, source)
    folder = resolve_job_folder(spark, "history_from_feed", output_dir)
    feed = tables.read("line_feed").withColumn("reason", rejection_reason())
    valid_events = feed.where("reason IS NULL")
    orders = scratch_table(extract_checkouts(valid_events))
    hot_users = busy_users(orders)
    headers = scratch_table(build_order_headers(orders, hot_users, max_gap_days))
    lines = scratch_table(build_order_lines(valid_events, headers, hot_users))

    outputs = {
        "basket_orders.parquet": headers,
        "prior_lines.parquet": lines.where("eval_set = 'prior'").select(
            *SCHEMAS["prior_lines"]
        ),
        "train_lines.parquet": lines.where("eval_set = 'train'").select(
            *SCHEMAS["train_lines"]
        ),
        "rejected_events": feed.where("reason IS NOT NULL")
        .select("event_id", "reason")
        .distinct(),
    }
    if tables.has("products"):
        if tables.inputs.folder.rstrip("/") != folder:
            outputs["products.parquet"] = tables.products
    elif not InputTables(spark, folder).has("products"):
        outputs["products.parquet"] = report(spark, [], get_schema_ddl("products"))
    store_tables(outputs, folder)
    return lines
