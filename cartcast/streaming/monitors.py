"""Streaming jobs that monitor demand and prediction quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.evaluation.scores import EXPORT_THRESHOLD
from cartcast.functions.clock import utc_day, utc_hour
from cartcast.functions.metrics import passes, precision_recall_f1
from cartcast.operators.reshape import sum_by_key
from cartcast.sources.keyed_table import KeyedTable
from cartcast.sources.schemas import USER_PRODUCT_KEYS
from cartcast.sources.tables import Source, InputTables
from cartcast.streaming.runner import (
    TriggerConfig,
    append_batch,
    deduplicate_stream,
    read_line_events,
    run_stream,
)
from cartcast.workspace import resolve_job_folder

_HOURLY_SCHEMA = "hour_start timestamp, department_id int, n_lines bigint, reorders bigint, late_lines bigint"
_DAILY_SCHEMA = (
    "order_day date, n_visits bigint, tp bigint, fp bigint, fn bigint, "
    "precision double, recall double"
)
_MICROS_PER_HOUR = 3_600_000_000


def stream_hourly_demand(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    late_after_hours: float = 2.0,
) -> DataFrame:
    """Count order lines and reorders per department and UTC hour of checkout.

    Events received more than ``late_after_hours`` after checkout are counted separately and copied
    to the ``late_events`` table. Lateness is computed from the event's own timestamps rather than
    a watermark, so it does not depend on arrival order.
    """
    tables = InputTables(spark, source)
    folder = resolve_job_folder(spark, "stream_hourly_demand", output_dir)
    keys = ["hour_start", "department_id"]
    demand_table = KeyedTable(spark, f"{folder}/hourly_demand", keys, _HOURLY_SCHEMA)
    delay_micros = F.unix_micros("received_at") - F.unix_micros("placed_at")
    is_late = delay_micros > int(late_after_hours * _MICROS_PER_HOUR)

    def upsert_batch(events: DataFrame, batch_id: int) -> None:
        events = events.join(tables.categories, "product_id")
        append_batch(events.where(is_late), f"{folder}/late_events", batch_id)
        lines = events.select(
            utc_hour("placed_at").alias("hour_start"),
            "department_id",
            F.when(~is_late, 1).alias("n_lines"),
            F.when(~is_late, F.col("reordered")).alias("reorders"),
            F.when(is_late, 1).alias("late_lines"),
        )
        count_dfs = [demand_table.rows_matching(lines), lines]
        demand_table.upsert(
            batch_id, sum_by_key(count_dfs, keys, ["n_lines", "reorders", "late_lines"])
        )

    run_stream(
        read_line_events(tables, pace, "placed_at", "product_id"),
        folder,
        pace,
        upsert_batch,
    )
    return demand_table.read()


def standing_baskets(
    score_log: DataFrame, orders: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct user-product pairs scored above ``threshold`` in any order."""
    above_threshold = score_log.where(passes("pred", threshold))
    return above_threshold.join(orders, "order_id").select(USER_PRODUCT_KEYS).distinct()


def build_visit_facts(feed: DataFrame) -> DataFrame:
    """Return one row per visit and product, plus one marker row per visit with a null product.

    A visit is a user's order on one UTC day.
    """
    facts = feed.dropna(subset=[*USER_PRODUCT_KEYS, "placed_at"]).select(
        "user_id",
        "order_id",
        utc_day("placed_at").alias("order_day"),
        F.explode(F.array("product_id", F.lit(None))).alias("product_id"),
    )
    return deduplicate_stream(facts, facts.columns)


def stream_prediction_hits(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    threshold: float = EXPORT_THRESHOLD,
) -> DataFrame:
    """Track the daily precision and recall of the predicted baskets against actual purchases.

    A new visit counts the user's whole predicted basket as false positives. Each purchase then
    either converts one of them to a true positive or adds a false negative, so late events correct
    the metrics of past days.
    """
    tables = InputTables(spark, source)
    folder = resolve_job_folder(spark, "stream_prediction_hits", output_dir)
    metrics_table = KeyedTable(
        spark, f"{folder}/daily_hits", ["order_day"], _DAILY_SCHEMA
    )
    predictions = standing_baskets(tables.score_log, tables.orders, threshold)
    path = f"{folder}/standing_baskets"
    predictions = KeyedTable.seeded(
        predictions, path, USER_PRODUCT_KEYS, like=tables.score_log
    )
    basket_sizes = predictions.read().groupBy("user_id").count()
    basket_sizes = KeyedTable.seeded(
        basket_sizes, f"{folder}/standing_sizes", ["user_id"], like=predictions.read()
    )

    def upsert_batch(facts: DataFrame, batch_id: int) -> None:
        visits = (
            facts.where("product_id IS NULL")
            .join(basket_sizes.rows_matching(facts), "user_id", "left")
            .selectExpr("order_day", "1 AS n_visits", "count AS fp")
        )
        purchases = (
            facts.where("product_id IS NOT NULL")
            .join(
                predictions.rows_matching(facts).withColumn("hit", F.lit(1)),
                USER_PRODUCT_KEYS,
                "left",
            )
            .selectExpr(
                "order_day", "hit AS tp", "-hit AS fp", "int(hit IS NULL) AS fn"
            )
        )
        count_dfs = [metrics_table.rows_matching(facts), visits, purchases]
        totals = sum_by_key(count_dfs, ["order_day"], ["n_visits", "tp", "fp", "fn"])
        metrics_table.upsert(batch_id, totals.withColumns(precision_recall_f1()))

    run_stream(
        build_visit_facts(tables.stream("line_feed", pace.files_per_batch)),
        folder,
        pace,
        upsert_batch,
    )
    return metrics_table.read()
