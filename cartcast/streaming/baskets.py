"""Streaming jobs that maintain purchased baskets and next-basket recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.evaluation.scores import DEFAULT_THRESHOLD
from cartcast.features.matrix import build_feature_matrix
from cartcast.functions.baskets import basket_text, products_where
from cartcast.history.statistics import ServingStatistics
from cartcast.models.ensemble import CURRENT_MODEL, load_model
from cartcast.models.scoring import score
from cartcast.operators.ranking import top_k
from cartcast.sources.bucketed import size_estimate
from cartcast.sources.keyed_table import BatchKeys, KeyedTable
from cartcast.sources.schemas import ORDER_PRODUCT_KEYS, USER_PRODUCT_KEYS
from cartcast.sources.tables import Source, InputTables
from cartcast.streaming.runner import (
    TriggerConfig,
    append_batch,
    read_line_events,
    read_appended,
    run_stream,
)
from cartcast.streaming.statistics import add_user_lines, user_product_table
from cartcast.workspace import resolve_job_folder

_BASKET_SCHEMA = (
    "order_id bigint, user_id bigint, placed_at timestamp, completed_at timestamp, "
    "n_lines bigint, products array<bigint>, positions array<int>"
)
_SUGGESTION_SCHEMA = "user_id bigint, nb_orders bigint, products string"
_LIST_SCHEMA = "order_id bigint, list_rank int, product_id bigint, pred double"
_USER_ORDER_SCHEMA = "user_id bigint, order_id bigint"
_USER_ORDER_KEYS = ["user_id", "order_id"]


def upsert_baskets(baskets: DataFrame, events: DataFrame) -> DataFrame:
    """Merge ``events`` into the existing ``baskets``, adding a basket for each new order."""
    order_columns = ["order_id", "user_id", "placed_at"]
    exploded = baskets.selectExpr("*", "posexplode_outer(products) AS (i, product_id)")
    existing_lines = exploded.selectExpr(
        *order_columns,
        "completed_at",
        "if(i > 0, 0, n_lines) AS n_lines",
        "product_id",
        "positions[i] AS at",
    )
    new_lines = events.selectExpr(
        *order_columns, "received_at", "1L", "product_id", "add_to_cart_order"
    )
    aggregations = [
        F.min("user_id").alias("user_id"),
        F.min("placed_at").alias("placed_at"),
        F.max("completed_at").alias("completed_at"),
        F.sum("n_lines").alias("n_lines"),
    ]
    cart_item = F.when(F.col("product_id").isNotNull(), F.struct("at", "product_id"))
    return (
        existing_lines.union(new_lines)
        .groupBy(*ORDER_PRODUCT_KEYS)
        .agg(*aggregations, F.min("at").alias("at"))
        .groupBy("order_id")
        .agg(*aggregations, F.sort_array(F.collect_list(cart_item)).alias("cart"))
        .withColumns(
            {"products": F.col("cart.product_id"), "positions": F.col("cart.at")}
        )
        .drop("cart")
    )


def buy_again_baskets(
    user_products: DataFrame, user_orders: DataFrame, min_share: float
) -> DataFrame:
    """Return each user's order count and products with more than ``min_share`` lines per order."""
    order_counts = user_orders.groupBy("user_id").agg(F.count("*").alias("nb_orders"))
    is_frequent = F.col("lines") / F.col("nb_orders") > min_share
    return (
        user_products.selectExpr(*USER_PRODUCT_KEYS, "nb_orders AS lines")
        .join(order_counts, "user_id")
        .groupBy("user_id", "nb_orders")
        .agg(basket_text(products_where(is_frequent)).alias("products"))
    )


def stream_order_baskets(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Aggregate order line events into one basket per order, with products in add-to-cart order.

    Baskets are never finalised: an event that arrives days late still updates its basket.
    """
    folder = resolve_job_folder(spark, "stream_order_baskets", output_dir)
    baskets_table = KeyedTable(
        spark, f"{folder}/order_baskets", ["order_id"], _BASKET_SCHEMA
    )

    def upsert_batch(events: DataFrame, batch_id: int) -> None:
        baskets_table.upsert(
            batch_id, upsert_baskets(baskets_table.rows_matching(events), events)
        )

    run_stream(
        read_line_events(InputTables(spark, source), pace), folder, pace, upsert_batch
    )
    return baskets_table.read().drop("positions")


def stream_next_baskets(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    min_share: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Maintain a "buy it again" basket for every user seen in the feed.

    A basket contains the products bought in more than ``min_share`` of the user's orders, so a new
    order can add or remove products. Each micro-batch upserts only the baskets of its own users.
    """
    tables = InputTables(spark, source)
    folder = resolve_job_folder(spark, "stream_next_baskets", output_dir)
    stats_table = user_product_table(tables, folder)
    orders_table = KeyedTable(
        spark, f"{folder}/user_orders", _USER_ORDER_KEYS, _USER_ORDER_SCHEMA
    )
    if not orders_table.exists():
        orders_table.seed(tables.orders, like=size_estimate(tables.orders))
    baskets_table = KeyedTable(
        spark, f"{folder}/next_baskets", ["user_id"], _SUGGESTION_SCHEMA
    )

    def upsert_batch(events: DataFrame, batch_id: int) -> None:
        keys = BatchKeys(events, "user_id")
        add_user_lines(stats_table, events, batch_id, keys)
        orders_table.upsert(batch_id, events.select(_USER_ORDER_KEYS).distinct())
        history = (
            table.rows_matching(keys, "user_id")
            for table in (stats_table, orders_table)
        )
        baskets_table.upsert(batch_id, buy_again_baskets(*history, min_share))

    run_stream(
        read_line_events(tables, pace, *USER_PRODUCT_KEYS), folder, pace, upsert_batch
    )
    return baskets_table.read()


def stream_order_scoring(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    model_name: str = CURRENT_MODEL,
    k: int = 10,
) -> DataFrame:
    """Predict the top ``k`` reorders for each incoming 'test' order with a saved model.

    The first run snapshots the history statistics, so predictions are stable across restarts. Each
    order's ranked list is appended exactly once to the ``reorder_lists`` table.
    """
    tables = InputTables(spark, source)
    folder = resolve_job_folder(spark, "stream_order_scoring", output_dir)
    model = load_model(spark, tables.model_folder, model_name)
    history = ServingStatistics(tables, f"{folder}/history")

    def score_batch(orders: DataFrame, batch_id: int) -> None:
        matrix = build_feature_matrix(
            history.of_users_in(orders), orders, features=model.features
        )
        scored = score(matrix, model)
        ranked = top_k(
            scored, ["order_id"], [F.desc("margin"), "product_id"], k, "list_rank"
        )
        ranked = ranked.select("order_id", "list_rank", "product_id", "pred")
        append_batch(ranked, f"{folder}/reorder_lists", batch_id)

    test_orders = tables.stream("basket_orders", pace.files_per_batch).where(
        "eval_set = 'test'"
    )
    run_stream(test_orders.dropDuplicates(["order_id"]), folder, pace, score_batch)
    return read_appended(spark, f"{folder}/reorder_lists", _LIST_SCHEMA)
