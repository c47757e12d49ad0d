"""Incrementally update the stored statistics without rescanning the full history."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.history.statistics import (
    get_history_size_proxy,
    merge_user_products,
    compute_order_frequency,
    get_prior_pair_stats,
    get_prior_sales,
    product_sales,
    get_statistics_tables,
    summarise_products,
    summarise_user_products,
    summarise_users,
    compute_user_volumes,
    with_last_order_header,
)
from cartcast.operators.reshape import sum_by_key
from cartcast.sources.bucketed import size_estimate
from cartcast.sources.keyed_table import (
    BatchKeys,
    KeyedTable,
    fingerprint,
    validate_batch_name,
)
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import (
    run_concurrently,
    recover_interrupted_publish,
    resolve_job_folder,
    scratch_table,
    store_table,
)


def initialise_statistics(
    stats_tables: Mapping[str, KeyedTable],
    tables: InputTables,
    order_frequency: DataFrame,
) -> None:
    """Initialise any missing statistics tables from the prior order history."""
    history_size = size_estimate(get_history_size_proxy(tables))

    def seed_products() -> None:
        stats_tables["product_sales"].seed(
            get_prior_sales(tables), like=tables.products
        )

    def seed_users() -> None:
        stats_tables["user_product_stats"].seed(
            get_prior_pair_stats(tables), like=history_size
        )
        volumes = compute_user_volumes(stats_tables["user_product_stats"].read())
        stats_tables["user_stats"].seed(
            summarise_users(volumes, order_frequency), like=history_size
        )

    run_concurrently(tables.spark, lambda step: step(), [seed_users, seed_products])


def compute_upsert_rows(
    stats_tables: Mapping[str, KeyedTable],
    lines: DataFrame,
    orders: DataFrame,
    order_frequency: DataFrame,
) -> dict[str, DataFrame]:
    """Compute the rows to upsert for a batch of new ``lines``, keyed by table name.

    Each table's updates are derived from its own existing rows and the batch. User rows also
    include ``added_items`` and ``added_products``. ``order_frequency`` must cover all ``orders``.
    """
    batch_pairs = scratch_table(
        summarise_user_products(lines.join(orders, "order_id"), with_times=False)
    )
    batch_sales = scratch_table(product_sales(lines))
    batch_keys = BatchKeys(batch_pairs, "user_id")
    filter_to_batch_users = batch_keys.filter_on("user_id")
    existing_sales = stats_tables["product_sales"].rows_matching(batch_sales)
    existing_pairs = stats_tables["user_product_stats"].rows_matching(batch_keys)
    existing_pairs = with_last_order_header(
        existing_pairs, filter_to_batch_users(orders)
    )
    existing_users = stats_tables["user_stats"].rows_matching(batch_keys)
    existing_users = existing_users.selectExpr(
        "user_id", "total_items AS items", "all_products AS products"
    )
    existing_products_expr = "coalesce(products, array())"
    volumes = compute_user_volumes(batch_pairs).join(existing_users, "user_id", "left")
    volumes = volumes.selectExpr(
        "user_id",
        "total_items AS added_items",
        f"bigint(size(array_except(all_products, {existing_products_expr}))) AS added_products",
        "total_items + coalesce(items, 0) AS total_items",
        f"sort_array(array_union(all_products, {existing_products_expr})) AS all_products",
    )
    return {
        "product_sales": sum_by_key(
            [existing_sales, batch_sales], ["product_id"], ["orders", "reorders"]
        ),
        "user_stats": scratch_table(
            summarise_users(volumes, filter_to_batch_users(order_frequency))
        ),
        "user_product_stats": merge_user_products(existing_pairs, batch_pairs),
    }


def upsert_user_order_stats(
    users_table: KeyedTable, order_frequency: DataFrame
) -> None:
    """Upsert users whose order frequency statistics changed without any new order lines."""
    old_stats, new_stats = (
        F.struct(*order_frequency.columns[1:]).alias(name) for name in ("old", "new")
    )
    joined_df = (
        users_table.read()
        .select("user_id", old_stats)
        .join(order_frequency.select("user_id", new_stats), "user_id")
    )
    order_frequency = scratch_table(
        joined_df.where("old != new").select("user_id", "new.*")
    )
    if not order_frequency.isEmpty():
        volumes = users_table.rows_matching(order_frequency).select(
            "user_id", "total_items", "all_products"
        )
        users_table.upsert(uuid.uuid4().hex, summarise_users(volumes, order_frequency))


def roll_history_forward(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batch: str | None = None,
    defer_rewrite: bool = False,
) -> DataFrame:
    """Merge newly labelled lines into the stored statistics and report each user's growth.

    ``output_dir`` may contain tables from ``build_history`` or an earlier run; the prior lines are
    read only if it does not. The orders and catalogue inputs must be full, current snapshots.
    A batch is identified by ``batch`` if given, otherwise by a fingerprint of its content. Each
    table tracks its applied batches, so a rerun updates only the tables an interrupted run missed.

    The merge reads and writes only the affected rows. The tables are then rewritten bucket by
    bucket to make the changes visible to plain Parquet readers. ``defer_rewrite`` postpones the
    rewrite to a later run, which suits frequent small batches; this library's jobs still see the
    changes immediately.
    """
    tables = InputTables(spark, source)
    folder = resolve_job_folder(spark, "roll_history_forward", output_dir)
    batch = validate_batch_name(batch or fingerprint(tables.train_lines))
    stats_tables = get_statistics_tables(spark, folder)
    for name in stats_tables:
        recover_interrupted_publish(spark, folder, name)
    order_frequency = scratch_table(compute_order_frequency(tables.orders))
    if not all(table.exists() for table in stats_tables.values()):
        initialise_statistics(stats_tables, tables, order_frequency)

    growth_cols = ["added_items", "added_products"]
    if not all(table.has(batch) for table in stats_tables.values()):
        updates = compute_upsert_rows(
            stats_tables, tables.train_lines, tables.orders, order_frequency
        )
        if not stats_tables["user_stats"].has(batch):
            growth_df = updates["user_stats"].select("user_id", *growth_cols)
            store_table(growth_df, f"{folder}/user_growth", f"batch={batch}")
        run_concurrently(
            spark,
            lambda name: stats_tables[name].upsert(batch, updates[name]),
            stats_tables,
        )

    def finalise_table(name: str) -> None:
        if name == "user_stats":
            upsert_user_order_stats(stats_tables[name], order_frequency)
        if not defer_rewrite:
            stats_tables[name].publish()
        if name == "product_sales":
            store_table(
                summarise_products(tables.products, stats_tables[name].read()),
                folder,
                "product_stats",
            )

    run_concurrently(spark, finalise_table, stats_tables)
    growth_df = spark.read.parquet(f"{folder}/user_growth/batch={batch}")
    users = (
        stats_tables["user_stats"]
        .read()
        .join(growth_df, "user_id", "left")
        .fillna(0, growth_cols)
    )
    return users.select(
        "user_id", "total_items", "total_distinct_items", *growth_cols, "average_basket"
    )
