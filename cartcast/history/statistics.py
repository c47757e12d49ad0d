"""Aggregate the order history by product, user and user-product pair.

All statistics use map-side partial aggregation before the shuffle, so they tolerate data skew:
a product or user with a third of all lines costs no more than any other key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators.partitioning import spread
from cartcast.sources.keyed_table import KeyedTable, PublishedTable
from cartcast.sources.schemas import (
    ORDER_GAP_COLUMN,
    ORDER_PRODUCT_KEYS,
    USER_PRODUCT_KEYS,
)
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import run_concurrently, scratch_table

USER_PRODUCT_COLUMNS = [
    "user_id",
    "product_id",
    "nb_orders",
    "last_order_id",
    "sum_pos_in_cart",
]

# Columns retained from the latest order. The first two are the sort key used to select it.
_LAST_ORDER_COLUMNS = ["order_number", "order_id", "order_hour_of_day", "order_dow"]

_STATISTICS_TABLE_SPECS = {
    "product_sales": (
        ["product_id"],
        "product_id bigint, orders bigint, reorders bigint",
    ),
    "user_stats": (
        ["user_id"],
        "user_id bigint, total_items bigint, all_products array<bigint>, "
        "total_distinct_items bigint, average_days_between_orders double, nb_orders bigint, "
        "average_basket double",
    ),
    "user_product_stats": (
        USER_PRODUCT_KEYS,
        "user_id bigint, product_id bigint, nb_orders bigint, last_order_id bigint, "
        "sum_pos_in_cart bigint",
    ),
}


def with_order_header(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join lines to their orders, leaving the order columns null for unmatched lines."""
    return lines.join(orders, "order_id", "left")


def product_sales(lines: DataFrame) -> DataFrame:
    """Count lines (``orders``) and sum reorder flags (``reorders``) for each product sold."""
    return lines.groupBy("product_id").agg(
        F.count("*").alias("orders"), F.sum("reordered").alias("reorders")
    )


def summarise_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``sales`` and the reorder rate to the catalogue, with nulls for unsold products."""
    return (
        products.select("product_id", "aisle_id", "department_id")
        .join(sales, "product_id", "left")
        .withColumn("reorder_rate", F.try_divide("reorders", "orders"))
    )


def get_prior_sales(tables: InputTables) -> DataFrame:
    """Return :func:`product_sales` for the prior lines, using stored statistics if configured."""
    if tables.inputs.statistics:
        return read_statistics(tables.spark, tables.inputs.statistics, "product_sales")
    return product_sales(tables.prior_lines)


def get_prior_product_stats(tables: InputTables) -> DataFrame:
    """Return :func:`summarise_products` for prior lines, using stored statistics if configured."""
    if tables.inputs.statistics:
        return read_statistics(tables.spark, tables.inputs.statistics, "product_stats")
    return summarise_products(tables.products, product_sales(tables.prior_lines))


def summarise_user_products(lines: DataFrame, with_times: bool = True) -> DataFrame:
    """Compute the line count, cart position sum and latest order for each user-product pair.

    ``lines`` must already be joined to their orders. The latest order has the highest order
    number, with ties broken by the highest order ID. Its hour and weekday are shuffled and
    returned only if ``with_times`` is true.
    """
    last_order_cols = _LAST_ORDER_COLUMNS if with_times else _LAST_ORDER_COLUMNS[:2]
    return (
        lines.groupBy(*USER_PRODUCT_KEYS)
        .agg(
            F.count("*").alias("nb_orders"),
            F.sum("add_to_cart_order").alias("sum_pos_in_cart"),
            F.max(F.struct(*last_order_cols)).alias("last"),
        )
        .withColumns(
            {f"last_{name}": F.col(f"last.{name}") for name in last_order_cols}
        )
        .drop("last")
    )


def get_history_size_proxy(tables: InputTables) -> DataFrame:
    """Return a table that is cheap to count and has at least one row per user-product pair."""
    return (
        get_prior_pair_stats(tables) if tables.inputs.statistics else tables.prior_lines
    )


def get_prior_pair_stats(tables: InputTables) -> DataFrame:
    """Return ``USER_PRODUCT_COLUMNS`` for the prior lines, preserving any stored bucketing."""
    if tables.inputs.statistics:
        return read_statistics(
            tables.spark, tables.inputs.statistics, "user_product_stats"
        )
    return get_prior_user_products(tables, with_times=False).select(
        USER_PRODUCT_COLUMNS
    )


def get_prior_user_products(
    tables: InputTables, with_times: bool = True, targets: DataFrame | None = None
) -> DataFrame:
    """Return :func:`summarise_user_products` for prior lines, using stored stats if configured.

    Pass ``targets`` if the result will only be joined to those orders. Other users' lines are then
    filtered out early, which avoids aggregating and shuffling rows that the join would drop.
    """
    if tables.inputs.statistics:
        return with_last_order_header(get_prior_pair_stats(tables), tables.orders)
    lines = spread(tables.prior_lines, *ORDER_PRODUCT_KEYS)
    orders = tables.orders
    if targets is not None:
        orders = orders.join(targets.select("user_id"), "user_id", "left_semi")
    return summarise_user_products(lines.join(orders, "order_id"), with_times)


def with_last_order_header(user_products: DataFrame, orders: DataFrame) -> DataFrame:
    """Join the latest order's number, hour and weekday onto stored user-product rows."""
    headers = orders.select(
        *(F.col(name).alias(f"last_{name}") for name in _LAST_ORDER_COLUMNS)
    )
    return user_products.join(headers, "last_order_id", "left")


def merge_user_products(existing_pairs: DataFrame, batch_pairs: DataFrame) -> DataFrame:
    """Merge user-product statistics computed from two separate sets of lines."""
    columns = [
        *USER_PRODUCT_KEYS,
        "nb_orders",
        "sum_pos_in_cart",
        "last_order_number",
        "last_order_id",
    ]
    return (
        existing_pairs.select(columns)
        .union(batch_pairs.select(columns))
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(
            F.sum("nb_orders").alias("nb_orders"),
            F.sum("sum_pos_in_cart").alias("sum_pos_in_cart"),
            F.max(F.struct("last_order_number", "last_order_id")).alias("last"),
        )
        .select(*USER_PRODUCT_KEYS, "nb_orders", "sum_pos_in_cart", "last.*")
    )


def compute_order_frequency(orders: DataFrame) -> DataFrame:
    """Compute each user's mean days between orders and order count, including target orders."""
    return orders.groupBy("user_id").agg(
        F.avg(ORDER_GAP_COLUMN).alias("average_days_between_orders"),
        F.count("*").alias("nb_orders"),
    )


def compute_user_volumes(user_products: DataFrame) -> DataFrame:
    """Compute each user's line count and sorted product set (bounded by the catalogue size)."""
    return user_products.groupBy("user_id").agg(
        F.sum("nb_orders").alias("total_items"),
        F.sort_array(F.collect_list("product_id")).alias("all_products"),
    )


def summarise_users(volumes: DataFrame, order_frequency: DataFrame) -> DataFrame:
    """Return the purchase volume, product set and order frequency of each user in ``volumes``."""
    return volumes.join(order_frequency, "user_id").select(
        *volumes.columns,
        F.size("all_products").cast("bigint").alias("total_distinct_items"),
        "average_days_between_orders",
        "nb_orders",
        F.try_divide("total_items", "nb_orders").alias("average_basket"),
    )


def get_statistics_tables(
    spark: SparkSession, folder: str
) -> dict[str, PublishedTable]:
    """Return the upsertable tables in ``folder``; ``product_stats`` is derived from the sales."""
    return {
        name: PublishedTable(spark, f"{folder}/{name}", keys, schema)
        for name, (keys, schema) in _STATISTICS_TABLE_SPECS.items()
    }


def read_statistics(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a statistics table written by ``build_history`` or ``roll_history_forward``.

    Unlike a plain Parquet read, this preserves bucketing and includes any deferred batches.
    """
    table = get_statistics_tables(spark, folder)[
        "product_sales" if name == "product_stats" else name
    ]
    if not table.exists():
        raise ValueError(f"{folder} holds no stored {name}; run build_history first")
    return (
        table.read()
        if name in _STATISTICS_TABLE_SPECS
        else spark.read.parquet(f"{folder}/{name}")
    )


@dataclass(frozen=True)
class Statistics:
    """Order history aggregates used to build features.

    Attributes:
        products: Output of :func:`summarise_products`.
        rhythm: Output of :func:`compute_order_frequency`.
        user_products: Output of :func:`summarise_user_products`.
        catalogue_size: Row count of ``products``, used to decide whether to broadcast it.
    """

    products: DataFrame
    rhythm: DataFrame
    user_products: DataFrame
    catalogue_size: int

    @classmethod
    def of(cls, tables: InputTables, targets: DataFrame | None = None) -> Statistics:
        """Load stored statistics if configured, otherwise derive them lazily from the prior lines.

        If ``targets`` is given, the result is valid only for the users of those orders.
        """
        products = get_prior_product_stats(tables)
        user_products = get_prior_user_products(tables, targets=targets)
        catalogue_size = (
            products.count() if tables.inputs.statistics else tables.catalogue_size
        )
        return cls(
            products,
            compute_order_frequency(tables.orders),
            user_products,
            catalogue_size,
        )

    def computed(self) -> Statistics:
        """Materialise the statistics for reuse across multiple feature matrices."""
        dfs = self.products, self.rhythm, self.user_products
        materialised_dfs = run_concurrently(
            self.products.sparkSession, scratch_table, dfs
        )
        return Statistics(*materialised_dfs, self.catalogue_size)


class ServingStatistics:
    """Bucketed statistics snapshot, written once to a folder, for small-batch order lookups."""

    def __init__(self, tables: InputTables, folder: str):
        statistics = Statistics.of(tables)
        table_specs = {
            "products": (["product_id"], tables.products),
            "rhythm": (["user_id"], tables.orders),
            "user_products": (USER_PRODUCT_KEYS, get_history_size_proxy(tables)),
        }

        def seed_table(name: str) -> KeyedTable:
            return KeyedTable.seeded(
                getattr(statistics, name), f"{folder}/{name}", *table_specs[name]
            )

        products_table, self._rhythm, self._user_products = run_concurrently(
            tables.spark, seed_table, table_specs
        )
        self._products = products_table.read()
        self._catalogue_size = self._products.count()

    def of_users_in(self, orders: DataFrame) -> Statistics:
        """Return statistics for all products, reading history only for the users in ``orders``."""
        order_frequency = self._rhythm.rows_matching(orders)
        user_products = self._user_products.rows_matching(orders, "user_id")
        return Statistics(
            self._products, order_frequency, user_products, self._catalogue_size
        )


def product_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order count, reorder count and reorder rate of each catalogue product."""
    return get_prior_product_stats(InputTables(spark, source))


def user_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchase volume, product set and order frequency for users with prior purchases."""
    tables = InputTables(spark, source)
    volumes = compute_user_volumes(get_prior_pair_stats(tables))
    return summarise_users(volumes, compute_order_frequency(tables.orders))


def user_product_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return the purchase count, latest order ID and cart position sum per user-product pair."""
    return get_prior_pair_stats(InputTables(spark, source))


def enriched_prior_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich prior lines with user, order number, weekday, hour and days since the prior order."""
    tables = InputTables(spark, source)
    return with_order_header(tables.prior_lines, tables.orders)
