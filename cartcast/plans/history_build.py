"""Build and write the history tables used by downstream jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartcast.history.statistics import (
    compute_order_frequency,
    product_sales,
    get_statistics_tables,
    summarise_products,
    summarise_user_products,
    summarise_users,
    compute_user_volumes,
    with_order_header,
)
from cartcast.operators.partitioning import spread
from cartcast.operators.reshape import report
from cartcast.sources.bucketed import choose_num_buckets
from cartcast.sources.schemas import ORDER_PRODUCT_KEYS
from cartcast.sources.tables import Source, InputTables
from cartcast.workspace import run_concurrently, resolve_job_folder, store_table

_INPUT_TABLES = ("basket_orders", "products", "prior_lines", "train_lines")
_SUMMARY_SCHEMA = (
    "table_name string, row_count bigint, column_count int, column_names string"
)


class TableSummary:
    """Tracks the row count and columns of each table that a job reads or writes."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: dict[str, tuple[int | Observation, list[str]]] = {}

    def count(self, name: str, df: DataFrame) -> None:
        """Register a table and count its rows eagerly."""
        self._tables[name] = df.count(), df.columns

    def watch(self, name: str, df: DataFrame) -> DataFrame:
        """Register a table and return ``df`` with an observation that counts rows on write."""
        observation = Observation()
        self._tables[name] = observation, df.columns
        return df.observe(observation, F.count("*").alias("rows"))

    def size(self, name: str) -> int:
        """Return a table's row count. An observed table must be written first."""
        row_count, _ = self._tables[name]
        return (
            row_count.get["rows"] if isinstance(row_count, Observation) else row_count
        )

    def report(self) -> DataFrame:
        """Return one summary row per table. All observed tables must be written first."""
        rows = [
            (name, self.size(name), len(columns), ", ".join(sorted(columns)))
            for name, (_, columns) in sorted(self._tables.items())
        ]
        return report(self._spark, rows, _SUMMARY_SCHEMA)


def build_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the product, user and user-product statistics and the enriched order lines.

    Each output is a plain Parquet table stored under its name in ``output_dir``, always derived
    from the prior lines and overwritten on rerun. The two user tables are co-bucketed by
    ``user_id``. The lines are not bucketed because of skew: one user may account for a third of
    them. ``product_sales`` also retains counts for products that are not in the catalogue yet.
    Returns the sizes of the four inputs and of the four output tables as written.
    """
    tables = InputTables(spark, source)
    summary = TableSummary(spark)
    # Open all inputs first so that a missing column fails the job before anything is written.
    orders, products, prior_lines, train_lines = run_concurrently(
        spark, tables.read, _INPUT_TABLES
    )
    folder = resolve_job_folder(spark, "build_history", output_dir)
    stats_tables = get_statistics_tables(spark, folder)

    def write_unbucketed(name: str, df: DataFrame) -> DataFrame:
        return store_table(summary.watch(name, df), folder, name)

    def write_bucketed_by_user(name: str, df: DataFrame) -> None:
        num_buckets = choose_num_buckets(df, summary.size("enriched_prior_lines"))
        stats_tables[name].replace(df, num_buckets, partial(summary.watch, name))

    def count_inputs() -> None:
        summary.count("basket_orders", orders)
        summary.count("prior_lines", prior_lines)
        summary.count("train_lines", train_lines)

    def build_product_tables() -> None:
        summary.count("products", products)
        sales_table = stats_tables["product_sales"]
        sales_table.replace(
            product_sales(prior_lines),
            choose_num_buckets(products, summary.size("products")),
        )
        write_unbucketed(
            "product_stats", summarise_products(products, sales_table.read())
        )

    def build_user_tables() -> None:
        lines = with_order_header(spread(prior_lines, *ORDER_PRODUCT_KEYS), orders)
        lines = write_unbucketed("enriched_prior_lines", lines)
        write_bucketed_by_user(
            "user_product_stats",
            summarise_user_products(lines.dropna(subset="user_id")),
        )
        volumes = compute_user_volumes(stats_tables["user_product_stats"].read())
        write_bucketed_by_user(
            "user_stats", summarise_users(volumes, compute_order_frequency(orders))
        )

    run_concurrently(
        spark,
        lambda step: step(),
        [build_user_tables, build_product_tables, count_inputs],
    )
    return summary.report()
