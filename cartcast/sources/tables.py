"""Readers for the input tables, stored as Parquet or as CSV files with a header row."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators.joins import broadcast_if_small
from cartcast.session import SKEW_JOIN_SETTINGS, set_defaults, tune_partition_sizes
from cartcast.sources.schemas import conform_to_schema, get_schema_ddl
from cartcast.workspace import glob_paths, get_size_in_bytes

# RFC 4180 quoting. Without enforceSchema=false, a file whose column order differs from that of
# the first file in its folder would be read by position.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


@dataclass(frozen=True)
class Inputs:
    """Locations of the input tables.

    Attributes:
        folder: Contains each table as a file or folder named ``<table>.parquet``.
        csv: Maps table names to CSV files or folders with headers; overrides the Parquet tables.
        statistics: The output folder of ``build_history`` or ``roll_history_forward``. If given,
            features are built from the statistics stored there instead of from all prior lines.
        models: The saved models folder, such as a training job's ``model`` output. Defaults to
            ``folder``.
    """

    folder: str | None = None
    csv: Mapping[str, str] = field(default_factory=dict)
    statistics: str | None = None
    models: str | None = None


Source = str | Inputs


class InputTables:
    """A job's input tables, each loaded lazily and conformed to its schema.

    Any join key may be skewed, so skew join handling is enabled for all joins unless the session
    already configures it. Reading a large table also tunes the session's partition sizes.
    """

    def __init__(self, spark: SparkSession, source: Source):
        set_defaults(spark, SKEW_JOIN_SETTINGS)
        self.spark = spark
        self.inputs = source if isinstance(source, Inputs) else Inputs(str(source))

    def has(self, table: str) -> bool:
        """Return whether the inputs include ``table``."""
        if table in self.inputs.csv:
            return True
        return bool(glob_paths(self.spark, f"{self._folder(table)}/{table}.parquet"))

    def read(self, table: str) -> DataFrame:
        """Read ``table`` as a batch DataFrame."""
        if table in self.inputs.csv:
            # Only product names may contain line breaks, and multiLine makes files unsplittable.
            reader = self.spark.read.options(
                **_CSV_OPTIONS, multiLine=table == "products"
            )
            df = reader.csv(self.inputs.csv[table])
        else:
            path = f"{self._folder(table)}/{table}.parquet"
            df = self.spark.read.parquet(path)
            matches = glob_paths(self.spark, path)
            tune_partition_sizes(
                self.spark,
                sum(get_size_in_bytes(self.spark, match) for match in matches),
            )
        return conform_to_schema(df, table)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the Parquet files of ``table`` as a stream, in arrival order."""
        folder = self._folder(table)
        # Do a batch read first so that a wrong path fails fast instead of giving an idle stream.
        schema = (
            self.spark.read.schema(get_schema_ddl(table))
            .parquet(f"{folder}/{table}.parquet")
            .schema
        )
        reader = self.spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source only accepts a single file through a glob, which also matches a folder.
        return conform_to_schema(reader.parquet(f"{folder}/{{{table}.parquet}}"), table)

    @cached_property
    def orders(self) -> DataFrame:
        """The orders table, one row per order."""
        return self.read("basket_orders")

    @cached_property
    def products(self) -> DataFrame:
        """The product catalogue, one row per product."""
        return self.read("products")

    @cached_property
    def catalogue_size(self) -> int:
        """The number of products in the catalogue."""
        return self.products.count()

    @cached_property
    def categories(self) -> DataFrame:
        """Lookup table of each product's aisle and department, broadcast if small enough."""
        lookup_df = self.products.select("product_id", "aisle_id", "department_id")
        return broadcast_if_small(lookup_df, self.catalogue_size)

    @cached_property
    def prior_lines(self) -> DataFrame:
        """The line items of prior orders."""
        return self.read("prior_lines")

    @cached_property
    def train_lines(self) -> DataFrame:
        """The line items of the labelled training orders."""
        return self.read("train_lines")

    @cached_property
    def score_log(self) -> DataFrame:
        """Purchase probabilities logged per order and product."""
        return self.read("score_log")

    @property
    def model_folder(self) -> str:
        """The folder that contains the saved models."""
        return self.inputs.models or self._folder("saved_models")

    def orders_in(self, *eval_sets: str) -> DataFrame:
        """Return the orders whose ``eval_set`` exactly matches one of ``eval_sets``."""
        return self.orders.where(F.col("eval_set").isin(*eval_sets))

    def _folder(self, table: str) -> str:
        if self.inputs.folder is None:
            raise ValueError(f"No location was given for the table {table}")
        return self.inputs.folder.rstrip("/")
