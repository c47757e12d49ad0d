"""Helpers for building test documents. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators.reshape import report
from cartcast.sql_definitions import load_sql_definition

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "it's  two   spaces\n\n and it'S 12345 ",
    "ΟΔΟΣ İstanbul e\u0301 ﬁ 抹茶 🍵🫖 a\u00a0b\u2003c\x1fd\x00e \u0558x",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "a" * 3001 + " " + "-" * 777 + " " + "ab" * 2000,
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words of one to three syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: random.Random, count: int) -> str:
    """Generate a text of ``count`` random words."""
    return " ".join(words(rng, count))


def replace_random_words(
    rng: random.Random, original: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``original`` with ``num_edits`` randomly chosen words replaced."""
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.random()}"
    return edited


def documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with ``num_partitions`` partitions."""
    return report(spark, list(rows), "doc_id bigint, text string").repartition(
        num_partitions
    )


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and one with a dotted name, each holding its own name as a literal."""
    return df.withColumns({name: F.lit(name) for name in (*names, "a.b")})


def read_sample_table(data_dir: str, table: str) -> pd.DataFrame:
    """Read a sample table into a pandas DataFrame."""
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB against the corpus in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_sql_definition(name)).to_arrow_table()
