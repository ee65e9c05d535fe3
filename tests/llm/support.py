"""Synthetic documents for the corpus tests, and helpers that read the sample tables as Python values."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from draftlens.llm.tables import SCHEMAS
from tests.support import make_arrow_table, get_sample_dir

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key size score leaks values count kept bucket draw verdict toxic host rule rank tile _salt".split()


def generate_words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(f"words {seed}")
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(generate_words(word_count, seed))


LONG_TEXT = generate_text(60_000, seed=-1)

# Covers nulls in every column, empty and very long texts, ties, a duplicate row and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\r\n", "en", "a"),
    (4, "12 + 34 = 46!", None, "a"),
    (5, LONG_TEXT, "en", "b"),
    (6, "x" * 20_000, "en", "b"),
    (7, "Ünï ΣΟΦΟΣ 漢字 😀 a\x00b e\u0301", "de", None),
    (8, generate_text(30, seed=-2), "en", "c"),
    (9, generate_text(30, seed=-2), "en", "c"),
    (10, generate_text(30, seed=-3), "fr", "c"),
    (10, generate_text(30, seed=-3), "fr", "c"),
    (10, generate_text(30, seed=-4), "fr", "c"),
    (None, generate_text(30, seed=-5), "en", "c"),
    (None, None, None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, plus a dotted column name and a map column."""
    edge_case_columns = {"a.b": lit(1), "settings": create_map(lit("k"), lit("v"))}
    return df.withColumns(
        {**dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")), **edge_case_columns}
    )


def make_documents_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame that includes the conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(make_arrow_table(SCHEMAS["documents"], records))
    )


def read_sample_rows(table_name: str, scale_factor: str = "sf0.01") -> list[dict]:
    return pq.read_table(
        f"{get_sample_dir(scale_factor)}/{table_name}.parquet"
    ).to_pylist()


def run_statement(statement: str, scale_factor: str = "sf0.01") -> list[tuple]:
    """Run a DuckDB statement against the sample corpus tables and return its rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{get_sample_dir(scale_factor)}/{table_name}.parquet'"
            )
        return connection.sql(statement).fetchall()


def has_python_operator(plans: Iterable[str]) -> bool:
    return any(
        node in plan for plan in plans for node in ("EvalPython", "InArrow", "InPandas")
    )
