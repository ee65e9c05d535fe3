"""Shared helpers for the prebuilt pipelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import size

from draftlens.functions.heroes import format_hero_list
from draftlens.operators import catalog, matches
from draftlens.operators.sessions import ROLE_BY_LIST_COLUMN
from draftlens.scaling.workspace import make_scratch_path
from draftlens.sources.inputs import read_documents, read_input
from draftlens.sources.store import Store

# Match age is measured against a fixed timestamp (2024-04-01 UTC) so that runs are reproducible.
DEFAULT_NOW = 1_711_929_600
DEFAULT_WEEK_AGO = DEFAULT_NOW - 7 * 86_400


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty scratch store for this run."""
    return Store(spark, make_scratch_path(spark, "store"))


def create_store_with_matchups(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store seeded with a copy of the ``matchups`` input table."""
    store = create_empty_store(spark)
    store.matchups.create_if_absent(read_input(spark, data_dir, "matchups"))
    return store


def create_store_with_matches(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store seeded with a copy of the ``match_heroes`` input table."""
    store = create_empty_store(spark)
    store.match_heroes.create_if_absent(read_input(spark, data_dir, "match_heroes"))
    return store


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hero slugs from all index pages."""
    return catalog.hero_catalog(read_documents(spark, data_dir, "index_pages"))


def read_hero_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct lowercased hero names from the stored matches."""
    return matches.distinct_heroes(read_input(spark, data_dir, "match_heroes"))


def read_complete_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored matches that have five heroes per side and a single outcome."""
    return matches.get_complete_matches(read_input(spark, data_dir, "match_heroes"))


def read_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both teams of every complete match."""
    return matches.explode_teams(read_complete_matches(spark, data_dir))


def format_pick_list_columns() -> list[Column]:
    """Return the ``n_enemies``, ``n_allies``, ``enemies`` and ``allies`` columns formatted for a report."""
    size_cols = [
        size(col_name).cast("long").alias(f"n_{col_name}")
        for col_name in ROLE_BY_LIST_COLUMN
    ]
    return size_cols + [
        format_hero_list(col_name).alias(col_name) for col_name in ROLE_BY_LIST_COLUMN
    ]
