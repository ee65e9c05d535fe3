"""Pipelines over pages crawled from the statistics site and the advantages extracted from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.jobs import refresh
from draftlens.operators import catalog, matchup_audits, matchups
from draftlens.operators import matchup_history as history
from draftlens.plans.common import (
    create_empty_store,
    read_catalog,
    create_store_with_matchups,
)
from draftlens.scaling.workspace import make_scratch_path
from draftlens.sources.inputs import read_documents, read_input
from draftlens.sources.page_files import write_page_files
from draftlens.sources.tables import publish


def hero_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hero slugs linked from each index page, with their positions."""
    return read_catalog(spark, data_dir)


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heroes added to or removed from the index page, which indicates new heroes or a layout change."""
    return catalog.detect_catalog_changes(
        read_documents(spark, data_dir, "index_pages")
    )


def extract_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the advantages from every matchup page, with null for cells that cannot be parsed."""
    return matchups.extract_matchups(read_documents(spark, data_dir, "matchup_pages"))


def upsert_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all pages, catalogued or not, and return the advantage table with each value's ``fetch_seq``."""
    store = create_store_with_matchups(spark, data_dir)
    refresh.upsert_pages(store, read_documents(spark, data_dir, "matchup_pages"))
    return store.matchups.read()


def refresh_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh job and return the resulting advantage table."""
    store = create_store_with_matchups(spark, data_dir)
    refresh.refresh(store, *_read_page_inputs(spark, data_dir))
    return store.matchups.read().drop("fetch_seq")


def refresh_matchups_until_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict refresh job, which stops each crawl at its first invalid row, and return the advantage table."""
    store = create_store_with_matchups(spark, data_dir)
    refresh.refresh_until_error(store, *_read_page_inputs(spark, data_dir))
    return store.matchups.read()


def first_load_from_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each catalogued hero's latest page as an HTML file, then load a new table from that directory."""
    known_heroes = catalog.get_distinct_heroes(read_catalog(spark, data_dir))
    pages = matchups.filter_known_hero_pages(
        read_input(spark, data_dir, "matchup_pages"), known_heroes
    )
    staging_dir = make_scratch_path(spark, "pages")
    store = create_empty_store(spark)
    write_page_files(matchups.get_latest_pages(pages), staging_dir)
    refresh.load_page_files(store, staging_dir)
    return store.matchups.read().drop("fetch_seq")


def matchup_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rows a refresh would insert, update, confirm or leave stale."""
    stored = read_input(spark, data_dir, "matchups")
    return matchup_audits.classify_refresh_changes(
        stored, matchups.refresh_matchups(stored, *_read_page_inputs(spark, data_dir))
    )


def matchup_history(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Write and return a history table with every version of each advantage."""
    versions = history.matchup_history(read_documents(spark, data_dir, "matchup_pages"))
    return publish(versions, save_to or make_scratch_path(spark, "matchup-history"))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl's coverage of the heroes listed on its index page."""
    return matchup_audits.crawl_completeness(*_read_page_inputs(spark, data_dir))


def audit_matchup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report advantages that are missing from the table or inconsistent with the reverse pair."""
    return matchup_audits.audit_matchup_pairs(read_input(spark, data_dir, "matchups"))


def _read_page_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_documents(spark, data_dir, "index_pages"), read_documents(
        spark, data_dir, "matchup_pages"
    )
