"""Refresh a store's matchup advantages from fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from draftlens.operators import matchups
from draftlens.operators.catalog import hero_catalog, get_distinct_heroes
from draftlens.scaling.workspace import materialize
from draftlens.sources.page_files import read_page_files
from draftlens.sources.store import Store


def refresh(store: Store, index_pages: DataFrame, pages: DataFrame) -> None:
    """Upsert the pages of every hero in the catalog, quarantining unparseable rows."""
    upsert_pages(
        store,
        matchups.filter_known_hero_pages(
            pages, get_distinct_heroes(hero_catalog(index_pages))
        ),
    )


def refresh_until_error(store: Store, index_pages: DataFrame, pages: DataFrame) -> None:
    """Refresh in strict mode: upsert each crawl only up to its first unparseable row, and record that row."""
    crawled_pages = materialize(matchups.get_crawled_pages(index_pages, pages))
    errors = store.aborted_crawls.append(matchups.find_first_errors(crawled_pages))
    _upsert_matchup_rows(store, matchups.get_rows_before_errors(crawled_pages, errors))


def load_page_files(store: Store, pages_dir: str, fetch_seq: int = 0) -> None:
    """Upsert a directory with one saved page per hero. By default the pages rank as older than any numbered fetch."""
    upsert_pages(store, read_page_files(store.spark, pages_dir, fetch_seq))


def upsert_pages(store: Store, pages: DataFrame) -> None:
    """Parse ``pages`` once, quarantine the unparseable rows and upsert the rest."""
    upsert_parsed_pages(
        store,
        materialize(matchups.parse_pages(pages.select("name", "fetch_seq", "html"))),
    )


def upsert_parsed_pages(store: Store, parsed_pages: DataFrame) -> None:
    """Like ``upsert_pages``, for pages that are already parsed and materialized."""
    matchup_rows = matchups.explode_page_rows(
        parsed_pages.select("name", "fetch_seq", "rows")
    )
    store.unreadable_rows.append(matchup_rows.filter(isnull("adv")).distinct())
    _upsert_matchup_rows(store, matchup_rows)


def _upsert_matchup_rows(store: Store, matchup_rows: DataFrame) -> None:
    store.matchups.replace(
        matchups.upsert_matchups(store.matchups.read(), matchup_rows)
    )
