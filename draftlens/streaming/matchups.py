"""Incrementally update matchup advantages from a stream of fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from draftlens import schemas
from draftlens.jobs.refresh import upsert_pages
from draftlens.operators.catalog import get_distinct_heroes
from draftlens.operators.matchups import filter_known_hero_pages
from draftlens.sources.store import Store
from draftlens.streaming.job import StreamingJob


class MatchupUpserts(StreamingJob):
    """Upsert pages for heroes in the catalog. The highest fetch number is kept, regardless of arrival order."""

    name, schema = "matchups", schemas.MATCHUP_PAGES

    def __init__(self, store: Store, catalog: DataFrame) -> None:
        super().__init__(store)
        self._known = get_distinct_heroes(catalog)

    def process(self, batch: DataFrame, label: str) -> None:
        upsert_pages(self.store, filter_known_hero_pages(batch, self._known))
