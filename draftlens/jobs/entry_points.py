"""End-to-end jobs that read a directory of input tables and a store, and write results to an output directory.

If the store's main table does not exist, it is initialized from the input table of the same name, or else empty.
Query-only runs do not write to the store.
Output directories must not already exist; nothing is overwritten.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame

from draftlens.jobs import fetching, ingest, refresh
from draftlens.operators import prompts
from draftlens.operators.deliveries import LoadDirection
from draftlens.sources.inputs import has_input, read_documents, read_input
from draftlens.sources.store import Store
from draftlens.sources.tables import publish


class MatchMode(str, Enum):
    """Run mode of the match job."""

    NEWER = "newer"
    OLDER = "older"
    BOTH = "both"
    QUERY = "query"


def run_counter_job(
    input_dir: str, store: Store, output_dir: str, update: bool = False
) -> DataFrame:
    """Rank counters for each line of ``counter_events``, refreshing the stored advantages first if ``update``."""
    spark = store.spark
    index_pages = read_documents(spark, input_dir, "index_pages")
    if update:
        store.matchups.create_if_absent(
            _read_current_table(store, input_dir, "matchups")
        )
        refresh.refresh(
            store, index_pages, read_documents(spark, input_dir, "matchup_pages")
        )
    matchups = _read_current_table(store, input_dir, "matchups")
    events = read_input(spark, input_dir, "counter_events")
    return publish(
        prompts.rank_counters_per_line(matchups, index_pages, events), output_dir
    )


def run_match_job(
    input_dir: str,
    store: Store,
    mode: MatchMode | str = MatchMode.QUERY,
    now: int | None = None,
    output_dir: str | None = None,
    seed_id: int | None = None,
    minus_is_enemy: bool = False,
    by_side: bool = False,
) -> DataFrame:
    """Load ``raw_matches`` outside the stored id range as of ``now``, or rank picks for each line of ``pick_events``.

    Returns the appended rows or the rankings, and also writes them to ``output_dir`` if it is given.
    ``minus_is_enemy`` and ``by_side`` are passed through to ``rank_picks_per_line``.
    """
    spark, mode = store.spark, MatchMode(mode)
    match_heroes = _read_current_table(store, input_dir, "match_heroes")
    if mode is MatchMode.QUERY:
        events = read_input(spark, input_dir, "pick_events")
        result = prompts.rank_picks_per_line(
            match_heroes, events, minus_is_enemy, by_side
        )
    elif now is None:
        raise ValueError("A load needs `now` to tell which matches are old enough.")
    else:
        store.match_heroes.create_if_absent(match_heroes)
        directions = list(LoadDirection) if mode is MatchMode.BOTH else [mode.value]
        result = ingest.walk(
            store,
            read_documents(spark, input_dir, "raw_matches"),
            directions,
            now,
            seed_id,
        )
    return publish(result, output_dir) if output_dir else result


def run_fetch_cycle(
    input_dir: str,
    store: Store,
    work_list_dir: str,
    now: int,
    ids_per_direction: int = fetching.IDS_PER_DIRECTION,
    seed_id: int | None = None,
) -> DataFrame:
    """Load ``raw_matches`` in both directions, then write the next work list from the updated store."""
    run_match_job(input_dir, store, MatchMode.BOTH, now, seed_id=seed_id)
    raw_matches = read_documents(store.spark, input_dir, "raw_matches")
    return fetching.write_work_list(
        store, work_list_dir, ids_per_direction, seed_id, raw_matches, now
    )


def run_repair(input_dir: str, store: Store, work_list_dir: str, now: int) -> DataFrame:
    """Repair the store's malformed matches from ``raw_matches``, and write the ids that must be refetched."""
    store.match_heroes.create_if_absent(
        _read_current_table(store, input_dir, "match_heroes")
    )
    return fetching.repair_matches(
        store, read_documents(store.spark, input_dir, "raw_matches"), now, work_list_dir
    )


def _read_current_table(store: Store, input_dir: str, table_name: str) -> DataFrame:
    table = store.table(table_name)
    if not table.exists() and has_input(store.spark, input_dir, table_name):
        return read_input(store.spark, input_dir, table_name)
    return table.read()
