"""End-to-end pipelines for the counter and pick prompts: compute a ranking after each line of an input log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from draftlens.operators import sessions
from draftlens.operators.catalog import hero_catalog, get_distinct_heroes
from draftlens.operators.counters import rank_counters_batch
from draftlens.operators.matches import distinct_heroes
from draftlens.operators.picks import rank_picks_batch, rank_picks_by_side
from draftlens.scaling.workspace import materialize


def build_counter_lines(index_pages: DataFrame, events: DataFrame) -> DataFrame:
    """Apply ``enemy_rounds`` to an input log, recognising every hero listed on any index page."""
    return sessions.enemy_rounds(
        sessions.recognise_enemies(
            events, get_distinct_heroes(hero_catalog(index_pages))
        )
    )


def rank_counters_per_line(
    matchups: DataFrame, index_pages: DataFrame, events: DataFrame
) -> DataFrame:
    """Return ``(session_id, seq, name, s_adv, pos)``, ranking counters to the enemies accumulated at each line."""
    return rank_counters_batch(
        matchups, build_counter_lines(index_pages, events), sessions.LINE_KEY
    )


def rank_picks_per_line(
    match_heroes: DataFrame,
    events: DataFrame,
    minus_is_enemy: bool = False,
    by_side: bool = False,
) -> DataFrame:
    """Return ``(session_id, seq, hero, wins, pos)``, ranking picks for the draft accumulated at each line.

    If ``minus_is_enemy`` is set, ``-name`` adds an enemy. If ``by_side`` is set, the ranking and output columns
    follow ``rank_picks_by_side``.
    """
    known_heroes = get_distinct_heroes(distinct_heroes(match_heroes))
    drafts = sessions.build_draft_sets(
        sessions.classify_picks(events, known_heroes, minus_is_enemy), known_heroes
    )
    rank_fn = rank_picks_by_side if by_side else rank_picks_batch
    return rank_fn(match_heroes, materialize(drafts), sessions.LINE_KEY)
