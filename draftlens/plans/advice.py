"""Pipelines that recommend picks for a single draft or a table of submitted drafts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from draftlens.jobs import ingest
from draftlens.operators import (
    combined,
    counters,
    estimates,
    lookahead,
    matchup_history,
    picks,
)
from draftlens.plans.common import DEFAULT_NOW, create_store_with_matches
from draftlens.scaling.workspace import make_scratch_path
from draftlens.sources.inputs import read_documents, read_input
from draftlens.sources.tables import publish

# Default drafts for the single-draft pipelines.
EXAMPLE_ENEMY_SLUGS = ("bog-piper", "ashen-abbot", "ruskith", "ashen-abbot", "zurrow")
EXAMPLE_ENEMIES = ("ashen abbot", "zürrow")
EXAMPLE_ALLIES = ("calvaak", "vo'ruun")


def rank_counters(
    spark: SparkSession, data_dir: str, enemies: Sequence[str] = EXAMPLE_ENEMY_SLUGS
) -> DataFrame:
    """Rank heroes by their total advantage over one list of enemies, best first."""
    return counters.rank_counters(read_input(spark, data_dir, "matchups"), enemies)


def rank_counters_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank counters for every submitted draft."""
    return counters.rank_counters_batch(*_read_counter_inputs(spark, data_dir))


def counters_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five counters for each draft, using the advantages as of its request time."""
    matchups, drafts = _read_counter_inputs(spark, data_dir)
    return matchup_history.rank_counters_as_of_request(
        matchups, read_documents(spark, data_dir, "matchup_pages"), drafts
    )


def safest_pick_after_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the counter pick for each draft that scores highest after the enemy's best response."""
    return lookahead.select_safest_picks(*_read_counter_inputs(spark, data_dir))


def greedy_counter_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily complete each draft's team so that every enemy has a strong counter."""
    return lookahead.build_greedy_teams(*_read_counter_inputs(spark, data_dir))


def qualifying_matches(
    spark: SparkSession,
    data_dir: str,
    enemies: Sequence[str] = EXAMPLE_ENEMIES,
    allies: Sequence[str] = EXAMPLE_ALLIES,
) -> DataFrame:
    """Return the stored matches that qualify for one draft's pick ranking."""
    return picks.find_qualifying_matches(
        read_input(spark, data_dir, "match_heroes"), enemies, allies
    )


def rank_picks(
    spark: SparkSession,
    data_dir: str,
    enemies: Sequence[str] = EXAMPLE_ENEMIES,
    allies: Sequence[str] = EXAMPLE_ALLIES,
) -> DataFrame:
    """Rank one draft's unpicked heroes by their wins in its qualifying matches, best last."""
    return picks.rank_picks(
        read_input(spark, data_dir, "match_heroes"), enemies, allies
    )


def rank_picks_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank picks for every submitted draft."""
    return picks.rank_picks_batch(*_read_pick_inputs(spark, data_dir))


def rank_picks_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank heroes for each draft by their win rate with its allies or against its enemies."""
    return picks.rank_picks_by_side(*_read_pick_inputs(spark, data_dir))


def ingest_then_rank_picks(
    spark: SparkSession,
    data_dir: str,
    now: int = DEFAULT_NOW,
    save_to: str | None = None,
) -> DataFrame:
    """Merge the deliveries into the stored matches, then write the top five picks for each draft."""
    store = create_store_with_matches(spark, data_dir)
    ingest.merge(store, read_documents(spark, data_dir, "raw_matches"), now)
    recommendations = picks.rank_best_picks(
        store.match_heroes.read(), read_input(spark, data_dir, "pick_drafts")
    )
    return publish(recommendations, save_to or make_scratch_path(spark, "pick-advice"))


def blended_pick_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five picks per draft by combining advantage over its enemies and win rate with its allies."""
    return combined.recommend_blended_picks(
        read_input(spark, data_dir, "matchups"), *_read_pick_inputs(spark, data_dir)
    )


def approx_rank_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten picks for each draft, ranked by wins estimated from a sample of the matches."""
    return estimates.estimate_best_picks(*_read_pick_inputs(spark, data_dir))


def approx_qualifying_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of qualifying matches for each draft."""
    return estimates.estimate_qualifying_matches(*_read_pick_inputs(spark, data_dir))


def _read_counter_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "matchups"), read_input(
        spark, data_dir, "counter_drafts"
    )


def _read_pick_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "match_heroes"), read_input(
        spark, data_dir, "pick_drafts"
    )
