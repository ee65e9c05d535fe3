"""Counter-pick recommendations: rank heroes by their total advantage over a list of enemies.

Enemies are deduplicated and missing pairs contribute 0. Rankings exclude the enemies and any hero
with no matchup against them. Sums are exact to six decimal places, and ties are broken by name.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    size,
    transform,
    when,
)

from draftlens.functions.heroes import TEAM_SIZE, format_hero_list, hero_set, slug
from draftlens.functions.points import to_points, to_wide_units
from draftlens.operators.rankings import collect_ranking, explode_ranking
from draftlens.operators.scoring import ScoreSheet


def rank_counters(matchups: DataFrame, enemies: Iterable[str | None]) -> DataFrame:
    """Return ``(name, s_adv, pos)`` for a single list of enemies, best counter first."""
    enemies = sorted({enemy for enemy in enemies if enemy is not None})
    totals = (
        matchups.filter(col("other").isin(enemies) & ~col("name").isin(enemies))
        .groupBy("name")
        .agg(F.sum(to_wide_units(col("adv"))).alias("score"))
    )
    ranking = collect_ranking(
        totals, [], [-col("score"), col("name"), _summed_advantage()]
    )
    return explode_ranking(ranking, []).select("name", "s_adv", "pos")


def rank_counters_batch(
    matchups: DataFrame,
    drafts: DataFrame,
    key_cols: Sequence[str] = ("draft_id",),
    top: int | None = None,
) -> DataFrame:
    """Rank counters to each draft's ``enemies``, returning its unique ``key_cols`` plus ``(name, s_adv, pos)``."""
    ranked = build_advantage_sheet(matchups).rank(
        drafts, key_cols, hero_set("enemies"), top=top
    )
    return ranked.select(*key_cols, "name", _summed_advantage(), "pos")


def with_best_counter(sheet: ScoreSheet, drafts: DataFrame) -> DataFrame:
    """Add ``best_counter`` and its ``s_adv`` to deduplicated drafts. Both are null if there is no counter."""
    best = sheet.rank(
        drafts, drafts.columns, hero_set("enemies"), top=1, keep_unanswered=True
    )
    return best.select(
        *drafts.columns, col("name").alias("best_counter"), _summed_advantage()
    )


def popular_enemy_lineups(
    matchups: DataFrame, enemy_rounds: DataFrame, top: int = 100
) -> DataFrame:
    """Rank the complete enemy lineups in ``enemy_rounds`` output by session count, with their best counters."""
    counts = (
        enemy_rounds.filter(size("enemies") == TEAM_SIZE)
        .groupBy(hero_set("enemies").alias("enemies"))
        .agg(count_distinct("session_id").alias("sessions"), count("*").alias("rounds"))
        .withColumn("lineup", format_hero_list("enemies"))
    )
    sort_keys = [-col("sessions"), -col("rounds"), col("lineup")]
    top_lineups = with_best_counter(
        build_advantage_sheet(matchups), counts.orderBy(*sort_keys).limit(top)
    )
    output_cols = ["sessions", "rounds", "best_counter", "s_adv"]
    ranking = collect_ranking(top_lineups, [], [*sort_keys, *map(col, output_cols)])
    return explode_ranking(ranking, []).select("pos", "lineup", *output_cols)


def find_hindsight_counters(matchups: DataFrame, matches: DataFrame) -> DataFrame:
    """For each complete match, return the unpicked hero that would have best countered the winning team."""
    winners = when(col("radiant_win"), col("radiant")).otherwise(col("dire"))
    enemies = array_distinct(transform(winners, slug))
    picked_heroes = transform(concat("radiant", "dire"), slug)
    best = build_advantage_sheet(matchups).rank(
        matches, ["match_id"], enemies, picked_heroes, top=1, keep_unanswered=True
    )
    return best.select(
        "match_id", col("name").alias("best_counter"), _summed_advantage()
    )


def build_advantage_sheet(matchups: DataFrame) -> ScoreSheet:
    """Build a ``ScoreSheet`` of matchup advantages, using each opponent's slug as the cue."""
    return ScoreSheet(build_advantage_terms(matchups))


def build_advantage_terms(matchups: DataFrame) -> DataFrame:
    """Convert matchup advantages to ``(cue, name, score)`` scoring terms."""
    return matchups.select(
        col("other").alias("cue"), "name", to_wide_units(col("adv")).alias("score")
    )


def _summed_advantage() -> Column:
    return to_points(col("score")).alias("s_adv")
