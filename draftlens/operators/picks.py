"""Pick recommendations from stored matches: rank heroes by their wins in the matches that qualify for a draft.

A match *qualifies* for a draft if radiant won and the match includes an enemy, or if radiant lost and it
includes an ally. The side that hero played on is ignored; use ``rank_picks_by_side`` to take it into
account. Names are matched exactly, and heroes that are already picked are excluded from the ranking.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    count,
    create_map,
    explode,
    lit,
    posexplode,
    when,
)

from draftlens.functions.heroes import TEAM_SIZE, hero_set, is_win
from draftlens.operators.evidence import Evidence
from draftlens.operators.matches import explode_teams, get_complete_matches
from draftlens.operators.rankings import collect_ranking, explode_ranking
from draftlens.operators.sessions import ROLE_BY_LIST_COLUMN
from draftlens.scaling.joins import (
    QUERY_ID_COLUMN,
    compute_once_per_key,
    drop_large_groups,
)
from draftlens.scaling.workspace import materialize, get_sort_partition_count

AS_ALLY, AS_ENEMY = 0, 1
LOST, WON = 0, 1


def find_qualifying_matches(
    match_heroes: DataFrame, enemies: Iterable[str | None], allies: Iterable[str | None]
) -> DataFrame:
    """Return the distinct ``match_id`` values that qualify for a single draft."""
    hero = col("hero")
    radiant_win = col("radiant_win")
    qualifies = (radiant_win & hero.isin(_names(enemies))) | (
        ~radiant_win & hero.isin(_names(allies))
    )
    return match_heroes.filter(qualifies).select("match_id").distinct()


def rank_picks(
    match_heroes: DataFrame, enemies: Iterable[str | None], allies: Iterable[str | None]
) -> DataFrame:
    """Return ``(hero, wins, pos)`` for one draft, ascending by wins so the best pick prints nearest the prompt."""
    enemies, allies = _names(enemies), _names(allies)
    win_counts = (
        match_heroes.filter(is_win() & ~col("hero").isin(enemies + allies))
        .join(
            find_qualifying_matches(match_heroes, enemies, allies),
            "match_id",
            "left_semi",
        )
        .groupBy("hero")
        .agg(count("*").alias("wins"))
    )
    ranking = collect_ranking(win_counts, [], [col("wins"), col("hero")])
    return explode_ranking(ranking, []).select("hero", "wins", "pos")


def rank_picks_batch(
    match_heroes: DataFrame, drafts: DataFrame, key: Sequence[str] = ("draft_id",)
) -> DataFrame:
    """Return ``key`` plus the ``rank_picks`` rows for the ``enemies`` and ``allies`` of every draft."""
    rankings = compute_once_per_key(
        normalize_drafts(drafts, key),
        list(ROLE_BY_LIST_COLUMN),
        partial(pick_rankings, build_win_evidence(match_heroes)),
    )
    return explode_ranking(rankings, key).select(*key, "hero", "wins", "pos")


def pick_rankings(evidence: Evidence, questions: DataFrame) -> DataFrame:
    """Return the query ID and ``ranking``, an array of ``(wins, hero)``, per normalized draft with a qualifying match."""
    return collect_ranking(
        _count_unpicked_wins(evidence, questions),
        [QUERY_ID_COLUMN],
        [col("wins"), col("hero")],
    )


def rank_best_picks(
    match_heroes: DataFrame, drafts: DataFrame, top: int = 5
) -> DataFrame:
    """Return ``(draft_id, pos, hero, wins)`` for each draft's ``top`` heroes, descending by wins."""

    def rank_queries(questions: DataFrame) -> DataFrame:
        order_by = [(-col("wins")).alias("minus_wins"), col("hero")]
        return collect_ranking(
            _count_unpicked_wins(build_win_evidence(match_heroes), questions),
            [QUERY_ID_COLUMN],
            order_by,
            top,
        )

    ranked = explode_ranking(
        compute_once_per_key(
            normalize_drafts(drafts), list(ROLE_BY_LIST_COLUMN), rank_queries
        ),
        ["draft_id"],
    )
    return ranked.select("draft_id", "pos", "hero", (-col("minus_wins")).alias("wins"))


def rank_picks_by_side(
    match_heroes: DataFrame, drafts: DataFrame, key: Sequence[str] = ("draft_id",)
) -> DataFrame:
    """Rank heroes by their win rate on teams that included one of the allies or faced one of the enemies.

    Only complete matches are used, and each team is counted once. The best pick comes first.
    """
    filtered_match_heroes, row_count = drop_large_groups(match_heroes, "match_id")
    # Each row yields one fact per team, and the facts are grouped within the partitions of the materialized matches.
    num_partitions = get_sort_partition_count(match_heroes.sparkSession, 2 * row_count)
    is_on_team = col("place") < TEAM_SIZE
    facts = (
        explode_teams(
            materialize(get_complete_matches(filtered_match_heroes, num_partitions))
        )
        .select("*", posexplode(concat("heroes", "opponents")).alias("place", "hero"))
        .withColumn("cue", when(is_on_team, AS_ALLY).otherwise(AS_ENEMY))
        .withColumn("kind", when(is_on_team, when(col("won"), WON).otherwise(LOST)))
    )
    games, wins = col("games"), col("wins")

    def rank_queries(questions: DataFrame) -> DataFrame:
        counts = exclude_picked_heroes(
            Evidence(facts, ["match_id", "radiant_team"]).count(
                explode_query_picks(questions)
            ),
            questions,
        )
        hero_stats = counts.groupBy(QUERY_ID_COLUMN, "hero").agg(
            F.sum("n").alias("games"),
            F.sum(when(col("kind") == WON, col("n")).otherwise(0)).alias("wins"),
        )
        order_by = [
            (-wins / games).alias("minus_rate"),
            (-games).alias("minus_games"),
            col("hero"),
            wins,
        ]
        return collect_ranking(hero_stats, [QUERY_ID_COLUMN], order_by)

    ranked = explode_ranking(
        compute_once_per_key(
            normalize_drafts(drafts, key), list(ROLE_BY_LIST_COLUMN), rank_queries
        ),
        key,
    )
    ranked = ranked.withColumn("games", -col("minus_games"))
    return ranked.select(
        *key, "hero", games, wins, (wins / games).alias("win_rate"), "pos"
    )


def normalize_drafts(
    drafts: DataFrame, key: Sequence[str] = ("draft_id",)
) -> DataFrame:
    """Convert each draft's hero lists to canonical form so that equivalent drafts compare equal."""
    return drafts.select(
        *key, *(hero_set(column).alias(column) for column in ROLE_BY_LIST_COLUMN)
    )


def explode_query_picks(questions: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return the query ID plus ``(*extra_columns, cue, hero)`` for every pick in every query."""
    heroes_by_role = create_map(lit(AS_ENEMY), "enemies", lit(AS_ALLY), "allies")
    hero_lists = questions.select(
        QUERY_ID_COLUMN, *extra_columns, explode(heroes_by_role).alias("cue", "heroes")
    )
    return hero_lists.withColumn("hero", explode("heroes")).drop("heroes")


def build_win_facts(match_heroes: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert match rows to facts: ``cue`` is the role in which the hero qualifies its match, and ``kind`` flags wins."""
    qualifying_role = when(col("radiant_win"), AS_ENEMY).otherwise(AS_ALLY)
    return match_heroes.select(
        "match_id",
        "hero",
        qualifying_role.alias("cue"),
        when(is_win(), WON).alias("kind"),
        *extra_columns,
    )


def build_win_evidence(match_heroes: DataFrame, reuse: bool = False) -> Evidence:
    """Build the ``Evidence`` used to count wins in the stored matches."""
    return Evidence(build_win_facts(match_heroes), ["match_id"], reuse)


def exclude_picked_heroes(counts: DataFrame, questions: DataFrame) -> DataFrame:
    """Filter ``counts`` to heroes that are neither allies nor enemies in their query."""
    picked_heroes = questions.select(
        QUERY_ID_COLUMN, concat(*ROLE_BY_LIST_COLUMN).alias("picked")
    ).hint("shuffle_hash")
    return (
        counts.join(picked_heroes, QUERY_ID_COLUMN)
        .filter(~array_contains("picked", col("hero")))
        .drop("picked")
    )


def _count_unpicked_wins(evidence: Evidence, questions: DataFrame) -> DataFrame:
    return exclude_picked_heroes(
        evidence.count(explode_query_picks(questions)), questions
    ).withColumnRenamed("n", "wins")


def _names(heroes: Iterable[str | None]) -> list[str]:
    return sorted({hero for hero in heroes if hero is not None})
