"""Jobs that combine the matchup and match stores. ``functions.heroes.slug`` maps stored names to site slugs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from draftlens.functions.columns import floor_div
from draftlens.functions.heroes import slug
from draftlens.functions.points import (
    UNITS_PER_POINT,
    to_points,
    to_units,
    to_wide_units,
)
from draftlens.operators.matches import explode_teams, get_complete_matches
from draftlens.operators.matchups import PAIR_KEY
from draftlens.operators.picks import normalize_drafts
from draftlens.operators.records import compute_ally_pair_stats
from draftlens.operators.scoring import ScoreSheet, cue, cues
from draftlens.operators.sessions import ALLY, ENEMY, ROLE_BY_LIST_COLUMN
from draftlens.scaling.joins import (
    QUERY_ID_COLUMN,
    compute_once_per_key,
    materialize_lookup,
    broadcast_if_small,
)


def reconcile_advantages(matchups: DataFrame, observed: DataFrame) -> DataFrame:
    """Full outer join the scraped advantages with ``compute_observed_matchups`` output on the slug pair.

    If several spellings map to the same slugs, the pair with the most games is kept.
    """
    most_played = F.min(struct(-col("games"), *PAIR_KEY, "games", "adv"))
    observed_by_slug = (
        observed.groupBy(*(slug(col(key_col)).alias(key_col) for key_col in PAIR_KEY))
        .agg(most_played.alias("row"))
        .select(*PAIR_KEY, col("row.adv").alias("observed_adv"), "row.games")
    )
    found_in = (
        when(isnull("games"), "site")
        .when(isnull("scraped_adv"), "matches")
        .otherwise("both")
    )
    pairs = matchups.select(*PAIR_KEY, col("adv").alias("scraped_adv")).join(
        observed_by_slug, PAIR_KEY, "full"
    )
    return pairs.select(
        *PAIR_KEY,
        found_in.alias("found_in"),
        "scraped_adv",
        "observed_adv",
        coalesce("games", lit(0)).alias("games"),
    )


def backtest_counter_scores(
    matchups: DataFrame, matches: DataFrame, band_width: int = 5
) -> DataFrame:
    """Compute radiant's win rate in complete matches, bucketed by its total advantage over the dire heroes."""
    advantages = broadcast_if_small(
        matchups.select(*PAIR_KEY, to_wide_units(col("adv")).alias("units"))
    )
    scored = (
        matches.withColumns(
            {side: transform(side, slug) for side in ("radiant", "dire")}
        )
        .withColumn("name", explode_outer("radiant"))
        .withColumn("other", explode_outer("dire"))
        .join(advantages, PAIR_KEY, "left")
        .groupBy("match_id", "radiant_win")
        .agg(
            coalesce(F.sum("units"), lit(0)).alias("score"),
            count_if(isnull("units")).alias("missing"),
        )
    )
    band = floor_div(col("score"), band_width * UNITS_PER_POINT) * band_width
    return scored.groupBy(band.alias("band")).agg(
        count("*").alias("matches"),
        count_if("radiant_win").alias("radiant_wins"),
        (count_if("radiant_win") / count("*")).alias("win_rate"),
        F.sum("missing").alias("missing_pairs"),
    )


def recommend_blended_picks(
    matchups: DataFrame,
    match_heroes: DataFrame,
    drafts: DataFrame,
    top: int = 5,
    min_games: int = 20,
) -> DataFrame:
    """Rank each draft's best picks by advantage over its enemies plus ``synergy`` with its allies.

    Synergy is a pair's win rate in percentage points above 50. It requires at least ``min_games`` games together.
    """
    candidates = materialize_lookup(
        match_heroes.select("hero").distinct().withColumn("name", slug(col("hero")))
    )
    counters = matchups.join(candidates, "name").select(
        cue(ENEMY, col("other")), "hero", to_wide_units(col("adv"))
    )
    games, wins = (
        col(count_col).cast("decimal(19,0)") for count_col in ("games", "wins")
    )
    pairs = compute_ally_pair_stats(
        explode_teams(get_complete_matches(match_heroes))
    ).filter(games >= min_games)
    synergies = materialize_lookup(
        pairs.select(
            "hero", "ally", to_units((100 * wins - 50 * games) / games).alias("units")
        )
    )
    terms = counters.union(
        synergies.select(cue(ALLY, col("ally")), "hero", "units")
    ).toDF("cue", "name", "score")

    def rank_picks(queries: DataFrame) -> DataFrame:
        features = concat(
            cues(ENEMY, array_distinct(transform("enemies", slug))),
            cues(ALLY, "allies"),
        )
        return (
            ScoreSheet(terms)
            .rank(
                queries,
                [QUERY_ID_COLUMN, "allies"],
                features,
                concat(*ROLE_BY_LIST_COLUMN),
                top,
            )
            .select(
                "*", col("name").alias("hero"), explode_outer("allies").alias("ally")
            )
            .join(synergies, ["hero", "ally"], "left")
            .groupBy(QUERY_ID_COLUMN, "allies", "pos", "hero", "score")
            .agg(coalesce(F.sum("units"), lit(0)).alias("synergy"))
            .drop("allies")
        )

    score, synergy = col("score"), col("synergy")
    return compute_once_per_key(
        normalize_drafts(drafts), list(ROLE_BY_LIST_COLUMN), rank_picks, "inner"
    ).select(
        "draft_id",
        "pos",
        "hero",
        to_points(score - synergy).alias("s_adv"),
        to_points(synergy).alias("synergy"),
        to_points(score).alias("score"),
    )
