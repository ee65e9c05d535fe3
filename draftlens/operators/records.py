"""Win statistics for heroes, hero pairs and lineups.

Pairs and subsets are generated from fixed positions in each team's five-hero array, which avoids a self-join.
Each team produces a constant number of them, and they are partially aggregated before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    min_by,
    posexplode,
    row_number,
    stack,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from draftlens.functions.columns import floor_div, utc_date, utc_week_start
from draftlens.functions.heroes import (
    TEAM_SIZE,
    format_hero_list,
    is_win,
    array_combinations,
)
from draftlens.operators.deliveries import is_valid_delivery, is_radiant
from draftlens.scaling.workspace import materialize


def hero_win_rates(match_heroes: DataFrame) -> DataFrame:
    """Compute each hero's picks, wins, win rate and pick rate by side: ``radiant``, ``dire`` and ``all``."""
    side_stats = match_heroes.groupBy("hero", "radiant_team").agg(
        count("*").alias("picks"), _count_wins(is_win())
    )
    sides = array(when(col("radiant_team"), "radiant").otherwise("dire"), lit("all"))
    match_count = match_heroes.agg(count_distinct("match_id")).scalar()
    return (
        side_stats.withColumn("side", explode(sides))
        .groupBy("hero", "side")
        .agg(*_sums("picks", "wins"))
        .withColumns(
            {
                "win_rate": col("wins") / col("picks"),
                "pick_rate": col("picks") / match_count,
            }
        )
    )


def hero_weekly_trend(validated_deliveries: DataFrame) -> DataFrame:
    """Compute each hero's statistics per UTC week of play, using the first valid delivery of each match."""
    weekly_stats = (
        _explode_first_delivery_picks(validated_deliveries)
        .groupBy(utc_week_start(col("start_time")).alias("week_start"), "hero")
        .agg(
            count("*").alias("picks"),
            _count_wins(is_radiant() == col("radiant_win")),
            count_if(col("slot") == 0).alias("first_slots"),
        )
        .withColumn("win_rate", col("wins") / col("picks"))
    )
    # Each match has exactly one hero in slot 0, so summing first_slots gives the weekly match count.
    weekly_match_count = F.sum("first_slots").over(Window.partitionBy("week_start"))
    prev_week_window = (
        Window.partitionBy("hero").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    return weekly_stats.withColumns(
        {
            "pick_rate": col("picks") / weekly_match_count,
            "prev_win_rate": F.max("win_rate").over(prev_week_window),
        }
    ).drop("first_slots")


def detect_hero_balance_shifts(
    validated_deliveries: DataFrame, min_games: int = 30
) -> DataFrame:
    """Find the change point ``shift_day`` in each hero's win rate that maximizes Pearson's ``chi2`` statistic.

    Matches are deduplicated as in ``hero_weekly_trend``. The periods before and after the change each
    need at least ``min_games`` games, and ties are broken by the earliest day.
    """
    daily_stats = _explode_first_delivery_picks(validated_deliveries).groupBy(
        "hero", utc_date(col("start_time")).alias("shift_day")
    )
    daily_stats = daily_stats.agg(
        count("*").alias("games"), _count_wins(is_radiant() == col("radiant_win"))
    )
    hero_window = Window.partitionBy("hero").orderBy("shift_day")
    preceding_days, all_days = (
        hero_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    before = {
        f"{metric}_before": F.sum(metric).over(preceding_days)
        for metric in ("games", "wins")
    }
    after = {
        f"{metric}_after": F.sum(metric).over(all_days) - before[f"{metric}_before"]
        for metric in ("games", "wins")
    }
    splits = daily_stats.withColumns(before | after).filter(
        least("games_before", "games_after") >= min_games
    )

    games_before, wins_before, games_after, wins_after = (
        col(metric).cast("double") for metric in before | after
    )
    games = games_before + games_after
    wins = wins_before + wins_after
    cross_diff = wins_before * games_after - wins_after * games_before
    chi2 = when(cross_diff == 0, 0.0).otherwise(
        games
        * cross_diff
        * cross_diff
        / (games_before * games_after * wins * (games - wins))
    )
    chi2_rank = row_number().over(
        Window.partitionBy("hero").orderBy(F.round("chi2", 6).desc(), "shift_day")
    )
    ranked = splits.withColumn("chi2", chi2).withColumn("place", chi2_rank)
    return ranked.filter(col("place") == 1).select(
        "hero", "shift_day", *before, *after, "chi2"
    )


def compute_ally_pair_stats(teams: DataFrame) -> DataFrame:
    """Compute each hero's games, wins and win rate with each ``ally``, and its win rate without that ally."""
    pair = col("pair")
    pair_stats = (
        teams.select(
            "won", explode(array_combinations("heroes", TEAM_SIZE, 2)).alias("pair")
        )
        .groupBy(pair[0].alias("hero"), pair[1].alias("ally"))
        .agg(count("*").alias("games"), _count_wins(col("won")))
    )
    both_directions = stack(lit(2), "hero", "ally", "ally", "hero").alias(
        "hero", "ally"
    )
    games, wins = col("games"), col("wins")
    total_games, total_wins = (
        _hero_total_from_pairs(column, "hero", TEAM_SIZE - 1)
        for column in (games, wins)
    )
    return pair_stats.select(both_directions, games, wins).withColumns(
        {
            "win_rate": wins / games,
            "win_rate_without": try_divide(total_wins - wins, total_games - games),
        }
    )


def compute_observed_matchups(matches: DataFrame) -> DataFrame:
    """Build an advantage table from the output of ``get_complete_matches``.

    ``adv`` is a hero's win rate against the opponent minus its overall win rate, in percentage points.
    """
    radiant_stats = (
        matches.withColumn("name", explode("radiant"))
        .withColumn("other", explode("dire"))
        .groupBy("name", "other")
        .agg(count("*").alias("games"), _count_wins(col("radiant_win")))
    )
    games, wins = col("games"), col("wins")
    both_sides = stack(
        lit(2), "name", "other", wins, "other", "name", games - wins
    ).alias("name", "other", "wins")
    matchup_stats = (
        radiant_stats.select(both_sides, games)
        .groupBy("name", "other")
        .agg(*_sums("games", "wins"))
    )
    baseline_win_rate = _hero_total_from_pairs(
        wins, "name", TEAM_SIZE
    ) / _hero_total_from_pairs(games, "name", TEAM_SIZE)
    return matchup_stats.withColumn("adv", 100 * (wins / games - baseline_win_rate))


def compute_lineup_stats(teams: DataFrame) -> DataFrame:
    """Return ``(heroes, games, wins)`` for every distinct lineup."""
    return teams.groupBy("heroes").agg(
        count("*").alias("games"), _count_wins(col("won"))
    )


def similar_lineup_records(teams: DataFrame) -> DataFrame:
    """Compute each lineup's games and wins, plus ``near_*`` totals over all teams that differ by at most one hero.

    A lineup has five four-hero subsets (``core``). Any other lineup shares at most one of them, while the lineup
    itself is counted in all five. The ``near_*`` totals are therefore the sum over the subsets minus four times
    the lineup's own counts.
    """
    # Partition by the hash first so that the window's sort compares integers instead of string arrays.
    core_window = Window.partitionBy(xxhash64("core"), "core")
    cores = compute_lineup_stats(teams).withColumn(
        "core", explode(array_combinations("heroes", TEAM_SIZE, TEAM_SIZE - 1))
    )
    metrics = ["games", "wins"]
    similar_stats = (
        cores.withColumns(
            {f"core_{metric}": F.sum(metric).over(core_window) for metric in metrics}
        )
        .groupBy("heroes", *metrics)
        .agg(
            *(
                (F.sum(f"core_{metric}") - (TEAM_SIZE - 1) * col(metric)).alias(
                    f"near_{metric}"
                )
                for metric in metrics
            )
        )
    )
    hero_columns = (
        col("heroes")[index].alias(f"hero_{index + 1}") for index in range(TEAM_SIZE)
    )
    return similar_stats.select(*hero_columns, *metrics, "near_games", "near_wins")


def frequent_team_sets(
    teams: DataFrame, min_games: int = 3, inverse_min_support: int = 5_000
) -> DataFrame:
    """Return win statistics for frequent itemsets of two to five heroes.

    A set must appear in at least ``min_games`` teams and at least ``1 / inverse_min_support`` of all teams.
    Each size is rolled up from the distinct sets one hero larger rather than from all teams, since their number
    drops quickly. The rollup counts a team once for each of its heroes outside the set, hence the division.
    """
    levels = [materialize(compute_lineup_stats(teams))]
    for size in range(TEAM_SIZE - 1, 1, -1):
        subsets = levels[-1].withColumn(
            "heroes", explode(array_combinations("heroes", size + 1, size))
        )
        aggs = (
            floor_div(F.sum(metric), TEAM_SIZE - size).alias(metric)
            for metric in ("games", "wins")
        )
        levels.append(subsets.groupBy("heroes").agg(*aggs))

    games, wins = col("games"), col("wins")
    team_count = levels[0].agg(F.sum(games)).scalar()
    frequent_sets = reduce(DataFrame.unionByName, levels).filter(
        (games >= min_games) & (games * inverse_min_support >= team_count)
    )
    return frequent_sets.select(
        format_hero_list("heroes").alias("heroes"),
        F.size("heroes").cast("long").alias("n_heroes"),
        games,
        wins,
        (wins / games).alias("win_rate"),
    )


def _explode_first_delivery_picks(validated_deliveries: DataFrame) -> DataFrame:
    """Keep the first valid delivery of each match and explode it into one row per distinct ``hero``, indexed by ``slot``."""
    first_delivery = min_by(struct("start_time", "radiant_win", "heroes"), "ingest_seq")
    matches = (
        validated_deliveries.filter(is_valid_delivery())
        .groupBy("match_id")
        .agg(first_delivery.alias("first"))
        .select("first.*")
    )
    return matches.select(
        "*", posexplode(array_distinct("heroes")).alias("slot", "hero")
    )


def _count_wins(won: Column) -> Column:
    return count_if(won).alias("wins")


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _hero_total_from_pairs(
    pair_count: Column, hero_column: str, pairs_per_game: int
) -> Column:
    """Derive a hero's total from its pair counts, which count each game ``pairs_per_game`` times."""
    return floor_div(
        F.sum(pair_count).over(Window.partitionBy(hero_column)), pairs_per_game
    )
