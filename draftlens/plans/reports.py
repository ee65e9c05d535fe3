"""Query plans for reports on heroes, hero pairs and lineups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.operators import combined, counters, estimates, records
from draftlens.operators.deliveries import parse_and_validate_deliveries
from draftlens.plans.common import DEFAULT_NOW, read_teams, read_complete_matches
from draftlens.scaling.workspace import make_scratch_path
from draftlens.sources.inputs import read_documents, read_input
from draftlens.sources.tables import publish


def hero_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's pick rate and win rate, overall and by side."""
    return records.hero_win_rates(read_input(spark, data_dir, "match_heroes"))


def hero_weekly_trend(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Compute each hero's weekly pick rate and win rate."""
    return records.hero_weekly_trend(
        parse_and_validate_deliveries(
            read_documents(spark, data_dir, "raw_matches"), now
        )
    )


def hero_balance_shifts(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Find the day of each hero's strongest win-rate change point. Earlier matches reflect a different game balance."""
    return records.detect_hero_balance_shifts(
        parse_and_validate_deliveries(
            read_documents(spark, data_dir, "raw_matches"), now
        )
    )


def ally_pair_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's win rate with and without each ally."""
    return records.compute_ally_pair_stats(read_teams(spark, data_dir))


def matchups_from_matches(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Derive advantages from the stored matches and write them as a table that the counter ranking can read."""
    observed_matchups = records.compute_observed_matchups(
        read_complete_matches(spark, data_dir)
    )
    return publish(
        observed_matchups,
        f"{save_to or make_scratch_path(spark, 'observed')}/matchups.parquet",
    )


def scraped_vs_observed_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scraped advantages with those observed in the stored matches."""
    observed_matchups = records.compute_observed_matchups(
        read_complete_matches(spark, data_dir)
    )
    return combined.reconcile_advantages(
        read_input(spark, data_dir, "matchups"), observed_matchups
    )


def backtest_counter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate per score bucket to test whether summed advantage predicts wins."""
    matchups = read_input(spark, data_dir, "matchups")
    return combined.backtest_counter_scores(
        matchups, read_complete_matches(spark, data_dir)
    )


def hindsight_counter_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each complete match, find the unpicked hero that would best have countered the winning team."""
    return counters.find_hindsight_counters(
        read_input(spark, data_dir, "matchups"), read_complete_matches(spark, data_dir)
    )


def similar_lineup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win/loss stats for each played lineup and for the teams that differ from it by at most one hero."""
    return records.similar_lineup_records(read_teams(spark, data_dir))


def frequent_team_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hero combinations that are frequently played together, with their win rates."""
    return records.frequent_team_sets(read_teams(spark, data_dir))


def approx_distinct_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct lineups that each hero appears in."""
    return estimates.estimate_distinct_lineups(read_teams(spark, data_dir))
