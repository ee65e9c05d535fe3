"""Pipelines that fit and apply a model. Those that support evaluation flag holdout rows with ``held_out``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from draftlens.functions.heroes import format_hero_list
from draftlens.models import archetypes, imputation, next_enemy, ratings, substitutes
from draftlens.models.win_model import WinModel
from draftlens.operators import catalog, sessions
from draftlens.plans.common import read_catalog, read_teams, read_complete_matches
from draftlens.scaling.workspace import materialize, make_scratch_path
from draftlens.sources.inputs import read_input

HOLDOUT_MODULUS = 5


def hero_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hero's strength, controlling for allies, opponents and side."""
    return ratings.compute_hero_strengths(read_complete_matches(spark, data_dir))


def win_probability_model(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Fit and save a win model, then score every complete match with the saved model."""
    matches = materialize(
        read_complete_matches(spark, data_dir).withColumn(
            "held_out", _is_holdout("match_id")
        )
    )
    model_path = save_to or make_scratch_path(spark, "win-model")
    WinModel.fit(matches.filter(~col("held_out"))).save(model_path)
    return (
        WinModel.load(spark, model_path)
        .score(matches)
        .select("match_id", "held_out", "radiant_win", "p_radiant")
    )


def learned_pick_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five picks that most increase each incomplete draft's predicted win probability."""
    model = WinModel.fit(materialize(read_complete_matches(spark, data_dir)))
    return model.advise(read_input(spark, data_dir, "pick_drafts"))


def impute_missing_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the advantage for every hero pair, whether or not it has a stored value."""
    return imputation.impute_matchups(read_input(spark, data_dir, "matchups"))


def next_enemy_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five predictions for each enemy entered after another, and whether any was correct."""
    known_heroes = catalog.get_distinct_heroes(read_catalog(spark, data_dir))
    events = sessions.enemy_rounds(
        sessions.recognise_enemies(
            read_input(spark, data_dir, "counter_events"), known_heroes
        )
    )
    predictions = next_enemy.predict_next_enemies(
        events, known_heroes, _is_holdout("session_id")
    )
    return predictions.withColumn("guesses", format_hero_list("guesses"))


def lineup_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each team to one of six archetypes."""
    teams = archetypes.assign_team_archetypes(read_teams(spark, data_dir))
    return teams.select("match_id", "radiant_team", "won", "archetype")


def substitute_heroes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five substitutes for each hero, for use when it is already picked."""
    return substitutes.find_substitute_heroes(read_teams(spark, data_dir))


def _is_holdout(id_column: str) -> Column:
    return col(id_column) % HOLDOUT_MODULUS == 0
