"""Query plans over the user prompt event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from draftlens.functions.heroes import format_hero_list
from draftlens.jobs.entry_points import run_counter_job, run_match_job
from draftlens.operators import catalog, counters, prompts, sessions, spelling
from draftlens.operators.sessions import LINE_KEY
from draftlens.plans.common import (
    create_empty_store,
    format_pick_list_columns,
    read_catalog,
    read_hero_names,
)
from draftlens.scaling.workspace import make_scratch_path
from draftlens.sources.inputs import read_documents, read_input
from draftlens.sources.tables import publish


def enemy_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enemy list at each counter-prompt line. The list resets after every fifth hero."""
    n_enemies = size("enemies").cast("long").alias("n_enemies")
    return _read_counter_lines(spark, data_dir).select(
        *LINE_KEY, "round", n_enemies, format_hero_list("enemies").alias("enemies")
    )


def counter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counter ranking after each input line."""
    return prompts.rank_counters_per_line(
        read_input(spark, data_dir, "matchups"),
        read_documents(spark, data_dir, "index_pages"),
        read_input(spark, data_dir, "counter_events"),
    )


def update_then_counter_sessions(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Refresh the advantages, then write and return the counter ranking after each input line."""
    return run_counter_job(
        data_dir,
        create_empty_store(spark),
        save_to or make_scratch_path(spark, "counter-answers"),
        update=True,
    )


def popular_enemy_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequently queried enemy lineups, each with its best counter."""
    return counters.popular_enemy_lineups(
        read_input(spark, data_dir, "matchups"), _read_counter_lines(spark, data_dir)
    )


def mistyped_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely hero name for each token that the counter prompt ignored."""
    known_heroes = catalog.get_distinct_heroes(read_catalog(spark, data_dir))
    return spelling.suggest_hero_names(
        read_input(spark, data_dir, "counter_events"), known_heroes
    )


def classify_picks(
    spark: SparkSession, data_dir: str, minus_is_enemy: bool = False
) -> DataFrame:
    """Classify each pick-prompt line as ally, enemy, no-op or skip."""
    known_heroes = catalog.get_distinct_heroes(read_hero_names(spark, data_dir))
    return sessions.classify_picks(
        read_input(spark, data_dir, "pick_events"), known_heroes, minus_is_enemy
    )


def draft_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ally and enemy lists at each pick-prompt line that triggers a ranking."""
    return sessions.draft_states(classify_picks(spark, data_dir)).select(
        *LINE_KEY, *format_pick_list_columns()
    )


def pick_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pick ranking after each input line, using the match job's default mode."""
    return run_match_job(data_dir, create_empty_store(spark))


def signed_pick_sessions(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Write and return the win-rate ranking after each input line, treating "-name" as an enemy."""
    output_dir = save_to or make_scratch_path(spark, "pick-answers")
    return run_match_job(
        data_dir,
        create_empty_store(spark),
        output_dir=output_dir,
        minus_is_enemy=True,
        by_side=True,
    )


def signed_session_drafts(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Write each pick session's final draft to a drafts table and return it, treating "-name" as an enemy."""
    drafts = sessions.get_final_drafts(
        classify_picks(spark, data_dir, minus_is_enemy=True)
    )
    output_dir = save_to or make_scratch_path(spark, "session-drafts")
    published_df = publish(drafts.withColumn("draft_id", col("session_id")), output_dir)
    return published_df.select("session_id", "last_seq", *format_pick_list_columns())


def prefix_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocomplete each requested prefix: current slugs for the counter prompt, hero names for the pick prompt."""
    index_pages = read_documents(spark, data_dir, "index_pages")
    slugs = catalog.get_latest_catalog(index_pages).withColumn("prompt", lit("counter"))
    names = read_hero_names(spark, data_dir).withColumn("prompt", lit("pick"))
    return spelling.prefix_search(
        read_input(spark, data_dir, "prefixes"), slugs.unionByName(names), by=["prompt"]
    )


def _read_counter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    index_pages = read_documents(spark, data_dir, "index_pages")
    return prompts.build_counter_lines(
        index_pages, read_input(spark, data_dir, "counter_events")
    )
