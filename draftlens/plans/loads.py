"""Pipelines that ingest match deliveries into the match table and report on those loads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, coalesce, lit, when

from draftlens.jobs import ingest
from draftlens.jobs.entry_points import (
    MatchMode,
    run_fetch_cycle,
    run_match_job,
    run_repair,
)
from draftlens.jobs.fetching import IDS_PER_DIRECTION
from draftlens.operators import deliveries, match_audits, matches
from draftlens.operators.deliveries import DELIVERY_KEY, LoadDirection
from draftlens.plans.common import (
    DEFAULT_NOW,
    DEFAULT_WEEK_AGO,
    create_empty_store,
    read_hero_names,
    create_store_with_matches,
)
from draftlens.scaling.workspace import materialize, make_scratch_path
from draftlens.sources.delivery_files import write_delivery_files
from draftlens.sources.inputs import read_documents, read_input
from draftlens.sources.tables import publish


def parse_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivery's start time, outcome and heroes. A null hero name is shown as "?"."""
    return (
        _read_parsed_matches(spark, data_dir)
        .select(
            *DELIVERY_KEY,
            "error",
            "start_time",
            "radiant_win",
            array_size("heroes").cast("long").alias("n_players"),
            array_join("heroes", "|", "?").alias("heroes"),
        )
        .distinct()
    )


def validate_matches(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Return each delivery's validation status: ok, or the first check that it fails."""
    return (
        _read_validated_matches(spark, data_dir, now)
        .select(*DELIVERY_KEY, "status")
        .distinct()
    )


def freshness_cutoff(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Return the deliveries between the stored id range and each load direction's cutoff, with their status."""
    min_id, max_id = matches.get_resume_points(
        read_input(spark, data_dir, "match_heroes")
    )
    statuses = materialize(validate_matches(spark, data_dir, now))

    def get_deliveries_before_cutoff(direction: LoadDirection) -> DataFrame:
        pending = statuses.filter(direction.beyond(min_id, max_id))
        return deliveries.apply_freshness_cutoff(pending, direction).select(
            lit(direction.value).alias("direction"), "*"
        )

    return reduce(
        DataFrame.unionByName, map(get_deliveries_before_cutoff, LoadDirection)
    )


def flatten_matches(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Flatten each valid delivery into ten rows, one per player, with slot, hero and side."""
    valid_deliveries = _read_validated_matches(spark, data_dir, now).filter(
        deliveries.is_valid_delivery()
    )
    return deliveries.flatten_matches(
        valid_deliveries.select(
            *DELIVERY_KEY, "status", "radiant_win", "heroes"
        ).distinct()
    )


def append_matches(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Merge all deliveries into the stored matches and return the inserted rows."""
    return ingest.merge(
        create_store_with_matches(spark, data_dir),
        read_documents(spark, data_dir, "raw_matches"),
        now,
    )


def ingest_newer_matches(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Run the forward load from the highest stored id and return the appended rows."""
    return run_match_job(data_dir, create_empty_store(spark), MatchMode.NEWER, now)


def backfill_older_matches(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Run the backfill from the lowest stored id and return the appended rows."""
    return run_match_job(data_dir, create_empty_store(spark), MatchMode.OLDER, now)


def ingest_both_directions(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Load in both directions and return the full table with each row's ``origin``: stored, newer or older."""
    store = create_store_with_matches(spark, data_dir)
    bounds = matches.get_resume_points(store.match_heroes.read())
    run_match_job(data_dir, store, MatchMode.BOTH, now)
    origin_exprs = (
        when(direction.beyond(*bounds), direction.value) for direction in LoadDirection
    )
    return store.match_heroes.read().withColumn(
        "origin", coalesce(*origin_exprs, lit("stored"))
    )


def resume_match_ingest(
    spark: SparkSession,
    data_dir: str,
    clocks: Sequence[int] = (DEFAULT_WEEK_AGO, DEFAULT_NOW),
) -> DataFrame:
    """Run the forward load on one store at each timestamp in ``clocks`` and return the rows appended per ``run``."""
    store = create_empty_store(spark)
    run_results = [
        run_match_job(data_dir, store, MatchMode.NEWER, now).withColumn(
            "run", lit(run_number).cast("long")
        )
        for run_number, now in enumerate(clocks, start=1)
    ]
    return reduce(DataFrame.unionByName, run_results)


def load_match_files(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Write the deliveries as JSON Lines files, then load a new match table from that directory."""
    staging_dir = make_scratch_path(spark, "deliveries")
    store = create_empty_store(spark)
    write_delivery_files(read_input(spark, data_dir, "raw_matches"), staging_dir)
    ingest.load_delivery_files(store, staging_dir, now)
    return store.match_heroes.read()


def match_id_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest and highest stored match ids, the watermarks from which loads resume."""
    return matches.match_id_bounds(read_input(spark, data_dir, "match_heroes"))


def next_match_ids(
    spark: SparkSession,
    data_dir: str,
    n: int = IDS_PER_DIRECTION,
    save_to: str | None = None,
) -> DataFrame:
    """Write and return a worklist of the next ``n`` ids to fetch in each direction."""
    ids = matches.next_match_ids(read_input(spark, data_dir, "match_heroes"), n)
    return publish(ids, save_to or make_scratch_path(spark, "next-match-ids"))


def ingest_then_next_ids(
    spark: SparkSession,
    data_dir: str,
    now: int = DEFAULT_NOW,
    save_to: str | None = None,
) -> DataFrame:
    """Run one fetch cycle: load in both directions, then write the next worklist with each id's known status."""
    return run_fetch_cycle(
        data_dir,
        create_empty_store(spark),
        save_to or make_scratch_path(spark, "next-match-ids"),
        now,
    )


def repair_match_store(
    spark: SparkSession,
    data_dir: str,
    now: int = DEFAULT_NOW,
    save_to: str | None = None,
) -> DataFrame:
    """Replace malformed matches from redeliveries, save the ids of unrepaired ones, and return the full table."""
    return run_repair(
        data_dir,
        create_empty_store(spark),
        save_to or make_scratch_path(spark, "broken-match-ids"),
        now,
    )


def distinct_heroes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hero names that the pick prompt recognises."""
    return read_hero_names(spark, data_dir)


def audit_match_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored matches with uneven team sizes or conflicting outcomes."""
    return matches.find_malformed_matches(read_input(spark, data_dir, "match_heroes"))


def match_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the stored match ids and count how many of the missing ids were requested."""
    stored, requested = (
        read_input(spark, data_dir, name) for name in ("match_heroes", "raw_matches")
    )
    return match_audits.find_match_id_gaps(stored, requested)


def refetch_worklist(
    spark: SparkSession,
    data_dir: str,
    now: int = DEFAULT_NOW,
    save_to: str | None = None,
) -> DataFrame:
    """Write and return a worklist of matches whose fetch should be retried."""
    stored = read_input(spark, data_dir, "match_heroes")
    retries = match_audits.refetch_worklist(
        _read_validated_matches(spark, data_dir, now), stored
    )
    return publish(retries, save_to or make_scratch_path(spark, "refetch-worklist"))


def conflicting_deliveries(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Find matches whose valid deliveries conflict with each other."""
    return match_audits.find_conflicting_deliveries(
        _read_validated_matches(spark, data_dir, now)
    )


def approx_match_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of the lag between a match being played and fetched."""
    return match_audits.compute_match_age_quantiles(
        _read_parsed_matches(spark, data_dir)
    )


def _read_parsed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.parse_matches(read_documents(spark, data_dir, "raw_matches"))


def _read_validated_matches(spark: SparkSession, data_dir: str, now: int) -> DataFrame:
    return deliveries.validate_matches(_read_parsed_matches(spark, data_dir), now)
