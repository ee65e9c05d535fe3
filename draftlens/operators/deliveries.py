"""Turn match service deliveries into hero rows: parse, validate, apply the freshness cutoff and flatten."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    exists,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    when,
)

from draftlens.functions.heroes import TEAM_SIZE
from draftlens.functions.payloads import parse_payload

DELIVERY_KEY = ["match_id", "ingest_seq"]

# Minimum age before a match is stored: 16 hours and 40 minutes.
MIN_AGE_SECONDS = 60_000

OK = "ok"
TOO_RECENT = "too_recent"


class LoadDirection(str, Enum):
    """The direction in which an incremental load extends the stored id range."""

    NEWER = "newer"
    OLDER = "older"

    def beyond(self, min_id: int | None, max_id: int | None) -> Column:
        """Check whether ``match_id`` is past the stored range in this direction. Never true without a range."""
        return (
            col("match_id") > max_id
            if self is LoadDirection.NEWER
            else col("match_id") < min_id
        )


def parse_matches(raw_matches: DataFrame) -> DataFrame:
    """Parse each payload into ``start_time``, ``radiant_win`` and ordered ``heroes`` columns.

    Duplicate deliveries are kept. Callers deduplicate after dropping ``payload``, so it is never shuffled.
    """
    return raw_matches.select("*", inline(array(parse_payload(col("payload")))))


def validate_matches(
    parsed: DataFrame, now: int | Column, min_age: int = MIN_AGE_SECONDS
) -> DataFrame:
    """Set ``status`` to ``ok`` or to the first check a delivery fails as of ``now``, in epoch seconds."""
    status = (
        when(isnotnull("error"), "fetch_error")
        .when(isnull("start_time"), "missing_start_time")
        .when(col("start_time") > now - min_age, TOO_RECENT)
        .when(isnull("heroes"), "missing_players")
        .when(exists("heroes", isnull), "missing_hero_name")
        .when(size("heroes") != 2 * TEAM_SIZE, "incomplete_match")
        .when(isnull("radiant_win"), "missing_radiant_win")
        .otherwise(OK)
    )
    return parsed.withColumn("status", status)


def parse_and_validate_deliveries(
    raw_matches: DataFrame, now: int | Column
) -> DataFrame:
    """Parse and validate deliveries. Only rejected ones keep their ``payload``, so it can be quarantined."""
    validated = validate_matches(parse_matches(raw_matches), now)
    return validated.withColumn("payload", when(~is_valid_delivery(), col("payload")))


def is_valid_delivery() -> Column:
    """Return whether a validated delivery passed every check."""
    return col("status") == OK


def apply_freshness_cutoff(
    validated: DataFrame, direction: LoadDirection | str
) -> DataFrame:
    """Keep the deliveries that precede, in load order, the first id with a too-recent delivery.

    The load stops at that id instead of skipping it, so the next run, which resumes from the stored ids,
    retries that match. ``validated`` is read twice.
    """
    match_id = col("match_id")
    ascending = LoadDirection(direction) is LoadDirection.NEWER
    too_recent = validated.filter(col("status") == TOO_RECENT)
    cutoff_id = too_recent.agg(
        F.min(match_id) if ascending else F.max(match_id)
    ).scalar()
    return validated.filter(
        coalesce(match_id < cutoff_id if ascending else match_id > cutoff_id, lit(True))
    )


def flatten_matches(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each valid delivery into ten hero rows with the player's ``slot`` and any ``extra_cols``.

    Sides are assigned by name, not slot: every occurrence of a name found in the first five slots is radiant.
    """
    players = validated.filter(is_valid_delivery()).select(
        "*", posexplode("heroes").alias("slot", "hero")
    )
    return players.select(
        *DELIVERY_KEY,
        col("slot").cast("long"),
        "radiant_win",
        "hero",
        is_radiant().alias("radiant_team"),
        *extra_cols,
    )


def is_radiant() -> Column:
    """Return whether ``hero`` is among the first five of its delivery's ``heroes``."""
    return array_position("heroes", col("hero")) <= TEAM_SIZE
