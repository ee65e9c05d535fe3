"""Data quality reports on missing matches and conflicting deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    nullif,
    percentile_approx,
    size,
    struct,
    try_subtract,
    unix_seconds,
    when,
)

from draftlens.functions.columns import utc_date
from draftlens.functions.heroes import TEAM_SIZE, hero_set
from draftlens.operators.deliveries import (
    DELIVERY_KEY,
    flatten_matches,
    is_valid_delivery,
)
from draftlens.scaling.joins import salted_join
from draftlens.scaling.running import WindowFrame, running_max, with_running_aggregates
from draftlens.scaling.workspace import materialize

# The relative rank error of a reported quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def find_match_id_gaps(match_heroes: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Return the id ranges missing between stored matches, with the number of requested ids in each.

    Stored and requested ids are scanned together in id order, and each is tagged with the previous stored id.
    This avoids a range join and never enumerates the ids in a gap, however wide it is.
    """
    match_id = col("match_id")
    is_stored = col("stored")
    ids = (
        match_heroes.select(match_id, lit(True).alias("stored"))
        .union(raw_matches.select(match_id, lit(False)))
        .groupBy(match_id)
        .agg(F.max(is_stored).alias("stored"))
    )
    ids = with_running_aggregates(
        ids,
        [],
        ["match_id"],
        {"below": running_max(when(is_stored, match_id))},
        WindowFrame.EARLIER,
    )
    prev_stored_id = col("below")
    next_stored_id = col("above")
    return (
        ids.filter(
            prev_stored_id.isNotNull() & (~is_stored | (match_id > prev_stored_id + 1))
        )
        .groupBy(prev_stored_id)
        .agg(
            F.max(when(is_stored, match_id)).alias("above"),
            count_if(~is_stored).alias("n_requested"),
        )
        .filter(next_stored_id.isNotNull())
        .select(
            (prev_stored_id + 1).alias("gap_start"),
            (next_stored_id - 1).alias("gap_end"),
            (next_stored_id - prev_stored_id - 1).alias("n_missing"),
            "n_requested",
        )
    )


def summarize_fetch_attempts(validated: DataFrame) -> DataFrame:
    """For each ``match_id``, return the attempt count, whether any attempt was valid, and the latest result."""
    attempts = validated.select(*DELIVERY_KEY, "status", "error").distinct()
    last_attempt = F.max(struct("ingest_seq", "status", "error"))
    return attempts.groupBy("match_id").agg(
        count("*").alias("attempts"),
        bool_or(is_valid_delivery()).alias("delivered"),
        last_attempt["ingest_seq"].alias("last_seq"),
        last_attempt["status"].alias("last_status"),
        last_attempt["error"].alias("last_error"),
    )


def refetch_worklist(validated: DataFrame, match_heroes: DataFrame) -> DataFrame:
    """Return requested matches that are not stored and have no valid delivery, with their latest failure."""
    failed = (
        summarize_fetch_attempts(validated).filter(~col("delivered")).drop("delivered")
    )
    return failed.join(
        match_heroes.select("match_id").distinct(), "match_id", "left_anti"
    )


def get_first_clean_deliveries(validated: DataFrame) -> DataFrame:
    """Return the ten hero rows, with ``ingest_seq``, of each match's first valid delivery with no duplicate heroes."""
    clean = validated.filter(
        is_valid_delivery() & (size(array_distinct("heroes")) == 2 * TEAM_SIZE)
    )
    earliest = min_by(
        struct("ingest_seq", "status", "radiant_win", "heroes"), "ingest_seq"
    )
    first_deliveries = (
        clean.groupBy("match_id")
        .agg(earliest.alias("first"))
        .select("match_id", "first.*")
    )
    return flatten_matches(first_deliveries).drop("slot")


def find_conflicting_deliveries(validated: DataFrame) -> DataFrame:
    """Return the matches whose valid deliveries disagree on the teams or the outcome."""
    sides = (F.slice("heroes", start, TEAM_SIZE) for start in (1, TEAM_SIZE + 1))
    radiant_win = col("radiant_win")
    ingest_seq = col("ingest_seq")
    lineups = materialize(
        validated.filter(is_valid_delivery())
        .select(
            *DELIVERY_KEY, radiant_win, array(*map(hero_set, sides)).alias("lineup")
        )
        .distinct()
        .groupBy("match_id", "lineup")
        .agg(
            count("*").alias("deliveries_of_lineup"),
            F.min(when(radiant_win, ingest_seq)).alias("first_won"),
            F.min(when(~radiant_win, ingest_seq)).alias("first_lost"),
        )
        .drop("lineup")
    )
    first_seq_cols = ["first_won", "first_lost"]
    per_match = lineups.groupBy("match_id").agg(
        F.sum("deliveries_of_lineup").alias("deliveries"),
        count("*").alias("n_lineups"),
        sum((count(seq_col) > 0).cast("long") for seq_col in first_seq_cols).alias(
            "n_outcomes"
        ),
        F.min(least(*first_seq_cols)).alias("first_seq"),
    )
    conflicts = per_match.filter((col("n_lineups") > 1) | (col("n_outcomes") > 1))
    return (
        salted_join(lineups, conflicts, ["match_id"])
        .groupBy("match_id", "deliveries", "n_lineups", "n_outcomes")
        .agg(
            F.min(
                least(*(nullif(seq_col, "first_seq") for seq_col in first_seq_cols))
            ).alias("first_conflict_seq")
        )
    )


def compute_match_age_quantiles(parsed: DataFrame) -> DataFrame:
    """Summarize match age in seconds at fetch time per UTC day: exact min and max, and approximate quantiles."""
    fetch_time = unix_seconds("fetched_at")
    age = try_subtract(fetch_time, "start_time")
    ages = (
        parsed.filter(isnull("error") & isnotnull("start_time"))
        .select(
            *DELIVERY_KEY, utc_date(fetch_time).alias("fetch_day"), age.alias("age")
        )
        .distinct()
    )
    quantiles = percentile_approx("age", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return ages.groupBy("fetch_day").agg(
        count("*").alias("deliveries"),
        F.min("age").alias("min_age"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(["p10", "p50", "p90"])
        ),
        F.max("age").alias("max_age"),
    )
