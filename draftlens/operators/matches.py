"""Operators on stored matches: select rows to insert, generate ids to fetch, and group heroes into teams."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    lower,
    min_by,
    sort_array,
    struct,
    try_add,
    try_subtract,
    when,
)

from draftlens.functions.heroes import TEAM_SIZE, is_win
from draftlens.operators.deliveries import LoadDirection
from draftlens.scaling.joins import prefilter_by_ids
from draftlens.scaling.workspace import repartition_small_scan

MATCH_HERO_COLUMNS = ["match_id", "radiant_win", "hero", "radiant_team"]


def append_matches(
    existing: DataFrame | None, incoming: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the rows to append: the earliest delivered row for each ``(match_id, hero)`` not already stored.

    Deduplication is per row, so a redelivery with one different hero adds an eleventh row.
    Only stored rows with incoming ids are read; pass ``existing=None`` if there can be no overlap.
    ``incoming`` is read more than once, and ``extra_cols`` are taken from the retained row.
    """
    key_cols = ["match_id", "hero"]
    incoming = incoming.dropna(subset=MATCH_HERO_COLUMNS)
    value_cols = ["radiant_win", "radiant_team", *extra_cols]
    new_rows = incoming.groupBy(*key_cols).agg(
        *(min_by(name, "ingest_seq").alias(name) for name in value_cols)
    )
    if existing is not None:
        new_rows = new_rows.join(
            prefilter_by_ids(existing.select(*key_cols), incoming, "match_id"),
            key_cols,
            "left_anti",
        )
    return new_rows.select(*MATCH_HERO_COLUMNS, *extra_cols)


def match_id_bounds(match_heroes: DataFrame) -> DataFrame:
    """Return one row with the ``oldest`` and ``newest`` stored id, both null for an empty table."""
    return match_heroes.agg(
        F.min("match_id").alias("oldest"), F.max("match_id").alias("newest")
    )


def get_resume_points(
    match_heroes: DataFrame, seed_id: int | None = None
) -> tuple[int | None, int | None]:
    """Collect ``match_id_bounds`` for use in predicate pushdown. Both are ``seed_id`` for an empty table."""
    min_id, max_id = match_id_bounds(match_heroes).first()
    return (seed_id, seed_id) if min_id is None else (min_id, max_id)


def next_match_ids(
    match_heroes: DataFrame,
    n: int,
    directions: Iterable[LoadDirection | str] = tuple(LoadDirection),
    seed_id: int | None = None,
) -> DataFrame:
    """Generate the next ``n`` ids to fetch beyond the stored range in each direction, dropping negative ids.

    An empty table has no range and yields no rows unless ``seed_id`` is given to use as both bounds.
    """
    min_id, max_id = get_resume_points(match_heroes, seed_id)
    step = col("id")
    id_by_direction = {
        LoadDirection.NEWER: try_add(lit(max_id).cast("long"), step),
        LoadDirection.OLDER: try_subtract(lit(min_id).cast("long"), step),
    }
    requests = [
        struct(
            lit(direction.value).alias("direction"),
            step.alias("step"),
            id_by_direction[direction].alias("match_id"),
        )
        for direction in map(LoadDirection, directions)
    ]
    steps = match_heroes.sparkSession.range(1, n + 1)
    return steps.select(inline(array(*requests))).filter(col("match_id") >= 0)


def distinct_heroes(match_heroes: DataFrame) -> DataFrame:
    """Return the distinct stored names, lowercased. Names that differ only in case yield duplicate rows."""
    return match_heroes.select("hero").distinct().select(lower("hero").alias("hero"))


def find_malformed_matches(match_heroes: DataFrame) -> DataFrame:
    """Return matches with wrong team sizes or conflicting outcomes, with row counts per side and ``mixed_outcome``."""
    match_stats = match_heroes.groupBy("match_id").agg(
        count_if("radiant_team").alias("n_radiant"),
        count_if(~col("radiant_team")).alias("n_dire"),
        (F.min("radiant_win") != F.max("radiant_win")).alias("mixed_outcome"),
    )
    return match_stats.filter(
        (col("n_radiant") != TEAM_SIZE)
        | (col("n_dire") != TEAM_SIZE)
        | col("mixed_outcome")
    )


def get_complete_matches(
    match_heroes: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return ``(match_id, radiant_win, radiant, dire)`` for matches with five heroes per side and one outcome.

    Both teams are sorted arrays. Eleven rows are enough to reject a match, so each task emits at most that
    many per id, and a skewed id inflates neither the single shuffle nor the collected list.
    This requires each task to sort its entire input split. If there are no skewed ids, pass ``num_partitions``
    to repartition first and sort only after the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy("match_id").orderBy("radiant_team")
    )
    partitioned = (
        match_heroes.repartition(num_partitions, "match_id")
        if num_partitions
        else repartition_small_scan(match_heroes, "match_id")
    )
    players = partitioned.withColumn("place", row_number)
    matches = players.filter(col("place") <= 2 * TEAM_SIZE + 1).groupBy("match_id")
    player = struct("radiant_team", "radiant_win", "hero")
    matches = matches.agg(sort_array(collect_list(player)).alias("players"))
    has_full_teams = col("players.radiant_team") == lit(
        [False] * TEAM_SIZE + [True] * TEAM_SIZE
    )
    radiant_win = array_min("players.radiant_win")
    return matches.filter(
        has_full_teams & (radiant_win == array_max("players.radiant_win"))
    ).select(
        "match_id",
        radiant_win.alias("radiant_win"),
        F.slice("players.hero", TEAM_SIZE + 1, TEAM_SIZE).alias("radiant"),
        F.slice("players.hero", 1, TEAM_SIZE).alias("dire"),
    )


def explode_teams(matches: DataFrame) -> DataFrame:
    """Explode each complete match into one ``(match_id, radiant_team, won, heroes, opponents)`` row per side."""
    is_radiant = col("radiant_team")
    return matches.withColumn("radiant_team", explode(lit([True, False]))).select(
        "match_id",
        "radiant_team",
        is_win().alias("won"),
        when(is_radiant, col("radiant")).otherwise(col("dire")).alias("heroes"),
        when(is_radiant, col("dire")).otherwise(col("radiant")).alias("opponents"),
    )
