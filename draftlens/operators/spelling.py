"""Autocomplete and spelling suggestions for hero names, both implemented as equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    least,
    left,
    levenshtein,
    lit,
    lower,
    row_number,
    sequence,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
)

from draftlens.functions.columns import floor_div
from draftlens.scaling.joins import materialize_lookup, broadcast_if_small

# Candidates are indexed by prefixes up to this length; the full prefix is checked after the join.
MAX_INDEXED_LENGTH = 16

MAX_EDIT_DISTANCE = 2


def prefix_search(
    prefixes: DataFrame, candidates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``hero`` candidates that start with each distinct ``prefix``, with their sort position as ``idx``.

    Matching is literal and case-sensitive, and duplicate candidates are kept. ``by`` lists additional join keys.
    """
    prefix_lengths = sequence(lit(0), least(F.length("hero"), lit(MAX_INDEXED_LENGTH)))
    hero_prefixes = transform(prefix_lengths, lambda length: left("hero", length))
    prefix_index = materialize_lookup(
        candidates.select(*by, "hero", explode(hero_prefixes).alias("stem"))
    )
    idx = row_number().over(Window.partitionBy(*by, "prefix").orderBy("hero")) - 1
    return (
        prefixes.select(*by, "prefix")
        .distinct()
        .withColumn("stem", left("prefix", lit(MAX_INDEXED_LENGTH)))
        .join(prefix_index, [*by, "stem"])
        .filter(col("hero").startswith(col("prefix")))
        .select(*by, "prefix", idx.cast("long").alias("idx"), "hero")
    )


def suggest_hero_names(events: DataFrame, known_heroes: DataFrame) -> DataFrame:
    """Return each token not in ``known_heroes``, its usage counts, and the closest hero within edit distance 2.

    Two edits leave at least one of a name's three segments intact and shift it by at most two positions.
    Using segment hashes as blocking keys therefore finds every match without a cross join.
    """
    unmatched_events = events.filter(col("token") != "").join(
        known_heroes, col("token") == col("hero"), "left_anti"
    )
    token_counts = (
        unmatched_events.select("token", "session_id", "seq")
        .distinct()
        .groupBy("token")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("session_id").alias("n_sessions"),
        )
    )
    names = known_heroes.filter(col("hero") != "")
    segment_index = names.select(
        "hero",
        explode(_hash_segments(col("hero"), F.length("hero"), lit(0))).alias("part"),
    )

    text = col("text")
    offsets = sequence(lit(-MAX_EDIT_DISTANCE), lit(MAX_EDIT_DISTANCE))

    def hash_shifted_segments(length_delta: Column) -> Column:
        return flatten(
            transform(
                offsets,
                lambda shift: _hash_segments(
                    text, F.length(text) + length_delta, shift
                ),
            )
        )

    blocking_keys = array_distinct(flatten(transform(offsets, hash_shifted_segments)))
    distance = levenshtein(text, "hero")
    fuzzy_match = when(
        distance <= MAX_EDIT_DISTANCE,
        struct(distance.cast("long").alias("distance"), "hero"),
    )
    return (
        token_counts.withColumn("text", trim(lower("token")))
        .withColumn("part", explode(blocking_keys))
        .join(broadcast_if_small(segment_index), "part", "left")
        .groupBy(*token_counts.columns)
        .agg(F.min(fuzzy_match).alias("nearest"))
        .select(
            *token_counts.columns,
            col("nearest.hero").alias("suggestion"),
            "nearest.distance",
        )
    )


def _hash_segments(text: Column, length: Column, shift: Column) -> Column:
    """Hash the segments of ``text``, using the boundaries for a name of the given ``length`` offset by ``shift``."""
    num_segments = MAX_EDIT_DISTANCE + 1
    boundaries = [
        floor_div(length * i, num_segments).cast("int") for i in range(num_segments + 1)
    ]
    spans = zip(boundaries, boundaries[1:])
    return array(
        *(
            xxhash64(length, start, substr(text, start + shift + 1, end - start))
            for start, end in spans
        )
    )
