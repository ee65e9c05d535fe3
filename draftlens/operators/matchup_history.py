"""Version history of matchup advantages and point-in-time counter rankings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_contains,
    array_max,
    array_min,
    arrays_zip,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from draftlens.functions.columns import floor_div
from draftlens.functions.heroes import hero_set
from draftlens.functions.points import (
    MAX_TYPICAL_POINTS,
    UNITS_PER_POINT,
    to_points,
    to_units,
    to_wide_units,
)
from draftlens.operators import matrices, snapshots
from draftlens.operators.matchups import PAIR_KEY, explode_page_rows, parse_pages
from draftlens.operators.rankings import collect_ranking, explode_ranking
from draftlens.scaling.joins import salted_join
from draftlens.scaling.running import (
    WindowFrame,
    running_max,
    running_min,
    running_sum,
    scan_slices,
    slice_groups,
    with_running_aggregates,
)
from draftlens.scaling.workspace import (
    materialize,
    materialize_with_metrics,
    get_partition_count,
)

# Maximum number of heroes for which a task keeps the full pairwise advantage matrix in memory.
SNAPSHOT_HEROES = 1_024

# Target number of pages and drafts per time slice, small enough to sort its rankings in memory.
EVENTS_PER_SLICE = 25_000

_PAIR_VALUES_SCHEMA = (
    "slice INT, name STRING, other STRING, fetch_seq BIGINT, units BIGINT"
)
_RANKING_FIELD = "ranking ARRAY<STRUCT<name: STRING, s_adv: DOUBLE>>"

# Serialize these modules with each task so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(matrices)
cloudpickle.register_pickle_by_value(snapshots)


def matchup_history(pages: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each advantage, merging consecutive equal readings into one version.

    A version is valid from ``from_seq`` until ``to_seq``, which is null for the current version.
    """
    readings = (
        explode_page_rows(parse_pages(pages))
        .filter(isnotnull("adv"))
        .groupBy(*PAIR_KEY, "fetch_seq")
        .agg(max_by("adv", "row_pos").alias("adv"))
    )
    order_by = ["fetch_seq"]
    preceding_aggs = {
        "previous": running_max(struct("fetch_seq", "adv")),
        "nth": running_sum(lit(1)),
    }
    readings = scan_slices(
        slice_groups(readings, PAIR_KEY, order_by),
        PAIR_KEY,
        order_by,
        preceding_aggs,
        WindowFrame.EARLIER,
    )

    is_new_version = ~col("adv").eqNullSafe(col("previous.adv"))
    following_aggs = {
        "to_seq": running_min(when(is_new_version, col("fetch_seq"))),
        "to_nth": running_min(when(is_new_version, col("nth"))),
        "later": running_sum(lit(1)),
    }
    return (
        scan_slices(readings, PAIR_KEY, order_by, following_aggs, WindowFrame.LATER)
        .filter(is_new_version)
        .select(
            *PAIR_KEY,
            col("fetch_seq").alias("from_seq"),
            "to_seq",
            "adv",
            coalesce(col("to_nth") - col("nth"), col("later") + 1).alias("readings"),
        )
    )


def rank_counters_as_of_request(
    matchups: DataFrame, pages: DataFrame, drafts: DataFrame, top: int = 5
) -> DataFrame:
    """Return each draft's top counters using the advantages known as of its ``requested_at``."""
    fetches = parse_pages(pages.select("name", "fetch_seq", "html", "fetched_at"))
    ranked = rank_counters_as_of(
        matchups,
        fetches,
        drafts.withColumnRenamed("requested_at", "at"),
        ["draft_id"],
        max(top, 1),
    )
    return ranked.filter(col("pos") <= top)


def rank_counters_as_of(
    matchups: DataFrame,
    fetches: DataFrame,
    drafts: DataFrame,
    key: Sequence[str],
    top: int | None = None,
) -> DataFrame:
    """Explode the result of ``add_counter_rankings_as_of`` into rows of ``key`` plus ``(pos, name, s_adv)``."""
    drafts = drafts.select(*dict.fromkeys([*key, "enemies", "at"]))
    return explode_ranking(
        add_counter_rankings_as_of(matchups, fetches, drafts, key, top), key
    )


def add_counter_rankings_as_of(
    matchups: DataFrame,
    fetches: DataFrame,
    drafts: DataFrame,
    key: Sequence[str],
    top: int | None = None,
) -> DataFrame:
    """Add a ``ranking`` column to each draft, based on the parsed pages fetched up to its ``at`` timestamp.

    Drafts must be unique by ``key``. The ranking is an array of ``(name, s_adv)``, best first, or null if there
    are no counters. Conflicts between ``matchups`` and the pages are resolved as in ``upsert_matchups``.
    Falls back to a slower range join for very large hero pools or advantage values.
    """
    stored_pages = (
        matchups.unionByName(
            fetches.select("fetch_seq").limit(0), allowMissingColumns=True
        )
        .groupBy("name", "fetch_seq")
        .agg(sort_array(collect_list(struct("other", "adv"))).alias("rows"))
    )
    rows = arrays_zip(col("rows.other").alias("other"), col("rows.adv").alias("adv"))
    pages = fetches.select(
        "name", "fetch_seq", rows.alias("rows"), col("fetched_at").alias("at")
    )
    requests = drafts.select(
        struct(*drafts.columns).alias("draft"),
        hero_set("enemies").alias("enemies"),
        "at",
    )
    events = pages.unionByName(stored_pages, allowMissingColumns=True).unionByName(
        requests, allowMissingColumns=True
    )
    max_abs_adv = F.max(greatest(array_max("rows.adv"), -array_min("rows.adv")))
    events, metrics = materialize_with_metrics(
        events, events=F.count("*"), largest=max_abs_adv
    )

    heroes = (
        _get_relevant_heroes(events)
        .orderBy("hero")
        .limit(SNAPSHOT_HEROES + 1)
        .collect()
    )
    if 0 < len(heroes) <= SNAPSHOT_HEROES and metrics["largest"] <= MAX_TYPICAL_POINTS:
        return _rank_by_time_slice(
            events, metrics["events"], pa.array([hero for (hero,) in heroes]), key, top
        )
    ranked = _rank_by_range_join(matchups, fetches, drafts, key)
    rankings = collect_ranking(
        ranked, key, [col("pos"), struct("name", "s_adv").alias("counter")], top
    )
    return drafts.join(
        rankings.withColumn("ranking", col("ranking.counter")), list(key), "left"
    )


def _get_relevant_heroes(events: DataFrame) -> DataFrame:
    """Return every ``hero`` that has a page, or is both an opponent on a page and an enemy in a draft."""

    def has_role(role: str) -> Column:
        return bool_or(col("role") == role)

    hero_lists = events.select(
        array("name").alias("page"), col("rows.other").alias("opponents"), "enemies"
    )
    hero_roles = hero_lists.unpivot([], hero_lists.columns, "role", "heroes").select(
        "role", explode("heroes").alias("hero")
    )
    is_relevant = has_role("page") | (has_role("opponents") & has_role("enemies"))
    return (
        hero_roles.dropna()
        .groupBy("hero")
        .agg(is_relevant.alias("in_play"))
        .filter("in_play")
        .select("hero")
    )


def _rank_by_time_slice(
    events: DataFrame, count: int, heroes: pa.Array, key: Sequence[str], top: int | None
) -> DataFrame:
    """Range-partition events into time slices of similar size, and rank each slice's drafts in one task.

    Each task starts from a snapshot of the advantages known before its slice, then processes pages and drafts
    in time order. Drafts with the same timestamp may span several slices. This avoids creating a row per
    draft and hero, and avoids shuffling the rankings.
    """
    num_slices = max(
        math.ceil(count / EVENTS_PER_SLICE),
        events.sparkSession.sparkContext.defaultParallelism,
    )
    rows = transform(
        "rows",
        lambda row: struct(
            row["other"].alias("other"), to_units(row["adv"]).alias("units")
        ),
    )
    order_by = [asc_nulls_first("at"), "is_request"]
    sliced_events = (
        events.withColumn("is_request", isnotnull("draft"))
        .repartitionByRange(
            num_slices,
            *order_by,
            "fetch_seq",
            "name",
            *(col("draft")[column] for column in key),
        )
        .withColumns({"slice": spark_partition_id(), "rows": rows})
    )
    sliced_events, metrics = materialize_with_metrics(
        sliced_events, last=F.max("slice")
    )
    rank_partition = partial(
        snapshots.rank_requests, heroes=heroes, top=top, units_per_point=UNITS_PER_POINT
    )
    return (
        sliced_events.unionByName(
            _build_carry_forward_pages(sliced_events, metrics["last"], heroes),
            allowMissingColumns=True,
        )
        .repartitionById(metrics["last"] + 1, "slice")
        .sortWithinPartitions(*order_by)
        .mapInArrow(
            rank_partition,
            StructType([events.schema["draft"], *StructType.fromDDL(_RANKING_FIELD)]),
        )
        .select("draft.*", "ranking")
    )


def _build_carry_forward_pages(
    sliced_events: DataFrame, last_slice: int, heroes: pa.Array
) -> DataFrame:
    """Build pages without timestamps that seed each slice with every pair's latest value from earlier slices."""
    pages = sliced_events.filter(~col("is_request") & (col("slice") < last_slice))
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("slice")
    target_slices = sequence(
        col("slice") + 1, lead("slice", 1, last_slice).over(pair_window)
    )
    return (
        pages.select("slice", "name", "fetch_seq", "rows")
        .mapInArrow(
            partial(snapshots.newest_values, heroes=heroes), _PAIR_VALUES_SCHEMA
        )
        .select(
            *PAIR_KEY,
            F.max(struct("fetch_seq", "units")).over(pair_window).alias("known"),
            target_slices.alias("reaches"),
        )
        .select(*PAIR_KEY, "known.*", explode("reaches").alias("slice"))
        .groupBy("slice", "name", "fetch_seq")
        .agg(collect_list(struct("other", "units")).alias("rows"))
        .withColumn("is_request", lit(False))
    )


def _rank_by_range_join(
    matchups: DataFrame, fetches: DataFrame, drafts: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``key`` plus ``(pos, name, s_adv)``, with no limit on hero count or advantage magnitude.

    ``tick`` is a logical clock that counts the pages fetched so far; ``matchups`` is tick 0. Each value is
    valid for an interval of ticks. Ticks are bucketed into epochs so that the range join of drafts to
    intervals runs as an equi-join, matching each draft to about two values per pair regardless of history
    length. All values against one enemy are shuffled as one row and exploded only in the task that ranks the draft.
    """
    timeline = _build_timeline(fetches, drafts, key)
    readings = explode_page_rows(
        timeline.filter(~col("is_request")).select("name", "fetch_seq", "rows", "tick")
    )
    values = (
        readings.filter(isnotnull("adv"))
        .groupBy(*PAIR_KEY, "tick", "fetch_seq")
        .agg(max_by("adv", "row_pos").alias("adv"))
        .unionByName(matchups.withColumn("tick", lit(0)), allowMissingColumns=True)
        .select(*PAIR_KEY, "tick", "fetch_seq", "adv")
    )
    values = slice_groups(values, PAIR_KEY, ["tick"])
    stats = values.agg(
        F.count("*"),
        approx_count_distinct(xxhash64(*PAIR_KEY)),
        F.max("tick"),
        F.max(F.abs("adv")),
    )
    value_count, pair_count, last_tick, max_abs_adv = (
        stat or 0 for stat in stats.first()
    )
    # Each pair is replicated into every epoch. This epoch length yields about as many replicas as values.
    ticks_per_epoch = max(1, math.ceil(last_tick * pair_count / max(value_count, 1)))
    epochs = sequence(
        floor_div(col("first"), ticks_per_epoch),
        floor_div(col("last"), ticks_per_epoch),
    )
    score = (to_units if max_abs_adv <= MAX_TYPICAL_POINTS else to_wide_units)(
        col("adv")
    )
    intervals = (
        _build_validity_intervals(values, last_tick)
        .withColumn("score", score)
        .withColumn("epoch", explode(epochs))
    )
    intervals_by_opponent = intervals.groupBy("other", "epoch").agg(
        collect_list(struct("name", "score", "first", "last"))
    )

    tick = least("tick", lit(last_tick))
    draft_enemies = timeline.filter("is_request").select(
        *key,
        "enemies",
        "tick",
        floor_div(tick, ticks_per_epoch).alias("epoch"),
        explode("enemies").alias("other"),
    )
    pos = row_number().over(Window.partitionBy(*key).orderBy(desc("score"), "name"))

    def applies_to_draft(interval: Column) -> Column:
        return tick.between(interval["first"], interval["last"]) & ~array_contains(
            "enemies", interval["name"]
        )

    return (
        salted_join(
            draft_enemies,
            intervals_by_opponent.toDF("other", "epoch", "spans"),
            ["other", "epoch"],
        )
        .select(*key, F.filter("spans", applies_to_draft).alias("known"))
        .select(*key, "known.name", "known.score")
        .repartition(get_partition_count(drafts.sparkSession), *key)
        .select(*key, inline(arrays_zip("name", "score")))
        .groupBy(*key, "name")
        .agg(F.sum("score").alias("score"))
        .withColumn("pos", pos)
        .select(
            *key,
            col("pos").cast("long"),
            "name",
            to_points(col("score")).alias("s_adv"),
        )
    )


def _build_timeline(
    fetches: DataFrame, drafts: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Union parsed pages and drafts, and add ``tick``, the running count of pages fetched up to each event."""
    fetches = fetches.select(
        "name", "fetch_seq", "rows", col("fetched_at").alias("at")
    ).distinct()
    requests = drafts.select(*key, hero_set("enemies").alias("enemies"), "at")
    events = fetches.unionByName(requests, allowMissingColumns=True).withColumn(
        "is_request", isnull("rows")
    )
    order_by = ["at", "is_request", "fetch_seq", "name", *key]
    return materialize(
        with_running_aggregates(
            events,
            [],
            order_by,
            {"tick": running_sum((~col("is_request")).cast("int"))},
        )
    )


def _build_validity_intervals(values: DataFrame, last_tick: int) -> DataFrame:
    """Return each pair's inclusive tick intervals ``first..last``, with the latest value known in each."""
    latest_values = scan_slices(
        values, PAIR_KEY, ["tick"], {"known": running_max(struct("fetch_seq", "adv"))}
    )
    intervals = scan_slices(
        latest_values,
        PAIR_KEY,
        ["tick"],
        {"next_tick": running_min(col("tick"))},
        WindowFrame.LATER,
    )
    return intervals.select(
        *PAIR_KEY,
        "known.adv",
        col("tick").alias("first"),
        coalesce(col("next_tick") - 1, lit(last_tick)).alias("last"),
    )
