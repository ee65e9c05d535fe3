"""Build drafts from prompt input events. Events are ordered by ``seq``, and duplicate rows count once.

At the *counter prompt* a user enters enemies by slug, and the list resets after every fifth enemy.
At the *pick prompt* a user enters allies and enemies, and both lists are append-only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    lit,
    lower,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from draftlens.functions.columns import floor_div
from draftlens.functions.heroes import TEAM_SIZE
from draftlens.scaling.running import (
    running_list,
    running_set,
    running_sum,
    scan_slices,
    slice_groups,
    with_running_aggregates,
)

LINE_KEY = ["session_id", "seq"]

ALLY = "ally"
ENEMY = "enemy"
NOOP = "noop"
SKIP = "skip"
ROLE_BY_LIST_COLUMN = {"enemies": ENEMY, "allies": ALLY}


def recognise_enemies(
    events: DataFrame, known_heroes: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return ``(session_id, seq, hero, *extra_cols)``, with a null ``hero`` unless the token equals a known hero."""
    return (
        events.join(known_heroes, col("token") == col("hero"), "left")
        .select(*LINE_KEY, "hero", *extra_cols)
        .distinct()
    )


def enemy_rounds(events: DataFrame, skipped_rounds: Column | None = None) -> DataFrame:
    """Add the ``round`` and its ordered running list of ``enemies`` to the output of ``recognise_enemies``.

    To resume sessions whose completed rounds are not in ``events``, set ``skipped_rounds`` to the
    number of those rounds on each session's first event, and to 0 on the others.
    """
    hero_flag = isnotnull("hero").cast("long")
    increment = (
        hero_flag if skipped_rounds is None else hero_flag + TEAM_SIZE * skipped_rounds
    )
    sliced = slice_groups(events, ["session_id"], ["seq"])
    with_rounds = scan_slices(
        sliced, ["session_id"], ["seq"], {"seen": running_sum(increment)}
    )
    with_rounds = with_rounds.withColumn(
        "round", floor_div(col("seen") - hero_flag, TEAM_SIZE)
    )
    with_enemies = scan_slices(
        with_rounds,
        ["session_id", "round"],
        ["seq"],
        {"enemies": running_list(col("hero"))},
    )
    return with_enemies.select(*events.columns, "round", "enemies")


def classify_picks(
    events: DataFrame,
    known_heroes: DataFrame,
    minus_is_enemy: bool = False,
    *extra_cols: str,
) -> DataFrame:
    """Parse pick-prompt events into ``(session_id, seq, role, hero, *extra_cols)``. Tokens are lowercased, not trimmed.

    ================================  =======  ======================================
    token                             role     hero
    ================================  =======  ======================================
    null or empty                     skip
    ``name`` or ``+name``, if known   ally     the name
    any other ``+...`` or ``-...``    noop
    anything else, such as ``!name``  enemy    the token without its first character
    ================================  =======  ======================================

    With ``minus_is_enemy``, ``-name`` is an enemy if the name is known.
    """
    token = col("token")
    token_suffix = substr("token", lit(2))
    has_minus = token.startswith("-")
    has_sign = has_minus | token.startswith("+")
    is_known = isnotnull("hero")
    role = (
        when(token.isNull() | (token == ""), SKIP)
        .when(is_known & ~has_minus, ALLY)
        .when(is_known & lit(minus_is_enemy), ENEMY)
        .when(has_sign, NOOP)
        .otherwise(ENEMY)
    )
    hero = when(col("role") == ALLY, col("hero")).when(
        col("role") == ENEMY, token_suffix
    )
    return (
        events.select(*LINE_KEY, lower("token").alias("token"), *extra_cols)
        .join(
            known_heroes,
            when(has_sign, token_suffix).otherwise(token) == col("hero"),
            "left",
        )
        .withColumn("role", role)
        .select(*LINE_KEY, "role", hero.alias("hero"), *extra_cols)
        .distinct()
    )


def draft_states(classified_events: DataFrame) -> DataFrame:
    """Return the running ``enemies`` and ``allies`` lists at every event that triggers a ranking."""
    return (
        with_pick_lists(classified_events)
        .filter(has_picks())
        .select(*LINE_KEY, *ROLE_BY_LIST_COLUMN)
    )


def with_pick_lists(classified_events: DataFrame) -> DataFrame:
    """Drop skip events and add the running ``enemies`` and ``allies`` lists, in input order."""
    list_aggs = {
        name: running_list(hero_in_role(role))
        for name, role in ROLE_BY_LIST_COLUMN.items()
    }
    return with_running_aggregates(
        classified_events.filter(col("role") != SKIP),
        ["session_id"],
        ["seq"],
        list_aggs,
    )


def get_effective_picks(
    classified_events: DataFrame, known_heroes: DataFrame
) -> DataFrame:
    """Drop skip events and set ``hero`` to null for unknown enemies, which cannot appear in any match."""
    picks = classified_events.filter(col("role") != SKIP).withColumnRenamed(
        "hero", "typed"
    )
    return picks.join(known_heroes, col("typed") == col("hero"), "left").drop("typed")


def build_draft_sets(
    classified_events: DataFrame, known_heroes: DataFrame
) -> DataFrame:
    """Like ``draft_states``, but without duplicates and unknown names, which cannot affect a ranking.

    The sets are bounded by the size of the hero pool, so the cost stays linear in the session length.
    """
    return (
        with_pick_sets(get_effective_picks(classified_events, known_heroes))
        .filter(has_picks())
        .select(*LINE_KEY, *ROLE_BY_LIST_COLUMN)
    )


def with_pick_sets(picks: DataFrame) -> DataFrame:
    """Add the running ``enemies`` and ``allies`` sets to the output of ``get_effective_picks``."""
    set_aggs = {
        name: running_set(hero_in_role(role))
        for name, role in ROLE_BY_LIST_COLUMN.items()
    }
    return with_running_aggregates(picks, ["session_id"], ["seq"], set_aggs)


def get_final_drafts(classified_events: DataFrame) -> DataFrame:
    """Return ``(session_id, last_seq, enemies, allies)`` as of each session's last pick."""

    def collect_ordered_heroes(role: str) -> Column:
        return sort_array(
            collect_list(when(col("role") == role, struct("seq", "hero")))
        )["hero"]

    picks = classified_events.filter(col("role").isin(ALLY, ENEMY))
    list_aggs = (
        collect_ordered_heroes(role).alias(name)
        for name, role in ROLE_BY_LIST_COLUMN.items()
    )
    return picks.groupBy("session_id").agg(F.max("seq").alias("last_seq"), *list_aggs)


def hero_in_role(role: str) -> Column:
    """Return a classified event's hero if the event has the given role, otherwise null."""
    return when(col("role") == role, col("hero"))


def has_picks() -> Column:
    """Check whether either list is non-empty. Events before the first pick do not trigger a ranking."""
    return size("enemies") + size("allies") > 0
