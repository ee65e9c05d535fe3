"""Counter-pick recommendations that look beyond the next pick. Missing pairs count as an advantage of 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from draftlens.functions.columns import let
from draftlens.functions.heroes import TEAM_SIZE, hero_set
from draftlens.functions.points import to_points
from draftlens.operators.counters import build_advantage_terms
from draftlens.operators.scoring import ALWAYS_CUE, ScoreSheet, cue, cues
from draftlens.scaling.workspace import get_partition_count

AGAINST = "against"

# Number of top-ranked replies each pick is evaluated against before it can be pruned.
NUM_PROBE_REPLIES = 4


def select_safest_picks(matchups: DataFrame, drafts: DataFrame) -> DataFrame:
    """For each incomplete draft, select the ``pick`` that maximizes ``gain`` minus the best ``reply``'s ``threat``.

    The gain is a hero's advantage over the enemies. The threat is a replying hero's advantage over the
    allies and the pick; a full enemy team cannot reply.

    This is an exact minimax search with pruning. The pick with the highest gain is evaluated against every
    reply, which gives a lower bound on the best margin. Other picks are fully evaluated only if they
    reach that bound against the few strongest replies to the allies.
    """
    sheet = _build_full_score_sheet(matchups)
    against_pick = sheet.vectors().select("cue", col("vector").alias("against_pick"))

    def with_pick(df: DataFrame, rank_key: Column) -> DataFrame:
        df = sheet.with_name(
            df.withColumn("picked", rank_key), sheet.number(col("picked")), "pick"
        )
        df = df.withColumns(
            {"cue": cue(AGAINST, col("pick")), "gain": sheet.score(col("picked"))}
        )
        return df.join(against_pick, "cue", "left")

    def rescore_reply(reply: Column) -> Column:
        """Return a reply's rank key after adding its advantage over the pick, or null for the pick itself."""
        hero_index = sheet.number(reply)
        threat = sheet.score(reply) + coalesce(get("against_pick", hero_index), lit(0))
        return when(
            hero_index != sheet.number(col("picked")),
            sheet.standing(threat, hero_index),
        )

    def compute_margin(best_reply: Column) -> Column:
        return col("gain") - coalesce(sheet.score(best_reply), lit(0))

    rankings = _rank_picks_and_replies(sheet, _filter_incomplete_drafts(drafts))
    lower_bound = compute_margin(array_min(transform("replies", rescore_reply)))
    rankings = with_pick(rankings, get("picks", 0)).select(
        *rankings.columns, lower_bound.alias("assured")
    )

    best_probe_reply = least(
        *(rescore_reply(get("replies", index)) for index in range(NUM_PROBE_REPLIES))
    )
    candidates = with_pick(rankings, explode("picks")).filter(
        compute_margin(best_probe_reply) >= col("assured")
    )
    best_reply = col("strongest")
    sort_key = struct(
        -compute_margin(best_reply),
        sheet.number(col("picked")).alias("number"),
        "gain",
        best_reply,
    )
    best_picks = (
        candidates.withColumn("replied", explode_outer("replies"))
        .groupBy("draft_id", "picked", "gain")
        .agg(F.min(rescore_reply(col("replied"))).alias("strongest"))
        .groupBy("draft_id")
        .agg(F.min(sort_key).alias("best"))
        .select("draft_id", "best.*")
    )
    named_picks = sheet.with_name(
        sheet.with_name(best_picks, col("number"), "pick"),
        sheet.number(best_reply),
        "reply",
    )
    gain = to_points(col("gain"))
    threat = to_points(col("gain") - compute_margin(best_reply))
    return named_picks.select(
        "draft_id", "pick", gain.alias("gain"), "reply", threat.alias("threat")
    )


def _rank_picks_and_replies(sheet: ScoreSheet, drafts: DataFrame) -> DataFrame:
    """Rank each draft's available heroes as ``picks`` against the enemies and as ``replies`` against the allies."""
    is_reply = col("is_reply")
    turns = drafts.withColumn("is_reply", explode(lit([False, True])))
    turns = turns.filter(~is_reply | (size("enemies") < TEAM_SIZE))
    opponents = when(is_reply, col("allies")).otherwise(col("enemies"))
    features = array_append(cues(AGAINST, opponents), ALWAYS_CUE)
    return (
        sheet.rankings(
            turns, ["draft_id", "is_reply"], features, concat("enemies", "allies")
        )
        .repartition(get_partition_count(drafts.sparkSession), "draft_id")
        .groupBy("draft_id")
        .agg(
            F.max(when(~is_reply, col("ranking"))).alias("picks"),
            F.max(when(is_reply, col("ranking"))).alias("replies"),
        )
    )


def build_greedy_teams(matchups: DataFrame, drafts: DataFrame) -> DataFrame:
    """Greedily complete each draft's team, adding the hero that increases its coverage (``cover``) most at each step.

    Coverage is the sum, over the enemies, of the best positive advantage any team member has against
    that enemy. Every step produces a row, even if coverage does not increase.
    """
    sheet = _build_full_score_sheet(matchups)
    cue_lists = {
        "vectors": array_append(cues(AGAINST, "enemies"), ALWAYS_CUE),
        "enemies": "enemies",
        "allies": "allies",
    }
    cue_map = map_from_arrays(lit(list(cue_lists)), array(*cue_lists.values()))

    def collect_values(list_name: str, value_col: str) -> Column:
        return collect_list(when(col("list") == list_name, col(value_col))).alias(
            list_name
        )

    steps = (
        _filter_incomplete_drafts(drafts)
        .filter(size("enemies") > 0)
        .repartition(get_partition_count(drafts.sparkSession), "draft_id")
        .select(
            "draft_id",
            (TEAM_SIZE - size("allies")).alias("places"),
            explode(cue_map).alias("list", "cues"),
        )
        .withColumn("cue", explode("cues"))
        .join(sheet.vectors(), "cue")
        .groupBy("draft_id", "places")
        .agg(
            collect_values("vectors", "vector"),
            collect_values("enemies", "number"),
            collect_values("allies", "number"),
        )
        .select(
            "draft_id", posexplode(_select_greedy_picks(sheet)).alias("index", "added")
        )
    )
    hero_index = sheet.number(col("added"))
    coverage = sheet.score(col("added"))
    return sheet.with_name(steps, hero_index, "name").select(
        "draft_id",
        (col("index") + 1).cast("long").alias("step"),
        "name",
        to_points(coverage).alias("cover"),
    )


def _select_greedy_picks(sheet: ScoreSheet) -> Column:
    """Return one rank key per step, encoding the added hero and the team's resulting coverage."""
    array_type = f"array<{sheet.score_type}>"

    def select_next_pick(team: Column) -> Column:
        def add_enemy_coverage(acc: Column, advantages: Column) -> Column:
            team_best = greatest(
                array_max(transform(team, lambda member: advantages[member])), lit(0)
            )
            return let(
                team_best,
                lambda best: zip_with(
                    acc, advantages, lambda total, adv: total + greatest(adv, best)
                ),
            )

        def to_rank_key(coverage: Column, hero_index: Column) -> Column:
            is_picked = array_contains(team, hero_index) | array_contains(
                "enemies", hero_index
            )
            return when(~is_picked, sheet.standing(coverage, hero_index))

        zeros = transform(col("vectors")[0], lambda _: lit(0)).cast(array_type)
        return array_min(
            transform(aggregate("vectors", zeros, add_enemy_coverage), to_rank_key)
        )

    def append_next_pick(picks: Column, _: Column) -> Column:
        team = concat(
            "allies", transform(picks, lambda rank_key: sheet.number(rank_key))
        )
        return array_compact(array_append(picks, let(team, select_next_pick))).cast(
            array_type
        )

    return aggregate(
        sequence(lit(1), "places"), array().cast(array_type), append_next_pick
    )


def _build_full_score_sheet(matchups: DataFrame) -> ScoreSheet:
    """Build a score sheet in which ``ALWAYS_CUE`` makes every hero a candidate with a base score of 0."""
    advantage_terms = build_advantage_terms(matchups).withColumn(
        "cue", cue(AGAINST, col("cue"))
    )
    return ScoreSheet(
        advantage_terms.union(matchups.select(lit(ALWAYS_CUE), "name", lit(0)))
    )


def _filter_incomplete_drafts(drafts: DataFrame) -> DataFrame:
    normalized = drafts.select(
        "draft_id",
        hero_set("enemies").alias("enemies"),
        hero_set("allies").alias("allies"),
    )
    return normalized.filter(size("allies") < TEAM_SIZE)
