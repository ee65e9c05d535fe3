"""A win probability model built from hero effects, ally pair effects and enemy pair effects."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    size,
    struct,
    try_divide,
    when,
)

from draftlens.functions.heroes import TEAM_SIZE
from draftlens.functions.points import to_points, to_units
from draftlens.models.ratings import fit_ratings
from draftlens.operators.picks import normalize_drafts
from draftlens.operators.scoring import ALWAYS_CUE, ScoreSheet, cue, cues
from draftlens.operators.sessions import ALLY, ENEMY, ROLE_BY_LIST_COLUMN
from draftlens.scaling.joins import (
    QUERY_ID_COLUMN,
    compute_once_per_key,
    broadcast_if_small,
)
from draftlens.scaling.workspace import (
    materialize,
    materialize_with_metrics,
    get_partition_count,
)

SIDE, HERO = "side", "hero"
EFFECTS_SCHEMA = "kind STRING, hero STRING, other STRING, log_odds DOUBLE"

# Ridge penalties, equivalent to prior standard deviations of about 0.2 log odds per hero and 0.07 per pair.
HERO_PENALTY = 25.0
PAIR_PENALTY = 200.0
TOLERANCE = 1e-6

MAX_LOG_ODDS = 20.0


@dataclass(frozen=True)
class WinModel:
    """A logistic model stored as a table of additive ``effects`` on the log odds of winning.

    ``kind`` is "side" for playing radiant, "hero" for picking ``hero``, "ally" for picking both ``hero``
    and ``other``, and "enemy" for picking ``hero`` against ``other``. Each pair is stored once, sorted
    by name. Heroes and pairs not seen in training have no effect.
    """

    effects: DataFrame

    @classmethod
    def fit(cls, matches: DataFrame) -> WinModel:
        """Fit hero effects, then pair effects on the residuals, from materialized ``get_complete_matches`` output."""
        ratings = fit_ratings(matches, HERO_PENALTY, TOLERANCE)
        main_effects = materialize(
            ratings.select(lit(HERO), "hero", "hero", "rating")
            .union(ratings.select(lit(SIDE), lit(""), lit(""), "side_bonus").distinct())
            .toDF("kind", "hero", "other", "log_odds")
        )
        return cls(
            materialize(
                main_effects.unionByName(_fit_pair_effects(matches, main_effects))
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WinModel:
        """Load a saved model from ``path``."""
        return cls(spark.read.schema(EFFECTS_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        self.effects.write.parquet(path)

    def score(self, matches: DataFrame) -> DataFrame:
        """Add ``p_radiant`` to complete matches. Effects are summed exactly, so identical teams get identical scores."""
        scored = _with_radiant_log_odds(
            matches, self.effects, (SIDE, HERO, ALLY, ENEMY), "total"
        )
        return scored.select(
            *matches.columns, _win_probability(col("total")).alias("p_radiant")
        )

    def advise(self, drafts: DataFrame, top: int = 5) -> DataFrame:
        """Return the best next picks as ``(draft_id, pos, hero, p_win, p_gain)`` for drafts with an open ally slot.

        ``p_win`` is the win probability of the allies plus that hero against the enemies, assuming an unknown
        side and average heroes in the open slots. ``p_gain`` is how much the hero adds to that probability.
        """
        terms = self._advice_terms()

        def rank_picks(queries: DataFrame) -> DataFrame:
            queries = _with_ally_log_odds(queries, broadcast_if_small(terms))
            features = _draft_features("allies", "enemies")
            return ScoreSheet(terms).rank(
                queries,
                [QUERY_ID_COLUMN, "drafted"],
                features,
                concat(*ROLE_BY_LIST_COLUMN),
                top,
            )

        incomplete_drafts = normalize_drafts(drafts).filter(size("allies") < TEAM_SIZE)
        ranked = compute_once_per_key(
            incomplete_drafts, list(ROLE_BY_LIST_COLUMN), rank_picks, "inner"
        )
        p_before = _win_probability(col("drafted"))
        p_after = _win_probability(col("drafted") + col("score"))
        return ranked.select(
            "draft_id",
            "pos",
            col("name").alias("hero"),
            p_after.alias("p_win"),
            (p_after - p_before).alias("p_gain"),
        )

    def _advice_terms(self) -> DataFrame:
        """Build scoring terms for each hero's main effect and its interactions with each ally and enemy."""
        kind = col("kind")
        hero = col("hero")
        other = col("other")
        units = to_units(col("log_odds"))

        def build_term(feature: Column, name: Column, score: Column) -> Column:
            return struct(
                feature.alias("cue"), name.alias("name"), score.alias("score")
            )

        def build_pair_terms(role: str, reverse_score: Column) -> Column:
            return array(
                build_term(cue(role, other), hero, units),
                build_term(cue(role, hero), other, reverse_score),
            )

        terms = (
            when(kind == HERO, array(build_term(lit(ALWAYS_CUE), hero, units)))
            .when(kind == ALLY, build_pair_terms(ALLY, units))
            .when(kind == ENEMY, build_pair_terms(ENEMY, -units))
        )
        return self.effects.select(inline(terms))


def _fit_pair_effects(matches: DataFrame, main_effects: DataFrame) -> DataFrame:
    """Fit thousands of pair effects in two passes over the matches.

    A ridge-damped Newton step is computed for each pair independently. Correlated pairs, such as those
    in a recurring lineup, would jointly overshoot, so a line search then scales all the steps.
    """
    matches = materialize(
        _with_radiant_log_odds(matches, main_effects, (SIDE, HERO), "main")
    )
    p = _win_probability(col("main"))
    matches = matches.withColumns(
        {"surprise": col("radiant_win").cast("double") - p, "variance": p * (1 - p)}
    )
    newton_step = F.sum(col("sign") * col("surprise")) / (
        F.sum("variance") + PAIR_PENALTY
    )
    steps = (
        _explode_match_terms(matches, (ALLY, ENEMY))
        .groupBy("kind", "hero", "other")
        .agg(newton_step.alias("log_odds"))
    )
    steps, metrics = materialize_with_metrics(
        steps, penalty=PAIR_PENALTY * F.sum(col("log_odds") ** 2)
    )

    delta = to_points(col("moved"))
    curvature = F.sum(col("variance") * delta * delta) + metrics["penalty"]
    best_scale = try_divide(F.sum(col("surprise") * delta), curvature)
    scale = (
        _with_radiant_log_odds(matches, steps, (ALLY, ENEMY), "moved")
        .agg(best_scale)
        .first()[0]
    )
    return steps.withColumn("log_odds", col("log_odds") * (scale or 0.0))


def _with_radiant_log_odds(
    matches: DataFrame, effects: DataFrame, kinds: tuple[str, ...], output_col: str
) -> DataFrame:
    """Add radiant's log odds, summed over effects of the given ``kinds``, in fixed-point units."""
    effect_units = broadcast_if_small(
        effects.withColumn("log_odds", to_units(col("log_odds")))
    )
    matches = matches.repartition(get_partition_count(matches.sparkSession), "match_id")
    totals = (
        _explode_match_terms(matches, kinds)
        .join(effect_units, ["kind", "hero", "other"], "left")
        .groupBy("match_id")
        .agg(coalesce(F.sum(col("sign") * col("log_odds")), lit(0)).alias(output_col))
    )
    return matches.join(totals.hint("merge"), "match_id")


def _draft_features(team_col: str, opponents_col: str) -> Column:
    """Return a draft's scoring features (cues) for a hero on the team in ``team_col``."""
    return concat(lit([ALWAYS_CUE]), cues(ALLY, team_col), cues(ENEMY, opponents_col))


def _with_ally_log_odds(drafts: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``drafted``, the allies' log odds before any further pick, in fixed-point units."""
    teams = [
        struct(
            lit(sign).alias("sign"),
            col(team).alias("names"),
            _draft_features(team, opponents).alias("cues"),
        )
        for sign, team, opponents in (
            (1, "allies", "enemies"),
            (-1, "enemies", "allies"),
        )
    ]
    # Pair effects are counted twice, once per hero, so double the main effects and halve the total.
    doubled_score = (
        when(col("cue") == ALWAYS_CUE, 2).otherwise(1)
        * col("sign")
        * coalesce("score", lit(0))
    )
    return (
        drafts.select("*", inline(array(*teams)))
        .withColumn("name", explode_outer("names"))
        .withColumn("cue", explode("cues"))
        .join(terms, ["cue", "name"], "left")
        .groupBy(*drafts.columns)
        .agg(shiftright(F.sum(doubled_score), 1).alias("drafted"))
    )


def _explode_match_terms(matches: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Return one row per active effect in each match, with ``sign`` 1 for radiant and -1 for dire."""

    def get_effect_kind(first_slot: int, second_slot: int) -> str:
        if first_slot == second_slot:
            return HERO
        return ALLY if first_slot // TEAM_SIZE == second_slot // TEAM_SIZE else ENEMY

    slot_pairs = combinations_with_replacement(range(2 * TEAM_SIZE), 2)
    term_specs = [
        (SIDE, 0, 0),
        *((get_effect_kind(*pair), *pair) for pair in slot_pairs),
    ]
    structs_sql = ", ".join(
        f"struct{spec!r}" for spec in term_specs if spec[0] in kinds
    )
    first_hero = col("played")[col("first")]
    second_hero = col("played")[col("second")]
    is_side = col("kind") == SIDE
    return (
        matches.withColumn("played", concat("radiant", "dire"))
        .select(
            "*", inline(expr(f"array({structs_sql})")).alias("kind", "first", "second")
        )
        .withColumns(
            {
                "hero": when(is_side, "").otherwise(least(first_hero, second_hero)),
                "other": when(is_side, "").otherwise(greatest(first_hero, second_hero)),
                "sign": when(
                    (col("first") < TEAM_SIZE) & (first_hero <= second_hero), 1
                ).otherwise(-1),
            }
        )
    )


def _win_probability(units: Column) -> Column:
    log_odds = greatest(least(to_points(units), lit(MAX_LOG_ODDS)), lit(-MAX_LOG_ODDS))
    return 1 / (1 + exp(-log_odds))
