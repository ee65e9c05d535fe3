"""Predict the next enemy hero in a round from the enemies entered so far."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    size,
    stack,
)

from draftlens.functions.heroes import hero_set
from draftlens.functions.points import to_units
from draftlens.operators.rankings import collect_ranking
from draftlens.operators.scoring import ALWAYS_CUE, ScoreSheet, cue, cues
from draftlens.operators.sessions import ENEMY, LINE_KEY
from draftlens.scaling.workspace import materialize

# Pseudocount, in lines, that smooths each enemy's co-occurrence counts towards overall hero popularity.
SMOOTHING_PSEUDOCOUNT = 100


def predict_next_enemies(
    lines: DataFrame, known_heroes: DataFrame, held_out: Column, guesses: int = 5
) -> DataFrame:
    """Return the ``actual`` hero and top ``guesses`` for each ``enemy_rounds`` line that extends a non-empty round.

    The model is naive Bayes over the round's previous enemies, trained on the lines that are not ``held_out``.
    Guesses are distinct heroes from ``get_distinct_heroes``, most likely first, excluding the previous enemies.
    """
    previous_enemies = hero_set(F.slice("enemies", 1, size("enemies") - 1))
    picks = lines.filter(isnotnull("hero")).select(
        *LINE_KEY, held_out.alias("held_out"), "hero", previous_enemies.alias("earlier")
    )
    picks = materialize(picks)
    scorer = ScoreSheet(
        materialize(_log_likelihoods(picks.filter(~col("held_out")), known_heroes))
    )
    query_cues = concat(lit([ALWAYS_CUE]), cues(ENEMY, "earlier"))
    ranked = scorer.rank(
        picks.filter(size("earlier") > 0),
        picks.columns,
        query_cues,
        col("earlier"),
        guesses,
        keep_unanswered=True,
    )
    predicted_heroes = array_compact("ranking.name")
    return collect_ranking(ranked, picks.columns, [col("pos"), col("name")]).select(
        *LINE_KEY,
        "held_out",
        col("hero").alias("actual"),
        predicted_heroes.alias("guesses"),
        array_contains(predicted_heroes, col("hero")).alias("hit"),
    )


def _log_likelihoods(training: DataFrame, known_heroes: DataFrame) -> DataFrame:
    """Compute the scoring terms. Terms that are constant across candidates are omitted, so unseen pairs need no row."""
    counts = training.select("hero").union(known_heroes).groupBy("hero").count()
    priors = counts.select(
        "hero", (col("count") / counts.agg(F.sum("count")).scalar()).alias("share")
    )
    symmetric_pairs = stack(lit(2), "hero", "other", "other", "hero").alias(
        "hero", "other"
    )
    pair_counts = (
        training.withColumn("other", explode("earlier"))
        .select(symmetric_pairs)
        .groupBy("hero", "other")
        .count()
    )
    log_lift = log1p(col("count") / (SMOOTHING_PSEUDOCOUNT * col("share")))
    return (
        priors.select(lit(ALWAYS_CUE), "hero", to_units(log("share")))
        .union(
            pair_counts.join(priors, "hero").select(
                cue(ENEMY, col("other")), "hero", to_units(log_lift)
            )
        )
        .toDF("cue", "name", "score")
    )
