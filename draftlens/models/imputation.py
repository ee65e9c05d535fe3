"""Impute matchup advantages missing from the source site, which the counter ranking treats as zero."""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, nanvl, stack

from draftlens.operators.matchup_audits import build_expected_pairs
from draftlens.operators.matchups import PAIR_KEY
from draftlens.scaling.workspace import materialize

NUM_LATENT_FACTORS = 8
ITERATIONS = 4
L2_PENALTY = 0.03
PAIRS_PER_BLOCK = 1_000_000


def impute_matchups(
    matchups: DataFrame, hold_out_one_in: int | None = 10, seed: int = 0
) -> DataFrame:
    """Return ``(name, other, adv, held_out, predicted_adv)`` for every ordered pair of distinct heroes.

    Counters depend on a few latent traits, so the matchup matrix is low-rank and can be completed with
    alternating least squares (ALS). For evaluation, both directions of a pair are held out if the heroes'
    numbers sum to a multiple of ``hold_out_one_in``. A hero with no training rows (cold start) falls back
    to the negated prediction for the reverse pair, and then to 0.
    """
    a_cols = ["hero_a", "number_a"]
    b_cols = ["hero_b", "number_b"]
    directions = stack(lit(2), *a_cols, *b_cols, *b_cols, *a_cols).alias(
        "name", "row", "other", "column"
    )
    held_out = (
        (col("row") + col("column")) % hold_out_one_in == 0
        if hold_out_one_in
        else lit(False)
    )
    pairs = (
        build_expected_pairs(matchups)
        .select(directions)
        .join(matchups.select(*PAIR_KEY, "adv"), PAIR_KEY, "left")
    )
    pairs = materialize(pairs.withColumn("held_out", held_out))

    training = pairs.filter(~col("held_out") & isnotnull("adv"))
    training_count, scale = training.agg(count("*"), avg(F.abs("adv"))).first()
    if not scale:
        return pairs.select(
            *PAIR_KEY, "adv", "held_out", lit(0.0).alias("predicted_adv")
        )

    num_blocks = max(2, math.ceil(training_count / PAIRS_PER_BLOCK))
    als = ALS(
        rank=NUM_LATENT_FACTORS,
        maxIter=ITERATIONS,
        regParam=L2_PENALTY,
        userCol="row",
        itemCol="column",
        seed=seed,
    )
    model = als.setNumBlocks(num_blocks).fit(
        training.withColumn("rating", col("adv") / scale)
    )
    with_forward = model.transform(pairs, {model.predictionCol: "forward"})
    predictions = model.transform(
        with_forward,
        {model.userCol: "column", model.itemCol: "row", model.predictionCol: "reverse"},
    )
    predicted_adv = nanvl(nanvl("forward", -col("reverse")), lit(0.0)) * scale
    return predictions.select(
        *PAIR_KEY, "adv", "held_out", predicted_adv.alias("predicted_adv")
    )
