"""Hero ratings from a logistic regression of the match outcome on each side's lineup."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    exp,
    explode,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructType

from draftlens.scaling.workspace import cached, materialize

RATINGS_SCHEMA = "hero STRING, rating DOUBLE, side_bonus DOUBLE"

# Rare heroes have little effect on the mean loss, so their ratings need a tight tolerance to converge.
TOLERANCE = 1e-12
MAX_ITERATIONS = 200

# If all matches have the same outcome, the optimal intercept is infinite. Clip it to an equivalent finite value.
MAX_SIDE_BONUS = 20.0


def build_hero_vectorizer(lineups: DataFrame) -> CountVectorizerModel:
    """Fit a vectorizer from ``heroes`` arrays to sparse ``features``, covering every hero in ``lineups``."""
    vocab_size = lineups.select(explode("heroes")).distinct().count()
    return CountVectorizer(
        inputCol="heroes", outputCol="features", vocabSize=vocab_size
    ).fit(lineups)


def fit_ratings(
    matches: DataFrame, l2_penalty: float = 1.0, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return ``(hero, rating, side_bonus)`` fitted on the materialized output of ``get_complete_matches``.

    The log odds of a Radiant win are the side bonus plus Radiant's ratings minus Dire's. The fit minimises
    the total log loss plus ``l2_penalty / 2`` times the sum of squared ratings.
    """
    spark = matches.sparkSession
    match_count = matches.count()
    if not match_count:
        return spark.createDataFrame([], RATINGS_SCHEMA)

    vectorizer = build_hero_vectorizer(
        matches.select(concat("radiant", "dire").alias("heroes"))
    )
    heroes = vectorizer.vocabulary
    for side in ("radiant", "dire"):
        matches = vectorizer.transform(
            matches, {vectorizer.inputCol: side, vectorizer.outputCol: f"{side}_vector"}
        )
    examples = matches.select(
        col("radiant_win").cast("double").alias("label"),
        _subtract_sparse_vectors(
            col("radiant_vector"), col("dire_vector"), len(heroes)
        ).alias("features"),
    )
    regression = LogisticRegression(
        family="binomial",
        regParam=l2_penalty / match_count,
        standardization=False,
        tol=tolerance,
        maxIter=MAX_ITERATIONS,
    )
    with cached(examples):
        model = regression.fit(examples)

    # Predictions are invariant to a constant shift in ratings, so the regularized optimum has a mean of exactly zero.
    ratings = model.coefficients.toArray()
    ratings = ratings - ratings.mean()
    side_bonus = max(-MAX_SIDE_BONUS, min(model.intercept, MAX_SIDE_BONUS))
    ratings_df = spark.createDataFrame(pa.table({"hero": heroes, "rating": ratings}))
    return ratings_df.withColumn("side_bonus", lit(side_bonus))


def compute_hero_strengths(matches: DataFrame) -> DataFrame:
    """Return each hero's game count and win odds multiplier, along with the multiplier for the Radiant side."""
    matches = materialize(matches)
    game_counts = (
        matches.select(explode(concat("radiant", "dire")).alias("hero"))
        .groupBy("hero")
        .count()
    )
    return game_counts.join(fit_ratings(matches), "hero").select(
        "hero",
        col("count").alias("games"),
        exp("rating").alias("strength"),
        exp("side_bonus").alias("side_factor"),
    )


def _subtract_sparse_vectors(left: Column, right: Column, size: int) -> Column:
    """Subtract two sparse binary vectors with disjoint indices. The JSON round trip keeps this in the JVM."""
    left_indices, right_indices = (
        unwrap_udt(vector)["indices"] for vector in (left, right)
    )
    indices = sort_array(concat(left_indices, right_indices))
    values = transform(
        indices,
        lambda index: when(array_contains(left_indices, index), 1).otherwise(-1),
    )
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(*(value.alias(name) for name, value in fields.items()))
    return from_json(
        to_json(struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
