"""Cluster teams into archetypes based only on their hero lineups."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from draftlens.models.ratings import build_hero_vectorizer
from draftlens.scaling.workspace import materialize, get_partition_count

MAX_ITERATIONS = 40
CENTRE_TOLERANCE = 0.005
RESTARTS = 10


def assign_team_archetypes(
    teams: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``archetype`` column to ``teams`` by running k-means on their multi-hot hero vectors."""
    teams = materialize(teams.drop("opponents"))
    # Deduplicate and sort the lineups so that the initial centroids are distinct and deterministic.
    lineups = (
        teams.groupBy("heroes")
        .count()
        .repartition(get_partition_count(teams.sparkSession), "heroes")
    )
    lineups = materialize(lineups.sortWithinPartitions("heroes"))
    num_clusters = min(num_clusters, lineups.count())
    if num_clusters < 2:
        return teams.withColumn("archetype", lit(0).cast("long"))

    vectorizer = build_hero_vectorizer(lineups)
    model = _fit_kmeans_with_restarts(vectorizer.transform(lineups), num_clusters, seed)
    predictions = model.transform(vectorizer.transform(teams))
    return predictions.select(
        *teams.columns, col("prediction").cast("long").alias("archetype")
    )


def _fit_kmeans_with_restarts(
    lineups: DataFrame, num_clusters: int, seed: int
) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        initMode="random",
        maxIter=MAX_ITERATIONS,
        tol=CENTRE_TOLERANCE,
    )
    for attempt in range(RESTARTS):
        model = kmeans.setSeed(seed + attempt).fit(lineups)
        if min(model.summary.clusterSizes) > 0:
            return model
    raise RuntimeError(
        f"{RESTARTS} starts each left one of {num_clusters} groups empty. Try fewer groups or another seed."
    )
