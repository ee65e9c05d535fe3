"""Find heroes that fill the same role, based on teammate co-occurrence.

A team needs each role once, so heroes with the same role co-occur *less* often than chance, while heroes with
the same style co-occur more often. Plain teammate similarity conflates the two. Correspondence analysis of the
co-occurrence matrix separates them: axes with positive eigenvalues capture styles, and negative ones capture roles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    zip_with,
)

from draftlens.functions.heroes import TEAM_SIZE
from draftlens.operators.records import compute_ally_pair_stats
from draftlens.scaling.joins import broadcast_if_small
from draftlens.scaling.workspace import materialize

ROLE_EMBEDDING_DIM = TEAM_SIZE

# Size of the Krylov subspace used to approximate the eigenvectors: vectors per block, and passes over the pairs.
KRYLOV_BLOCK_SIZE = 32
KRYLOV_PASSES = 6

# Each hero is compared with NUM_NEIGHBOURS others on either side, along each of NUM_PROJECTIONS random projections.
NUM_PROJECTIONS = 16
NUM_NEIGHBOURS = 12

# A substitute with this many games has its similarity halved, since a role estimated from few games is uncertain.
SHRINKAGE_GAMES = 10


def find_substitute_heroes(teams: DataFrame, top: int = 5, seed: int = 0) -> DataFrame:
    """Return ``(hero, pos, substitute, similarity, games)``: each played hero's approximate nearest neighbours by role.

    ``similarity`` is the cosine similarity of role embeddings, shrunk towards 0 if the substitute has few ``games``.
    Candidates are a hero's neighbours along random projections, which avoids a quadratic all-pairs comparison.
    """
    pairs = materialize(compute_ally_pair_stats(teams).select("hero", "ally", "games"))
    hero_totals = (
        pairs.groupBy("hero")
        .agg(F.sum("games").alias("teammates"))
        .toArrow()
        .sort_by("hero")
    )
    rng = np.random.default_rng(seed)
    embeddings = _compute_role_embeddings(pairs, hero_totals, rng)
    embeddings_df = teams.sparkSession.createDataFrame(
        hero_totals.append_column(
            "position", _to_arrow_lists(embeddings)
        ).append_column(
            "shadows",
            _to_arrow_lists(
                embeddings @ rng.normal(size=(embeddings.shape[1], NUM_PROJECTIONS))
            ),
        )
    )

    radius = max(NUM_NEIGHBOURS, top)
    neighbour_window = (
        Window.partitionBy("direction")
        .orderBy("shadow", "hero")
        .rowsBetween(-radius, radius)
    )
    games = (col("teammates") / (TEAM_SIZE - 1)).cast("long").alias("games")
    candidate = struct(
        col("hero").alias("substitute"), col("position").alias("its_position"), games
    )
    similarity = (
        _dot_product("position", "its_position")
        * col("games")
        / (col("games") + SHRINKAGE_GAMES)
    )
    rank = row_number().over(
        Window.partitionBy("hero").orderBy(desc("similarity"), "substitute")
    )
    return (
        embeddings_df.select("*", posexplode("shadows").alias("direction", "shadow"))
        .withColumn("offered", collect_list(candidate).over(neighbour_window))
        .select("hero", "position", inline("offered"))
        .filter(col("hero") != col("substitute"))
        .select(
            "hero", "substitute", F.round(similarity, 6).alias("similarity"), "games"
        )
        .distinct()
        .select(
            "hero", rank.cast("long").alias("pos"), "substitute", "similarity", "games"
        )
        .filter(col("pos") <= top)
    )


def _compute_role_embeddings(
    pairs: DataFrame, hero_totals: pa.Table, rng: np.random.Generator
) -> np.ndarray:
    """Return a unit vector per hero, from the lowest-eigenvalue eigenvectors of the normalised co-occurrence matrix.

    Uses the block Lanczos method. Matrix products run on Spark, so only a few values per hero reach the driver.
    """
    if not hero_totals.num_rows:
        return np.zeros((0, ROLE_EMBEDDING_DIM))
    scale = hero_totals["teammates"].to_numpy()[:, None] ** -0.5

    def multiply_by_matrix(vectors: np.ndarray) -> np.ndarray:
        scaled = pa.table(
            {"ally": hero_totals["hero"], "row": _to_arrow_lists(scale * vectors)}
        )
        ally_vectors = broadcast_if_small(pairs.sparkSession.createDataFrame(scaled))
        sums = (
            expr(f"sum(games * row[{column}])") for column in range(vectors.shape[1])
        )
        product = (
            pairs.join(ally_vectors, "ally")
            .groupBy("hero")
            .agg(*sums)
            .toArrow()
            .sort_by("hero")
        )
        return scale * np.column_stack(product.columns[1:])

    basis = products = np.zeros((hero_totals.num_rows, 0))
    block = rng.normal(size=(hero_totals.num_rows, KRYLOV_BLOCK_SIZE))
    while basis.shape[1] < min(hero_totals.num_rows, KRYLOV_BLOCK_SIZE * KRYLOV_PASSES):
        orthonormal_block = np.linalg.qr(np.hstack([basis, block])).Q[
            :, basis.shape[1] :
        ]
        block = multiply_by_matrix(orthonormal_block)
        basis = np.hstack([basis, orthonormal_block])
        products = np.hstack([products, block])
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
    embeddings = basis @ (eigenvectors * eigenvalues)[:, :ROLE_EMBEDDING_DIM]
    return embeddings / np.maximum(
        np.linalg.norm(embeddings, axis=1, keepdims=True), 1e-12
    )


def _to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    return pa.array(list(matrix), pa.list_(pa.float64()))


def _dot_product(left_col: str, right_col: str) -> Column:
    return aggregate(
        zip_with(left_col, right_col, lambda a, b: a * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )
