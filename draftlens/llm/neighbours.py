"""Nearest neighbour search by inner product, using randomly rotated one-bit codes (Gao and Long, "RaBitQ", 2024).

Each vector is quantized to the sign bits of its rotated residual from the centroid, plus two scalars. These give
an unbiased estimate of its inner product with any query, and an error bound for that estimate. Only the
vectors whose upper bound reaches a query's current k-th best score are reranked exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from draftlens.llm.arrays import matrix_to_list_array
from draftlens.scaling.workspace import materialize_with_metrics

# Shorter vectors are projected up to this many dimensions, since the error decreases with code length.
MIN_CODE_BITS = 256

# Width of the error bound in standard deviations. About one true neighbour in a thousand falls outside it.
CONFIDENCE = 3.0

# Target average size of the index shard, and of the query block, that one task holds.
BLOCK_BYTES = 32 * 2**20

# Minimum number of query-vector pairs that justifies a separate task.
LEAST_TILE_PAIRS = 2**20

# Approximate number of inner products that a task estimates per batch.
MAX_ESTIMATES_PER_BATCH = 2**21

_SEARCH_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer defined by a ``centroid`` and a random ``rotation`` of shape ``(dimensions, bits)``."""

    centroid: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centroid: np.ndarray, seed: int = 0) -> Quantizer:
        bits = 64 * math.ceil(max(len(centroid), MIN_CODE_BITS) / 64)
        return cls(
            centroid,
            np.linalg.qr(
                np.random.default_rng(seed).standard_normal((bits, len(centroid)))
            ).Q.T,
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, and the ``scale`` and standard deviation (for a unit query) of its estimates."""
        bits = self.rotation.shape[1]
        rotated = (vectors - self.centroid) @ self.rotation
        squared_norm = (rotated**2).sum(axis=1)
        l1_norm = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norm, l1_norm, out=np.zeros_like(squared_norm), where=l1_norm > 0
        )
        deviation = np.sqrt(np.maximum(bits * scale**2 - squared_norm, 0) / (bits - 1))
        return np.packbits(rotated > 0, axis=1).view(np.int64), scale, deviation

    @staticmethod
    def signs(codes: np.ndarray) -> np.ndarray:
        """Unpack codes into rows of 1 and -1, so a whole block can be estimated with one matrix multiplication."""
        return np.array([-1, 1], np.float32)[
            np.unpackbits(codes.view(np.uint8), axis=1)
        ]

    def estimate(
        self, queries: np.ndarray, signs: np.ndarray, scale: np.ndarray
    ) -> np.ndarray:
        """Estimate inner products, with one row per query and one column per encoded vector. Queries must be non-zero."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        dot_products = (queries / norms @ self.rotation).astype(np.float32) @ signs.T
        return dot_products * scale * norms + (queries @ self.centroid)[:, None]


@dataclass(frozen=True)
class VectorIndex:
    """Index of ``size`` vectors, each stored in ``entries`` with its ``vec_id``, ``code``, ``scale`` and ``deviation``."""

    quantizer: Quantizer
    entries: DataFrame
    size: int

    def search(
        self, queries: DataFrame, k: int, confidence: float = CONFIDENCE
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` vectors by inner product.

        ``queries`` has ``vec_id`` and ``embedding``, and is validated and deduplicated as in ``build_index``. A
        query never matches its own id. ``score`` is exact, in double precision, and ties go to the lower
        ``vec_id``. Fewer than ``k`` candidates give fewer rows, and empty ``queries`` or an empty index gives none.

        Each query block is paired with each index shard to form a tile of bounded size. Both sides are
        hash-partitioned by id, so a heavily duplicated vector does not cause skew.
        """
        if k < 1:
            raise ValueError("At least one neighbour must be asked for.")
        quantizer, (dimensions, bits) = self.quantizer, self.quantizer.rotation.shape
        queries = _deduplicate_by_id(
            _filter_valid_vectors(queries).filter(F.size("vector") == dimensions)
        )
        queries, metrics = materialize_with_metrics(queries, rows=F.count("*"))

        cores = queries.sparkSession.sparkContext.defaultParallelism
        grid_size = math.ceil(
            math.sqrt(min(2 * cores, metrics["rows"] * self.size / LEAST_TILE_PAIRS))
        )
        index_bytes = self.size * (8 * dimensions + 4 * bits)
        query_bytes = metrics["rows"] * (8 * dimensions + 24 * k)
        num_shards = math.ceil(max(1, grid_size, index_bytes / BLOCK_BYTES))
        num_blocks = math.ceil(
            max(1, grid_size**2 / num_shards, query_bytes / BLOCK_BYTES)
        )

        def group_by_tile(df: DataFrame, shard: Column, block: Column) -> GroupedData:
            bucketed = df.withColumn("shard", shard).withColumn("block", block)
            tile = (col("block") * num_shards + col("shard")).cast("int").alias("tile")
            return (
                bucketed.select(tile, *df.columns)
                .repartitionById(num_shards * num_blocks, "tile")
                .groupBy("tile")
            )

        def search_tile(entries: pa.Table, asked: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_shard(quantizer, entries, asked, k, confidence),
                _SEARCH_RESULT_SCHEMA,
            )

        tiles = group_by_tile(
            self.entries, _hash_bucket(num_shards), _explode_buckets(num_blocks)
        )
        tiles = tiles.cogroup(
            group_by_tile(
                queries, _explode_buckets(num_shards), _hash_bucket(num_blocks)
            )
        )
        candidates = tiles.applyInArrow(
            search_tile, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def build_index(vectors: DataFrame, seed: int = 0) -> VectorIndex:
    """Build an index by quantizing ``vectors``, which has ``vec_id`` and ``embedding``, relative to their centroid.

    Rows are dropped if their id is null, or if their vector is null, empty or zero, has a null or non-finite
    component, or does not have the most common length. Duplicate ids keep the lexicographically largest vector.
    """
    vectors = _filter_valid_vectors(vectors)
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), desc("length")).first()
    vectors = vectors.filter(
        F.size("vector") == (most_common.length if most_common else 0)
    )
    means = (
        vectors.select(posexplode("vector"))
        .groupBy("pos")
        .agg(avg("col").cast("float"))
        .collect()
    )
    quantizer = Quantizer.around(
        np.nan_to_num([mean for _, mean in sorted(means)], posinf=0, neginf=0), seed
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, scale, deviation = quantizer.encode(_matrix(batch["vector"]))
            names = [*batch.column_names, "code", "scale", "deviation"]
            yield pa.record_batch(
                [*batch.columns, matrix_to_list_array(codes), scale, deviation], names
            )

    schema = (
        f"{vectors.schema.toDDL()}, code ARRAY<BIGINT>, scale DOUBLE, deviation DOUBLE"
    )
    entries, metrics = materialize_with_metrics(
        _deduplicate_by_id(vectors).mapInArrow(encode_batches, schema),
        rows=F.count("*"),
    )
    return VectorIndex(quantizer, entries, metrics["rows"])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    is_non_zero = exists("vector", lambda component: component != 0)
    vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )
    return vectors.filter(isnotnull("vec_id") & is_finite & is_non_zero)


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _hash_bucket(count: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(count))


def _explode_buckets(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _matrix(
    list_array: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .astype(dtype)
        .reshape(len(list_array), -1)
    )


def _search_shard(
    quantizer: Quantizer, entries: pa.Table, asked: pa.Table, k: int, confidence: float
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` neighbours within one shard for each query in ``asked``."""
    if not entries.num_rows or not asked.num_rows:
        return
    ids = entries["vec_id"].to_numpy()
    vectors = _matrix(entries["vector"])
    signs = quantizer.signs(_matrix(entries["code"], np.int64))
    scale = entries["scale"].to_numpy()
    error_bounds = confidence * entries["deviation"].to_numpy()

    def rerank(
        query_id: int, query: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = candidates[ids[candidates] != query_id]
        scores = (vectors[candidates] * query).sum(axis=1)
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        return ids[candidates][top_k], scores[top_k]

    for batch in asked.to_batches(max(1, MAX_ESTIMATES_PER_BATCH // len(ids))):
        query_ids = batch["vec_id"].to_numpy()
        queries = _matrix(batch["vector"])
        results = []
        for query_id, query, estimates in zip(
            query_ids, queries, quantizer.estimate(queries, signs, scale)
        ):
            # Score the top candidates exactly to get a threshold, then prune vectors whose upper bound is below it.
            top_candidates = np.argpartition(estimates, -min(2 * k, len(ids)))[-2 * k :]
            scores = rerank(query_id, query, top_candidates)[1]
            candidate_mask = estimates + error_bounds * np.linalg.norm(query) >= (
                scores[-1] if len(scores) == k else -np.inf
            )
            candidate_mask[top_candidates] = True
            results.append(rerank(query_id, query, np.flatnonzero(candidate_mask)))
        neighbours, scores = zip(*results)
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in neighbours]
        )
        yield pa.record_batch(
            [repeated_query_ids, np.concatenate(neighbours), np.concatenate(scores)],
            schema=_SEARCH_RESULT_SCHEMA,
        )
