"""Tests for nearest-neighbour search, compared with brute-force results."""

import math

import numpy as np
import pytest

from draftlens.llm import neighbours, queries
from draftlens.llm.neighbours import Quantizer, build_index
from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import rows, get_sample_dir

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def compute_recall(results, vectors, query_ids, k):
    """Return recall@k, asserting that every returned neighbour has the correct rank and score."""
    vectors = np.array(vectors, np.float32).astype(float)
    hits = 0
    assert len(results) == k * len(query_ids)
    for i, query_id in enumerate(query_ids):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_order = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        result_query_ids, ranks, ids, actual_scores = zip(*results[i * k : i * k + k])
        assert set(result_query_ids) == {query_id} and list(ranks) == list(
            range(1, k + 1)
        )
        assert list(ids) == sorted(
            ids, key=exact_order.index
        ) and actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(exact_order[:k]))
    return hits / len(results)


def test_quantizer_estimates_are_unbiased_and_error_bounds_prune_most_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(5_000, 64)) + 2
    query_vectors = rng.normal(size=(20, 64))
    quantizer = Quantizer.around(vectors.mean(axis=0))
    codes, scale, deviation = quantizer.encode(vectors)
    estimates = quantizer.estimate(query_vectors, quantizer.signs(codes), scale)
    exact = query_vectors @ vectors.T
    deviations = np.outer(np.linalg.norm(query_vectors, axis=1), deviation)
    errors = (estimates - exact) / deviations
    assert codes.nbytes == 32 * len(vectors)
    assert (
        abs(errors.mean()) < 0.02 and np.mean(errors < -neighbours.CONFIDENCE) < 0.002
    )
    assert (
        np.mean(
            estimates + neighbours.CONFIDENCE * deviations >= np.sort(exact)[:, [-20]]
        )
        < 0.1
    )


def test_recall_on_sample_embeddings(spark):
    vectors = [
        row["embedding"]
        for row in sorted(
            read_sample_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
        )
    ]
    results = rows(queries.nearest_neighbours(spark, get_sample_dir("sf0.1")))
    assert compute_recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.99


def test_recall_across_many_tiles_with_varying_norms_and_duplicate_vectors(
    frame, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 200_000)
    monkeypatch.setattr(neighbours, "LEAST_TILE_PAIRS", 1)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 10)) * rng.lognormal(size=(900, 1)) + 1
    vectors[::3] = 6
    vectors_df = frame(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    results = rows(
        build_index(vectors_df).search(vectors_df.filter("vec_id % 10 = 0"), 15)
    )
    assert compute_recall(results, vectors, range(0, 900, 10), 15) >= 0.99


def test_search_handles_invalid_vectors_and_duplicate_ids(frame):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 0.0]),
        *[(2, [2.0, 0.0])] * 2,
        (2, [1.0, 9.0]),
        (3, [-(2.0**127), 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [5.0, 5.0, 5.0],
    ]
    vectors_df = with_conflicting_columns(
        frame(
            VECTORS_SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
        )
    )
    results = rows(
        build_index(vectors_df).search(
            vectors_df.filter("vec_id NOT IN (1, 3) OR vec_id IS NULL"), 20
        )
    )
    assert results == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -(2.0**127)),
        (2, 1, 1, 4.0),
        (2, 2, 0, 2.0),
        (2, 3, 3, -(2.0**128)),
    ]


def test_empty_and_single_vector_inputs_return_no_neighbours(frame):
    empty_df = frame(VECTORS_SCHEMA, [])
    single_vector_df = frame(VECTORS_SCHEMA, [(0, [1.0])])
    assert rows(build_index(empty_df).search(single_vector_df, 3)) == []
    index = build_index(single_vector_df)
    assert (
        rows(index.search(empty_df, 3)) == rows(index.search(single_vector_df, 3)) == []
    )
