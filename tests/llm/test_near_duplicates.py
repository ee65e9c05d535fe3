"""Test near-duplicate detection against all-pairs comparison, and the properties of SuperMinHash."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, sequence, size

from draftlens.llm import components, queries, statements, superminhash, verification
from draftlens.llm.arrays import mix, prefix_sums
from draftlens.llm.components import connected_components
from draftlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    run_statement,
)
from tests.support import sort_rows, rows, get_sample_dir


def signatures_of(sets, signature_size):
    element_hashes = mix(
        np.array([element for elements in sets for element in elements])
    )
    return superminhash.compute_signatures(
        element_hashes,
        prefix_sums(np.array([len(elements) for elements in sets])),
        signature_size,
    )


def brute_force_near_duplicates(texts):
    """Return the expected ``find_near_duplicates`` rows for texts of at least five words, with IDs starting at 0."""
    shingle_sets = [
        set(zip(*(text.encode().lower().split()[offset:] for offset in range(5))))
        for text in texts
    ]
    group_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if group_ids[i] != group_ids[j] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= 80 * len(shingle_sets[i] | shingle_sets[j]):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def test_early_termination_matches_full_permutation_signatures():
    sets = [range(1), range(0), range(10, 13), range(20, 45), range(100, 400)]
    signature_size = 16
    expected = np.full((len(sets), signature_size), superminhash.EMPTY_SLOT)
    for row, elements in enumerate(sets):
        for element in elements:
            permutation = list(range(signature_size))
            for rank in range(signature_size):
                (swap_index,), (value,) = superminhash.fisher_yates_step(
                    mix(np.array([element])), rank, signature_size
                )
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[row, permutation[rank]] = min(
                    expected[row, permutation[rank]], value
                )
    assert np.array_equal(signatures_of(sets, signature_size), expected)


@pytest.mark.parametrize("union", [5, 50, 100])
def test_signatures_are_unbiased_have_lower_variance_than_minhash_and_collide_at_threshold(
    union,
):
    config = SimilarityConfig()
    pair_offsets = range(0, 2_000 * union, union)
    signature_size = config.bands * config.band_rows
    superset_hashes, subset_hashes = (
        signatures_of(
            [range(start, start + length) for start in pair_offsets], signature_size
        )
        for length in (union, union * 4 // 5)
    )
    jaccard_estimates = (superset_hashes == subset_hashes).mean(axis=1)
    assert (
        jaccard_estimates.mean() == pytest.approx(0.8, abs=0.003)
        and jaccard_estimates.var() < 0.65 * 0.8 * 0.2 / signature_size
    )
    superset_hashes, subset_hashes = (
        superminhash.compute_band_keys(signatures, config.bands)
        for signatures in (superset_hashes, subset_hashes)
    )
    assert (superset_hashes == subset_hashes).any(axis=1).all()


def test_connected_components_on_shuffled_chain_and_large_star(frame, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 1_000)
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(1_000, 5_000)),
        (7, 7),
        (-1, -1),
    ]
    actual = rows(connected_components(frame("node BIGINT, other BIGINT", edges)))
    assert actual == [(node, 0) for node in range(1, 100)] + [
        (node, 1_000) for node in range(1_001, 5_001)
    ]


def test_sample_duplicate_groups_match_reference_sql(spark):
    actual = rows(queries.duplicate_groups(spark, get_sample_dir("sf0.01")))
    assert actual == sort_rows(run_statement(statements.DUPLICATE_GROUPS_SQL))


def test_large_groups_of_all_similar_or_all_dissimilar_documents_skip_tiling(
    spark, monkeypatch
):
    tile_counts = []
    monkeypatch.setattr(
        verification,
        "_link_tiles",
        lambda tiles_df, *_: tile_counts.append(tiles_df.count()) or empty_edges_df,
    )
    node = col("id").alias("node")
    leader = (col("id") % 2).alias("leader")
    unique_shingles = sequence(
        100 * col("id") + 100, 100 * col("id") + 100 + 20 * (col("id") % 2)
    )
    shingles_df = spark.range(6_000).select(
        node,
        leader,
        concat(sequence(lit(1), lit(40)), unique_shingles).alias("shingles"),
    )
    empty_edges_df = shingles_df.select("node", col("node").alias("other")).limit(0)
    candidates_df = shingles_df.select(
        "leader", "node", size("shingles").cast("long").alias("n_shingles")
    )
    edges_df = verification.verify_candidate_links(
        candidates_df, shingles_df.drop("leader"), 80
    )
    assert rows(edges_df) == [
        (node, 0) for node in range(2, 6_000, 2)
    ] and tile_counts == [0]


def test_handles_edge_case_documents(spark):
    short_docs = [
        (20, "Two words"),
        (21, "two\n WORDS "),
        (22, "two words two"),
        (23, "Éa"),
        (24, "éa"),
        (None, "éa"),
    ]
    docs_df = make_documents_df(
        spark,
        EDGE_CASE_DOCUMENTS + short_docs + [(25, f"Another beginning {LONG_TEXT}")],
    )
    canonical_docs = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 59_996),
        (6, 1),
        (7, 2),
        (8, 26),
        (10, 26),
        (10, 26),
        (10, 26),
    ]
    canonical_docs += [(20, 1), (22, 1), (23, 1), (24, 1), (None, 0), (None, 26)]
    duplicates = [
        (9, 26, 8, False),
        (21, 1, 20, False),
        (25, 59_998, 5, False),
        (None, 1, 24, False),
    ]
    assert rows(find_near_duplicates(docs_df)) == sort_rows(
        [(doc_id, n_shingles, doc_id, True) for doc_id, n_shingles in canonical_docs]
        + duplicates
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    canonical_docs.remove((10, 26))
    assert deduplicated_df.columns == docs_df.columns and rows(
        deduplicated_df, "doc_id"
    ) == sort_rows((doc_id,) for doc_id, _ in canonical_docs)


def test_handles_empty_input(spark):
    assert rows(drop_near_duplicates(make_documents_df(spark, []))) == []
