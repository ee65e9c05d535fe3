"""Test target allocation, entropy balancing and the rounding of sampling rates to copy counts."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from draftlens.llm import queries
from draftlens.llm.balancing import solve_sampling_rate
from draftlens.llm.mixing import CorpusMixer, allocate_by_weight
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, read_sample_rows
from tests.support import sort_rows, rows, get_sample_dir

CELLS_SCHEMA = "size BIGINT, constraints ARRAY<INT>"


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    sizes = {"a": 930, "b": 60, "c": 10, "d": 0, None: 0}
    weights = {"a": 6, "b": 1.4, "c": 3, None: 1}
    assert allocate_by_weight(sizes, weights) == pytest.approx(
        {"a": 790, "b": 180, "c": 30, "d": 0, None: 0}
    )
    assert allocate_by_weight({"a": 1, "b": 2}, {"a": 1, "b": 1}, total=100) == {
        "a": 3,
        "b": 6,
    }


@pytest.mark.parametrize("max_rate", [100, 1.8])
def test_rates_for_two_marginals_match_iterative_proportional_fitting(frame, max_rate):
    sizes = np.array([[900, 50, 10], [100, 300, 0], [20, 40, 80]])
    targets = np.array([700, 550, 250, 800, 540, 160.0])
    uncapped_rates = np.ones((3, 3))
    for _ in range(3_000):
        uncapped_rates *= (
            targets[:3] / (sizes * np.minimum(uncapped_rates, max_rate)).sum(axis=1)
        )[:, None]
        uncapped_rates *= targets[3:] / (
            sizes * np.minimum(uncapped_rates, max_rate)
        ).sum(axis=0)
    cells_df = frame(
        CELLS_SCHEMA,
        [(size, [row, 3 + column]) for (row, column), size in np.ndenumerate(sizes)],
    )
    rates = rows(
        cells_df.select("constraints", solve_sampling_rate(cells_df, targets, max_rate))
    )
    assert [rate for _, rate in rates] == pytest.approx(
        np.minimum(uncapped_rates, max_rate).ravel(), rel=1e-6
    )
    assert uncapped_rates.max() > 1.8


def test_rejects_infeasible_targets(frame):
    with pytest.raises(ValueError, match="exceeds"):
        solve_sampling_rate(frame(CELLS_SCHEMA, [(10, [0])]), np.array([31.0]), 3)
    with pytest.raises(ValueError, match="contradict"):
        solve_sampling_rate(
            frame(CELLS_SCHEMA, [(10, [0, 1])]), np.array([5.0, 20.0]), 3
        )


def test_sample_source_mix_is_within_tolerance_of_targets(spark):
    sizes = {
        doc["doc_id"]: len(doc["text"].encode().split())
        for doc in read_sample_rows("documents")
    }
    results = queries.source_mix(spark, get_sample_dir("sf0.01")).collect()
    assert sorted((row.doc_id, row.size) for row in results) == sorted(sizes.items())
    rows_by_source = defaultdict(list)
    for row in results:
        rows_by_source[row.source].append(row)
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(rows_by_source))}
    for source, source_rows in rows_by_source.items():
        target = sum(sizes.values()) * weights[source] / sum(weights.values())
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sum(row.size for row in source_rows),
            pytest.approx(target),
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.03)
        assert all(
            row.taken == row.copies * row.size and abs(row.copies - row.rate) < 1
            for row in source_rows
        )


def test_handles_edge_case_documents(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS + [(11, "", "en", "É")])
    mixer = CorpusMixer(docs_df)
    sizes = mixer.sizes("source")
    assert list(sizes.items()) == [
        ("a", 5),
        ("b", 60_001),
        ("c", 180),
        ("É", 0),
        (None, 6),
    ]
    targets = {"source": queries.source_targets(sizes)}
    assert targets["source"] == pytest.approx(
        {"a": 15, "b": 59_619, "c": 540, "É": 0, None: 18}
    )

    planned_copies = rows(mixer.plan(targets), "doc_id", "copies")
    assert planned_copies == sort_rows(
        [(doc[0], 1 if doc[3] == "b" else 3) for doc in EDGE_CASE_DOCUMENTS] + [(11, 0)]
    )
    mixed_df = mixer.mix(targets)
    assert mixed_df.columns == docs_df.columns
    assert Counter(rows(mixed_df, "doc_id")) == Counter(
        (doc_id,) for doc_id, copies in planned_copies for _ in range(copies)
    )


def test_handles_empty_input(spark):
    mixer = CorpusMixer(make_documents_df(spark, []))
    assert (
        rows(mixer.plan({"source": queries.source_targets(mixer.sizes("source"))}))
        == []
    )
