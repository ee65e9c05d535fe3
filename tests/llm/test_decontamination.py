"""Test greedy string tiling against brute force, and the detection of injected benchmark passages."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from draftlens.llm import queries
from draftlens.llm.arrays import mix
from draftlens.llm.decontamination import (
    BLOCK_BYTES,
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from draftlens.llm.tables import SCHEMAS
from draftlens.llm.tiling import greedy_string_tiling
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_words,
    generate_text,
    read_sample_rows,
)
from tests.support import sort_rows, get_physical_plan, rows, get_sample_dir

BENCHMARK_ITEM_WORDS = generate_words(40, seed=1)
BENCHMARK = [
    (7, " ".join(BENCHMARK_ITEM_WORDS)),
    (7, " ".join(BENCHMARK_ITEM_WORDS)),
    (8, None),
    (9, "x"),
    (None, generate_text(20, seed=2)),
]


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = [*pattern, "end"], [*text, "stop"], []

    def match_length(pattern_start, text_start):
        return next(
            length
            for length in range(len(pattern))
            if pattern[pattern_start + length] != text[text_start + length]
        )

    while True:
        start_pairs = (
            (pattern_start, text_start)
            for pattern_start in range(len(pattern))
            for text_start in range(len(text))
        )
        pattern_start, text_start = max(
            start_pairs, key=lambda pair: match_length(*pair)
        )
        length = match_length(pattern_start, text_start)
        if length < min_match:
            return tiles
        (
            pattern[pattern_start : pattern_start + length],
            text[text_start : text_start + length],
        ) = ["end"] * length, ["stop"] * length
        tiles.append((pattern_start, text_start, length))


@given(
    st.lists(st.integers(0, 2), max_size=20),
    st.lists(st.integers(0, 2), max_size=30),
    st.integers(1, 4),
)
@settings(deadline=None, max_examples=300)
def test_tiling_matches_brute_force(pattern, text, min_match):
    actual = greedy_string_tiling(
        mix(np.array(pattern)), mix(np.array(text)), min_match
    )
    assert actual == brute_force_tiles(pattern, text, min_match)


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 100], ids=["one block", "several blocks"]
)
def test_seeded_search_matches_all_pairs_tiling(spark, frame, block_bytes):
    rng = random.Random(0)
    items, texts = (
        [rng.choices("abcd", k=length) for _ in range(count)]
        for count, length in ((10, 14), (40, 30))
    )
    pairs = (
        (doc_id, text, *item)
        for doc_id, text in enumerate(texts)
        for item in enumerate(items)
    )
    coverage_by_pair = {
        (doc_id, item_id): sum(
            length for *_, length in brute_force_tiles(item, text, 3)
        )
        / len(item)
        for doc_id, text, item_id, item in pairs
    }
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = frame(SCHEMAS["benchmark"], enumerate(map(" ".join, items)))
    results = find_contamination(
        docs_df, benchmark_df, OverlapConfig(3, 0.6), block_bytes
    ).collect()
    leaks = {
        (row.doc_id, leak.item_id): leak.coverage
        for row in results
        for leak in row.leaks
    }
    assert (
        leaks
        == {
            pair: coverage
            for pair, coverage in coverage_by_pair.items()
            if coverage >= 0.6
        }
        and len(leaks) > 20
    )
    for row in filter(lambda row: row.leaks, results):
        assert (-row.coverage, row.item_id) == min(
            (-leak.coverage, leak.item_id) for leak in row.leaks
        )


def test_detects_injected_passages_among_edge_case_documents(spark, frame):
    uppercase_passage = ",\n".join(BENCHMARK_ITEM_WORDS).upper()
    injected_docs = {
        20: (f"Ünï 😀 {uppercase_passage}!", 1.0),
        21: (
            " then ".join(
                " ".join(BENCHMARK_ITEM_WORDS[i : i + 5]) for i in range(35, -1, -5)
            ),
            1.0,
        ),
        22: (
            " ".join(
                "edit" if i % 10 == 9 else word
                for i, word in enumerate(BENCHMARK_ITEM_WORDS)
            ),
            0.9,
        ),
        23: (f"{LONG_TEXT} {' '.join(BENCHMARK_ITEM_WORDS[20:])}", 0.5),
        24: (" ".join(BENCHMARK_ITEM_WORDS[:19] * 2_000), 0.0),
        25: (" ".join(reversed(BENCHMARK_ITEM_WORDS)), 0.0),
    }
    docs_df = make_documents_df(
        spark,
        EDGE_CASE_DOCUMENTS
        + [(doc_id, text) for doc_id, (text, _) in injected_docs.items()],
    )
    benchmark_df = frame(SCHEMAS["benchmark"], BENCHMARK)
    results = find_contamination(docs_df, benchmark_df).collect()
    expected = [(doc[0], 0.0) for doc in EDGE_CASE_DOCUMENTS] + [
        (doc_id, coverage) for doc_id, (_, coverage) in injected_docs.items()
    ]
    assert sort_rows((row.doc_id, row.coverage) for row in results) == sort_rows(
        expected
    )
    ((leak,),) = (row.leaks for row in results if row.doc_id == 20)
    assert (
        leak.item_id,
        [injected_docs[20][0][start:end] for start, end in leak.spans],
    ) == (7, [uppercase_passage])

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert rows(clean_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, coverage in expected if not coverage
    )
    assert clean_df.columns == docs_df.columns and "Exchange" not in get_physical_plan(
        clean_df
    )


def test_flags_sample_documents_containing_benchmark_items(spark):
    items = [" ".join(item["text"].split()) for item in read_sample_rows("benchmark")]
    texts = {
        doc["doc_id"]: " ".join(doc["text"].split())
        for doc in read_sample_rows("documents")
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        rows(
            queries.contamination(spark, get_sample_dir("sf0.01")),
            "doc_id",
            "contaminated",
        )
        == expected
    )


def test_handles_empty_input(spark, frame):
    assert (
        rows(
            find_contamination(
                make_documents_df(spark, []), frame(SCHEMAS["benchmark"], BENCHMARK)
            )
        )
        == []
    )
    for benchmark_rows in ([], [(1, "too short")]):
        result_df = find_contamination(
            make_documents_df(spark, [(1, generate_text(9, 0))]),
            frame(SCHEMAS["benchmark"], benchmark_rows),
        )
        assert rows(result_df) == [(1, False, 0.0, None, [])]
