"""Test license scanning against exact template containment, and the recall guarantee of the LSH band settings."""

import random
from itertools import combinations

import pytest

from draftlens.llm import licenses, queries, statements
from draftlens.llm.license_templates import TEMPLATE_SCHEMA, TEMPLATES
from draftlens.llm.licenses import LicenseMatchConfig, scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_words,
    generate_text,
    run_statement,
    has_python_operator,
)
from tests.support import sort_rows, get_physical_plan, rows, get_sample_dir


@pytest.mark.parametrize("length", range(1, 21))
def test_jaccard_lower_bound_holds_for_all_offsets_and_edits(length):
    config = LicenseMatchConfig()
    width = config.width(length)
    template_windows = [
        set(range(i, min(i + width, length))) for i in range(max(length - width, 0) + 1)
    ]
    for edited_positions in combinations(range(length), length // 5):
        for start in range(-width, 0):
            window_ranges = (
                range(i, i + width) for i in range(start, length, max(width // 2, 1))
            )
            doc_windows = [
                {-100 - i if i in edited_positions else i for i in window}
                for window in window_ranges
            ]
            max_jaccard = max(
                len(left & right) / len(left | right)
                for left in doc_windows
                for right in template_windows
            )
            assert (
                max_jaccard
                >= config.resemblance(length, width)
                >= licenses.MIN_JACCARD_SIMILARITY
            )


def test_band_count_satisfies_miss_rate():
    config = LicenseMatchConfig()
    for length in range(1, 500):
        collision_prob = (
            config.resemblance(length, config.width(length)) ** licenses.ROWS_PER_BAND
        )
        assert (1 - collision_prob) ** config.bands(length) <= config.miss_rate


def test_sample_findings_match_reference_sql_without_python_udfs(spark, saved_plans):
    findings_df = queries.license_findings(spark, get_sample_dir("sf0.01"))
    actual = rows(findings_df)
    assert actual == sort_rows(run_statement(statements.LICENSE_FINDINGS_SQL))
    assert len({row[1] for row in actual}) > 4 and not has_python_operator(
        [get_physical_plan(findings_df), *saved_plans]
    )


def test_detects_edited_passages_exactly_when_containment_meets_threshold(spark, frame):
    rng = random.Random(0)
    templates = {
        f"made-up-{length}": generate_words(length, length)
        for length in (3, 4, 5, 7, 12, 20, 33, 50, 120)
    }
    texts, expected = [], []
    for name, words in [*templates.items()] * 12:
        edited_positions = rng.sample(
            range(len(words)), rng.randint(0, len(words) // 10 + 1)
        )
        passage = [
            "edit" if i in edited_positions else word for i, word in enumerate(words)
        ]
        intact_shingles = sum(
            passage[i : i + 3] == words[i : i + 3] for i in range(len(words) - 2)
        )
        detected = 100 * intact_shingles >= 80 * (len(words) - 2)
        expected.append(
            (len(texts), name, intact_shingles / (len(words) - 2))
            if detected
            else (len(texts), None, 0.0)
        )
        prefix, suffix = (
            generate_text(rng.randrange(20), rng.random()) for _ in range(2)
        )
        texts.append(f"{prefix} {' '.join(passage)} {suffix}")
    templates = frame(
        TEMPLATE_SCHEMA,
        [(name, None, " ".join(words)) for name, words in templates.items()],
    )
    detected = scan_licenses(make_documents_df(spark, enumerate(texts)), templates)
    assert rows(detected, "doc_id", "license", "containment") == expected


def test_handles_edge_case_documents(spark, frame):
    templates = [
        ("b", "x", "one two three"),
        ("a", None, "One, two, three!"),
        ("c", "y", "one two three four"),
    ]
    templates += [
        ("b", "x", "one two three"),
        (None, "x", "12 34 46"),
        ("d", "x", None),
        ("e", "x", "one two"),
    ]
    injected_docs = [
        (20, f"{LONG_TEXT} one two three"),
        (21, "one two three four"),
        (21, "one two three four"),
        (21, ""),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS + injected_docs),
        frame(TEMPLATE_SCHEMA, templates),
    )
    unmatched_rows = [(doc_id, None, None, 0.0, []) for doc_id in (None, *range(1, 11))]
    assert rows(result_df) == [
        *unmatched_rows,
        (20, "a", None, 1.0, ["a", "b"]),
        (21, "c", "y", 1.0, ["a", "b", "c"]),
    ]


def test_handles_empty_input(spark, frame):
    assert (
        rows(
            scan_licenses(
                make_documents_df(spark, []), frame(TEMPLATE_SCHEMA, TEMPLATES)
            )
        )
        == []
    )
    result_df = scan_licenses(
        make_documents_df(spark, [(1, "All rights reserved")]),
        frame(TEMPLATE_SCHEMA, []),
    )
    assert rows(result_df) == [(1, None, None, 0.0, [])]
