"""Tests for both ScoreSheet ranking strategies against brute-force sums. All input is synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from draftlens import schemas
from draftlens.operators import counters, matrices, scoring
from tests.support import get_physical_plan, rows


def test_find_hindsight_counters_avoids_aggregation(frame):
    matchups_df = frame(
        schemas.MATCHUPS,
        [("x", 1.0, "a"), ("x", 0.5, "b"), ("y", 1.25, "a"), ("f", 9.0, "a")],
    )
    schema = "match_id BIGINT, radiant_win BOOLEAN, radiant ARRAY<STRING>, dire ARRAY<STRING>"
    matches_df = frame(
        schema,
        [
            (match_id, match_id == 1, list("abcde"), list("fghij"))
            for match_id in (1, 2)
        ],
    )
    best_counters_df = counters.find_hindsight_counters(matchups_df, matches_df)
    assert "Aggregate" not in get_physical_plan(best_counters_df)
    assert rows(best_counters_df) == [(1, "x", 1.5), (2, None, None)]


@pytest.mark.parametrize("top", [None, 1, 3])
@pytest.mark.parametrize("matrix_cells", [0, scoring.MATRIX_CELLS])
def test_rankings_match_brute_force_sums(frame, monkeypatch, matrix_cells, top):
    monkeypatch.setattr(scoring, "MATRIX_CELLS", matrix_cells)
    monkeypatch.setattr(matrices, "HELD_TOTALS", 100)
    rng = random.Random(0)
    heroes = [*"abcdefghijklmnopqrsZü"]
    score_rows = [
        (cue, name, rng.randint(-3, 3))
        for cue in heroes[2:]
        for name in heroes[:-1]
        if rng.random() < 0.4
    ]

    def sample_heroes():
        return rng.choices([*heroes, None, "unknown"], k=rng.randint(0, 5))

    drafts = [(draft_id, sample_heroes(), sample_heroes()) for draft_id in range(60)]
    expected = []
    for draft_id, cues, picked in drafts:
        totals = Counter()
        for cue, name, score in score_rows:
            if cue in cues and name not in picked:
                totals[name] += score * cues.count(cue)
        ranked_names = sorted(totals, key=lambda name: (-totals[name], name))[:top]
        expected += [
            (draft_id, i + 1, name, totals[name]) for i, name in enumerate(ranked_names)
        ]

    score_sheet = scoring.ScoreSheet(
        frame("cue STRING, name STRING, score BIGINT", score_rows)
    )
    drafts_df = frame(
        "id BIGINT, cues ARRAY<STRING>, picked ARRAY<STRING>",
        [*drafts, (98, None, []), (99, heroes, None)],
    )
    assert (
        rows(score_sheet.rank(drafts_df, ["id"], col("cues"), col("picked"), top))
        == expected
    )
