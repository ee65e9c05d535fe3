"""Tests for as-of counter rankings, compared with point-in-time snapshots of the matchups. All input is synthetic."""

import random
from collections import Counter
from datetime import datetime, timezone

import pytest

from draftlens import schemas
from draftlens.operators import matchup_history, matrices
from draftlens.sources.tables import KeyedTable
from tests.support import get_physical_plan, rows, count_shuffles

PAGES_SCHEMA = "name STRING, fetch_seq BIGINT, fetched_at TIMESTAMP, rows ARRAY<STRUCT<other: STRING, adv: DOUBLE>>"
REQUESTS_SCHEMA = "draft_id BIGINT, enemies ARRAY<STRING>, at TIMESTAMP"
TIMESTAMPS = [datetime.fromtimestamp(second, timezone.utc) for second in range(8)]


def reference_ranking(matchups, pages, enemies, as_of):
    advantages = {(name, other): adv for name, adv, other in matchups}
    for name, _, fetched_at, cells in sorted(pages, key=lambda page: page[1]):
        if as_of and fetched_at <= as_of:
            advantages.update(
                {(name, other): adv for other, adv in cells if adv is not None}
            )
    totals = Counter()
    for (name, other), adv in advantages.items():
        if other in enemies and name not in enemies:
            totals[name] += adv
    return sorted(totals.items(), key=lambda item: (-item[1], item[0]))


@pytest.mark.parametrize("snapshot_heroes", [3, matchup_history.SNAPSHOT_HEROES])
def test_ranking_uses_latest_fetch_as_of_draft_timestamp(
    frame, monkeypatch, snapshot_heroes
):
    monkeypatch.setattr(matchup_history, "SNAPSHOT_HEROES", snapshot_heroes)
    monkeypatch.setattr(matchup_history, "EVENTS_PER_SLICE", 20)
    monkeypatch.setattr(matrices, "HELD_TOTALS", 64)
    rng, heroes = random.Random(0), [*"abcdeZü"]

    def generate_cells():
        return [
            (rng.choice(heroes), rng.choice([None, -1.5, 0.0, 0.25, 2.0]))
            for _ in range(rng.randint(0, 6))
        ]

    matchups = [
        (name, rng.randint(-4, 4) / 4, other)
        for name in heroes[2:]
        for other in rng.sample(heroes, 3)
    ]
    pages = [
        (rng.choice(heroes), fetch_seq, rng.choice(TIMESTAMPS[1:-1]), generate_cells())
        for fetch_seq in range(-5, 35)
    ]
    draft_timestamps = [None, *TIMESTAMPS] * 8 + [TIMESTAMPS[3]] * 50
    drafts = [
        (draft_id, rng.choices([*heroes, None, "unknown"], k=draft_id % 5), as_of)
        for draft_id, as_of in enumerate(draft_timestamps)
    ]
    ranked_df = matchup_history.rank_counters_as_of(
        frame(schemas.MATCHUPS, matchups),
        frame(PAGES_SCHEMA, pages + pages[:5]),
        frame(REQUESTS_SCHEMA, drafts),
        ["draft_id"],
    )
    assert rows(ranked_df) == [
        (draft_id, i + 1, *counter)
        for draft_id, enemies, as_of in drafts
        for i, counter in enumerate(reference_ranking(matchups, pages, enemies, as_of))
    ]


def test_as_of_ranking_plan_has_no_join(frame):
    matchups_df = frame(schemas.MATCHUPS, [("x", 1.0, "a")])
    pages_df = frame(PAGES_SCHEMA, [("x", 1, TIMESTAMPS[1], [("a", 2.0)])])
    drafts_df = frame(REQUESTS_SCHEMA, [(i, ["a"], TIMESTAMPS[i]) for i in (0, 1)])
    ranked_df = matchup_history.rank_counters_as_of(
        matchups_df, pages_df, drafts_df, ["draft_id"]
    )
    assert "Join" not in get_physical_plan(ranked_df)
    assert rows(ranked_df) == [(0, 1, "x", 1.0), (1, 1, "x", 2.0)]


def test_read_wide_returns_latest_row_per_key_without_shuffle(spark, frame, tmp_path):
    schema = "line BIGINT, answer STRING"
    table = KeyedTable(spark, str(tmp_path / "answers"), schema, ["line"])
    table.append(frame(schema, [(None, "old"), (1, "old"), (2, "kept")]))
    table.append(frame(schema, [(None, "new"), (1, "new")]))
    assert count_shuffles(table.read_wide()) == 0
    assert (
        rows(table.read_wide())
        == rows(table.read())
        == [(None, "new"), (1, "new"), (2, "kept")]
    )
