"""Tests for counter-pick recommendations, compared with worked examples and exhaustive search."""

import random

import pytest

from draftlens import schemas
from draftlens.operators import counters, lookahead
from tests.support import get_physical_plan, rows

EXAMPLE_MATCHUPS = [
    ("axe", 2.5, "lina"),
    ("axe", -1.0, "pudge"),
    ("sven", 0.5, "lina"),
    ("sven", 1.0, "pudge"),
    ("zeus", 3.0, "lina"),
    ("lina", 4.0, "pudge"),
    ("tiny", 9.0, "axe"),
]
EXPECTED_RANKINGS = [
    (["lina", "pudge"], [("zeus", 3.0, 1), ("axe", 1.5, 2), ("sven", 1.5, 3)]),
    (
        ["lina", None, "lina", "it's)"],
        [("zeus", 3.0, 1), ("axe", 2.5, 2), ("sven", 0.5, 3)],
    ),
    (["pudge"], [("lina", 4.0, 1), ("sven", 1.0, 2), ("axe", -1.0, 3)]),
    ([], []),
]


@pytest.mark.parametrize(("enemies", "expected"), EXPECTED_RANKINGS)
def test_ranks_counters_by_descending_advantage(frame, enemies, expected):
    ranked_df = counters.rank_counters(
        frame(schemas.MATCHUPS, EXAMPLE_MATCHUPS), enemies
    )
    assert [tuple(row) for row in ranked_df.collect()] == expected


def test_batch_ranks_each_draft_independently(frame):
    drafts_df = frame(
        schemas.DRAFTS,
        [
            *(
                (draft_id, enemies)
                for draft_id, (enemies, _) in enumerate(EXPECTED_RANKINGS)
            ),
            (9, None),
        ],
    )
    ranked_df = counters.rank_counters_batch(
        frame(schemas.MATCHUPS, EXAMPLE_MATCHUPS), drafts_df
    )
    assert get_physical_plan(ranked_df).count("hashpartitioning") == 1
    assert rows(ranked_df) == sorted(
        (draft_id, *row)
        for draft_id, (_, expected) in enumerate(EXPECTED_RANKINGS)
        for row in expected
    )


def test_ties_are_unaffected_by_floating_point_error(frame):
    matchups_df = frame(
        schemas.MATCHUPS, [("b", 0.1, "x"), ("b", 0.2, "y"), ("a", 0.3000004, "x")]
    )
    assert rows(counters.rank_counters(matchups_df, "xy")) == [
        ("a", 0.3, 1),
        ("b", 0.3, 2),
    ]


@pytest.fixture(
    params=[(3, 1.0, 1), (37, 0.4, 1), (9, 0.7, 10**14)],
    ids=["three heroes", "sparse table", "huge"],
)
def game(request, frame):
    """Generate random matchups with many ties and drafts with edge-case entries, as Python objects and DataFrames."""
    num_heroes, density, scale = request.param
    rng = random.Random(num_heroes)
    heroes = [f"h{i:02d}" for i in range(num_heroes)]
    opponents = [*heroes, "only other"]
    advantages = {
        (a, b): scale * rng.randint(-4, 4)
        for a in heroes
        for b in opponents
        if rng.random() < density
    }
    entries = [*opponents, "unknown", None]
    drafts = [
        (draft_id, *(rng.choices(entries, k=rng.randint(0, 7)) for _ in range(2)))
        for draft_id in range(120)
    ]
    drafts += [(200, None, None), (201, heroes, [])]
    normalized_drafts = [
        (draft_id, set(enemies or ()) - {None}, set(allies or ()) - {None})
        for draft_id, enemies, allies in drafts
    ]
    input_dfs = frame(
        schemas.MATCHUPS, [(a, adv, b) for (a, b), adv in advantages.items()]
    ), frame(schemas.DRAFTS, drafts)
    return (
        advantages,
        sorted({name for name, _ in advantages}),
        normalized_drafts,
        input_dfs,
    )


def sum_advantages(advantages, name, opponents):
    return sum(advantages.get((name, opponent), 0) for opponent in opponents)


def test_safest_picks_match_exhaustive_search(game):
    advantages, names, drafts, input_dfs = game
    expected = []
    for draft_id, enemies, allies in drafts:
        available = [name for name in names if name not in enemies | allies]
        candidates = []
        for pick in available if len(allies) < 5 else []:
            replies = [
                (-sum_advantages(advantages, reply, allies | {pick}), reply)
                for reply in available
                if reply != pick
            ]
            neg_threat, reply = (
                min(replies) if replies and len(enemies) < 5 else (0, None)
            )
            gain = sum_advantages(advantages, pick, enemies)
            candidates.append((-gain - neg_threat, pick, gain, reply, -neg_threat))
        expected += [(draft_id, *min(candidates)[1:])] if candidates else []
    assert rows(lookahead.select_safest_picks(*input_dfs)) == expected


def test_greedy_teams_match_exhaustive_search(game):
    advantages, names, drafts, input_dfs = game

    def compute_coverage(team, enemies):
        return sum(
            max(0, *(advantages.get((member, enemy), 0) for member in team))
            for enemy in enemies
        )

    expected = []
    for draft_id, enemies, allies in drafts:
        team = set(allies)
        while enemies and len(team) < 5 and (available := set(names) - team - enemies):
            neg_coverage, name = min(
                (-compute_coverage(team | {name}, enemies), name) for name in available
            )
            team.add(name)
            expected.append((draft_id, len(team) - len(allies), name, -neg_coverage))
    assert rows(lookahead.build_greedy_teams(*input_dfs)) == expected
