"""Tests for exact and approximate pick recommendations against hand-computed examples and brute-force counts."""

import random
from collections import Counter, defaultdict

import pytest

from draftlens import schemas
from draftlens.operators import estimates, matches, picks
from draftlens.sources.inputs import read_input
from tests.support import make_match_rows, get_physical_plan, rows, get_sample_dir

EXAMPLE_MATCHES = [
    *make_match_rows(1, "abcde", "fghij", True),
    *make_match_rows(2, "abcde", "fghik", False),
    *make_match_rows(3, "fghij", "abcdl", True),
    *make_match_rows(4, "fghik", "abcel", False),
]


@pytest.mark.parametrize(
    ("enemies", "allies", "qualifying", "won_once", "won_twice"),
    [
        ("a", "", [1, 3], "bcdefghij", ""),
        ("", "a", [2, 4], "bcefghikl", ""),
        ("a", "k", [1, 2, 3, 4], "djl", "bcefghi"),
        (["a", "b", "a", None], "", [1, 3], "cdefghij", ""),
        ("", "", [], "", ""),
    ],
)
def test_rank_picks_sorts_by_wins_ascending(
    frame, enemies, allies, qualifying, won_once, won_twice
):
    match_heroes_df = frame(schemas.MATCH_HEROES, EXAMPLE_MATCHES)
    assert rows(picks.find_qualifying_matches(match_heroes_df, enemies, allies)) == [
        (match_id,) for match_id in qualifying
    ]
    expected = [
        (hero, 1 + (hero in won_twice), i + 1)
        for i, hero in enumerate(won_once + won_twice)
    ]
    assert [
        tuple(row)
        for row in picks.rank_picks(match_heroes_df, enemies, allies).collect()
    ] == expected


def test_find_qualifying_matches_pushes_down_hero_filter(spark):
    match_heroes_df = read_input(spark, get_sample_dir("sf0.001"), "match_heroes")
    assert "EqualTo(hero,axe)" in get_physical_plan(
        picks.find_qualifying_matches(match_heroes_df, ["axe"], [])
    )


def generate_matches(num_matches):
    """Generate match rows and drafts for 30 heroes with heavily skewed popularity. h00 appears in every match."""
    rng = random.Random(4)
    heroes = [f"h{i:02d}" for i in range(30)]
    match_rows = []
    for match_id in range(num_matches):
        picked_heroes = sorted(heroes, key=lambda hero: int(hero[1:]) * rng.random())[
            :10
        ]
        rng.shuffle(picked_heroes)
        match_rows += make_match_rows(
            match_id, picked_heroes[:5], picked_heroes[5:], rng.random() < 0.5
        )
    candidates = [*heroes, "unknown", None]
    drafts = [
        tuple(rng.choices(candidates, k=rng.randint(0, 4)) for _ in range(2))
        for _ in range(25)
    ]
    drafts += [(["h00"], [])] * 10 + [
        (None, None),
        (heroes[:20], heroes[10:25]),
        (["unknown"], []),
        (["rare"], []),
    ]
    return match_rows, [(draft_id, *teams) for draft_id, teams in enumerate(drafts)]


EDGE_CASE_MATCHES = [
    *make_match_rows(-1, ["h01", "h02", "rare"], ["h03"], True),
    *[(-1, False, "h04", False), (-1, False, "h05", True)],
    *make_match_rows(-2, ["h00", *map(str, range(80))], ["h06"], True),
]


def brute_force_wins(match_rows, enemies, allies):
    """Return a draft's qualifying match IDs and the win count of each unpicked hero in those matches."""
    enemies, allies = set(enemies or ()), set(allies or ())
    qualifying_ids = {
        match_id
        for match_id, radiant_win, hero, _ in match_rows
        if hero in (enemies if radiant_win else allies)
    }
    winners = (
        hero
        for match_id, radiant_win, hero, is_radiant in match_rows
        if match_id in qualifying_ids and radiant_win == is_radiant
    )
    return qualifying_ids, Counter(
        hero for hero in winners if hero not in enemies and hero not in allies
    )


def test_small_table_is_not_sampled(frame):
    match_rows, drafts = generate_matches(100)
    input_dfs = frame(schemas.MATCH_HEROES, match_rows + EDGE_CASE_MATCHES), frame(
        schemas.DRAFTS, drafts
    )
    assert rows(estimates.estimate_best_picks(*input_dfs)) == rows(
        picks.rank_best_picks(*input_dfs, top=10)
    )


def test_sampled_win_counts_are_within_error_bound(frame):
    sample_size = 400
    match_rows, _ = generate_matches(12_000)
    drafts = [
        (1, ["h00"], []),
        (2, ["h00", "h29"], ["h05"]),
        (3, ["h01"], ["h02", None]),
    ]
    drafts += [(4, ["h00"], None), (5, [], [])]
    estimates_df = estimates.estimate_best_picks(
        frame(schemas.MATCH_HEROES, match_rows),
        frame(schemas.DRAFTS, drafts),
        sampled_matches=sample_size,
    )
    estimates_by_draft = defaultdict(dict)
    for draft_id, _, hero, wins in rows(estimates_df):
        estimates_by_draft[draft_id][hero] = wins
    assert (
        estimates_by_draft[1] == estimates_by_draft[4] and 5 not in estimates_by_draft
    )
    for draft_id, enemies, allies in drafts[:3]:
        qualifying_ids, wins = brute_force_wins(match_rows, enemies, allies)
        errors = [
            abs(estimate - wins[hero])
            for hero, estimate in estimates_by_draft[draft_id].items()
        ]
        assert len(errors) == 10
        assert 0 < max(errors) <= 3 * len(qualifying_ids) / sample_size**0.5


def test_downsampled_estimates_meet_error_bounds_independently_of_other_drafts(frame):
    match_rows, _ = generate_matches(44_000)
    drafts = [
        (0, ["h00"], []),
        (1, ["h29"], ["h00"]),
        (2, ["h00", "h01"], ["h02", "h03"]),
        (3, ["h28"], []),
    ]
    match_heroes_df = frame(schemas.MATCH_HEROES, match_rows)
    batch_results, single_results = (
        rows(
            estimates.estimate_best_picks(match_heroes_df, frame(schemas.DRAFTS, batch))
        )
        for batch in (drafts, drafts[:1])
    )
    assert batch_results[:10] == single_results
    for draft_id, enemies, allies in drafts:
        qualifying_ids, wins = brute_force_wins(match_rows, enemies, allies)
        top_picks = {
            hero: estimate
            for row_draft_id, _, hero, estimate in batch_results
            if row_draft_id == draft_id
        }
        max_error = max(
            abs(estimate - wins[hero]) for hero, estimate in top_picks.items()
        )
        max_omitted_wins = max(
            count for hero, count in wins.items() if hero not in top_picks
        )
        assert (
            len(top_picks) == 10
            and max_error <= 0.03 * len(qualifying_ids)
            and (max_error > 0) == ("h00" in enemies + allies)
        )
        assert max_omitted_wins - min(wins[hero] for hero in top_picks) <= 0.06 * len(
            qualifying_ids
        )


def test_approximate_distinct_counts_are_within_error_bound(frame):
    match_rows, drafts = generate_matches(6_000)
    match_heroes_df = frame(schemas.MATCH_HEROES, match_rows + EDGE_CASE_MATCHES)
    estimated_counts = dict(
        rows(
            estimates.estimate_qualifying_matches(
                match_heroes_df, frame(schemas.DRAFTS, drafts)
            )
        )
    )
    for draft_id, enemies, allies in drafts:
        qualifying_ids, _ = brute_force_wins(
            match_rows + EDGE_CASE_MATCHES, enemies, allies
        )
        assert estimated_counts[draft_id] == pytest.approx(
            len(qualifying_ids), rel=0.05
        )

    lineups = [
        frozenset(row[2] for row in match_rows[i : i + 5])
        for i in range(0, len(match_rows), 5)
    ]
    hero_estimates = rows(
        estimates.estimate_distinct_lineups(
            matches.explode_teams(matches.get_complete_matches(match_heroes_df))
        )
    )
    assert {hero for hero, _, _ in hero_estimates} == set().union(*lineups)
    for hero, team_count, estimate in hero_estimates:
        hero_lineups = [lineup for lineup in lineups if hero in lineup]
        assert team_count == len(hero_lineups) and estimate <= team_count
        assert estimate == pytest.approx(len(set(hero_lineups)), rel=0.03)
