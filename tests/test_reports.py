"""Tests for reports on a small synthetic season. All expected values are computed by hand."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from draftlens import schemas
from draftlens.cli import get_available_plans
from tests.support import (
    make_arrow_table,
    make_index_page,
    make_match_rows,
    make_matchup_page,
    payload,
    rows,
)

SECONDS_PER_WEEK = 7 * 86_400

# abcde beats fghij twice and loses once. With k in place of e, it wins again as dire. Match 5 is incomplete.
MATCHES = [
    *make_match_rows(1, "abcde", "fghij", True),
    *make_match_rows(2, "abcde", "fghij", True),
    *make_match_rows(3, "abcde", "fghij", False),
    *make_match_rows(4, "fghij", "abcdk", False),
    *make_match_rows(5, "a", "f", True),
]
SEASON_TABLES = {
    "match_heroes": MATCHES,
    "matchups": [("a", 6.0, "f"), ("f", -5.5, "a"), ("x", 1.0, "a"), ("x", -2.0, "f")],
    "index_pages": [(1, make_index_page("a", "b", "f", "f"))],
    "matchup_pages": [
        *[("a", 1, make_matchup_page(("f", "1%"), ("b", "n/a")), 1)] * 2,
        ("b", 2, None, 1),
        ("stray", 3, make_matchup_page(("a", "2%")), 1),
        ("a", 4, make_matchup_page(("f", "?")), 2),
    ],
    "raw_matches": [
        (1, 1, None, "busy"),
        (10, 2, payload()),
        (10, 3, payload(radiant_win=False)),
        (11, 4, payload("FGHIJABCDK", start_time=SECONDS_PER_WEEK)),
        (12, 5, payload(start_time=SECONDS_PER_WEEK)),
        (12, 6, None, "busy"),
        (13, 7, payload(start_time=3 * SECONDS_PER_WEEK)),
        *[(14, 8, "{")] * 2,
        (14, 9, None, "gone"),
    ],
    "counter_events": [
        *((1, seq, token) for seq, token in enumerate("afafa?fffaa")),
        *((2, seq, token) for seq, token in enumerate("bbbbbfaaaa")),
    ],
}


def make_query_runner(spark, data_dir, tables):
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(schemas.INPUT_TABLES[name], records),
            data_dir / f"{name}.parquet",
        )
    return lambda plan_name: get_available_plans()[plan_name](spark, str(data_dir))


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    return make_query_runner(spark, tmp_path_factory.mktemp("season"), SEASON_TABLES)


def test_crawl_completeness(run):
    columns = (
        "page_id",
        "listed",
        "pages",
        "unlisted_pages",
        "empty_pages",
        "bad_rows",
        "missing",
    )
    assert rows(run("crawl_completeness"), *columns) == [
        (1, 3, 3, 1, 1, 1, 2),
        (2, 0, 1, 1, 1, 1, 0),
    ]


def test_audit_matchup_pairs(run):
    assert rows(run("audit_matchup_pairs")) == [
        ("a", "f", 6.0, -5.5, "both", 0.5),
        ("a", "x", None, 1.0, "one_way", None),
        ("f", "x", None, -2.0, "one_way", None),
    ]


def test_refetch_worklist(run):
    assert rows(run("refetch_worklist")) == [(14, 2, 9, "fetch_error", "gone")]


def test_popular_enemy_lineups(run):
    assert rows(run("popular_enemy_lineups")) == [
        (1, "a|f", 2, 3, "x", -1.0),
        (2, "b", 1, 1, None, None),
    ]


def test_hero_win_rates(run):
    assert rows(run("hero_win_rates").filter("hero IN ('a', 'k')")) == [
        ("a", "all", 5, 4, 0.8, 1.0),
        ("a", "dire", 1, 1, 1.0, 0.2),
        ("a", "radiant", 4, 3, 0.75, 0.8),
        ("k", "all", 1, 1, 1.0, 0.2),
        ("k", "dire", 1, 1, 1.0, 0.2),
    ]


def test_hero_weekly_trend(run):
    assert rows(run("hero_weekly_trend").filter("hero IN ('a', 'k')")) == [
        (date(1969, 12, 29), "a", 1, 1, 1.0, 1.0, None),
        (date(1970, 1, 5), "a", 2, 1, 0.5, 1.0, 1.0),
        (date(1970, 1, 5), "k", 1, 0, 0.0, 0.5, None),
        (date(1970, 1, 19), "a", 1, 1, 1.0, 1.0, None),
    ]


def test_ally_pair_win_rates(run):
    assert rows(
        run("ally_pair_win_rates").filter(
            "hero IN ('a', 'e', 'k') AND ally IN ('a', 'e', 'k')"
        )
    ) == [
        ("a", "e", 3, 2, 2 / 3, 1.0),
        ("a", "k", 1, 1, 1.0, 2 / 3),
        ("e", "a", 3, 2, 2 / 3, None),
        ("k", "a", 1, 1, 1.0, None),
    ]


def test_matchups_from_matches(run):
    observed_df = run("matchups_from_matches").filter(
        "name IN ('f', 'k') AND other IN ('a', 'f', 'k')"
    )
    assert rows(observed_df) == [
        ("f", "a", 4, 1, 0.0),
        ("f", "k", 1, 0, -25.0),
        ("k", "f", 1, 1, 0.0),
    ]


def test_scraped_vs_observed_advantage(run):
    assert rows(
        run("scraped_vs_observed_advantage").filter(
            "name IN ('f', 'x') AND other IN ('a', 'k')"
        )
    ) == [
        ("f", "a", "both", -5.5, 0.0, 4),
        ("f", "k", "matches", None, -25.0, 1),
        ("x", "a", "site", 1.0, None, 0),
    ]


def test_backtest_counter_scores(run):
    assert rows(run("backtest_counter_scores")) == [
        (-10, 1, 0, 0.0, 24),
        (5, 3, 2, 2 / 3, 72),
    ]


def test_hindsight_counter_per_match(run):
    assert rows(run("hindsight_counter_per_match")) == [
        (1, "x", 1.0),
        (2, "x", 1.0),
        (3, "x", -2.0),
        (4, "x", 1.0),
    ]


def test_similar_lineup_records(run):
    expected = [(*"abcde", 3, 2, 4, 3), (*"abcdk", 1, 1, 4, 3), (*"fghij", 4, 1, 4, 1)]
    assert rows(run("similar_lineup_records")) == expected


def test_frequent_team_sets(run):
    stats_by_itemset = {
        heroes: tuple(stats) for heroes, *stats in rows(run("frequent_team_sets"))
    }
    assert (
        len(stats_by_itemset) == 2 * (10 + 10 + 5 + 1) and "a|k" not in stats_by_itemset
    )
    assert [stats_by_itemset[heroes] for heroes in ("a|b|c|d", "a|e", "f|g|h|i|j")] == [
        (4, 4, 3, 0.75),
        (2, 3, 2, 2 / 3),
        (5, 4, 1, 0.25),
    ]


def test_blended_pick_advice(spark, tmp_path):
    # Over five seasons, b wins 15 of 20 games with a, c or d. Its 15 games with e are below the minimum sample size.
    match_rows = [
        (match_id + 10 * season, *row)
        for season in range(5)
        for match_id, *row in MATCHES
    ]
    tables = {
        "match_heroes": match_rows,
        "matchups": SEASON_TABLES["matchups"],
        "pick_drafts": [(1, ["f", "F"], ["b", None])],
    }
    assert rows(make_query_runner(spark, tmp_path, tables)("blended_pick_advice")) == [
        (1, 1, "a", 6.0, 25.0, 31.0),
        (1, 2, "c", 0.0, 25.0, 25.0),
        (1, 3, "d", 0.0, 25.0, 25.0),
    ]
