"""Tests for ingesting match payloads into stored rows. Payloads are synthetic and many are deliberately malformed."""

import json

import pytest

from draftlens import schemas
from draftlens.operators import deliveries, matches
from tests.support import make_match_rows, payload, rows

NOW = 1_000_000


def reference_parse_payload(text):
    """Parse a payload with Python's JSON parser and return ``(start_time, radiant_win, heroes)``."""

    def get_typed_field(obj, name, expected_type):
        value = obj.get(name) if type(obj) is dict else None
        return value if type(value) is expected_type else None

    try:
        match = json.loads(text)
    except (TypeError, ValueError):
        match = None
    players = get_typed_field(match, "players", list)
    names = (
        None
        if players is None
        else [get_typed_field(player, "hero_name", str) for player in players]
    )
    heroes = names and [name and name.lower() for name in names]
    return (
        get_typed_field(match, "start_time", int),
        get_typed_field(match, "radiant_win", bool),
        heroes,
    )


def test_payload_parsing_matches_strict_json_parser(frame):
    edge_case_values = [
        None,
        7,
        -7,
        1.0,
        "7",
        "",
        "true",
        True,
        [],
        [1],
        {},
        {"hero_name": "X"},
    ]
    valid_json = payload(["Zürrow", " Pad ", "", "ΟΔΟΣ", 'q"\\😀', "9 Lives"])
    texts = [
        *(
            payload(**{name: value})
            for name in ("start_time", "radiant_win", "players")
            for value in edge_case_values
        ),
        *(payload(["A", value]) for value in edge_case_values),
        *(payload(players=[value, {"hero_name": "B"}]) for value in edge_case_values),
        *(valid_json[:end] for end in range(0, len(valid_json), 7)),
        valid_json,
        valid_json[:-1],
        f" \n{valid_json}\n",
        f"{valid_json} x",
        valid_json * 2,
        valid_json + "}",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        payload(
            bans=[{"hero_name": "Decoy", "start_time": 5}],
            match={"radiant_win": False},
            Start_Time=3,
        ),
        None,
        "",
        "null",
        "7",
        "<html>",
        *(
            f"{valid_json},{suffix}"
            for suffix in ('"x":1', "1", valid_json, '{"_seal":"0"}]}')
        ),
        *(
            f"{prefix}{valid_json}"
            for prefix in ('null,"match":', "null,", 'null],"items":[null,')
        ),
        valid_json.replace('"Z\\u00fcrrow"', '"Z","k":1,"k":2'),
        payload(
            players=['{"hero_name": "X"}', {"note": "\\", "hero_name": 'say "7"'}, 7]
        ),
    ]
    parsed_df = deliveries.parse_matches(
        frame(schemas.RAW_MATCHES, [(i, i, text) for i, text in enumerate(texts)])
    )
    actual = {
        row.payload: (row.start_time, row.radiant_win, row.heroes)
        for row in parsed_df.collect()
    }
    assert actual == {text: reference_parse_payload(text) for text in texts}


@pytest.fixture(scope="module")
def judged(frame):
    cases = [
        (payload(), None, "ok"),
        (payload(), "", "fetch_error"),
        (payload(without="start_time"), None, "missing_start_time"),
        (payload(without="players"), None, "missing_players"),
        (payload([*"ABCDEFGH", None]), None, "missing_hero_name"),
        (payload("ABCDEFGHI", without="radiant_win"), None, "incomplete_match"),
        (payload("ABCDEFGHIJK"), None, "incomplete_match"),
        (payload(without="radiant_win"), None, "missing_radiant_win"),
        (payload(start_time=NOW - 60_000), None, "ok"),
        (payload("ABCDEFGHI", start_time=NOW - 59_999), None, "too_recent"),
        (payload(start_time=-(2**63)), None, "ok"),
    ]
    raw_df = frame(
        schemas.RAW_MATCHES,
        [(i, i, text, error) for i, (text, error, _) in enumerate(cases, start=1)],
    )
    return deliveries.parse_and_validate_deliveries(raw_df, NOW), [
        status for _, _, status in cases
    ]


def test_requires_single_json_value_and_ignores_unknown_fields(frame):
    duplicate_key_json = payload(["7 Sins", *"BCDEFGHIJ"]).replace(
        '"B"', '"B","k":1,"k":2'
    )
    texts = [f'{payload()},"x":1', f'null,"match":{payload()}', duplicate_key_json]
    raw_df = frame(schemas.RAW_MATCHES, [(i, i, text) for i, text in enumerate(texts)])
    statuses = rows(
        deliveries.parse_and_validate_deliveries(raw_df, NOW), "match_id", "status"
    )
    assert statuses == list(
        enumerate(["missing_start_time", "missing_start_time", "ok"])
    )


def test_status_reports_first_failed_validation(judged):
    validated_df, statuses = judged
    assert rows(validated_df, "match_id", "status") == list(
        enumerate(statuses, start=1)
    )


def test_freshness_cutoff_stops_at_first_too_recent_match(judged):
    validated_df, _ = judged
    assert rows(
        deliveries.apply_freshness_cutoff(validated_df, "newer"), "match_id"
    ) == [(match_id,) for match_id in range(1, 10)]
    assert rows(
        deliveries.apply_freshness_cutoff(validated_df, "older"), "match_id"
    ) == [(11,)]
    assert (
        deliveries.apply_freshness_cutoff(
            validated_df.filter("match_id != 10"), "newer"
        ).count()
        == 10
    )


def test_next_match_ids_are_outside_stored_range_and_non_negative(frame):
    match_heroes_df = frame(
        schemas.MATCH_HEROES, [(1, True, "a", True), (4, True, "a", True)]
    )
    assert rows(matches.next_match_ids(match_heroes_df, 2)) == [
        ("newer", 1, 5),
        ("newer", 2, 6),
        ("older", 1, 0),
    ]
    empty_df = match_heroes_df.limit(0)
    assert rows(matches.match_id_bounds(empty_df)) == [(None, None)]
    assert rows(matches.next_match_ids(empty_df, 2)) == []
    assert rows(matches.next_match_ids(empty_df, 1, ["older"], seed_id=50)) == [
        ("older", 1, 49)
    ]


def test_complete_matches_exclude_uneven_teams_conflicting_outcomes_and_oversized_matches(
    frame,
):
    match_heroes = [
        *make_match_rows(1, "edcba", "jihgf", False),
        *make_match_rows(2, "abcdef", "ghij", True),
        *make_match_rows(3, "abcde", "fghi", True) + [(3, False, "j", False)],
        *make_match_rows(4, map(str, range(500)), "fghij", True),
    ]
    match_heroes = frame(schemas.MATCH_HEROES, match_heroes)
    assert rows(matches.get_complete_matches(match_heroes)) == [
        (1, False, list("abcde"), list("fghij"))
    ]
    assert rows(matches.find_malformed_matches(match_heroes)) == [
        (2, 6, 4, False),
        (3, 5, 5, True),
        (4, 500, 5, False),
    ]
