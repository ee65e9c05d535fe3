"""Tests for token classification, autocompletion and spelling suggestions, using synthetic sessions."""

import random

import pytest

from draftlens import schemas
from draftlens.operators import sessions, spelling
from draftlens.operators.catalog import get_distinct_heroes
from tests.support import sort_rows, rows


@pytest.fixture
def known(frame):
    return lambda heroes: get_distinct_heroes(
        frame("hero STRING", [(hero,) for hero in heroes])
    )


def make_prompt_events_df(frame, tokens):
    events = [(1, 10 * i, token) for i, token in enumerate(tokens, start=1)]
    return frame(schemas.PROMPT_EVENTS, events[::-1] + events[:2])


@pytest.mark.parametrize("minus_is_enemy", [False, True])
def test_tokens_are_classified_by_first_matching_rule(frame, known, minus_is_enemy):
    cases = {
        None: ("skip", None),
        "": ("skip", None),
        "+Lina": ("ally", "lina"),
        "ZEUS": ("ally", "zeus"),
        "+nobody": ("noop", None),
        "+odd": ("noop", None),
        "-nobody": ("noop", None),
        "-Axe": ("enemy", "axe") if minus_is_enemy else ("noop", None),
        "!axe": ("enemy", "axe"),
        "😀axe": ("enemy", "axe"),
        " axe": ("enemy", "axe"),
        "typo": ("enemy", "ypo"),
        "!": ("enemy", ""),
    }
    classified_df = sessions.classify_picks(
        make_prompt_events_df(frame, cases),
        known(["axe", "lina", "zeus", "+odd"]),
        minus_is_enemy,
    )
    assert [row[2:] for row in rows(classified_df)] == list(cases.values())


def test_prefix_search_matches_entire_prefix_literally(frame):
    long_name = "l" + "o" * 40
    heroes_df = frame(
        "hero STRING", [("lion",), ("axe",), ("lina",), ("lina",), (long_name,), ("",)]
    )
    prefixes = ["li", "li", "", "Li", "l_", "%", None, long_name, long_name[:30] + "x"]
    prefixes_df = frame("prefix STRING", [(prefix,) for prefix in prefixes])
    assert rows(spelling.prefix_search(prefixes_df, heroes_df)) == [
        *(
            ("", i, hero)
            for i, hero in enumerate(["", "axe", "lina", "lina", "lion", long_name])
        ),
        *(("li", i, hero) for i, hero in enumerate(["lina", "lina", "lion"])),
        (long_name, 0, long_name),
    ]


def edit_distance(left, right):
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current_row = [i]
        for j, right_char in enumerate(right):
            current_row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def test_suggestions_match_brute_force_edit_distance(frame, known):
    rng = random.Random(3)

    def generate_words(alphabet, count):
        return sorted(
            {"".join(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(count)}
        )

    heroes = generate_words("abc😀", 40)
    tokens = generate_words("abcA😀 ", 1_500)
    expected = []
    for token in set(tokens) - set(heroes) - {""}:
        distance, hero = min(
            (edit_distance(token.lower().strip(" "), hero), hero)
            for hero in heroes
            if hero
        )
        expected.append(
            (token, hero, distance) if distance <= 2 else (token, None, None)
        )
    suggestions_df = spelling.suggest_hero_names(
        make_prompt_events_df(frame, tokens), known(heroes)
    )
    assert rows(suggestions_df, "token", "suggestion", "distance") == sort_rows(
        expected
    )
