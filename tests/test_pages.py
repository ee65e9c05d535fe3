"""Tests for hero catalogs, matchup advantages and matchup history, using synthetic pages."""

import random
import re
from datetime import datetime, timezone

from draftlens import schemas
from draftlens.operators import catalog, matchup_audits, matchup_history, matchups
from tests.support import make_index_page, make_matchup_page, rows


def timestamp_for_day(day):
    return datetime(2024, 1, day, tzinfo=timezone.utc)


def test_catalog_skips_menu_links_and_keeps_remaining_hero_links(frame):
    page = (
        '<a href="/about">'
        + make_index_page("axe", "lina", "axe", "axe/guides", "", "/heroes/x")
        + "<a href=/HEROES/no>"
    )
    pages_df = frame(
        schemas.INDEX_PAGES, [(1, page), (2, make_index_page()), (3, None)]
    )
    heroes = ["axe", "lina", "axe", "axe/guides", "", "x"]
    assert rows(catalog.hero_catalog(pages_df)) == [
        (1, 10 + i, hero) for i, hero in enumerate(heroes)
    ]
    assert rows(catalog.get_latest_catalog(pages_df)) == [
        (hero,) for hero in sorted(heroes)
    ]


def test_advantage_parsing_strips_last_character_and_requires_plain_decimal(frame):
    cases = {
        "2.50%": 2.5,
        "<b>-1.00</b>%": -1.0,
        "12": 1.0,
        "+.5%": 0.5,
        "3.%": 3.0,
        "\n 1.5 %": 1.5,
        "&#45;2&#37;": -2.0,
        "7😀": 7.0,
        "1.5\n": 1.5,
        "2.5% ": None,
        "5": None,
        "%": None,
        "": None,
        "1.2.3%": None,
        "1e3%": None,
        "1.5d%": None,
        "nan%": None,
        "inf%": None,
        "−1%": None,
        "2,5%": None,
        "&nbsp;1%": None,
        "9" * 400 + "%": None,
    }
    page = ("axe", 1, make_matchup_page(*(("lina", cell) for cell in cases)))
    extracted_df = matchups.extract_matchups(
        frame(schemas.MATCHUP_PAGES, [page, page, ("axe", 2, None)])
    )
    assert rows(extracted_df, "row_pos", "adv") == list(enumerate(cases.values()))


def test_refresh_upserts_latest_valid_row_for_catalog_heroes(frame):
    existing_df = frame(
        schemas.MATCHUPS,
        [("axe", 9.0, "lina"), ("axe", 7.0, "tiny"), ("axe", 4.0, "zeus")],
    )
    pages = [
        (
            "axe",
            2,
            make_matchup_page(
                ("lina", "2.5%"), ("lina", "1.0%"), ("lina", "n/a"), ("zeus", "4%")
            ),
        ),
        ("axe", 1, make_matchup_page(("lina", "8%"), ("pudge", "-1%"))),
        ("sven", 3, make_matchup_page(("axe", "1%"))),
    ]
    index_df = frame(schemas.INDEX_PAGES, [(1, make_index_page("axe"))])
    refreshed_df = matchups.refresh_matchups(
        existing_df, index_df, frame(schemas.MATCHUP_PAGES, pages)
    )
    assert rows(matchup_audits.classify_refresh_changes(existing_df, refreshed_df)) == [
        ("axe", "lina", "updated", 9.0, 1.0, 2),
        ("axe", "pudge", "inserted", None, -1.0, 1),
        ("axe", "tiny", "stale", 7.0, 7.0, None),
        ("axe", "zeus", "confirmed", 4.0, 4.0, 2),
    ]
