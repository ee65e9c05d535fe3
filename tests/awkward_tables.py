"""Small synthetic input tables that cover edge cases within their key constraints.

Names collide as slugs, resemble prompt markers or keywords, or sort differently in UTF-16. The data has tied
values, negative and sparse IDs, duplicate rows, and skew: one key in each log holds about a third of its rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq

from draftlens import schemas
from draftlens.plans.common import DEFAULT_NOW, DEFAULT_WEEK_AGO
from tests.support import (
    make_arrow_table,
    make_index_page,
    make_match_rows,
    make_matchup_page,
    payload,
)

NAMES = [
    *[
        "ashen abbot",
        "Ashen Abbot",
        "ashen-abbot",
        "zürrow",
        "calvaak",
        "calvaak ",
        "vo'ruun",
        "voruun",
    ],
    *[
        "",
        "+plus",
        "-minus",
        "always",
        "ally:calvaak",
        "ｚ",
        "😀",
        "7",
        "ruskith",
        "true",
    ],
]
SLUGS = [
    "ashen-abbot",
    "bog-piper",
    "ruskith",
    "zurrow",
    "calvaak",
    "voruun",
    "",
    "a/b",
    "A",
    "always",
    "7",
    "_x",
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    tables = {
        "index_pages": _generate_index_pages(rng),
        "matchup_pages": _add_duplicates(rng, _generate_matchup_pages(rng)),
        "matchups": _generate_matchups(rng),
        "raw_matches": _add_duplicates(rng, _generate_raw_matches(rng)),
        "match_heroes": _generate_match_heroes(rng),
        "counter_events": _add_duplicates(
            rng,
            _generate_prompt_events(
                rng, [*SLUGS * 3, None, " Zurow ", "😀", "x" * 300]
            ),
        ),
        "pick_events": _add_duplicates(
            rng, _generate_prompt_events(rng, _generate_pick_tokens())
        ),
        "counter_drafts": _generate_drafts(rng, SLUGS),
        "pick_drafts": _generate_drafts(rng, NAMES),
        "prefixes": _generate_prefixes(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(schemas.INPUT_TABLES[name], rows),
            output_dir / f"{name}.parquet",
        )


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime.fromtimestamp(
        DEFAULT_NOW - 43_200 * rng.randrange(20) - rng.choice([0, 0.5]), timezone.utc
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, 10) + [rng.choice(rows)] * (len(rows) // 2)


def _generate_index_pages(rng: random.Random) -> list[tuple]:
    pages = [make_index_page(*rng.choices(SLUGS[:-1], k=14)) for _ in range(8)] + [
        None,
        "",
        make_index_page(),
    ]
    return [
        (i - 3, page, _random_timestamp(rng))
        for i, page in enumerate(rng.sample(pages, len(pages)) + [None])
    ]


def _generate_matchup_pages(rng: random.Random) -> list[tuple]:
    cell_values = ["1%", "1.0%", "-0%", "0%", "-2.5%", "0.1234567%", "35"] * 6 + ["n/a"]

    def generate_page() -> str | None:
        opponents = rng.choices([*SLUGS, "new"], k=rng.randrange(7))
        return (
            make_matchup_page(
                *((opponent, rng.choice(cell_values)) for opponent in opponents)
            )
            if opponents
            else None
        )

    keys = sorted(
        {
            (rng.choice(SLUGS + ["zurrow"] * 6), rng.randrange(-40, 40))
            for _ in range(120)
        }
    )
    return [
        (
            *key,
            generate_page(),
            rng.choice([*range(-4, 9), 0, 0, 0, 0, 0]),
            _random_timestamp(rng),
        )
        for key in keys
    ]


def _generate_matchups(rng: random.Random) -> list[tuple]:
    advantages = [0.0, 0.1, 0.2, 0.3, -0.3, 5.0, -5.0, 1.0000004, -123456.789]
    pairs = [
        (hero, opponent)
        for hero in [*SLUGS, "😀", "ｚ"]
        for opponent in [*SLUGS, "zürrow"]
    ]
    return [
        (hero, rng.choice(advantages), opponent)
        for hero, opponent in pairs
        if rng.random() < 0.7
    ]


def _generate_raw_matches(rng: random.Random) -> list[tuple]:
    def generate_response(match_id: int) -> tuple[str | None, str | None]:
        boundary_times = {
            60: DEFAULT_WEEK_AGO - 60_000,
            70: DEFAULT_WEEK_AGO - 59_999,
            85: DEFAULT_NOW - 59_999,
            -80: 2 * DEFAULT_NOW,
        }
        start_time = boundary_times.get(
            match_id, DEFAULT_WEEK_AGO - 86_400 * rng.choice([1, 7, 8, 14, 30, 20_000])
        )
        heroes = random.Random(match_id + rng.randrange(2)).choices(
            NAMES, k=rng.choice([10] * 8 + [0, 11])
        )
        body = payload(
            heroes,
            start_time=start_time,
            radiant_win=rng.choice([True, True, False, False, "true"]),
        )
        return rng.choice(
            [(body, None)] * 9
            + [(body, ""), (None, "busy"), (body[:-1], None), (None, None)]
        )

    match_ids = (
        [*range(-90, 90, 5)] * 4 + rng.choices(range(-90, 90), k=60) + [55] * 100
    )
    seqs = rng.sample(range(-(10**12), 10**12), len(match_ids))
    return [
        (match_id, seq, *generate_response(match_id), _random_timestamp(rng))
        for match_id, seq in zip(match_ids, seqs)
    ]


def _generate_match_heroes(rng: random.Random) -> list[tuple]:
    rows = make_match_rows(
        50, [*NAMES, *(f"runaway {i}" for i in range(200))], [], True
    )
    for match_id in rng.sample(range(-50, 50), 80):
        heroes = sorted(NAMES, key=lambda name: NAMES.index(name) * rng.random())
        radiant_win = rng.random() < 0.5
        rows += make_match_rows(
            match_id, heroes[:5], heroes[5 : rng.choice([10] * 10 + [9])], radiant_win
        )
        if rng.random() < 0.1:
            rows.append((match_id, not radiant_win, heroes[10], not radiant_win))
    return rows


def _generate_pick_tokens() -> list[str | None]:
    return [
        None,
        "unknown",
        *(prefix + name for prefix in ("", "+", "-", "!", "😀") for name in NAMES),
    ]


def _generate_prompt_events(
    rng: random.Random, tokens: list[str | None]
) -> list[tuple]:
    session_ids = [-(2**63), 2**63 - 1, *range(14)] + [5] * 7
    seqs = [-(2**63), 2**63 - 1, *range(-150, 150)]
    keys = sorted(
        {(rng.choice(session_ids), rng.choice(seqs)) for _ in range(400)}
        | {(5, seqs[0]), (5, seqs[1])}
    )
    return [
        (
            *key,
            rng.choice(tokens),
            rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
        )
        for key in keys
    ]


def _generate_drafts(rng: random.Random, heroes: list[str]) -> list[tuple]:
    def generate_hero_list() -> list[str | None] | None:
        return (
            None
            if rng.random() < 0.1
            else rng.choices([*heroes, None, "unknown"], k=rng.randrange(8))
        )

    drafts = (
        [(generate_hero_list(), generate_hero_list()) for _ in range(60)]
        + [(heroes[:2], heroes[1:3])] * 30
        + [(heroes, heroes)]
    )
    return [
        (
            i - 9,
            *draft,
            rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
        )
        for i, draft in enumerate(drafts)
    ]


def _generate_prefixes(rng: random.Random) -> list[tuple]:
    prefixes = [
        None,
        "%",
        "_",
        *(name[:length] for name in NAMES + SLUGS for length in (1, 6, 30)),
    ]
    return [
        (i, rng.choice(["counter", "pick", "other"]), rng.choice(prefixes))
        for i in range(300)
    ]
