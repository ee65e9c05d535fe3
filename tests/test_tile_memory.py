"""Tests that pick counting does not load a whole tile of matches into memory. All input is synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from draftlens import schemas
from draftlens.operators import picks
from draftlens.plans import prompts
from tests.support import make_match_rows, get_physical_plan, rows

MATCH = make_match_rows(1, "abcde", "fghij", False)
BATCH_ROWS = 10_000


def count_with_peak_memory(counter, num_batches):
    """Return the counts and peak memory in bytes for a tile with one query and ``num_batches`` entry batches."""
    arrow_baseline_bytes = pa.total_allocated_bytes()
    arrow_usage_samples = []

    def generate_tile_batches():
        yield pa.record_batch(
            {
                "label": pa.nulls(1, pa.int64()),
                "tags": [[2]],
                "question": [7],
                "until": [0],
            }
        )
        for _ in range(num_batches):
            arrow_usage_samples.append(
                pa.total_allocated_bytes() - arrow_baseline_bytes
            )
            zeros = np.zeros(BATCH_ROWS, dtype=np.int64)
            yield pa.record_batch(
                {
                    "label": zeros,
                    "since": zeros,
                    "tags": pa.repeat([1, 2, 3], BATCH_ROWS),
                }
            )

    tracemalloc.start()
    try:
        counts = pa.Table.from_batches(
            counter.count_tile(generate_tile_batches())
        ).to_pylist()
        return counts, tracemalloc.get_traced_memory()[1] + max(arrow_usage_samples)
    finally:
        tracemalloc.stop()


def assert_constant_memory(counter):
    (_, small_peak), (counts, large_peak) = count_with_peak_memory(
        counter, 10
    ), count_with_peak_memory(counter, 100)
    assert counts == [{"question": 7, "label": 0, "n": 100 * BATCH_ROWS}]
    assert large_peak < 1.2 * small_peak


def assert_tiles_are_streamed(*plans):
    assert "MapInArrow" in "".join(plans) and "GroupsInArrow" not in "".join(plans)


def test_rank_picks_batch_streams_tiles(frame):
    ranked_df = picks.rank_picks_batch(
        frame(schemas.MATCH_HEROES, MATCH), frame(schemas.DRAFTS, [(1, [], ["f"])])
    )
    assert_tiles_are_streamed(get_physical_plan(ranked_df))
    assert rows(ranked_df, "hero", "wins") == [(hero, 1) for hero in "ghij"]


def write_session(frame, folder, token):
    frame(schemas.MATCH_HEROES, MATCH).write.parquet(f"{folder}/match_heroes.parquet")
    frame(schemas.PROMPT_EVENTS, [(1, 1, token)]).write.parquet(
        f"{folder}/pick_events.parquet"
    )
    return str(folder)


def test_pick_sessions_streams_tiles(spark, frame, tmp_path):
    result_df = prompts.pick_sessions(spark, write_session(frame, tmp_path, "+f"))
    assert_tiles_are_streamed(get_physical_plan(result_df))
    assert rows(result_df, "hero", "wins") == [(hero, 1) for hero in "ghij"]


def test_signed_pick_sessions_streams_tiles(spark, frame, tmp_path, saved_plans):
    result_df = prompts.signed_pick_sessions(
        spark, write_session(frame, tmp_path, "-f")
    )
    assert_tiles_are_streamed(*saved_plans)
    assert rows(result_df, "hero", "games", "wins") == [
        (hero, 1, 0) for hero in "abcde"
    ]


def test_rank_picks_by_side_streams_tiles(frame):
    ranked_df = picks.rank_picks_by_side(
        frame(schemas.MATCH_HEROES, MATCH), frame(schemas.DRAFTS, [(1, ["a"], [])])
    )
    assert_tiles_are_streamed(get_physical_plan(ranked_df))
    assert rows(ranked_df, "hero", "games", "wins") == [
        (hero, 1, 1) for hero in "fghij"
    ]


EXTRA_HEROES = [f"hero {i}" for i in range(40)]
MATCHES_WITH_EXTRA_HEROES = MATCH + [
    row
    for offset in range(0, 40, 10)
    for row in make_match_rows(
        2 + offset,
        EXTRA_HEROES[offset : offset + 5],
        EXTRA_HEROES[offset + 5 : offset + 10],
        True,
    )
]


def expected_last_team_stats(num_picked):
    """Return ``(num_picked, hero, games, wins)`` for each unpicked teammate of the last picked hero.

    The first ``num_picked`` heroes in ``EXTRA_HEROES`` are assumed to be allies.
    """
    return [
        (num_picked, hero, 1, int(num_picked % 10 < 5))
        for hero in EXTRA_HEROES[num_picked : num_picked + -num_picked % 5]
    ]
