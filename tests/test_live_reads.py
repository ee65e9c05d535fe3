"""Tests that the streaming counter prompt avoids redundant scans. All input is synthetic."""

from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from draftlens.operators import matchup_history
from tests.support import make_matchup_page, rows, count_shuffles

TIMESTAMPS = [datetime.fromtimestamp(second, timezone.utc) for second in range(8)]
RECOGNISED_LINES_SCHEMA = "session_id BIGINT, seq BIGINT, hero STRING"


def make_page_event(name, fetch_seq, html, fetched_at):
    return (None, None, None, None, name, fetch_seq, html, 1, fetched_at)


BATCH = [
    (1, 1, "lina", TIMESTAMPS[2]),
    make_page_event("axe", 1, make_matchup_page(("lina", "2%")), TIMESTAMPS[1]),
]


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_get_relevant_heroes_uses_single_shuffle(frame):
    events_df = frame(
        "name STRING, rows ARRAY<STRUCT<other: STRING>>, enemies ARRAY<STRING>",
        [
            ("a", [("b",), ("c",), (None,)], None),
            ("d", None, None),
            (None, None, ["b", "e", None]),
            (None, [], []),
        ],
    )
    heroes_df = matchup_history._get_relevant_heroes(events_df)
    assert count_shuffles(heroes_df) == 1 and rows(heroes_df) == [
        ("a",),
        ("b",),
        ("d",),
    ]
