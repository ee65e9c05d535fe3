"""Tests for streaming jobs with late data, duplicates, restarts and crashes. All input is synthetic."""

import random
import re
from datetime import datetime, timezone

import pytest
from draftlens.sources.inputs import read_parquet_stream
from draftlens.streaming.matchups import MatchupUpserts
from tests.support import make_matchup_page, payload, rows

NOW = 1_000_000

# Null values for the input-line columns of a row that represents a fetch.
NULL_LINE_FIELDS = (None,) * 4


@pytest.fixture
def feed(spark, frame, tmp_path):
    """Return a helper that appends rows to the input directory and runs a job until all input is processed."""

    def run_job(job, batch):
        if batch:
            frame(job.schema, batch).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "inbox")
            )
        job.start(
            read_parquet_stream(spark, str(tmp_path / "inbox"), job.schema)
        ).awaitTermination()
        return job

    return run_job


def utc_timestamp(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)


def simulate_outage(*_):
    raise OSError("made-up outage")


def test_late_stale_page_only_inserts_missing_matchups(feed, frame, store):
    catalog_df = frame("hero STRING", [("axe",)])
    for page in [
        ("axe", 9, make_matchup_page(("lina", "1%"))),
        ("axe", 2, make_matchup_page(("lina", "5%"), ("zeus", "6%"))),
    ]:
        feed(MatchupUpserts(store, catalog_df), [page])
    assert rows(store.matchups.read()) == [
        ("axe", 1.0, "lina", 9),
        ("axe", 6.0, "zeus", 2),
    ]


def generate_out_of_order_sessions(tokens):
    """Return session input lines and the same lines in three batches, with some out of order or duplicated."""
    rng = random.Random(7)
    lines = [
        (session_id, 3 * i, rng.choice(tokens))
        for session_id in range(30)
        for i in range(24)
    ]
    batches = [[], [], []]
    for line in lines:
        batches[rng.randrange(3) if rng.random() < 0.05 else line[1] // 24].append(line)
    batches[2] += rng.sample(lines, 5)
    return lines, batches
