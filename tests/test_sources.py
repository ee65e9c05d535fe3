"""Tests for stored tables and file-based sources."""

from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from draftlens import schemas
from draftlens.sources import tables
from draftlens.sources.delivery_files import (
    UNREADABLE_LINE_ERROR,
    read_delivery_files,
    write_delivery_files,
)
from draftlens.sources.folders import Folder
from draftlens.sources.page_files import read_page_files, write_page_files
from draftlens.sources.tables import KeyedTable, Table, publish
from tests.support import payload, rows

SCHEMA = "key BIGINT, value STRING"


def test_table_supports_append_and_replace_from_own_snapshot(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert not table.exists() and rows(table.read()) == []
    table.create_if_absent(frame("key BIGINT", [(1,)]))
    table.create_if_absent(frame(SCHEMA, [(9, "ignored")]))
    assert rows(table.append(frame(SCHEMA, [(2, "b")]))) == [(2, "b")]
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("key", col("key") * 10))
    assert rows(table.read()) == [(10, None), (20, "b")]
    assert rows(snapshot_df) == [(1, None), (2, "b")]


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(frame(SCHEMA, [(1, "a")]), label="first")
    uncommitted_writer = frame(SCHEMA, [(2, "half")]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(str(tmp_path / "00000002-full-second"))
    assert rows(table.read()) == [(1, "a")]

    assert rows(table.append(frame(SCHEMA, [(1, "again")]), label="first")) == [
        (1, "a")
    ]
    table.append(frame(SCHEMA, [(2, "b")]), label="second")
    assert rows(table.read()) == [(1, "a"), (2, "b")]


def test_keyed_table_keeps_latest_row_per_key_after_compaction(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch in (
        [(1, "old"), (2, "kept")],
        [(1, "newer")],
        [(1, "newest"), (3, None)],
    ):
        table.append(frame(SCHEMA, batch))
    expected = [(1, "newest"), (2, "kept"), (3, None)]
    assert rows(table.read()) == expected
    table.compact()
    assert rows(table.read()) == expected
    assert len(table.read().inputFiles()) == 1


def test_filesystem_calls_per_append_do_not_grow_with_table_history(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "LIVE_WRITES", 3)
    calls = []
    for name in ("names", "holds", "size", "create"):
        method = getattr(Folder, name)
        monkeypatch.setattr(
            Folder,
            name,
            lambda *args, method=method: calls.append(method) or method(*args),
        )
    table, reader, call_counts = (
        *(KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]) for _ in range(2)),
        [],
    )
    assert not reader.exists()
    for batch_id in range(12):
        calls.clear()
        table.append(
            frame(SCHEMA, [(batch_id, "own"), (-1, f"batch {batch_id}")]).coalesce(1),
            label=f"batch{batch_id}",
        )
        assert len(table.read().inputFiles()) <= 3
        call_counts.append(len(calls))
    assert max(call_counts[8:]) <= max(call_counts[:4])

    expected = [(-1, "batch 11"), *((batch_id, "own") for batch_id in range(12))]
    replayed_df = reader.append(frame(SCHEMA, [(99, "replayed")]), label="batch11")
    assert rows(replayed_df, "key", "value") == [(-1, "batch 11"), (11, "own")]
    assert rows(reader.read()) == rows(table.read()) == expected


def test_publish_fails_if_output_exists(frame, tmp_path):
    publish(frame(SCHEMA, [(1, "a")]), str(tmp_path / "result"))
    with pytest.raises(AnalysisException, match="already exists"):
        publish(frame(SCHEMA, [(2, "b")]), str(tmp_path / "result"))


def test_page_files_round_trip_any_name_and_content(spark, frame, tmp_path):
    names = [
        "axe",
        "Axe",
        "",
        "@",
        "a/../b",
        "_hidden",
        ".dot",
        "a+b c%20",
        "zürrow",
        "x.html",
        "https://h/?q=*",
    ]
    names.append("ü" * 150)
    pages = [(name, f"<p>{name}\r\né" * i) for i, name in enumerate(names)]
    folder = tmp_path / "saved pages"
    write_page_files(frame("name STRING, html STRING", pages), str(folder))
    assert (folder / "%41xe.html").read_bytes() == "<p>Axe\r\né".encode()
    assert (folder / "axe.html").read_bytes() == b""
    assert rows(
        read_page_files(spark, str(folder)).filter("html != ''"), "name", "html"
    ) == sorted(pages[1:])


def test_delivery_files_round_trip_and_preserve_malformed_lines(spark, frame, tmp_path):
    fetched_at = datetime(2024, 3, 1, 1, 2, 3, 456789, timezone.utc)
    raw_df = frame(
        schemas.RAW_MATCHES,
        [(1, 1, payload() + "\n ", None, fetched_at), (2**62, 2, None, "", fetched_at)],
    )
    folder = tmp_path / "deliveries"
    write_delivery_files(raw_df, str(folder))
    assert rows(read_delivery_files(spark, str(folder))) == rows(raw_df)

    # Synthetic malformed input: a truncated line, a blank line, and a record with missing IDs.
    (folder / "more.json").write_text('{"match_id": 3, "ing\n\n{"payload": "{}"}\n')
    malformed_df = read_delivery_files(spark, str(folder)).filter(
        col("error") == UNREADABLE_LINE_ERROR
    )
    assert rows(malformed_df, "payload") == [
        ('{"match_id": 3, "ing',),
        ('{"payload": "{}"}',),
    ]
