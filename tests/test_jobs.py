"""Tests for batch jobs against a store and for the CLI, using synthetic pages and payloads."""

import pytest

from draftlens import cli, schemas
from draftlens.jobs import refresh
from draftlens.plans import prompts
from tests.support import (
    make_index_page,
    make_match_rows,
    make_matchup_page,
    payload,
    rows,
)

NOW = 1_000_000


def test_refresh_creates_table_quarantines_bad_rows_and_is_idempotent(frame, store):
    index_df = frame(schemas.INDEX_PAGES, [(1, make_index_page("axe"))])
    pages_df = frame(
        schemas.MATCHUP_PAGES,
        [("axe", 5, make_matchup_page(("lina", "1%"), ("zeus", "n/a")))] * 2,
    )
    for _ in range(2):
        refresh.refresh(store, index_df, pages_df)
        assert rows(store.matchups.read()) == [("axe", 1.0, "lina", 5)]
        assert rows(store.unreadable_rows.read()) == [("axe", 5, 1, "zeus", "n/a")]


def collect_match_ids(df):
    return sorted({match_id for (match_id,) in rows(df, "match_id")})


@pytest.fixture(scope="module")
def input_dir(frame, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("input")
    tables = {
        "index_pages": [(1, make_index_page("axe", "lina"))],
        "matchup_pages": [("axe", 1, make_matchup_page(("lina", "2%")))],
        "matchups": [("axe", 1.0, "lina")],
        "counter_events": [(1, 1, "lina")],
        "raw_matches": [(5, 1, payload())],
        "pick_events": [(1, 1, "!A"), (2, 1, "-A")],
    }
    for name, records in tables.items():
        frame(schemas.INPUT_TABLES[name], records).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_counters_command_refreshes_only_with_update_flag(
    spark, input_dir, store, tmp_path, capsys
):
    for flags, adv in (([], 1.0), (["--update"], 2.0)):
        output_path = str(tmp_path / f"answers-{adv}")
        cli.main(
            [
                "counters",
                "--input",
                input_dir,
                "--store",
                store.folder,
                "--output",
                output_path,
                *flags,
            ]
        )
        assert rows(spark.read.parquet(output_path)) == [(1, 1, "axe", adv, 1)]
    cli.main(["counter", "--store", store.folder, "lina"])
    assert "|axe |2.0  |1  |" in capsys.readouterr().out


def test_matches_command_loads_from_seed_id_and_ranks_picks_by_default(
    spark, input_dir, store, tmp_path, capsys
):
    base_args = ["matches", "--input", input_dir, "--store", store.folder]
    cli.main([*base_args, "--mode", "both", "--seed-id", "1"])
    assert "Appended 10 rows." in capsys.readouterr().out
    assert rows(store.match_heroes.read()) == make_match_rows(5, "abcde", "fghij", True)
    cli.main([*base_args, "--output", str(tmp_path / "answers")])
    assert rows(spark.read.parquet(str(tmp_path / "answers")), "pos", "hero") == list(
        enumerate("bcde", start=1)
    )
    cli.main(
        [
            *base_args,
            "--output",
            str(tmp_path / "signed"),
            "--minus-is-enemy",
            "--by-side",
        ]
    )
    by_side_rows = rows(
        spark.read.parquet(str(tmp_path / "signed")),
        "session_id",
        "hero",
        "games",
        "wins",
    )
    assert by_side_rows == [
        (session_id, hero, 1, 0) for session_id in (1, 2) for hero in "fghij"
    ]


def test_next_ids_command_uses_current_store_state(spark, input_dir, store, tmp_path):
    base_args = ["next-ids", "--store", store.folder, "--count", "1", "--output"]
    cli.main(
        [
            *base_args,
            str(tmp_path / "early"),
            "--input",
            input_dir,
            "--seed-id",
            "4",
            "--now",
            "0",
        ]
    )
    cli.main(
        [*base_args, str(tmp_path / "loaded"), "--input", input_dir, "--seed-id", "4"]
    )
    cli.main([*base_args, str(tmp_path / "alone")])
    too_recent, loaded, store_only = (
        rows(spark.read.parquet(str(tmp_path / name)))
        for name in ("early", "loaded", "alone")
    )
    assert too_recent == [("newer", 1, 5, 1, "too_recent"), ("older", 1, 3, 0, None)]
    assert (
        [row[:3] for row in loaded] == store_only == [("newer", 1, 6), ("older", 1, 4)]
    )


def test_repair_replaces_matches_idempotently_and_reports_unrepairable_ids(
    spark, frame, input_dir, store, tmp_path
):
    valid_rows = make_match_rows(4, "klmno", "pqrst", False)
    unrepairable_rows = make_match_rows(6, "a", "b", True)
    store.match_heroes.append(
        frame(
            schemas.MATCH_HEROES,
            valid_rows + make_match_rows(5, "axy", "z", False) + unrepairable_rows,
        )
    )
    files_per_run = []
    for output_path in (str(tmp_path / "first"), str(tmp_path / "second")):
        cli.main(
            [
                "repair",
                "--input",
                input_dir,
                "--store",
                store.folder,
                "--output",
                output_path,
            ]
        )
        assert (
            rows(store.match_heroes.read())
            == valid_rows
            + make_match_rows(5, "abcde", "fghij", True)
            + unrepairable_rows
        )
        assert rows(spark.read.parquet(output_path)) == [(6,)]
        files_per_run.append(store.match_heroes.read().inputFiles())
    assert files_per_run[0] == files_per_run[1]


def test_run_command_writes_to_save_to_path_only_for_supported_plans(
    spark, frame, tmp_path
):
    frame(schemas.MATCH_HEROES, make_match_rows(0, "a", "b", True)).write.parquet(
        str(tmp_path / "match_heroes.parquet")
    )
    options = ["--input", str(tmp_path), "--save-to", str(tmp_path / "list")]
    cli.main(["run", "next_match_ids", *options])
    assert spark.read.parquet(str(tmp_path / "list")).count() == 100_000
    with pytest.raises(SystemExit, match="does not apply"):
        cli.main(["run", "match_id_bounds", *options])


def test_extreme_advantage_values_are_stored_and_ranked(spark, frame, tmp_path):
    cells = {
        "axe": "99999999999999%",
        "sven": "9000000000000%",
        "tiny": f"-{'9' * 300}%",
        "zeus": "0.5%",
    }
    tables = {
        "index_pages": [(1, make_index_page(*cells, "lina", "pudge"))],
        "matchup_pages": [
            (name, 1, make_matchup_page(("lina", cell))) for name, cell in cells.items()
        ],
        "matchups": [("axe", 1.25, "pudge")],
        "counter_events": [(1, 1, "pudge"), (1, 2, "lina")],
    }
    for name, records in tables.items():
        frame(schemas.INPUT_TABLES[name], records).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert rows(
        prompts.update_then_counter_sessions(spark, str(tmp_path)),
        "seq",
        "pos",
        "name",
        "s_adv",
    ) == [
        (1, 1, "axe", 1.25),
        (2, 1, "axe", 100_000_000_000_000.25),
        (2, 2, "sven", 9e12),
        (2, 3, "zeus", 0.5),
        (2, 4, "tiny", -1e17),
    ]


def test_streamed_store_can_be_compacted_exported_and_queried(
    spark, frame, store, tmp_path, capsys
):
    inbox_dir = str(tmp_path / "inbox")
    export_dir = str(tmp_path / "exported")
    for match_id in (1, 2):
        frame(schemas.RAW_MATCHES, [(match_id, match_id, payload())]).write.mode(
            "append"
        ).parquet(inbox_dir)
    cli.main(
        [
            "follow",
            "matches",
            "--inbox",
            inbox_dir,
            "--store",
            store.folder,
            "--files-per-batch",
            "1",
        ]
    )
    cli.main(["compact", "--store", store.folder])
    cli.main(
        ["export", "match_heroes", "--store", store.folder, "--output", export_dir]
    )
    assert len(store.match_heroes.read().inputFiles()) == 1
    assert collect_match_ids(spark.read.parquet(export_dir)) == [1, 2]
    cli.main(["pick", "--store", store.folder, "--enemies", "A"])
    assert "|e   |2   |4  |" in capsys.readouterr().out


def test_cli_loads_saved_pages_and_runs_predefined_plans(
    input_dir, store, tmp_path, capsys
):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "zeus.html").write_text(make_matchup_page(("axe", "3%")))
    cli.main(
        [
            "load",
            "--store",
            store.folder,
            "--pages",
            str(tmp_path / "pages"),
            "--fetch-seq",
            "7",
        ]
    )
    assert rows(store.matchups.read()) == [("zeus", 3.0, "axe", 7)]
    cli.main(["run", "hero_catalog", "--input", input_dir])
    assert "|1      |11 |lina|" in capsys.readouterr().out
