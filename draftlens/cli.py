"""Hero-draft analytics on Spark: load pages and matches, and recommend picks."""

from __future__ import annotations

import argparse
import inspect
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from draftlens import schemas
from draftlens.jobs import fetching, ingest, refresh
from draftlens.jobs.entry_points import (
    MatchMode,
    run_counter_job,
    run_fetch_cycle,
    run_match_job,
    run_repair,
)
from draftlens.operators.catalog import hero_catalog
from draftlens.operators.counters import rank_counters
from draftlens.operators.picks import rank_picks
from draftlens.plans import advice, learning, loads, pages, prompts, replays, reports
from draftlens.session import build_session
from draftlens.sources.inputs import read_parquet_stream
from draftlens.sources.store import Store
from draftlens.sources.tables import publish
from draftlens.streaming.deliveries import FetchHealth, HeroTallies, MatchIngest
from draftlens.streaming.live import LiveCounters, LivePicks
from draftlens.streaming.matchups import MatchupUpserts
from draftlens.streaming.sessions import (
    CounterSessions,
    DraftStates,
    EnemyRounds,
    PickSessions,
)

MAX_DISPLAY_ROWS = 200

# Static inputs passed to each streaming job's constructor after the store: the hero catalog or store tables.
STATIC_INPUTS = {
    MatchIngest: [],
    HeroTallies: [],
    FetchHealth: [],
    MatchupUpserts: ["catalog"],
    EnemyRounds: ["catalog"],
    CounterSessions: ["catalog", "matchups"],
    DraftStates: ["match_heroes"],
    PickSessions: ["match_heroes"],
    LiveCounters: ["catalog"],
    LivePicks: [],
}
STREAMING_JOBS = {job.name: job for job in STATIC_INPUTS}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.run(build_session(options.master), options)


def get_available_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``draftlens.plans``, keyed by name."""
    return {
        name: function
        for module in (pages, loads, prompts, advice, reports, replays, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _counters(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rank counters for each line entered at the counter prompt."""
    run_counter_job(
        options.input, Store(spark, options.store), options.output, options.update
    )


def _matches(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load matches outside the stored id range, or rank picks for each line entered at the pick prompt."""
    store = Store(spark, options.store)
    query_kwargs = {
        "minus_is_enemy": options.minus_is_enemy,
        "by_side": options.by_side,
    }
    result = run_match_job(
        options.input,
        store,
        options.mode,
        options.now,
        options.output,
        options.seed_id,
        **query_kwargs,
    )
    if options.mode is not MatchMode.QUERY:
        print(f"Appended {result.count()} rows.")
    elif not options.output:
        _write_or_show(result)


def _next_ids(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the match ids to fetch next. With --input, first load its deliveries in both directions."""
    store = Store(spark, options.store)
    if options.input:
        run_fetch_cycle(
            options.input,
            store,
            options.output,
            options.now,
            options.count,
            options.seed_id,
        )
    else:
        fetching.write_work_list(store, options.output, options.count, options.seed_id)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace malformed matches with valid redeliveries, and write the ids that could not be repaired."""
    run_repair(options.input, Store(spark, options.store), options.output, options.now)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a directory of saved HTML pages or JSON Lines deliveries."""
    store = Store(spark, options.store)
    if options.pages:
        refresh.load_page_files(store, options.pages, options.fetch_seq)
    else:
        print(
            f"Appended {ingest.load_delivery_files(store, options.deliveries, options.now).count()} rows."
        )


def _counter(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rank the counters to one list of enemies, best first."""
    _write_or_show(
        rank_counters(Store(spark, options.store).matchups.read(), options.enemies)
    )


def _pick(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rank the picks for one draft, best last."""
    enemies, allies = (
        [name.lower() for name in names] for names in (options.enemies, options.allies)
    )
    _write_or_show(
        rank_picks(Store(spark, options.store).match_heroes.read(), enemies, allies)
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates the store's tables as Parquet files arrive in a directory."""
    store = Store(spark, options.store)
    job_cls = STREAMING_JOBS[options.job]

    def read_static_input(name: str) -> DataFrame:
        if name != "catalog":
            return store.table(name).read()
        if not options.index_pages:
            raise SystemExit(f"follow {job_cls.name} needs --index-pages")
        return hero_catalog(
            spark.read.schema(schemas.INDEX_PAGES).parquet(options.index_pages)
        )

    stream = read_parquet_stream(
        spark, options.inbox, job_cls.schema, options.files_per_batch
    )
    job_kwargs = _get_optional_kwarg(options, "minus_is_enemy", job_cls)
    job_cls(store, *map(read_static_input, STATIC_INPUTS[job_cls]), **job_kwargs).start(
        stream, options.every
    ).awaitTermination()


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined plan on a directory of input tables, and show or write the result."""
    plan = get_available_plans()[options.name]
    _write_or_show(
        plan(spark, options.input, **_get_optional_kwarg(options, "save_to", plan)),
        options.output,
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a store table, or export it as plain Parquet."""
    _write_or_show(
        Store(spark, options.store).table(options.table).read(), options.output
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files in the store's tables. Must not run concurrently with other writers."""
    store = Store(spark, options.store)
    for name in options.tables:
        store.table(name).compact()


def _get_optional_kwarg(
    options: argparse.Namespace, name: str, func: Callable
) -> dict[str, object]:
    """Return the option as a kwargs dict, empty if unset. Exit if it is set but ``func`` does not accept it."""
    value = getattr(options, name)
    if value and name not in inspect.signature(func).parameters:
        raise SystemExit(
            f"--{name.replace('_', '-')} does not apply to {func.__name__}"
        )
    return {name: value} if value else {}


def _write_or_show(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        publish(df, output_dir)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="draftlens", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    dir_help = {
        "input": "folder of input tables",
        "store": "folder of the maintained tables",
        "inbox": "folder in which files arrive",
        "output": "new folder for the result",
    }

    def add_command(
        name: str, handler: Callable[..., None], *required_dirs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for dir_option in required_dirs:
            subparser.add_argument(
                f"--{dir_option}", required=True, help=dir_help[dir_option]
            )
        return subparser

    def add_now_option(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--now",
            type=int,
            default=int(time.time()),
            help="epoch second by which ages are judged",
        )
        return subparser

    counters_parser = add_command("counters", _counters, "input", "store", "output")
    counters_parser.add_argument(
        "--update",
        action="store_true",
        help="refresh the advantages from the pages first",
    )

    matches_parser = add_now_option(add_command("matches", _matches, "input", "store"))
    modes = "|".join(mode.value for mode in MatchMode)
    matches_parser.add_argument(
        "--mode",
        type=MatchMode,
        default=MatchMode.QUERY,
        metavar=modes,
        help="default: query",
    )
    matches_parser.add_argument("--output", help=dir_help["output"])
    matches_parser.add_argument(
        "--by-side",
        action="store_true",
        help="answer by win rates with allies and against enemies",
    )

    next_ids_parser = add_now_option(
        add_command("next-ids", _next_ids, "store", "output")
    )
    next_ids_parser.add_argument("--input", help=dir_help["input"])
    next_ids_parser.add_argument(
        "--count",
        type=int,
        default=fetching.IDS_PER_DIRECTION,
        help="ids in each direction",
    )
    for command_parser in (matches_parser, next_ids_parser):
        command_parser.add_argument(
            "--seed-id",
            type=int,
            help="match id from which an empty store starts walking",
        )

    add_now_option(add_command("repair", _repair, "input", "store", "output"))

    load_parser = add_now_option(add_command("load", _load, "store"))
    source_group = load_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--pages", help="folder with one <slug>.html per hero")
    source_group.add_argument("--deliveries", help="folder of JSON-lines files")
    load_parser.add_argument(
        "--fetch-seq", type=int, default=0, help="the pages' place among all fetches"
    )

    add_command("counter", _counter, "store").add_argument(
        "enemies", nargs="+", metavar="slug"
    )

    pick_parser = add_command("pick", _pick, "store")
    pick_parser.add_argument("--enemies", nargs="+", default=[], metavar="name")
    pick_parser.add_argument("--allies", nargs="+", default=[], metavar="name")

    follow_parser = add_command("follow", _follow, "inbox", "store")
    follow_parser.add_argument("job", choices=STREAMING_JOBS)
    follow_parser.add_argument(
        "--index-pages",
        help="Parquet table of index pages, for the jobs that need the catalog",
    )
    follow_parser.add_argument(
        "--every",
        help='interval such as "1 minute"; without it, stop when the inbox is drained',
    )
    follow_parser.add_argument("--files-per-batch", type=int)
    for command_parser in (matches_parser, follow_parser):
        command_parser.add_argument(
            "--minus-is-enemy",
            action="store_true",
            help='read "-name" at the pick prompt as an enemy',
        )

    run_parser = add_command("run", _run, "input")
    run_parser.add_argument(
        "name",
        choices=get_available_plans(),
        metavar="name",
        help="one of: %(choices)s",
    )
    run_parser.add_argument("--output", help=dir_help["output"])
    run_parser.add_argument(
        "--save-to", help="new folder for the model, list or table that the run saves"
    )

    export_parser = add_command("export", _export, "store")
    export_parser.add_argument(
        "table",
        choices=Store.table_names(),
        metavar="table",
        help="one of: %(choices)s",
    )
    export_parser.add_argument("--output", help=dir_help["output"])

    compact_parser = add_command("compact", _compact, "store")
    compact_parser.add_argument(
        "--tables",
        nargs="+",
        choices=Store.table_names(),
        metavar="table",
        help="default: all",
    )
    compact_parser.set_defaults(tables=Store.table_names())
    return parser
