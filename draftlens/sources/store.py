"""The table store: one directory containing every table that the batch and streaming jobs maintain."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession

from draftlens import schemas
from draftlens.sources.tables import KeyedTable, Table

_PAGE_ROW_SCHEMA = (
    "name STRING, fetch_seq BIGINT, row_pos BIGINT, other STRING, unreadable STRING"
)
_ENEMY_LINE_SCHEMA = (
    "session_id BIGINT, seq BIGINT, hero STRING, round BIGINT, enemies ARRAY<STRING>"
)
_PICK_LIST_FIELDS = "enemies ARRAY<STRING>, allies ARRAY<STRING>"
_PICK_RANKING_FIELD = "ranking ARRAY<STRUCT<wins: BIGINT, hero: STRING>>"


class Store:
    """Provides access to the tables under ``folder``, which may not exist yet."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    @cached_property
    def matchups(self) -> Table:
        """Matchup advantages. ``fetch_seq`` identifies the source fetch and is null for imported rows."""
        return self._table("matchups", f"{schemas.MATCHUPS}, fetch_seq BIGINT")

    @cached_property
    def unreadable_rows(self) -> KeyedTable:
        """Quarantine table for page rows whose advantage could not be parsed."""
        return self._keyed(
            "unreadable_rows", _PAGE_ROW_SCHEMA, "name", "fetch_seq", "row_pos"
        )

    @cached_property
    def aborted_crawls(self) -> KeyedTable:
        """The row at which each crawl was aborted during a strict refresh."""
        return self._keyed(
            "aborted_crawls", f"page_id BIGINT, {_PAGE_ROW_SCHEMA}", "page_id"
        )

    @cached_property
    def match_heroes(self) -> Table:
        """One row per hero and match. Loads are append-only; a repair replaces entire matches."""
        return self._table("match_heroes", schemas.MATCH_HEROES, "match_id")

    @cached_property
    def rejected_deliveries(self) -> KeyedTable:
        """Quarantined deliveries with their status. The key includes the payload to distinguish lines without ids."""
        schema = f"{schemas.RAW_MATCHES}, status STRING"
        return self._keyed(
            "rejected_deliveries", schema, "match_id", "ingest_seq", "payload"
        )

    @cached_property
    def held_deliveries(self) -> KeyedTable:
        """Deliveries deferred for arriving too early, with their latest status. ``too_recent`` means still pending."""
        schema = f"{schemas.RAW_MATCHES}, due_at BIGINT, status STRING"
        return self._keyed(
            "held_deliveries", schema, "due_at", "match_id", "ingest_seq"
        )

    @cached_property
    def enemy_rounds(self) -> KeyedTable:
        """Streamed counter-prompt lines, each with its enemy list."""
        return self._keyed("enemy_rounds", _ENEMY_LINE_SCHEMA, "session_id", "seq")

    @cached_property
    def counter_answers(self) -> KeyedTable:
        """Streamed counter-prompt lines, each with its enemy list and best counter."""
        schema = f"{_ENEMY_LINE_SCHEMA}, best_counter STRING, s_adv DOUBLE"
        return self._keyed("counter_answers", schema, "session_id", "seq")

    @cached_property
    def draft_states(self) -> KeyedTable:
        """Streamed pick-prompt lines, excluding skips, each with its ally and enemy lists."""
        schema = f"session_id BIGINT, seq BIGINT, role STRING, hero STRING, {_PICK_LIST_FIELDS}"
        return self._keyed("draft_states", schema, "session_id", "seq")

    @cached_property
    def pick_rankings(self) -> KeyedTable:
        """The latest line, picks and current ranking of each streamed pick session."""
        return self._keyed(
            "pick_rankings",
            f"session_id BIGINT, seq BIGINT, {_PICK_LIST_FIELDS}, {_PICK_RANKING_FIELD}",
            "session_id",
        )

    @cached_property
    def pick_answers(self) -> Table:
        """Cache of streamed rankings per pair of ally and enemy sets and match data version (``edition``)."""
        return self._table(
            "pick_answers",
            f"edition BIGINT, digest BIGINT, {_PICK_LIST_FIELDS}, {_PICK_RANKING_FIELD}",
            "digest",
        )

    @cached_property
    def first_matchups(self) -> Table:
        """Snapshot of the advantages taken when the live counter prompt first started."""
        return self._table("first_matchups", f"{schemas.MATCHUPS}, fetch_seq BIGINT")

    @cached_property
    def page_log(self) -> Table:
        """Parsed pages ingested by the live counter prompt since the ``first_matchups`` snapshot."""
        rows_field = (
            "rows ARRAY<STRUCT<other: STRING, adv: DOUBLE, unreadable: STRING>>"
        )
        return self._table(
            "page_log",
            f"name STRING, fetch_seq BIGINT, fetched_at TIMESTAMP, {rows_field}",
            "fetched_at",
        )

    @cached_property
    def live_counters(self) -> KeyedTable:
        """Live counter-prompt lines, each with a point-in-time ranking from the advantages as of ``typed_at``."""
        schema = f"{_ENEMY_LINE_SCHEMA}, typed_at TIMESTAMP, ranking ARRAY<STRUCT<name: STRING, s_adv: DOUBLE>>"
        return self._keyed("live_counters", schema, "session_id", "seq")

    @cached_property
    def gained_rows(self) -> Table:
        """Rows that the live pick prompt has appended to ``match_heroes``, with their delivery timestamp."""
        return self._table(
            "gained_rows", f"{schemas.MATCH_HEROES}, fetched_at TIMESTAMP", "match_id"
        )

    @cached_property
    def live_picks(self) -> KeyedTable:
        """Live pick-prompt lines, excluding skips, each with a point-in-time ranking from the matches as of ``typed_at``."""
        line_fields = "session_id BIGINT, seq BIGINT, role STRING, hero STRING, typed_at TIMESTAMP"
        return self._keyed(
            "live_picks",
            f"{line_fields}, {_PICK_LIST_FIELDS}, {_PICK_RANKING_FIELD}",
            "session_id",
            "seq",
        )

    @cached_property
    def tallied_picks(self) -> Table:
        """Hero rows already counted in ``hero_tallies``."""
        return self._table("tallied_picks", schemas.MATCH_HEROES, "match_id")

    @cached_property
    def hero_tallies(self) -> Table:
        """The live leaderboard: picks, wins and win rate per hero."""
        return self._table(
            "hero_tallies", "hero STRING, picks BIGINT, wins BIGINT, win_rate DOUBLE"
        )

    @cached_property
    def fetch_log(self) -> Table:
        """Deliveries and matches already counted in ``fetch_health``, by hour and status."""
        schema = "hour_start BIGINT, status STRING, match_id BIGINT, ingest_seq BIGINT"
        return self._table("fetch_log", schema, "hour_start", "match_id")

    @cached_property
    def fetch_health(self) -> KeyedTable:
        """Delivery counts per hour and status."""
        schema = "hour_start BIGINT, status STRING, deliveries BIGINT, matches BIGINT, share DOUBLE"
        return self._keyed("fetch_health", schema, "hour_start", "status")

    @classmethod
    def table_names(cls) -> list[str]:
        """Return the names of all tables that a store defines."""
        return [
            name
            for name, member in vars(cls).items()
            if isinstance(member, cached_property)
        ]

    def table(self, name: str) -> Table:
        """Return the table called ``name``, which must be one of ``table_names``."""
        return getattr(self, name)

    def checkpoint(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location. It is inside the store so that it moves with the tables."""
        return f"{self.folder}/checkpoints/{job_name}"

    def _table(self, name: str, schema: str, *sort_by: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, sort_by)

    def _keyed(self, name: str, schema: str, *key_columns: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key_columns)
