"""Versioned Parquet tables that stay consistent when a job is interrupted.

Plain Parquet cannot be overwritten while it is being read, and an interrupted append leaves partial
output. Each write therefore goes to a new numbered directory, which is committed only once Spark has
written its ``_SUCCESS`` marker::

    matchups/00000001-full          superseded snapshot
    matchups/00000002-full          latest committed snapshot, the base of the table
    matchups/00000003-more-<label>  append; all committed writes after the snapshot are included
    matchups/00000020-from-00000005 compaction that supersedes the writes from version 5 onward

Nothing is ever deleted or modified in place. A table supports one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct
from pyspark.sql.types import StructType

from draftlens.scaling.joins import Lookup
from draftlens.sources.folders import Folder

# If the table schema includes this column, each write populates it with its version number.
VERSION_COLUMN = "_version"

# Small trailing writes are compacted before an append would exceed this many live writes.
LIVE_WRITES = 16

_TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"
_WRITE_NAME_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>full|more|from)(?:-(?P<label>.+))?"
)


def publish(rows: DataFrame, output_path: str) -> DataFrame:
    """Write ``rows`` as plain Parquet to a path that must not exist yet, and return the written data."""
    rows.write.parquet(output_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_path)


@contextmanager
def time_statistics(spark: SparkSession) -> Iterator[None]:
    """Temporarily write timestamps as TIMESTAMP_MICROS so that scans can skip row groups.

    Spark's default type, INT96, has no column statistics.
    """
    previous_type = spark.conf.get(_TIMESTAMP_TYPE_KEY)
    spark.conf.set(_TIMESTAMP_TYPE_KEY, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(_TIMESTAMP_TYPE_KEY, previous_type)


class Table:
    """A Parquet table with atomic appends and overwrites.

    A write may carry a ``label``, such as a micro-batch ID, as an idempotency key. Repeating a committed
    labelled write is a no-op, which makes replays safe. Files are sorted by ``sort_by``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sort_by: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._sort_by = list(sort_by)
        self._last_number: int | None = None
        self._live: list[re.Match] = []
        self._by_label: dict[str, re.Match] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_writes())

    def read(self) -> DataFrame:
        """Return the current snapshot, unaffected by later writes. A missing table reads as empty."""
        return self._read(self._live_writes())

    def create_if_absent(self, rows: DataFrame | None = None) -> None:
        """Create the table from ``rows``, or empty, if it does not exist. Missing columns are filled with nulls."""
        if not self.exists():
            empty_df = self._read([])
            self.replace(
                empty_df
                if rows is None
                else rows.unionByName(empty_df, allowMissingColumns=True)
            )

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` and return the written data."""
        if len(self._live_writes()) >= LIVE_WRITES:
            self._merge_small_writes()
        return self._write(rows, "more", label)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and return the written data."""
        return self._write(rows, "full", label)

    def compact(self) -> None:
        """Compact all live writes into one, with files range-partitioned by ``sort_by``."""
        if len(self._live_writes()) < 2:
            return
        self.replace(self._packed(self.read()))

    def newest(self, rows: DataFrame) -> DataFrame:
        """Drop stored ``rows`` that are superseded by a later row in the input. A no-op for unkeyed tables."""
        return rows

    def _merge_small_writes(self) -> None:
        """Compact from the first write that is no larger than all later ones combined, to limit write amplification."""
        sizes = [Folder(self._spark, self._path(write)).size() for write in self._live]
        start_index = next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        small_writes = self._live[start_index:]
        self._write(
            self._packed(self.newest(self._read(small_writes))),
            "from",
            None,
            f"-{_get_first_covered_version(small_writes[0]):08d}",
        )

    def _packed(self, rows: DataFrame) -> DataFrame:
        return (
            rows.repartitionByRange(*self._sort_by)
            if self._sort_by
            else rows.hint("rebalance")
        )

    def _write(
        self, rows: DataFrame, kind: str, label: str | None, suffix: str = ""
    ) -> DataFrame:
        live_writes = self._live_writes()
        if label in self._by_label and self._is_complete(self._by_label[label]):
            return self._read([self._by_label[label]])
        number = self._last_number + 1
        Folder(
            self._spark, f"{self._folder.path}/{_start_marker_path(number)}"
        ).create()
        write = _WRITE_NAME_PATTERN.fullmatch(
            f"{number:08d}-{kind}" + (f"-{label}" if label else suffix)
        )
        rows = rows.withColumn(VERSION_COLUMN, lit(number))
        typed_df = rows.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        sorted_df = (
            typed_df.sortWithinPartitions(*self._sort_by) if self._sort_by else typed_df
        )
        sorted_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(self._path(write))

        self._live = [
            *(
                previous
                for previous in live_writes
                if int(previous["number"]) < _get_first_covered_version(write)
            ),
            write,
        ]
        self._last_number = number
        if label:
            self._by_label[label] = write
        return self._read([write])

    def _read(self, writes: list[re.Match]) -> DataFrame:
        if not writes:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            )
            return self._spark.range(0).select(*null_columns).limit(0)
        return self._spark.read.schema(self._schema).parquet(*map(self._path, writes))

    def _path(self, write: re.Match) -> str:
        return f"{self._folder.path}/{write.string}"

    def _is_complete(self, write: re.Match) -> bool:
        return self._folder.holds(f"{write.string}/_SUCCESS")

    def _live_writes(self) -> list[re.Match]:
        """Return the committed writes that make up the table, oldest first.

        Every write first creates a start marker with its version number. The cached directory listing is
        refreshed only if the next marker has appeared, or if the last write was still uncommitted.
        """
        is_last_write_committed = self._last_number == (
            int(self._live[-1]["number"]) if self._live else 0
        )
        if is_last_write_committed and not self._folder.holds(
            _start_marker_path(self._last_number + 1)
        ):
            return self._live
        writes = [
            write
            for write in map(_WRITE_NAME_PATTERN.fullmatch, self._folder.names())
            if write
        ]
        live_writes: list[re.Match] = []
        for write in reversed(writes):
            if (
                not live_writes
                or int(write["number"]) < _get_first_covered_version(live_writes[0])
            ) and self._is_complete(write):
                live_writes.insert(0, write)
        self._live, self._last_number = live_writes, (
            int(writes[-1]["number"]) if writes else 0
        )
        self._by_label = {
            write["label"]: write
            for write in writes
            if write["label"] and write["kind"] != "from"
        }
        return live_writes


class KeyedTable(Table):
    """A merge-on-read table in which appends are upserts by key.

    An upsert writes only the new rows; readers deduplicate. Keys must be unique within each write.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path, f"{schema}, {VERSION_COLUMN} INT", sort_by=key)
        self._key = list(key)

    def read(self) -> DataFrame:
        """Return the latest row for each key. Filters on key columns are pushed down to the scan."""
        live_writes = self._live_writes()
        return (
            self.newest(self._read(live_writes))
            if len(live_writes) > 1
            else self._read(live_writes).drop(VERSION_COLUMN)
        )

    def read_wide(self) -> DataFrame:
        """Like ``read``, but for wide rows. Shuffles only keys, unless the superseded keys are too many to broadcast."""
        rows = self.versions()
        versioned_key = struct(*self._key, VERSION_COLUMN)
        is_superseded = col(VERSION_COLUMN) < F.max(VERSION_COLUMN).over(
            Window.partitionBy(*self._key)
        )
        versioned_keys_df = rows.select(
            versioned_key.alias("_stamp"), is_superseded.alias("_replaced")
        )
        superseded_keys = Lookup(versioned_keys_df.filter("_replaced").select("_stamp"))
        if not superseded_keys.is_small():
            return self.newest(rows)
        return rows.join(
            superseded_keys.hinted(), versioned_key == col("_stamp"), "left_anti"
        ).drop(VERSION_COLUMN)

    def versions(self) -> DataFrame:
        """Return all rows, including superseded ones, with ``VERSION_COLUMN``. Unlike ``read``, this is a plain scan."""
        return super().read()

    def newest(self, rows: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self._key).orderBy(desc(VERSION_COLUMN))
        )
        return (
            rows.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .drop(VERSION_COLUMN, "_age")
        )


def _get_first_covered_version(write: re.Match) -> int:
    """Return the earliest version this write supersedes, or its own version for an append."""
    return int(
        {"full": 0, "from": write["label"], "more": write["number"]}[write["kind"]]
    )


def _start_marker_path(number: int) -> str:
    return f"_begun/{number:08d}"
