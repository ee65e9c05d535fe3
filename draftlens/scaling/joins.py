"""Join utilities: size-checked broadcast joins and salted joins for skewed keys."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from draftlens.scaling.workspace import materialize_with_metrics, get_partition_count

# Broadcast thresholds. Bytes are measured on the rows serialized as JSON.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20

# A key is salted if it has more than ROWS_PER_SALT rows and is among the MAX_HOT_KEYS most frequent keys.
ROWS_PER_SALT = 20_000
MAX_HOT_KEYS = 10_000

# Maximum size of a group that is collected into an array. A match has about ten rows.
MAX_COLLECTED_ROWS = 64

# For predicate pushdown, ids are bucketed into at most MAX_ID_BLOCKS blocks, then merged into at most ID_RANGES ranges.
ID_BLOCK_BITS = 16
MAX_ID_BLOCKS = 10_000
ID_RANGES = 16

QUERY_ID_COLUMN = "question"


class Lookup:
    """A materialized lookup table for joins with larger tables whose keys may be skewed.

    It is broadcast if its measured size is within the thresholds. Otherwise both sides are shuffled and
    hot keys are salted. ``measured`` holds the ``rows`` and ``bytes`` metrics and any additional ``metrics``.
    """

    def __init__(self, rows: DataFrame, /, **metrics: Column) -> None:
        self.rows, self.measured = materialize_with_metrics(
            rows, **_size_metrics(rows), **metrics
        )

    def __len__(self) -> int:
        return int(self.measured["rows"])

    def is_small(self) -> bool:
        """Return whether the table is small enough to broadcast."""
        return _fits_broadcast(self.measured)

    def hinted(self) -> DataFrame:
        """Return the table with a broadcast or sort-merge hint, for joins whose keys are known not to be skewed."""
        return _apply_join_hint(self.rows, self.measured)

    def join_to(
        self,
        rows: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        spread_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Join ``rows`` (left side) to this table. See ``salted_join`` for the supported join types and ``spread_by``."""
        on = [on] if isinstance(on, str) else list(on)
        if _fits_broadcast(self.measured):
            return rows.join(broadcast(self.rows), on, how)
        return salted_join(rows, self.rows, on, how, spread_by=spread_by)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``lookup`` is within the row and byte thresholds, or a sort-merge hint otherwise.

    Measuring the size executes the plan of ``lookup``, so use ``materialize_lookup`` if it is expensive.
    """
    size = lookup.agg(
        *(metric.alias(name) for name, metric in _size_metrics(lookup).items())
    ).first()
    return _apply_join_hint(lookup, size.asDict())


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse as the lookup side of joins, with a broadcast hint only if it is small."""
    return materialize_lookup_with_metrics(rows)[0]


def materialize_lookup_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, float]]:
    """Like ``materialize_lookup``, but also return the ``rows`` and ``bytes`` metrics and any additional ``metrics``."""
    lookup, stats = materialize_with_metrics(rows, **_size_metrics(rows), **metrics)
    return _apply_join_hint(lookup, stats), stats


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to distribute their rows across tasks.

    A key gets one salt per ``ROWS_PER_SALT`` rows, and its ``lookup`` rows are replicated for each salt.
    Only the ``MAX_HOT_KEYS`` most frequent keys are salted, which bounds the broadcast list of hot keys;
    any other key has less than ``1 / MAX_HOT_KEYS`` of the rows. Pass ``key_counts``, with the ``on``
    columns and ``count``, if the row count per key is already known. The salt is a deterministic hash of
    the ``spread_by`` columns (default: all columns), so a retried task sends each row to the same partition.
    """
    spark = rows.sparkSession
    key_counts = rows.groupBy(*on).count() if key_counts is None else key_counts
    num_salts = least(
        ceil(col("count") / ROWS_PER_SALT), lit(4 * get_partition_count(spark))
    )
    hot_keys = (
        key_counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = hot_keys.groupBy(xxhash64(*on).alias("_key")).agg(
        F.max(num_salts).alias("_salts")
    )
    hot_keys, stats = materialize_with_metrics(hot_keys, keys=count("*"))
    if not stats["keys"]:
        return rows.join(lookup.hint("merge"), list(on), how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key", xxhash64(*on))
            .join(broadcast(hot_keys), "_key", "left")
            .fillna({"_salts": 1})
        )

    salt = pmod(xxhash64(*(spread_by or rows.columns)), "_salts")
    left = with_salt_count(rows).select(*rows.columns, salt.alias("_salt"))
    right = with_salt_count(lookup).select(
        *lookup.columns, explode(sequence(lit(0), col("_salts") - 1)).alias("_salt")
    )
    return left.join(right.hint("merge"), [*on, "_salt"], how).drop("_salt")


def compute_once_per_key(
    requests: DataFrame,
    on: Sequence[str],
    compute_results: Callable[[DataFrame], DataFrame],
    how: str = "left",
) -> DataFrame:
    """Run an expensive computation once per distinct ``on`` key and join the results back to ``requests``.

    ``compute_results`` receives the distinct keys with a BIGINT ``question`` id and returns one or a few rows
    per id. Requests with no result get nulls, or are dropped if ``how`` is "inner". ``requests`` is read twice.
    """
    distinct_keys, stats = materialize_with_metrics(
        requests.groupBy(*on)
        .count()
        .withColumn(QUERY_ID_COLUMN, monotonically_increasing_id()),
        most=F.max("count"),
    )
    results = compute_results(distinct_keys.drop("count"))
    keyed_results = results.join(
        distinct_keys.drop("count").hint("shuffle_hash"), QUERY_ID_COLUMN
    ).drop(QUERY_ID_COLUMN)
    if stats["most"] <= ROWS_PER_SALT:
        return requests.join(keyed_results.hint("merge"), list(on), how)
    return salted_join(requests, keyed_results, on, how, key_counts=distinct_keys)


def split_large_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups small enough to collect into arrays and oversized groups (``None`` if there are none)."""
    large_groups, stats = materialize_lookup_with_metrics(
        rows.groupBy(*keys).count().filter(col("count") > MAX_COLLECTED_ROWS)
    )
    if not stats["rows"]:
        return rows, None
    return rows.join(large_groups, list(keys), "left_anti"), rows.join(
        large_groups, list(keys), "left_semi"
    )


def drop_large_groups(rows: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Drop groups too large to collect into arrays. Also return the input row count, computed in the same pass."""
    # Small groups are aggregated under a null key, which never matches in the join.
    large_key = when(col("count") > MAX_COLLECTED_ROWS, col(key)).alias(key)
    group_sizes = (
        rows.groupBy(key).count().groupBy(large_key).agg(F.sum("count").alias("count"))
    )
    large_groups, stats = materialize_lookup_with_metrics(
        group_sizes, groups=count(key), total=F.sum("count")
    )
    return rows.join(large_groups, key, "left_anti") if stats["groups"] else rows, int(
        stats["total"]
    )


def filter_by_ids(table: DataFrame, ids_df: DataFrame, column: str) -> DataFrame:
    """Filter a large ``table`` to the rows whose integer ``column`` value appears in ``ids_df``.

    A few range predicates covering the ids are pushed down to the scan, so a small batch reads only the
    row groups near its ids. A small id set is broadcast to avoid shuffling the table. ``ids_df`` is read
    more than once.
    """
    table, is_exact = _push_down_id_filter(table, ids_df, column)
    return (
        table
        if is_exact
        else table.join(ids_df.select(column).distinct(), column, "left_semi")
    )


def prefilter_by_ids(table: DataFrame, ids_df: DataFrame, column: str) -> DataFrame:
    """Like ``filter_by_ids``, but never shuffles ``table`` and may return extra rows. Use it before an exact join."""
    return _push_down_id_filter(table, ids_df, column)[0]


def _push_down_id_filter(
    table: DataFrame, ids_df: DataFrame, column: str
) -> tuple[DataFrame, bool]:
    distinct_ids = ids_df.select(column).distinct()
    blocks = (
        ids_df.groupBy(shiftright(column, ID_BLOCK_BITS))
        .agg(
            F.min(column).alias("low"),
            F.max(column).alias("high"),
            count("*").alias("rows"),
        )
        .limit(MAX_ID_BLOCKS + 1)
        .collect()
    )
    if len(blocks) <= MAX_ID_BLOCKS:
        range_predicates = (
            col(column).between(low, high)
            for low, high in _compute_covering_ranges(blocks)
        )
        table = table.filter(reduce(operator.or_, range_predicates, lit(False)))
        max_id_count = sum(
            min(block.rows, block.high - block.low + 1) for block in blocks
        )
    else:
        max_id_count = distinct_ids.count()
    if max_id_count <= MAX_BROADCAST_ROWS:
        return table.join(broadcast(distinct_ids), column, "left_semi"), True
    return table, False


def _size_metrics(rows: DataFrame) -> dict[str, Column]:
    return {
        "rows": count("*"),
        "bytes": F.sum(octet_length(to_json(struct(*rows.columns)))),
    }


def _fits_broadcast(size: dict[str, float]) -> bool:
    return (
        size["rows"] <= MAX_BROADCAST_ROWS
        and (size["bytes"] or 0) <= MAX_BROADCAST_BYTES
    )


def _apply_join_hint(lookup: DataFrame, size: dict[str, float]) -> DataFrame:
    """Always add a hint, so that the join strategy follows the measured size rather than the planner's estimate."""
    return broadcast(lookup) if _fits_broadcast(size) else lookup.hint("merge")


def _compute_covering_ranges(blocks: list[Row]) -> list[tuple[int, int]]:
    """Return at most ``ID_RANGES`` ranges that cover all blocks, split at the widest gaps between blocks."""
    if not blocks:
        return []
    blocks = sorted(blocks, key=lambda block: block.low)
    indices_by_gap = sorted(
        range(1, len(blocks)), key=lambda i: blocks[i - 1].high - blocks[i].low
    )
    boundaries = [0, *sorted(indices_by_gap[: ID_RANGES - 1]), len(blocks)]
    return [
        (blocks[start].low, blocks[end - 1].high)
        for start, end in zip(boundaries, boundaries[1:])
    ]
