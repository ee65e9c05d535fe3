"""Skew-tolerant running aggregates over ordered groups of any size.

A standard window sorts each group in a single task, which fails when one session holds a third of the
rows or when the ordering is global. This module range-partitions rows by the group and order columns,
splitting a large group into consecutive *slices*. Each slice is aggregated independently and then
combined with the total of the preceding slices. A group has at most one slice per partition, so the
number of slice totals stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from draftlens.scaling.workspace import materialize, materialize_with_metrics

SLICE_COLUMN = "_slice"


class WindowFrame(Enum):
    """The rows of a group to aggregate: preceding rows, preceding and current rows, or following rows."""

    EARLIER = auto()
    SO_FAR = auto()
    LATER = auto()


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed per slice and then merged.

    ``of_rows`` aggregates rows, ``of_slices`` aggregates slice totals over a window, and ``combine`` merges
    the carry-over from other slices with a slice's local result. ``groupBy`` does not preserve row order, so
    an order-sensitive aggregate also defines ``of_unordered_rows``, which takes a sort key and an ascending flag.
    """

    of_rows: Column
    of_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    of_unordered_rows: Callable[[Column, bool], Column] | None = None

    def of_slice(self, sort_key: Column, ascending: bool) -> Column:
        """Return the grouped aggregate expression that computes a slice's total."""
        return (
            self.of_unordered_rows(sort_key, ascending)
            if self.of_unordered_rows
            else self.of_rows
        )


def running_sum(value: Column) -> RunningAggregate:
    """Build a running sum, which is 0 if the frame has no values."""
    return RunningAggregate(
        F.sum(value),
        lambda total, window: F.sum(total).over(window),
        lambda carry, local: coalesce(carry, lit(0)) + coalesce(local, lit(0)),
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum. For a struct whose first field is the order column, this gives the frame's last row."""
    return RunningAggregate(
        F.max(value), lambda total, window: F.max(total).over(window), greatest
    )


def running_min(value: Column) -> RunningAggregate:
    """Build a running minimum. For a struct whose first field is the order column, this gives the frame's first row."""
    return RunningAggregate(
        F.min(value), lambda total, window: F.min(total).over(window), least
    )


def running_list(value: Column) -> RunningAggregate:
    """Build a running list of non-null values, ending with the value nearest to the current row."""

    def collect_sorted(sort_key: Column, ascending: bool) -> Column:
        keyed_value = when(value.isNotNull(), struct(sort_key, value.alias("value")))
        return sort_array(collect_list(keyed_value), ascending)["value"]

    return RunningAggregate(
        collect_list(value),
        lambda total, window: flatten(collect_list(total).over(window)),
        lambda carry, local: concat(coalesce(carry, array()), local),
        collect_sorted,
    )


def running_set(value: Column) -> RunningAggregate:
    """Build a running set of distinct non-null values, as a sorted array."""
    return RunningAggregate(
        collect_set(value),
        lambda total, window: array_distinct(
            flatten(collect_set(sort_array(total)).over(window))
        ),
        lambda carry, local: sort_array(array_union(coalesce(carry, array()), local)),
    )


def slice_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Split large groups into even slices, adding a ``SLICE_COLUMN`` id that is non-decreasing within each group.

    Only a group that comes first in some partition can span partitions. All other groups get a null id and
    need no slice totals. The column is omitted if Spark puts all rows in one partition.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )
    sliced_df, stats = materialize_with_metrics(
        partitioned_df, last=F.max(SLICE_COLUMN)
    )
    if not stats["last"]:
        return sliced_df.drop(SLICE_COLUMN)
    if not keys:
        return sliced_df
    first_key_hashes = sliced_df.groupBy(SLICE_COLUMN).agg(
        xxhash64(F.min(struct(*keys))).alias("_cut")
    )
    boundary_hashes = broadcast(materialize(first_key_hashes.select("_cut").distinct()))
    flagged_df = sliced_df.join(
        boundary_hashes, xxhash64(struct(*keys)) == col("_cut"), "left"
    )
    return flagged_df.withColumn(
        SLICE_COLUMN, when(isnotnull("_cut"), col(SLICE_COLUMN))
    ).drop("_cut")


def scan_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    frame: WindowFrame = WindowFrame.SO_FAR,
) -> DataFrame:
    """Add running ``aggregates`` as columns to the output of ``slice_groups``.

    The same slices can be reused for multiple scans, including with finer-grained ``keys`` than they were
    sliced by. Keys must not be null, and ``order_by`` must be unique within a group. If ``keys`` is empty,
    all rows form one group.
    """
    ascending = frame is not WindowFrame.LATER
    has_slices = SLICE_COLUMN in sliced_df.columns
    direction = asc if ascending else desc

    def build_columns(
        build_expr: Callable[[str, RunningAggregate], Column],
    ) -> list[Column]:
        return [build_expr(name, agg).alias(name) for name, agg in aggregates.items()]

    local_window = Window.partitionBy(
        [*keys, SLICE_COLUMN] if has_slices else [*keys]
    ).orderBy(*map(direction, order_by))
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, 0 if frame is WindowFrame.SO_FAR else -1
    )
    local_df = sliced_df.select(
        "*", *build_columns(lambda _, agg: agg.of_rows.over(local_window))
    )
    if not has_slices:
        return local_df.select(
            *sliced_df.columns,
            *build_columns(lambda name, agg: agg.combine(lit(None), col(name))),
        )

    slice_window = Window.partitionBy(*keys).orderBy(direction(SLICE_COLUMN))
    carry_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_df = (
        sliced_df.filter(isnotnull(SLICE_COLUMN))
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*build_columns(lambda _, agg: agg.of_slice(struct(*order_by), ascending)))
        .withColumn(
            "_carried",
            struct(
                *build_columns(lambda name, agg: agg.of_slices(col(name), carry_window))
            ),
        )
        .select(
            *keys,
            SLICE_COLUMN,
            "_carried",
            row_number().over(slice_window).alias("_nth"),
        )
        .filter(col("_nth") > 1)
    )
    combined_columns = build_columns(
        lambda name, agg: agg.combine(col("_carried")[name], col(name))
    )
    return local_df.join(carry_df, [*keys, SLICE_COLUMN], "left").select(
        *sliced_df.columns, *combined_columns
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    frame: WindowFrame = WindowFrame.SO_FAR,
) -> DataFrame:
    """Add running ``aggregates`` to ``df`` by applying ``slice_groups`` and then ``scan_slices``."""
    return scan_slices(
        slice_groups(df, keys, order_by), keys, order_by, aggregates, frame
    ).drop(SLICE_COLUMN)


def add_row_index(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a zero-based global row index, ordered by ``order_by``, without moving all rows to a single partition."""
    return with_running_aggregates(
        df, [], order_by, {name: running_sum(lit(1))}, WindowFrame.EARLIER
    )
