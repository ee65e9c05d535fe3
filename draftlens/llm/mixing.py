"""Resample a corpus to target sizes per source, language or any other columns, by upsampling and downsampling.

Documents with the same values in all those columns form a *cell* (a stratum), whose sampling rate is found by
entropy balancing. The integer part of the rate is the number of copies of each document. The fractional part
is met by adding one more copy of a random sample of documents that make up that fraction of the cell's size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from draftlens.llm.balancing import solve_sampling_rate
from draftlens.llm.frames import doc_id, text_or_empty, row_as_struct
from draftlens.llm.text import WORD_PATTERN
from draftlens.scaling.joins import Lookup
from draftlens.scaling.workspace import materialize

MAX_COPIES = 3

# Maximum cardinality of a grouping column. Each distinct value is a target for the caller to set.
MAX_GROUPS = 1_000_000

# Maps each value of a grouping column, including null, to a number.
ValuesByGroup = Mapping[str | None, float]


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN))


def allocate_by_weight(
    sizes: ValuesByGroup,
    weights: ValuesByGroup,
    total: float | None = None,
    max_copies: int = MAX_COPIES,
) -> dict[str | None, float]:
    """Split ``total``, by default the sum of ``sizes``, into per-group targets in proportion to ``weights``.

    Each target is capped at ``max_copies`` times the group's size, and the excess is redistributed among the
    other groups. Groups without a weight get 0. If every target is capped, they sum to less than ``total``.
    """
    remaining = sum(sizes.values()) if total is None else total
    weighted_groups = [group for group in sizes if weights.get(group, 0) > 0]
    remaining_weight = sum(weights[group] for group in weighted_groups)
    targets = dict.fromkeys(sizes, 0.0)
    for group in sorted(
        weighted_groups, key=lambda group: sizes[group] / weights[group]
    ):
        targets[group] = float(
            min(
                remaining * weights[group] / remaining_weight, max_copies * sizes[group]
            )
        )
        remaining = remaining - targets[group]
        remaining_weight = remaining_weight - weights[group]
    return targets


class CorpusMixer:
    """Compute a corpus's size statistics once, then resample it to any targets.

    ``docs`` has ``doc_id``, ``text`` and the columns in ``by``, whose values are compared as strings. A
    document's ``size`` is its word count, unless an expression such as a token count is given. Text is never
    shuffled, and the result is deterministic for a given ``seed`` regardless of partitioning.

    - Null is treated as a regular group. Null, empty and whitespace-only texts have size 0.
    - Long texts are counted in full, and documents are never split.
    - Rows with the same id and text, including null ids, are all counted and get the same number of copies.
    - Ties between documents of equal size are broken by hash. Empty input returns no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        by: Sequence[str] = ("source",),
        size: Column | None = None,
        seed: int = 0,
    ):
        self._docs, self._by = docs, list(by)
        values = array(*(col(column).cast("string") for column in by)).alias("values")
        self._keys = values, xxhash64(lit(seed), doc_id(), text_or_empty()).alias(
            "draw"
        )
        size = greatest(
            (word_count() if size is None else size).cast("long"), lit(0)
        ).alias("size")
        self._measured = materialize(docs.select(doc_id(), *self._keys, size))
        cells = self._measured.groupBy("values").agg(
            F.sum("size").alias("size"), count("*").alias("documents")
        )
        self._cells = materialize(
            cells.withColumn("cell", monotonically_increasing_id())
        )

    def sizes(self, column: str) -> dict[str | None, int]:
        """Return the total size for each value of ``column``, sorted by code point with null last."""
        value = col("values")[self._by.index(column)]
        totals = (
            self._cells.groupBy(value)
            .agg(F.sum("size"))
            .limit(MAX_GROUPS + 1)
            .collect()
        )
        if len(totals) > MAX_GROUPS:
            raise ValueError(f"{column} has more than {MAX_GROUPS} different values.")
        return dict(
            sorted(totals, key=lambda total: (total[0] is None, total[0] or ""))
        )

    def plan(
        self, targets: Mapping[str, ValuesByGroup], max_copies: int = MAX_COPIES
    ) -> DataFrame:
        """Return ``(doc_id, values, size, rate, copies, taken)`` for every row, given target sizes by column and value.

        ``values`` holds the row's ``by`` columns, and ``taken`` is ``copies * size``. Values without a target
        are unconstrained. A cell deviates from its allocation by at most half a document, and usually by a few words.
        Raises ``ValueError`` if the targets cannot be met with ``max_copies``.
        """
        with_copies = self._with_copies(self._measured, targets, max_copies)
        sampled_size = (col("copies") * col("size")).alias("taken")
        return with_copies.select(
            "doc_id", "values", "size", "rate", "copies", sampled_size
        )

    def mix(
        self, targets: Mapping[str, ValuesByGroup], max_copies: int = MAX_COPIES
    ) -> DataFrame:
        """Return the resampled corpus with all its columns, repeating each row as specified by ``plan``."""
        with_copies = self._with_copies(
            self._docs.select(row_as_struct(), *self._keys), targets, max_copies
        )
        return with_copies.select(
            "row", explode(array_repeat(lit(0), "copies"))
        ).select("row.*")

    def _with_copies(
        self, df: DataFrame, targets: Mapping[str, ValuesByGroup], max_copies: int
    ) -> DataFrame:
        """Add ``copies`` by rounding each row's rate, without sorting a cell, which may hold much of the corpus.

        A cell's documents are hash-bucketed by ``draw``. Whole buckets get the extra copy in order, up to the
        cutoff bucket (``last``), which would exceed the budget. Only that bucket is sampled per document.
        """
        rates = Lookup(self._rates(targets, max_copies))
        rate = col("rate")
        size = col("size")
        bucket = pmod("draw", "buckets")
        buckets = rates.join_to(self._measured, "values").groupBy(
            "cell", "budget", bucket.alias("last")
        )
        buckets = buckets.agg(F.sum("size").alias("size"))
        remaining_budget = col("budget") - (
            F.sum("size").over(Window.partitionBy("cell").orderBy("last")) - size
        )
        cutoff_buckets = buckets.withColumn("room", remaining_budget).filter(
            (col("room") >= 0) & (col("room") < size)
        )
        cells = Lookup(
            rates.rows.join(
                cutoff_buckets.select("cell", "last", "room"), "cell", "left"
            )
        )

        candidates = cells.join_to(self._measured, "values").filter(
            (bucket == col("last")) & (size > 0)
        )
        candidates = candidates.groupBy("cell", "room", "draw").agg(
            F.sum("size").alias("size")
        )
        sampled = Lookup(
            candidates.groupBy("cell").applyInArrow(
                _sample_to_target, "cell BIGINT, draw BIGINT, chosen BOOLEAN"
            )
        )

        df = cells.join_to(df, "values", spread_by=["draw"])
        df = sampled.join_to(df, ["cell", "draw"], "left", spread_by=["draw"])
        has_extra_copy = col("chosen") | (bucket < col("last"))
        return df.withColumn(
            "copies",
            when(has_extra_copy, ceil(rate)).otherwise(floor(rate)).cast("int"),
        )

    def _rates(
        self, targets: Mapping[str, ValuesByGroup], max_copies: int
    ) -> DataFrame:
        """Return each cell's ``rate``, the size ``budget`` for the rate's fractional part, and its number of ``buckets``."""
        groups = [
            (self._by.index(column), value)
            for column, by_value in targets.items()
            for value in by_value
        ]
        totals = np.array(
            [total for by_value in targets.values() for total in by_value.values()],
            float,
        )
        if max_copies < 1 or not (totals >= 0).all():
            raise ValueError(
                "Targets must not be negative, and at least one copy must be allowed."
            )
        constraint_data = {
            "group": pa.array(
                groups, pa.struct([("pos", pa.int32()), ("col", pa.string())])
            ),
            "number": np.arange(len(groups), dtype=np.int32),
        }
        constraint_ids = Lookup(
            self._cells.sparkSession.createDataFrame(pa.table(constraint_data))
        )
        cell_groups = self._cells.select("*", posexplode("values")).withColumn(
            "group", struct("pos", "col")
        )
        cells = constraint_ids.join_to(cell_groups, "group", "left").groupBy(
            *self._cells.columns
        )
        cells = materialize(
            cells.agg(sort_array(collect_list("number")).alias("constraints"))
        )

        cell_rates = cells.withColumn(
            "rate", F.round(solve_sampling_rate(cells, totals, max_copies), 8)
        )
        budget = ((col("rate") - floor("rate")) * col("size")).alias("budget")
        return cell_rates.select(
            "values",
            "cell",
            "rate",
            budget,
            ceil(sqrt("documents") / 8).alias("buckets"),
        )


def _sample_to_target(bucket: pa.Table) -> pa.Table:
    """Greedily select documents that fit the budget in ``draw`` order, then add the smallest other if it reduces the error."""
    bucket = bucket.sort_by("draw")
    sizes = bucket["size"].to_numpy()
    remaining_budget = bucket["room"][0].as_py()
    selected = np.zeros(len(sizes), bool)
    for i, size in enumerate(sizes.tolist()):
        if size <= remaining_budget:
            selected[i], remaining_budget = True, remaining_budget - size
    smallest_idx = np.flatnonzero(~selected)[sizes[~selected].argmin()]
    selected[smallest_idx] = sizes[smallest_idx] < 2 * remaining_budget
    return (
        bucket.select(["cell", "draw"])
        .append_column("chosen", pa.array(selected))
        .filter(selected)
    )
