"""Helpers for array-valued rankings, which keep each ranking in a single row until it is exploded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct


def collect_ranking(
    scores: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    top: int | None = None,
) -> DataFrame:
    """Group by ``key`` and collect the rows, one per hero, into a ``ranking`` array sorted ascending by ``order_by``.

    The array elements contain only the ``order_by`` fields, so include every column needed in the output.
    """
    ranking = sort_array(collect_list(struct(*order_by)))
    return scores.groupBy(*key).agg(
        (ranking if top is None else F.slice(ranking, 1, top)).alias("ranking")
    )


def explode_ranking(rankings: DataFrame, key: Sequence[str]) -> DataFrame:
    """Explode ``ranking`` into one row per element, with the element's fields and a one-based ``pos``."""
    entries = rankings.select(*key, posexplode("ranking").alias("index", "entry"))
    return entries.select(*key, (col("index") + 1).cast("long").alias("pos"), "entry.*")
