"""Union-find over an edge list, with the disjoint-set forest stored as a DataFrame."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    struct,
)

from draftlens.scaling.joins import Lookup
from draftlens.scaling.workspace import materialize, materialize_with_metrics

# Target number of edges per task. The edge list shrinks with each iteration, and the partition count with it.
LINKS_PER_TASK = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for the ``(node, other)`` edges, where ``root`` is the component's smallest node.

    The roots themselves get no row. Each iteration merges every root with its smallest neighbour, compresses
    paths, and relabels the edges with the new roots. The number of roots with edges at least halves every two
    iterations, so both long chains and large stars converge in O(log n) iterations. Every step is checkpointed.
    """
    forest_df = links.select("node", col("other").alias("root")).limit(0)
    num_partitions = forest_partitions = None
    while True:
        endpoints = greatest("node", "other").alias("node"), least(
            "node", "other"
        ).alias("other")
        active_links_df = (
            links.filter(col("node") != col("other")).select(*endpoints).distinct()
        )
        links, metrics = materialize_with_metrics(
            (
                active_links_df.coalesce(num_partitions)
                if num_partitions
                else active_links_df
            ),
            links=count("*"),
        )
        if not metrics["links"]:
            return forest_df
        num_partitions = math.ceil(metrics["links"] / LINKS_PER_TASK)
        links = links.coalesce(num_partitions)
        forest_partitions = forest_partitions or num_partitions
        root_lookup = _compress_paths(
            Lookup(
                links.groupBy("node")
                .agg(F.min("other").alias("root"))
                .coalesce(num_partitions)
            )
        )
        forest_df = _replace_with_parents(forest_df, "root", root_lookup).unionByName(
            root_lookup.rows.select("node", "root")
        )
        forest_df = materialize(forest_df.coalesce(forest_partitions))
        links = _replace_with_parents(
            _replace_with_parents(links, "node", root_lookup), "other", root_lookup
        )


def _compress_paths(parents: Lookup) -> Lookup:
    """Map every node to its root by pointer jumping: replace parents with grandparents until nothing changes."""
    while True:
        grandparents_df = _replace_with_parents(
            parents.rows.select("node", "root", col("root").alias("before")),
            "root",
            parents,
        )
        root_changed = (col("root") != col("before")).alias("moved")
        parents = Lookup(
            grandparents_df.select("node", "root", root_changed),
            moved=count_if("moved"),
        )
        if not parents.measured["moved"]:
            return parents


def _replace_with_parents(rows: DataFrame, column: str, parents: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its parent, leaving nodes without a parent unchanged."""
    joined_df = parents.join_to(
        rows.select(struct("*").alias("row"), col(column).alias("node")), "node", "left"
    )
    return joined_df.select(
        col("row").withField(column, coalesce("root", "node")).alias("row")
    ).select("row.*")
