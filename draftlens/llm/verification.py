"""Exact Jaccard verification within groups of candidate sets, without generating a row per pair.

A *candidate group* is a leader and the sets that share a bucket with it. A normal group forms a single *tile*,
verified by one task. A *large group* is too big for one task, so it is pruned by two exact, linear-cost steps:

1. Drop sets that have too many shingles unique within the group to match any other member. This prunes
   groups of distinct documents that only share a passage.
2. Compare the remaining sets with the leader. Those that match it (``attached``) are already connected and
   need not be compared with each other. This prunes groups of near-duplicates.

Unattached sets are then compared with all remaining members, block by block, in tiles of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from draftlens.llm.arrays import concat_ranges, offsets_to_row_indices, prefix_sums
from draftlens.scaling.joins import Lookup
from draftlens.scaling.workspace import materialize

# A group is large if it has more members than this, or more than SHINGLES_PER_BLOCK shingles.
LARGE_GROUP_THRESHOLD = 128

# Upper bounds on the average block size. A tile is a pair of blocks.
MEMBERS_PER_BLOCK = 2_048
SHINGLES_PER_BLOCK = 500_000

# For parallelism, split a large group into up to this many blocks even if it would fit in fewer.
TARGET_BLOCK_COUNT = 8

# Shingles that occur in more than 1/N of a tile's sets are cheaper to compare in a bitset.
FREQUENT_SHINGLE_DIVISOR = 32


def verify_candidate_links(
    candidates: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return ``(node, other)`` links with the same connected components as the similar pairs within each group.

    ``candidates`` has distinct ``(leader, node, n_shingles)`` rows, with each leader a member of its own group.
    ``sets`` maps each ``node`` to its distinct ``shingles``. Both inputs are scanned more than once.
    """
    group_stats = (
        F.count("*").alias("members"),
        F.sum("n_shingles").alias("weight"),
        F.min("n_shingles").alias("smallest"),
    )
    is_large = (col("members") > LARGE_GROUP_THRESHOLD) | (
        col("weight") > SHINGLES_PER_BLOCK
    )
    large_groups = Lookup(
        candidates.groupBy("leader")
        .agg(*group_stats)
        .filter(is_large)
        .select("leader", "smallest")
    )

    tiles = large_groups.join_to(candidates, "leader", "left_anti").select(
        "leader", "node", lit(False).alias("attached"), _tile(lit(0), lit(0))
    )
    if not large_groups:
        return _link_tiles(tiles, sets, min_percent)
    members = _compare_with_leaders(large_groups, candidates, sets, min_percent)
    leader_links = members.filter("attached").select(
        "node", col("leader").alias("other")
    )
    return _link_tiles(
        tiles.unionByName(_tile_large_groups(members)), sets, min_percent
    ).unionByName(leader_links)


def is_similar(intersection_size, size, other_size, min_percent: int):
    """Check that Jaccard similarity is at least ``min_percent``, using integer arithmetic on columns or arrays."""
    return 100 * intersection_size >= min_percent * (
        size + other_size - intersection_size
    )


def _compare_with_leaders(
    large_groups: Lookup, candidates: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the non-leader members of large groups that could have a link, flagging leader matches as ``attached``."""
    members = large_groups.join_to(candidates, "leader").join(sets, "node")
    unique_counts = (
        members.select("leader", "node", explode("shingles").alias("shingle"))
        .groupBy("leader", "shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter(col("holders") == 1)
        .groupBy("leader", "node")
        .agg(F.count("*").alias("private"))
    )
    size = col("n_shingles")
    shared_count = size - coalesce("private", lit(0))
    may_link = is_similar(
        shared_count, size, greatest(shared_count, "smallest"), min_percent
    )
    members = members.join(unique_counts, ["leader", "node"], "left").filter(
        may_link & (col("node") != col("leader"))
    )

    leader_sets = sets.select(
        col("node").alias("leader"), col("shingles").alias("leading")
    )
    leaders = Lookup(large_groups.join_to(leader_sets, "leader", "left_semi"))
    intersection_size = F.size(array_intersect("shingles", "leading")).cast("long")
    attached = is_similar(
        intersection_size, size, F.size("leading"), min_percent
    ).alias("attached")
    joined = leaders.join_to(members, "leader", spread_by=["node"])
    return materialize(joined.select("leader", "node", "n_shingles", attached))


def _tile_large_groups(members: DataFrame) -> DataFrame:
    """Hash-partition each group into unattached and attached blocks, and pair each unattached block with every block."""

    def count_blocks(condition: Column) -> Column:
        count = count_if(condition)
        total_shingles = F.sum(when(condition, col("n_shingles")))
        min_blocks = least(count / LARGE_GROUP_THRESHOLD, lit(TARGET_BLOCK_COUNT))
        return least(
            count,
            ceil(
                greatest(
                    min_blocks,
                    count / MEMBERS_PER_BLOCK,
                    total_shingles / SHINGLES_PER_BLOCK,
                )
            ),
        )

    attached = col("attached")
    unattached_blocks = col("loose_blocks")
    attached_blocks = col("attached_blocks")
    block_counts = count_blocks(~attached).alias("loose_blocks"), count_blocks(
        attached
    ).alias("attached_blocks")
    layouts = Lookup(
        members.groupBy("leader").agg(*block_counts).filter(unattached_blocks > 0)
    )
    node_hash = xxhash64("node")
    block = when(
        attached, unattached_blocks + pmod(node_hash, attached_blocks)
    ).otherwise(pmod(node_hash, unattached_blocks))
    num_partners = unattached_blocks + when(attached, 0).otherwise(attached_blocks)
    paired = layouts.join_to(members, "leader").withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    return paired.select("leader", "node", "attached", _tile(block, col("partner")))


def _tile(block: Column, other_block: Column) -> Column:
    return concat_ws(
        "-", least(block, other_block), greatest(block, other_block)
    ).alias("tile")


def _link_tiles(tiles: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    def find_links(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, min_percent)

    return (
        tiles.join(sets, "node")
        .groupBy("leader", "tile")
        .applyInArrow(find_links, "node BIGINT, other BIGINT")
    )


def _find_spanning_links(tile: pa.Table, min_percent: int) -> pa.Table:
    """Run union-find on one tile and return at most one link per unattached member, to the root of its component."""
    tile = tile.sort_by("attached")
    nodes = tile["node"].to_numpy()
    num_unattached = tile.num_rows - pc.sum(tile["attached"]).as_py()
    counter = _IntersectionCounter(tile["shingles"])
    sizes = counter.sizes

    roots = np.arange(len(nodes))
    roots[num_unattached:] = len(nodes) - 1
    for row in range(num_unattached):
        if roots.min() == len(nodes) - 1:
            break
        intersection_sizes = counter.with_later(row)
        matched_roots = roots[row + 1 :][
            is_similar(intersection_sizes, sizes[row], sizes[row + 1 :], min_percent)
        ]
        if len(matched_roots):
            merge_mask = np.zeros(len(nodes), bool)
            merge_mask[matched_roots] = merge_mask[roots[row]] = True
            roots[merge_mask[roots]] = max(matched_roots.max(), roots[row])
    linked = np.flatnonzero(roots[:num_unattached] != np.arange(num_unattached))
    return pa.table({"node": nodes[linked], "other": nodes[roots[linked]]})


class _IntersectionCounter:
    """Exact intersection sizes within a tile, using bitsets for frequent shingles and an inverted index for rare ones."""

    def __init__(self, sets: pa.ChunkedArray) -> None:
        self.sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        set_indices = offsets_to_row_indices(prefix_sums(self.sizes))
        codes = (
            pc.list_flatten(sets)
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        counts = np.bincount(codes)
        is_frequent = counts * FREQUENT_SHINGLE_DIVISOR > len(sets)
        frequent_mask = is_frequent[codes]

        bits = np.zeros((len(sets), 64 * (is_frequent.sum() // 64 + 1)), bool)
        bits[
            set_indices[frequent_mask], prefix_sums(is_frequent)[codes[frequent_mask]]
        ] = True
        self._words = np.ascontiguousarray(np.packbits(bits, axis=1).view(np.uint64).T)

        codes = codes[~frequent_mask]
        set_indices = set_indices[~frequent_mask]
        self._holders = set_indices[np.argsort(codes)]
        self._firsts = prefix_sums(counts * ~is_frequent)[codes]
        self._counts = counts[codes]
        self._offsets = np.searchsorted(set_indices, np.arange(len(sets) + 1))

    def with_later(self, row: int) -> np.ndarray:
        """Return the intersection size of the set at ``row`` with each subsequent set."""
        rare_slice = slice(self._offsets[row], self._offsets[row + 1])
        postings = self._holders[
            concat_ranges(self._firsts[rare_slice], self._counts[rare_slice])
        ]
        frequent_counts = np.bitwise_count(
            self._words[:, row + 1 :] & self._words[:, [row]]
        ).sum(axis=0, dtype=np.int64)
        return (
            frequent_counts
            + np.bincount(postings, minlength=len(self.sizes))[row + 1 :]
        )
