"""Detect benchmark items that have leaked into the corpus, whether verbatim, edited or reordered.

A *seed* is an n-gram of ``min_match`` words. Document seeds are matched against benchmark seeds with a
map-side join, so the corpus is not shuffled. The matching seeds give an upper bound on a document's coverage
of an item, and greedy string tiling runs only on the candidate pairs that can reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from draftlens.llm.arrays import (
    RollingHash,
    distinct,
    find_in_sorted,
    concat_ranges,
    prefix_sums,
)
from draftlens.llm.frames import (
    doc_id,
    text_or_empty,
    make_chunked_text_udf,
    row_as_struct,
)
from draftlens.llm.text import WordBatch, iter_chunk_slices, fold_alphanumeric
from draftlens.llm.tiling import greedy_string_tiling
from draftlens.scaling.workspace import materialize, materialize_with_metrics

# Maximum average bytes of benchmark text per block. The block's index, sent to the tasks, is about 4x this size.
BLOCK_BYTES = 16 * 2**20

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_LEAKS_TYPE = pa.list_(
    pa.struct(
        [("item_id", pa.int64()), ("coverage", pa.float64()), ("spans", _SPANS_TYPE)]
    )
)


@dataclass(frozen=True)
class OverlapConfig:
    """An item counts as leaked if tiles of at least ``min_match`` words cover ``min_coverage`` of its words."""

    min_match: int = 5
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                f"{self} needs a positive length and a share above 0 and up to 1."
            )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, contaminated, coverage, item_id, leaks)`` for every row of ``docs_df``.

    ``docs_df`` needs ``doc_id`` and ``text``; ``benchmark_df`` needs ``item_id`` and ``text``. Words are runs of
    letters and digits, and matching ignores case, punctuation and whitespace. ``leaks`` lists every leaked item
    with its ``coverage`` and the character ``spans`` of its tiles in the document (zero-based, end-exclusive).
    It is sorted by descending coverage, then ascending item ID. The top-level ``item_id`` and ``coverage`` come
    from its first entry, and are null and 0 for a clean document.

    A benchmark larger than ``block_bytes`` is split into blocks, each requiring one pass over the documents.

    - Null and empty texts are clean. Long texts are not truncated.
    - Items that are null or shorter than ``min_match`` words never match. Benchmark rows are deduplicated.
    - Duplicate documents and null IDs are reported like any other row.
    - An empty corpus returns no rows. With an empty benchmark, every document is clean.
    """
    leaks_df = _with_leaks(
        docs_df.select(doc_id(), text_or_empty()), benchmark_df, config, block_bytes
    )
    keyed_leaks = transform(
        "leaks", lambda leak: struct(-leak["coverage"], leak.alias("leak"))
    )
    leaks_df = leaks_df.select("doc_id", sort_array(keyed_leaks)["leak"].alias("leaks"))
    top_leak = get("leaks", 0)
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(top_leak["coverage"], lit(0.0)).alias("coverage"),
        top_leak["item_id"].alias("item_id"),
        "leaks",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs_df`` that ``find_contamination`` would flag, preserving all columns."""
    leaks_df = _with_leaks(
        docs_df.select(row_as_struct(), text_or_empty()),
        benchmark_df,
        config,
        block_bytes,
    )
    return leaks_df.where(size("leaks") == 0).select("row.*")


def _with_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig, block_bytes: int
) -> DataFrame:
    items_df = (
        benchmark_df.select(col("item_id").cast("long"), text_or_empty())
        .where(col("text") != "")
        .distinct()
    )
    items_df, metrics = materialize_with_metrics(
        items_df, bytes=F.sum(octet_length("text"))
    )
    num_blocks = math.ceil(metrics["bytes"] / block_bytes)
    leaks_type = from_arrow_type(_LEAKS_TYPE).simpleString()
    docs_df = docs_df.withColumn("leaks", array().cast(leaks_type))
    for block_id in range(num_blocks):
        block = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        if block.num_rows:
            leaks_udf = make_chunked_text_udf(
                _SeedIndex(block, config).leaks, leaks_type
            )
            docs_df = (materialize(docs_df) if block_id else docs_df).withColumn(
                "leaks", concat("leaks", leaks_udf("text"))
            )
    return docs_df


class _SeedIndex:
    """An index over one block of benchmark items, storing word hashes and seed positions sorted by seed hash."""

    def __init__(self, items: pa.Table, config: OverlapConfig) -> None:
        self._overlap = config
        self._item_ids = items["item_id"].to_pylist()
        texts = items["text"].combine_chunks()
        word_hashes = []
        word_counts = []
        for chunk in iter_chunk_slices(texts):
            batch = WordBatch(texts[chunk], fold_alphanumeric)
            word_hashes.append(batch.hashes)
            word_counts.append(np.diff(batch.offsets))
        self._words = np.concatenate(word_hashes)
        self._offsets = prefix_sums(np.concatenate(word_counts))
        positions, seeds = self._seeds_of(self._words, self._offsets)
        order = np.argsort(seeds)
        self._seeds = seeds[order]
        self._positions = positions[order]

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the leaked benchmark items found in each text."""
        words = WordBatch(texts, fold_alphanumeric)
        positions, seeds = self._seeds_of(words.hashes, words.offsets)
        is_match = find_in_sorted(self._seeds, seeds)[1]
        positions = positions[is_match]
        seeds = seeds[is_match]
        match_offsets = np.searchsorted(positions, words.offsets)
        leaks: list[list[dict]] = [[] for _ in texts]
        for row in np.flatnonzero(np.diff(match_offsets)):
            match_indices = match_offsets[row] + np.argsort(
                seeds[match_offsets[row] : match_offsets[row + 1]]
            )
            leaks[row].extend(
                self._tile(words, positions[match_indices], seeds[match_indices])
            )
        return pa.array(leaks, _LEAKS_TYPE)

    def _seeds_of(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self._overlap.min_match + 1, 0)
        )
        return positions, RollingHash(word_hashes).windows(
            positions, self._overlap.min_match
        )

    def _candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Return the items whose coverage by ``seeds``, an upper bound on tile coverage, meets the threshold."""
        starts = np.sort(self._positions[_find_all_in_sorted(self._seeds, seeds)])
        newly_covered = np.minimum(
            np.diff(starts, append=len(self._words)), self._overlap.min_match
        )
        items, group_starts = np.unique(
            np.searchsorted(self._offsets, starts, "right") - 1, return_index=True
        )
        max_coverage = np.add.reduceat(newly_covered, group_starts) / (
            self._offsets[items + 1] - self._offsets[items]
        )
        return items[max_coverage >= self._overlap.min_coverage]

    def _tile(
        self, words: WordBatch, positions: np.ndarray, seeds: np.ndarray
    ) -> Iterator[dict]:
        """Yield the leaks in one document, given its matching seeds and their positions, sorted by seed hash."""
        min_match = self._overlap.min_match
        for item in self._candidates(seeds):
            pattern = self._words[self._offsets[item] : self._offsets[item + 1]]
            starts = positions[
                _find_all_in_sorted(
                    seeds, self._seeds_of(pattern, np.array([0, len(pattern)]))[1]
                )
            ]

            # Tile only the words covered by this item's seeds, collapsing each gap to a single sentinel.
            word_indices = distinct((starts[:, None] + np.arange(min_match)).ravel())
            gaps = np.flatnonzero(np.diff(word_indices) > 1) + 1
            tiles = greedy_string_tiling(
                pattern, np.insert(words.hashes[word_indices], gaps, 0), min_match
            )
            coverage = sum(tile.length for tile in tiles) / len(pattern)
            if coverage >= self._overlap.min_coverage:
                word_indices = np.insert(word_indices, gaps, 0)
                word_ranges = sorted(
                    (word_indices[start], word_indices[start + length - 1])
                    for _, start, length in tiles
                )
                spans = [
                    (words.starts[first], words.starts[last] + words.lengths[last])
                    for first, last in word_ranges
                ]
                yield {
                    "item_id": self._item_ids[item],
                    "coverage": coverage,
                    "spans": spans,
                }


def _find_all_in_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return every index of ``sorted_values`` whose value is in ``targets``."""
    targets = distinct(targets)
    starts = np.searchsorted(sorted_values, targets)
    return concat_ranges(
        starts, np.searchsorted(sorted_values, targets, "right") - starts
    )
