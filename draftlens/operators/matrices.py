"""Executor-side part of ``scoring``: rank candidates for each draft using a small in-memory score matrix."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of score totals (drafts x candidates) held in memory per batch.
HELD_TOTALS = 2**17


class ScoreMatrix:
    """A dense matrix built from the ``blocks`` of a score table, with a row per ``cue`` and a column per candidate."""

    def __init__(
        self, blocks: pa.Table, score_columns: Sequence[str], candidates: int
    ) -> None:
        blocks = blocks.filter(pc.is_valid(blocks["cue"]))
        self._cues = pc.unique(blocks["cue"])
        cue_indices = pc.index_in(blocks["cue"], self._cues).to_numpy()
        block_starts = blocks["block"].to_numpy()
        self._scores = np.zeros((len(self._cues), candidates), dtype=np.int64)
        self._has_term = np.zeros(self._scores.shape, dtype=bool)
        for offset, column in enumerate(score_columns):
            has_score = pc.is_valid(blocks[column]).to_numpy()
            cells = cue_indices[has_score], block_starts[has_score] + offset
            self._scores[cells], self._has_term[cells] = (
                blocks[column].drop_null().to_numpy(),
                True,
            )
        self._names = (
            blocks.filter(pc.is_valid(blocks["number"]))
            .sort_by("number")["cue"]
            .combine_chunks()
        )

    def rank(
        self, batches: Iterable[pa.RecordBatch], top: int | None
    ) -> Iterator[pa.RecordBatch]:
        """Map ``(draft, asked, taken)`` rows to ``(draft, ranking)``, excluding ``taken`` (default: ``asked``)."""
        for drafts in split_batches(batches, len(self._names)):
            excluded = drafts["taken" if "taken" in drafts.schema.names else "asked"]
            draft_indices, cue_indices = places(drafts["asked"], self._cues)
            totals, is_eligible = (
                sum_rows_by_draft(matrix, cue_indices, draft_indices, len(drafts))
                for matrix in (self._scores, self._has_term)
            )
            is_eligible[places(excluded, self._names)] = False
            is_eligible[excluded.is_null().to_numpy(zero_copy_only=False)] = False
            ranking = pa.ListArray.from_arrays(*pack_rankings(totals, is_eligible, top))
            yield pa.record_batch({"draft": drafts["draft"], "ranking": ranking})


def split_batches(
    batches: Iterable[pa.RecordBatch], candidates: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each needs at most ``HELD_TOTALS`` totals, with a minimum of one row per batch."""
    batch_size = max(1, HELD_TOTALS // candidates)
    return (
        batch.slice(offset, batch_size)
        for batch in batches
        for offset in range(0, batch.num_rows, batch_size)
    )


def lookup_indices(values: pa.Array, known: pa.Array) -> np.ndarray:
    """Return the index of each value in ``known``, or -1 if it is null or not found."""
    return pc.index_in(values, known, skip_nulls=True).fill_null(-1).to_numpy()


def get_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def places(lists: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent list indices and the indices in ``known`` of the elements found in ``known``."""
    indices = lookup_indices(pc.list_flatten(lists), known)
    return get_parent_indices(lists)[indices >= 0], indices[indices >= 0]


def sum_rows_by_draft(
    matrix: np.ndarray, rows: np.ndarray, draft: np.ndarray, num_drafts: int
) -> np.ndarray:
    """Sum the given matrix ``rows`` grouped by ``draft``, which must be ascending. Booleans are combined with OR."""
    totals = np.zeros((num_drafts, matrix.shape[1]), dtype=matrix.dtype)
    lengths = np.bincount(draft, minlength=num_drafts)
    starts = np.cumsum(lengths) - lengths
    for offset in range(lengths.max(initial=0)):
        active_drafts = np.flatnonzero(lengths > offset)
        totals[active_drafts] += matrix[rows[starts[active_drafts] + offset]]
    return totals


def pack_rankings(
    totals: np.ndarray, is_eligible: np.ndarray, top: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return list offsets and values for each draft's eligible candidates, best first, bit-packed as in ``scoring``."""
    candidates = totals.shape[1]
    packed = np.where(
        is_eligible,
        np.arange(candidates) - (totals << candidates.bit_length()),
        np.iinfo(np.int64).max,
    )
    top_entries = (
        packed.min(axis=1, keepdims=True)
        if top == 1
        else np.sort(packed)[:, : top or candidates]
    )
    is_present = top_entries != np.iinfo(np.int64).max
    return (
        np.append(0, np.cumsum(is_present.sum(axis=1))).astype(np.int32),
        top_entries[is_present],
    )
