"""Executor-side step of ``matchup_history``: replay advantage updates in order within one time slice."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from draftlens.operators.matrices import (
    lookup_indices,
    get_parent_indices,
    split_batches,
    places,
    pack_rankings,
    sum_rows_by_draft,
)

# Sentinel for a stored value with a null ``fetch_seq``, so that any page takes precedence over it.
_MIN_FETCH_SEQ = np.iinfo(np.int64).min


def rank_requests(
    events: Iterable[pa.RecordBatch],
    heroes: pa.Array,
    top: int | None,
    units_per_point: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a point-in-time ``(draft, ranking)`` for each request in ``events``, using only the preceding pages.

    A request has ``draft`` and distinct ``enemies``. A page has ``name``, ``fetch_seq`` and ``rows`` of
    ``(other, units)``. ``heroes`` must be sorted.
    """
    snapshot = _Snapshot(heroes)
    index_bits = len(heroes).bit_length()
    for batch in split_batches(events, len(heroes)):
        event_idx, enemy_idx = places(batch["enemies"], heroes)
        units, known = snapshot.units[enemy_idx], snapshot.known[enemy_idx]
        for page_idx, hero_idx in snapshot.read(batch):
            start = np.searchsorted(event_idx, page_idx)
            cells = enemy_idx[start:], hero_idx
            units[start:, hero_idx], known[start:, hero_idx] = (
                snapshot.units[cells],
                snapshot.known[cells],
            )

        totals, is_candidate = (
            sum_rows_by_draft(matrix, np.arange(len(enemy_idx)), event_idx, len(batch))
            for matrix in (units, known)
        )
        is_candidate[event_idx, enemy_idx] = False
        is_request = batch["is_request"].to_numpy(zero_copy_only=False)
        offsets, sort_keys = pack_rankings(
            totals[is_request], is_candidate[is_request], top
        )
        fields = [
            heroes.take(sort_keys & (2**index_bits - 1)),
            pa.array(-(sort_keys >> index_bits) / units_per_point),
        ]
        counters = pa.StructArray.from_arrays(fields, ["name", "s_adv"])
        ranking = pa.ListArray.from_arrays(
            offsets, counters, mask=pa.array(np.diff(offsets) == 0)
        )
        yield pa.record_batch(
            {"draft": batch["draft"].filter(is_request), "ranking": ranking}
        )


def newest_values(
    pages: Iterable[pa.RecordBatch], heroes: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield the latest ``(slice, name, other, fetch_seq, units)`` for each hero pair in the pages of one ``slice``."""
    snapshot, slice_id = _Snapshot(heroes), 0
    for batch in split_batches(pages, len(heroes)):
        slice_id = batch["slice"][0].as_py()
        list(snapshot.read(batch))
    opponent_idx, hero_idx = cells = np.nonzero(snapshot.known)
    key_cols = {
        "slice": np.full(len(hero_idx), slice_id, np.int32),
        "name": heroes.take(hero_idx),
        "other": heroes.take(opponent_idx),
    }
    yield pa.record_batch(
        {
            **key_cols,
            "fetch_seq": snapshot.fetch_seq[cells],
            "units": snapshot.units[cells],
        }
    )


class _Snapshot:
    """Current state of the advantages, stored as matrices with one row per opponent and one column per hero."""

    def __init__(self, heroes: pa.Array) -> None:
        self._heroes = heroes
        shape = (len(heroes), len(heroes))
        self.units = np.zeros(shape, dtype=np.int64)
        self.fetch_seq = np.full(shape, _MIN_FETCH_SEQ)
        self.known = np.zeros(shape, dtype=bool)

    def read(self, events: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        """Upsert the pages in ``events`` in order, yielding ``(page index, hero index)`` after each one is applied.

        Within a page, the last valid row per opponent is used. Conflicts resolve to the highest ``fetch_seq``,
        then the highest value.
        """
        hero_indices = lookup_indices(events["name"], self._heroes)
        fetch_seqs = events["fetch_seq"].fill_null(_MIN_FETCH_SEQ).to_numpy()
        rows = pc.list_flatten(events["rows"])
        page_indices = get_parent_indices(events["rows"])
        opponent_indices = lookup_indices(rows.field("other"), self._heroes)
        values = rows.field("units")
        is_valid = (
            values.is_valid().to_numpy(zero_copy_only=False)
            & (opponent_indices >= 0)
            & (hero_indices[page_indices] >= 0)
        )
        reversed_idx = np.flatnonzero(is_valid)[::-1]
        last_idx = reversed_idx[
            np.unique(
                (page_indices * len(self._heroes) + opponent_indices)[reversed_idx],
                return_index=True,
            )[1]
        ]
        opponent_indices = opponent_indices[last_idx]
        values = values.fill_null(0).to_numpy()[last_idx]

        for page_idx, start, size in zip(
            *np.unique(page_indices[last_idx], return_index=True, return_counts=True)
        ):
            hero_idx = hero_indices[page_idx]
            fetch_seq = fetch_seqs[page_idx]
            opponent_idx = opponent_indices[start : start + size]
            units = values[start : start + size]
            current_seq = self.fetch_seq[opponent_idx, hero_idx]
            takes_precedence = np.where(
                fetch_seq == current_seq,
                units > self.units[opponent_idx, hero_idx],
                fetch_seq > current_seq,
            )
            update_mask = takes_precedence | ~self.known[opponent_idx, hero_idx]
            cells = opponent_idx[update_mask], hero_idx
            self.units[cells], self.fetch_seq[cells], self.known[cells] = (
                units[update_mask],
                fetch_seq,
                True,
            )
            yield page_idx, hero_idx
