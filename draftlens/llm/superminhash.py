"""Vectorized SuperMinHash signatures (Ertl, 2017) and LSH band keys for batches of sets."""

from __future__ import annotations

import numpy as np

from draftlens.llm.arrays import mix, offsets_to_row_indices

EMPTY_SLOT = np.iinfo(np.uint64).max


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute one signature per set. Two sets match in a slot with probability equal to their Jaccard similarity.

    Each element generates its own random permutation of the slots and assigns the slot at rank ``j`` the
    candidate value ``j`` plus a random fraction. Each slot keeps its minimum. One element is therefore unlikely
    to supply the minimum of two slots, which lowers the variance. Each rank is processed for all elements at
    once, and a set stops early once its slots are filled, since later ranks only produce larger values.
    Values are fixed-point with 32 fractional bits. All slots of an empty set remain ``EMPTY_SLOT``.
    """
    signatures = np.full((len(offsets) - 1, num_slots), EMPTY_SLOT)
    set_indices = offsets_to_row_indices(offsets)

    def update_minimums(
        slots: np.ndarray, values: np.ndarray, active_sets: np.ndarray
    ) -> np.ndarray:
        np.minimum.at(signatures.ravel(), set_indices * num_slots + slots, values)
        return active_sets[signatures[active_sets].max(axis=1) == EMPTY_SLOT]

    first_slots, values = fisher_yates_step(elements, 0, num_slots)
    unfilled_sets = update_minimums(
        first_slots, values, np.flatnonzero(np.diff(offsets))
    )

    # Large sets are already filled, so permutations only need to be allocated for the elements of small sets.
    is_active = np.isin(set_indices, unfilled_sets)
    elements, set_indices = elements[is_active], set_indices[is_active]
    rows = np.arange(len(elements))
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), (len(rows), 1)
    )
    permutations[rows, first_slots[is_active]] = 0
    for rank in range(1, num_slots):
        if not len(unfilled_sets):
            break
        swap_indices, values = fisher_yates_step(elements, rank, num_slots)
        slots = permutations[rows, swap_indices]
        permutations[rows, swap_indices] = permutations[rows, rank]
        prev_unfilled_count = len(unfilled_sets)
        unfilled_sets = update_minimums(slots, values, unfilled_sets)
        if len(unfilled_sets) < prev_unfilled_count:
            is_active = np.isin(set_indices, unfilled_sets)
            elements, set_indices, rows = (
                elements[is_active],
                set_indices[is_active],
                rows[is_active],
            )
    return signatures


def fisher_yates_step(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one Fisher-Yates step per element, returning the index to swap with ``rank`` and the candidate value."""
    hashes = mix(elements, seed=rank)
    swap_indices = rank + (
        (hashes & 0xFFFFFFFF) * np.uint64(num_slots - rank) >> 32
    ).astype(np.intp)
    return swap_indices, hashes >> 32 | np.uint64(rank << 32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute a 64-bit LSH key for each band of each signature. The band index is hashed into the key."""
    band_keys = np.tile(mix(np.arange(num_bands)), (len(signatures), 1))
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        band_keys = mix(band_keys ^ values)
    return band_keys
