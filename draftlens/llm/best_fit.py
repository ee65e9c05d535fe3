"""Best-fit-decreasing bin packing, with a segment tree over the remaining capacities (Ding et al., 2024)."""

from __future__ import annotations

from collections import defaultdict

import numpy as np


class BinCapacityTree:
    """Max segment tree that indexes bins by remaining capacity.

    A best-fit lookup takes O(log capacity) time, regardless of the number of bins. Leaf ``r`` stores ``r`` if
    some bin has exactly that remaining capacity, and 0 otherwise. Internal nodes store the maximum of their children.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        """Insert a bin with the given remaining capacity. Full bins are ignored."""
        if remaining:
            self._by_room[remaining].append(bin_id)
            self._set_leaf(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` and return its ID and remaining capacity, or None if no bin fits."""
        if self._tree[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < size)
        remaining = node - self._leaves
        bin_id = self._by_room[remaining].pop()
        if not self._by_room[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin ID and start offset within that bin. Sizes must be between 1 and ``capacity``.

    Items are placed in descending size order, with ties in input order. Bin IDs are assigned in creation order.
    """
    bin_ids, starts = np.zeros((2, len(sizes)), np.int64)
    open_bins, num_bins = BinCapacityTree(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, remaining = open_bins.take_tightest(size) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids[item], starts[item] = bin_id, capacity - remaining
        open_bins.add(bin_id, remaining - size)
    return bin_ids, starts
