"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from draftlens.llm.arrays import RollingHash, find_in_sorted, prefix_sums


class Tile(NamedTuple):
    """A match of ``length`` consecutive tokens, with its start positions in the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence with a mask (``free``) of its unmarked tokens, those not yet covered by a tile."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.free = np.ones(len(tokens), bool)
        self._rolling = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all fully unmarked windows of the given length."""
        cumulative_unmarked = prefix_sums(self.free)
        starts = np.flatnonzero(
            cumulative_unmarked[length:] - cumulative_unmarked[:-length] == length
        )
        return starts, self._rolling.windows(starts, length)


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens until none has at least ``min_match_length`` tokens.

    Tokens are 64-bit hashes. Tiles never overlap in either sequence and may appear in any order. Ties are broken
    by earliest position in the pattern, then in the text. The longest match length is found by binary search
    using window hashes, which avoids an all-pairs comparison of positions on repetitive texts.
    """
    pattern_seq = _TokenSequence(pattern)
    text_seq = _TokenSequence(text)

    def has_no_match(length: int) -> bool:
        return not find_in_sorted(
            np.sort(text_seq.free_windows(length)[1]),
            pattern_seq.free_windows(length)[1],
        )[1].any()

    tiles = []
    candidate_lengths = range(min_match_length, min(len(pattern), len(text)) + 1)
    while candidate_lengths := candidate_lengths[
        : bisect_left(candidate_lengths, True, key=has_no_match)
    ]:
        length, candidate_lengths = candidate_lengths[-1], candidate_lengths[:-1]
        (pattern_starts, pattern_hashes), (text_starts, text_hashes) = (
            pattern_seq.free_windows(length),
            text_seq.free_windows(length),
        )
        has_hash_match = np.isin(pattern_hashes, text_hashes)
        for pattern_start, window_hash in zip(
            pattern_starts[has_hash_match].tolist(), pattern_hashes[has_hash_match]
        ):
            pattern_slice = slice(pattern_start, pattern_start + length)
            if not pattern_seq.free[pattern_slice].all():
                continue
            for text_start in text_starts[text_hashes == window_hash]:
                text_slice = slice(text_start, text_start + length)
                if text_seq.free[text_slice].all() and np.array_equal(
                    pattern[pattern_slice], text[text_slice]
                ):
                    pattern_seq.free[pattern_slice] = text_seq.free[text_slice] = False
                    tiles.append(Tile(pattern_start, int(text_start), length))
                    break
        candidate_lengths = candidate_lengths[
            : max(0, pattern_seq.free.sum() - min_match_length + 1)
        ]
    return tiles
