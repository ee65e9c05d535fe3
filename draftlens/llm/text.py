"""Represent batches of texts as flat arrays of characters and words. Null texts are treated as empty strings."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from draftlens.llm.arrays import mix, concat_ranges, prefix_sums

# Approximate bytes of text processed at a time, sized so the arrays fit in CPU cache. A longer text is its own chunk.
CHUNK_BYTES = 2**17

ASCII_WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maps a character to its normalized form, or to None if it is a word delimiter.
CharNormalizer = Callable[[str], str | None]


def fold_ascii(character: str) -> str | None:
    """Lowercase only A-Z, and return None for ASCII whitespace, which delimits words."""
    if character in ASCII_WHITESPACE:
        return None
    return character.lower() if character.isascii() else character


def fold_alphanumeric(character: str) -> str | None:
    """Case-fold Unicode letters, marks and numbers, and return None for all other characters, which delimit words."""
    return (
        character.upper().lower()[0]
        if unicodedata.category(character)[0] in "LMN"
        else None
    )


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that divide a batch into chunks of about ``chunk_bytes``, without splitting any text."""
    offsets = prefix_sums(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the raw bytes of each text. Spark does not guarantee that they are valid UTF-8."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


class CodePointBatch:
    """The code points of a batch of texts, with a newline appended to each text."""

    def __init__(self, texts: pa.Array) -> None:
        decoded_texts = [
            text.decode(errors="replace") + "\n" for text in to_utf8_bytes(texts)
        ]
        self.points = np.frombuffer(
            "".join(decoded_texts).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self.offsets = prefix_sums(
            np.fromiter(map(len, decoded_texts), np.int64, len(decoded_texts))
        )
        self._alphabet = np.flatnonzero(np.bincount(self.points))

    def table(self, value_fn: Callable[[str], int], dtype: type) -> np.ndarray:
        """Build a lookup table indexed by code point, calling ``value_fn`` once per distinct character in the batch."""
        lookup_table = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        lookup_table[self._alphabet] = [
            value_fn(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup_table


class WordBatch:
    """The words in a batch of texts: 64-bit ``hashes``, ``starts`` and ``lengths``, plus per-text ``offsets``.

    Starts and lengths are measured in code points, and starts are relative to the text containing the word.
    """

    def __init__(self, texts: pa.Array, normalizer: CharNormalizer) -> None:
        code_points = CodePointBatch(texts)
        symbol_table = code_points.table(
            lambda character: (
                ord(normalized) + 1 if (normalized := normalizer(character)) else 0
            ),
            np.uint32,
        )
        is_word_char = (symbol_table > 0)[code_points.points]
        word_boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
        self.lengths = word_boundaries[1::2] - word_boundaries[::2]
        self.offsets = np.searchsorted(word_boundaries[::2], code_points.offsets)
        self.starts = word_boundaries[::2] - np.repeat(
            code_points.offsets[:-1], np.diff(self.offsets)
        )

        # A word's hash is derived from the sum of its character hashes, each multiplied by a per-position weight.
        char_positions = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        position_weights = mix(np.arange(self.lengths.max(initial=0)), seed=1) | 1
        self._sums = prefix_sums(
            mix(symbol_table)[code_points.points[is_word_char]]
            * position_weights[char_positions]
        )
        self._firsts = prefix_sums(self.lengths)[:-1]
        self.hashes = self.beginnings(self.lengths)

    def beginnings(self, prefix_length: int | np.ndarray) -> np.ndarray:
        """Return the hash of each word's first ``prefix_length`` characters."""
        return mix(
            self._sums[self._firsts + np.minimum(prefix_length, self.lengths)]
            - self._sums[self._firsts]
        )
