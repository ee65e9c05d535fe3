"""Split texts before spaces into dictionary-encoded *pieces*, so each distinct piece is tokenized only once."""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from draftlens.llm.arrays import prefix_sums
from draftlens.llm.text import to_utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Larger than the chunk size for character-level processing, since pieces deduplicate better over more text.
PIECE_CHUNK_BYTES = 8 * 2**20

# Unicode has no whitespace characters above this code point.
_MAX_WHITESPACE_CODE_POINT = 0x3000


class PreTokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` pieces, flat ``codes`` indexing them, and per-text ``offsets``."""

    distinct: list[str]
    codes: np.ndarray
    offsets: np.ndarray


def resolve_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {file_name}."
        )
    return os.path.join(tokenizer_dir, file_name)


def cut_before_spaces(texts: pa.Array) -> PreTokenizedTexts:
    """Split before every space that is not preceded by whitespace. Concatenating the pieces restores the text.

    Neither pre-tokens from the usual split patterns nor Unicode normalization cross these boundaries.
    """
    encoded_texts = to_utf8_bytes(texts)
    data = np.frombuffer(b"".join(encoded_texts), np.uint8)
    text_offsets = prefix_sums(
        np.fromiter(map(len, encoded_texts), np.int64, len(encoded_texts))
    )
    space_indices = np.flatnonzero(data == ord(" "))
    follows_whitespace = _build_whitespace_suffix_table()[
        data.take(space_indices - 2, mode="clip"),
        data.take(space_indices - 1, mode="clip"),
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[~follows_whitespace]] = is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)

    pieces = pa.Array.from_buffers(
        pa.large_binary(),
        len(piece_offsets) - 1,
        [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)],
    )
    pieces = pieces.dictionary_encode()
    distinct_pieces = [
        piece.decode(errors="replace")
        for piece in pieces.dictionary.to_numpy(zero_copy_only=False)
    ]
    return PreTokenizedTexts(
        distinct_pieces,
        pieces.indices.to_numpy(),
        np.searchsorted(piece_offsets, text_offsets),
    )


def uncut(texts: pa.Array) -> PreTokenizedTexts:
    """Treat each text as a single piece, for tokenizers whose tokens may span spaces."""
    offsets = np.arange(len(texts) + 1)
    return PreTokenizedTexts(
        [text.decode(errors="replace") for text in to_utf8_bytes(texts)],
        offsets[:-1],
        offsets,
    )


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    suffix_table = np.zeros((256, 256), bool)
    for whitespace_char in filter(
        str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
    ):
        *leading_bytes, last_byte = whitespace_char.encode()
        suffix_table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = (
            True
        )
    return suffix_table
