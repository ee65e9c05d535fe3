"""Compute exact token counts, running BPE merges only for the pre-tokens that need them.

Before the job starts, each vocabulary string is encoded in isolation to find the *single-token strings*.
Not every vocabulary string qualifies, because encoding may apply merges in a different order than the one
that created it. A pre-token that is a single-token string counts as one token and skips merging.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from draftlens.llm.arrays import row_sums, to_struct_array
from draftlens.llm.frames import doc_id, text_or_empty, make_chunked_text_udf
from draftlens.llm.pieces import PIECE_CHUNK_BYTES, cut_before_spaces, uncut

# Limits for the per-task token count cache: the number of pieces, and the characters per piece.
MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_LENGTH = 64

# Covers every kind of split boundary. Texts are split only if this pre-tokenizes identically whole and in pieces.
_PROBE_TEXT = "One two,  three. 4 5\t6 \n seven's 're ! é ́ 八 九  ten "


def count_tokens(docs_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, n_whole)`` for each row of ``docs_df`` (``doc_id``, ``text``).

    ``n_tokens`` matches the output of the ``tokenizers`` library for the JSON ``tokenizer_file``, with no special
    tokens added and no truncation or padding. A special token that appears in a text counts as one token.
    ``n_whole`` is the number of tokens that needed no merging. The tokenizer file is read on the driver.

    Null and empty texts have counts of 0, and long texts are not truncated. Duplicate rows and null ids are
    treated like any other row. Empty input produces an empty result.
    """
    counter = TokenCounter(Path(tokenizer_file).read_text(encoding="utf-8"))
    count_udf = make_chunked_text_udf(
        counter.count, "n_tokens BIGINT, n_whole BIGINT", PIECE_CHUNK_BYTES
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return docs_df.select(
        doc_id(), n_bytes, count_udf(text_or_empty()).alias("counts")
    ).select("doc_id", "n_bytes", "counts.*")


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that the tokenizer's model encodes in isolation as exactly one token."""
    tokenize = tokenizer.model.tokenize
    return frozenset(
        token
        for token in tokenizer.get_vocab(with_added_tokens=False)
        if len(tokenize(token)) == 1
    )


class TokenCounter:
    """Counts tokens using the normalizer, pre-tokenizer and model defined in ``tokenizer_json``."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        added_tokens = config.get("added_tokens") or []
        unsupported_options = (
            "single_word",
            "lstrip",
            "rstrip",
            *["normalized"] * bool(tokenizer.normalizer),
        )
        if config["model"].get("dropout") or any(
            token[option] for token in added_tokens for option in unsupported_options
        ):
            raise ValueError(
                "Tokenizers with dropout, or with added tokens that match inexactly, are not supported."
            )
        tokens_longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile(
            "|".join(map(re.escape, tokens_longest_first)) or "(?!)"
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._definition = tokenizer_json
        self._whole = find_single_token_strings(tokenizer)
        self._remembered: dict[str, tuple[int, int]] = {}

        probe_pieces = cut_before_spaces(pa.array([_PROBE_TEXT]))
        piecewise_pre_tokens = [
            token
            for code in probe_pieces.codes
            for token in self._pre_tokens(probe_pieces.distinct[code])
        ]
        self._cut = (
            cut_before_spaces
            if piecewise_pre_tokens == self._pre_tokens(_PROBE_TEXT)
            else uncut
        )

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's total token count and the number of tokens that needed no merging."""
        pieces = self._cut(texts)
        get_cached = self._remembered.get
        piece_counts = np.array(
            [
                get_cached(piece) or self._count_piece(piece)
                for piece in pieces.distinct
            ],
            np.int64,
        )
        n_tokens, n_whole = (
            row_sums(column[pieces.codes], pieces.offsets)
            for column in piece_counts.reshape(-1, 2).T
        )
        return to_struct_array(n_tokens=n_tokens, n_whole=n_whole)

    @cached_property
    def _model(self):
        return Tokenizer.from_str(self._definition).model

    def _count_piece(self, piece: str) -> tuple[int, int]:
        text_parts = self._added.split(piece)
        n_whole, n_merged = len(text_parts) - 1, 0
        for text in filter(None, text_parts):
            for pre_token in self._pre_tokens(text):
                if pre_token in self._whole:
                    n_whole += 1
                else:
                    n_merged += len(self._model.tokenize(pre_token))
        counts = n_whole + n_merged, n_whole
        if (
            len(piece) <= MAX_CACHED_PIECE_LENGTH
            and len(self._remembered) < MAX_CACHED_PIECES
        ):
            self._remembered[piece] = counts
        return counts

    def _pre_tokens(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text]
        return [
            pre_token for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(text)
        ]
