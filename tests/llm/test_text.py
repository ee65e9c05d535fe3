"""Tests for word tokenization and hashing over text batches."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from draftlens.llm.arrays import RollingHash, mix
from draftlens.llm.pieces import cut_before_spaces
from draftlens.llm.text import (
    WORD_PATTERN,
    WordBatch,
    iter_chunk_slices,
    fold_alphanumeric,
    fold_ascii,
)

TEXT_BATCH_STRATEGY = st.lists(
    st.none() | st.text("aAbéÉ😀\x00\x1c\xa0 \t\n.", max_size=12), max_size=6
)


@given(TEXT_BATCH_STRATEGY)
@settings(deadline=None)
def test_word_spans_match_regex_and_hashes_do_not_collide(texts):
    words = WordBatch(pa.array(texts, pa.string()), fold_ascii)
    matches_per_text = [list(re.finditer(WORD_PATTERN, text or "")) for text in texts]
    all_matches = [match for matches in matches_per_text for match in matches]
    assert np.diff(words.offsets).tolist() == [
        len(matches) for matches in matches_per_text
    ]
    assert list(zip(words.starts, words.starts + words.lengths)) == [
        match.span() for match in all_matches
    ]
    lowercased = [match[0].encode().lower() for match in all_matches]
    assert (
        len(set(zip(lowercased, words.hashes)))
        == len(set(lowercased))
        == len(set(words.hashes))
    )


def test_alphanumeric_words_ignore_case_punctuation_and_invalid_utf8():
    # The last text is deliberately not valid UTF-8.
    texts = pa.array(
        ["ΣΟΦΟΣ, Été!".encode(), "σοφος".encode() + b"\xff" + "été".encode()]
    ).view(pa.string())
    first_hashes, second_hashes = (
        WordBatch(texts, fold_alphanumeric).hashes.reshape(2, 2).tolist()
    )
    assert first_hashes == second_hashes


@given(TEXT_BATCH_STRATEGY)
@settings(deadline=None)
def test_split_pieces_concatenate_to_original_texts(texts):
    distinct_pieces, codes, offsets = cut_before_spaces(pa.array(texts, pa.string()))
    reconstructed = [
        "".join(distinct_pieces[code] for code in codes[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert reconstructed == [text or "" for text in texts]


def test_chunks_are_size_bounded_but_never_split_a_text():
    texts = pa.array(["aaa", None, "bbb", "c" * 50, "d"])
    assert list(iter_chunk_slices(texts, 10)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_rolling_hash_depends_on_content_and_order_but_not_position():
    hashes = RollingHash(mix(np.array([1, 2, 3, 2, 1, 2, 3]))).windows(np.arange(5), 3)
    assert hashes[0] == hashes[4] and len(set(hashes)) == 4
