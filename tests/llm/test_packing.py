"""Tests for best-fit-decreasing packing and the write/read round trip of packed sequences."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from draftlens.llm import queries
from draftlens.llm.best_fit import best_fit_decreasing
from draftlens.llm.packing import (
    SEQUENCE_LENGTH,
    SPLIT_PATTERN,
    Vocabulary,
    build_position_ids,
    read_packed,
    write_packed,
)
from draftlens.llm.pieces import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import rows, get_sample_dir

VOCABULARY = Vocabulary.load(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
REFERENCE_ENCODING = tiktoken.Encoding(
    "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=VOCABULARY.ranks, special_tokens={}
)


def expected_segments(docs, length):
    encoded = [
        (
            doc_id,
            (*REFERENCE_ENCODING.encode_ordinary(text or ""), VOCABULARY.end_marker),
        )
        for doc_id, text, *_ in docs
    ]
    return Counter(
        (doc_id, offset, ids[offset : offset + length])
        for doc_id, ids in encoded
        for offset in range(0, len(ids), length)
    )


def extract_packed_segments(sequences, length):
    segments = Counter()
    for row in sequences:
        assert len(row.input_ids) == length and set(row.input_ids[row.n_tokens :]) <= {
            VOCABULARY.end_marker
        }
        assert (
            row.cu_seqlens == [*row.position_resets, row.n_tokens]
            and row.cu_seqlens[0] == 0
        )
        segment_tokens = (
            tuple(row.input_ids[start:stop])
            for start, stop in zip(row.cu_seqlens, row.cu_seqlens[1:])
        )
        segments.update(zip(row.doc_ids, row.doc_offsets, segment_tokens, strict=True))
    return segments


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_assigns_each_item_to_best_fit_bin(case):
    capacity, sizes = case
    bins, starts = best_fit_decreasing(np.array(sizes, int), capacity)
    bin_loads = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_fit_load = max(
            (load for load in bin_loads if load + sizes[item] <= capacity), default=0
        )
        bin_loads += [] if best_fit_load else [0]
        assert bin_loads[bins[item]] == starts[item] == best_fit_load
        bin_loads[bins[item]] += sizes[item]


@given(
    st.lists(
        st.lists(
            st.sampled_from([*"a é'1.<>\n\t\xa0\u2003😀", "'s", "< >", "<|endoftext|>"])
        ).map("".join)
    )
)
@settings(deadline=None, max_examples=300)
def test_piecewise_encoding_matches_full_text_encoding(texts):
    encoded = [
        np.frombuffer(ids, VOCABULARY.id_type)
        for ids in VOCABULARY.encode(pa.array(texts, pa.string()))
    ]
    assert [ids[:-1].tolist() for ids in encoded] == [
        REFERENCE_ENCODING.encode_ordinary(text) for text in texts
    ]


def test_whitespace_run_too_long_for_tiktoken_round_trips():
    text = "a" + " " * 1_200_000 + "b"
    (ids,) = VOCABULARY.encode(pa.array([text]))
    assert (
        REFERENCE_ENCODING.decode(np.frombuffer(ids, VOCABULARY.id_type)[:-1].tolist())
        == text
    )


def test_sample_documents_round_trip_with_minimal_padding(spark):
    sequences = queries.packed_sequences(spark, get_sample_dir("sf0.01")).collect()
    docs = [(doc["doc_id"], doc["text"]) for doc in read_sample_rows("documents")]
    assert extract_packed_segments(sequences, SEQUENCE_LENGTH) == expected_segments(
        docs, SEQUENCE_LENGTH
    )
    assert sum(row.n_tokens for row in sequences) > 0.99 * SEQUENCE_LENGTH * len(
        sequences
    )


def test_edge_case_documents_round_trip_across_balanced_shards(spark, tmp_path):
    docs = EDGE_CASE_DOCUMENTS + [(11, generate_text(12, seed=1))] * 3_000
    manifest = write_packed(
        make_documents_df(spark, docs),
        VOCABULARY,
        str(tmp_path),
        100,
        shard_text_bytes=200_000,
    ).collect()
    assert extract_packed_segments(
        read_packed(spark, str(tmp_path)).collect(), 100
    ) == expected_segments(docs, 100)
    tokens_per_shard = [entry.tokens for entry in manifest]
    assert len(tokens_per_shard) > 2 and max(tokens_per_shard) < 1.3 * min(
        tokens_per_shard
    )

    shard = np.load(tmp_path / manifest[0].file)
    assert (
        zlib.crc32(shard["input_ids"]) == manifest[0].crc32
        and shard["input_ids"].dtype == np.uint16
    )
    segment_ends = shard["cu_seqlens"][
        shard["row_offsets"][-3] : shard["row_offsets"][-2]
    ]
    expected_positions = [
        position
        for length in np.diff(segment_ends, prepend=0)
        for position in range(length)
    ]
    assert (
        len(segment_ends) > 1
        and build_position_ids(shard["position_resets"], 100)[
            -2, : segment_ends[-1]
        ].tolist()
        == expected_positions
    )
    with pytest.raises(FileExistsError):
        write_packed(make_documents_df(spark, docs), VOCABULARY, str(tmp_path))


def test_output_files_are_independent_of_input_partitioning(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(5, doc_id % 40)) for doc_id in range(200)]
    )
    first_manifest, second_manifest = (
        rows(
            write_packed(
                docs_df.repartition(num_partitions),
                VOCABULARY,
                str(tmp_path / str(num_partitions)),
                64,
                5_000,
            )
        )
        for num_partitions in (1, 3)
    )
    assert first_manifest == second_manifest


def test_empty_input_writes_readable_output_with_no_sequences(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_packed(spark, str(tmp_path))
    assert (
        rows(write_packed(make_documents_df(spark, []), VOCABULARY, str(tmp_path)))
        == []
    )
    assert rows(read_packed(spark, str(tmp_path))) == []
