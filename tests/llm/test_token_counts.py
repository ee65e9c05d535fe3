"""Tests for token counting, compared with the ``tokenizers`` library on unsplit texts."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from draftlens.llm import queries
from draftlens.llm.pieces import resolve_tokenizer_path
from draftlens.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, read_sample_rows
from tests.support import sort_rows, get_physical_plan, rows, get_sample_dir

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u180e\u2003'.1éΣİ漢😀\u0301",
    "  ",
    "'s",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@cache
def library(file=queries.COUNTING_TOKENIZER):
    return Tokenizer.from_file(resolve_tokenizer_path(file))


@cache
def counter(file):
    return TokenCounter(library(file).to_str())


def reference_token_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("file", [queries.COUNTING_TOKENIZER, "byte_bpe_50k.json"])
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_token_counts_match_reference_tokenizer(file, texts):
    counts = counter(file).count(pa.array(texts)).field("n_tokens").to_pylist()
    assert counts == [reference_token_count(library(file), text) for text in texts]


def test_single_token_fast_path_excludes_entries_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert find_single_token_strings(tokenizer) == set(vocabulary) - {"abc"}
    assert TokenCounter(tokenizer.to_str()).count(pa.array(["ab abc"])).to_pylist() == [
        {"n_tokens": 3, "n_whole": 1}
    ]


def test_texts_are_not_split_when_tokens_span_spaces():
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    assert TokenCounter(tokenizer.to_str()).count(pa.array(["a a a"])).field(
        "n_tokens"
    ).to_pylist() == [3]


def test_token_counts_on_sample_documents(spark):
    def expected_row(doc):
        n_tokens = reference_token_count(library(), doc["text"])
        return doc["doc_id"], len(doc["text"].encode()), n_tokens, n_tokens > 2_048

    actual = rows(queries.token_counts(spark, get_sample_dir("sf0.01")))
    assert [row[:4] for row in actual] == sorted(
        map(expected_row, read_sample_rows("documents"))
    )
    assert sum(row[4] for row in actual) > 0.1 * sum(row[2] for row in actual)


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_counts_edge_case_and_empty_inputs_without_shuffle(spark, docs):
    counts_df = count_tokens(
        make_documents_df(spark, docs),
        resolve_tokenizer_path(queries.COUNTING_TOKENIZER),
    )
    expected = (
        (doc_id, len((text or "").encode()), reference_token_count(library(), text))
        for doc_id, text, *_ in docs
    )
    assert rows(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(counts_df)
