"""Test language identification against a reference Kneser-Ney model and on held-out documents."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from draftlens.llm import queries
from draftlens.llm.language import fit_language_identifier
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_words,
    read_sample_rows,
)
from tests.support import sort_rows, rows, get_sample_dir

# Synthetic languages, each with its own alphabet.
ALPHABETS = {"aa": "aabcde", "bb": "defghh"}


def generate_texts(alphabet, seeds):
    return [
        " ".join(generate_words(25, seed, alphabet)).capitalize() + "."
        for seed in seeds
    ]


TRAINING_ROWS = [
    (None, text, lang)
    for lang, alphabet in ALPHABETS.items()
    for text in generate_texts(alphabet, range(400))
]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(None, None, "cc"), (None, "123", "dd"), (None, "abc", None)]
    return fit_language_identifier(
        make_documents_df(spark, TRAINING_ROWS + invalid_rows), rejection_rate=0.05
    )


def extract_ngrams(text):
    padded_text = "   " + "".join(
        f"{word} " for word in re.findall("[a-z]+", text.lower())
    )
    return [padded_text[i : i + 4] for i in range(len(padded_text) - 3)]


def reference_cross_entropy(training_texts, text):
    counts = {
        4: Counter(
            ngram
            for training_text in training_texts
            for ngram in extract_ngrams(training_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        order_counts = counts[len(ngram)]
        n1, n2 = (
            list(order_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        backoff_prob = probability(ngram[1:])
        return (
            (
                max(order_counts[ngram] - discount, 0)
                + discount * len(context_counts) * backoff_prob
            )
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return np.mean([-math.log2(probability(ngram)) for ngram in extract_ngrams(text)])


def test_cross_entropy_matches_interpolated_kneser_ney(spark, identifier):
    texts = ["Abad, ceda  bead!", "hedge 12 fed", "zebra", "e"]
    results = rows(
        identifier.identify(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "cross_entropy",
        "lang_pred",
    )
    for (_, entropy, lang_pred), text in zip(results, texts, strict=True):
        texts_by_language = (
            (
                [
                    training_text
                    for _, training_text, label in TRAINING_ROWS
                    if label == lang
                ],
                lang,
            )
            for lang in ALPHABETS
        )
        min_entropy, lang = min(
            (reference_cross_entropy(training_texts, text), lang)
            for training_texts, lang in texts_by_language
        )
        assert (entropy, lang_pred) == (pytest.approx(min_entropy, abs=1e-5), lang)


def test_pruned_model_probabilities_sum_to_one(spark):
    model = fit_language_identifier(
        make_documents_df(spark, TRAINING_ROWS), max_grams=400
    ).models["aa"]
    for context in ("aab", "ede", "zzz"):
        ngrams = (int.from_bytes(context.encode("utf-16-be"), "big") << 16) + np.arange(
            2**16
        )
        assert model.probabilities(ngrams).sum() == pytest.approx(1, abs=1e-5)


def test_accepts_known_language_and_rejects_unknown_language(spark, identifier):
    texts = generate_texts(ALPHABETS["aa"], range(1_000, 1_400)) + generate_texts(
        "abcxyz", range(50)
    )
    predictions_df = identifier.identify(make_documents_df(spark, enumerate(texts)))
    rejected = [
        is_rejected for _, is_rejected in rows(predictions_df, "doc_id", "rejected")
    ]
    assert np.mean(rejected[:400]) < 0.12 and all(rejected[400:])


def test_accuracy_on_held_out_sample_documents(spark):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_sample_rows("documents")}
    results = queries.languages(spark, get_sample_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in results} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in results if row.held_out]
        )
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in results)


def test_handles_edge_case_documents(spark):
    docs_df = make_documents_df(
        spark, EDGE_CASE_DOCUMENTS + [(11, "qqq", "yy"), (12, "qqq", "xx")]
    )
    results = fit_language_identifier(docs_df).identify(docs_df).collect()
    assert len(results) == len(EDGE_CASE_DOCUMENTS) + 2
    undetermined_rows = sort_rows(
        tuple(row) for row in results if row.lang_pred == "und"
    )
    assert undetermined_rows == [
        (doc_id, "und", 0.0, None, True) for doc_id in (None, 1, 2, 3, 4)
    ]
    assert {row.doc_id: row.lang_pred for row in results}.items() >= {
        5: "en",
        7: "de",
        11: "xx",
        12: "xx",
    }.items()


def test_handles_empty_input(spark, identifier):
    assert rows(identifier.identify(make_documents_df(spark, []))) == []
    untrained_identifier = fit_language_identifier(make_documents_df(spark, []))
    assert rows(
        untrained_identifier.identify(make_documents_df(spark, [(1, "abc")]))
    ) == [(1, "und", 0.0, None, True)]
