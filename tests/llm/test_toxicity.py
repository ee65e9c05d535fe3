"""Tests for the CRF against brute-force enumeration, and for toxicity scoring on synthetic and held-out documents."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from draftlens.llm import queries
from draftlens.llm.crf import ChainCrf
from draftlens.llm.toxicity import ToxicityModel, fit_span_tagger, fit_toxicity_model
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_words,
    read_sample_rows,
)
from tests.support import sort_rows, get_physical_plan, rows, get_sample_dir

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"

# Nonsense words used as placeholders for insults.
TOXIC_WORDS = ["zorblat", "quuxnik", "fnargle"]
BENIGN_WORDS = generate_words(300, seed=1)


def generate_text_with_insults(seed, num_insults=0, length=60):
    rng = random.Random(f"text {seed}")
    words = rng.choices(BENIGN_WORDS, k=length)
    for _ in range(num_insults):
        words.insert(rng.randrange(length), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (100 + seed, generate_text_with_insults(seed, 3 * (seed % 5 == 0)))
        for seed in range(400)
    ]
    near_duplicates = [
        (1_000 + 5 * i, f"{generate_text_with_insults(0, 3)} some bystander here {i}")
        for i in range(40)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in docs + near_duplicates]
    labels += [(1, 0), (2, 0), (8, None), (10, 0), (10, 0), (None, 1), (-1, 1)]
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    return fit_toxicity_model(
        make_documents_df(spark, docs + near_duplicates + EDGE_CASE_DOCUMENTS), labels
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 1, 8, 10, 15, 15])
    crf = ChainCrf(rng.normal(size=9), 2 * rng.normal(size=(2, 2)))
    features = rng.integers(9, size=(3, 15))
    scores = crf.weights[features].sum(axis=0)
    marginals = []
    transition_counts = np.zeros((2, 2))
    for start, stop in zip(offsets, offsets[1:]):
        tag_sequences = np.array(list(product((0, 1), repeat=stop - start)), int)
        potentials = np.exp(
            tag_sequences @ scores[start:stop]
            + crf.transitions[tag_sequences[:, :-1], tag_sequences[:, 1:]].sum(axis=1)
        )
        marginals += list(potentials @ tag_sequences / potentials.sum())
        np.add.at(
            transition_counts,
            (tag_sequences[:, :-1], tag_sequences[:, 1:]),
            (potentials / potentials.sum())[:, None],
        )
    for actual, expected in zip(
        crf.expectations(features, offsets), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_tagger_learns_phrases_from_annotated_spans(spark, frame):
    def make_annotated_row(seed):
        prefix = generate_text_with_insults(seed, length=5 + seed % 7)
        phrase = ["utter cabbage", "red cabbage", "utter joy"][seed % 3]
        spans = (
            [{"start": len(prefix) + 1, "end": len(prefix) + 14, "toxic": True}]
            if seed % 3 == 0
            else None
        )
        return f"{prefix} {phrase} {generate_text_with_insults(-seed, length=6)}", spans

    schema = "text STRING, spans ARRAY<STRUCT<start: INT, end: INT, toxic: BOOLEAN>>"
    tagger = fit_span_tagger(
        frame(schema, [*map(make_annotated_row, range(600)), (None, [None])])
    )
    text = "Some red cabbage, utter joy and UTTER  cabbage."
    (prediction,) = (
        ToxicityModel(tagger, np.zeros(4))
        .score(make_documents_df(spark, [(1, text)]))
        .collect()
    )
    assert [text[span.start : span.end] for span in prediction.spans] == [
        "UTTER  cabbage"
    ]


def test_detects_toxic_spans_with_correct_offsets_at_any_position(spark, model):
    toxic_text = f"😀 é {generate_text_with_insults(-1)} Zorblat! {generate_text_with_insults(-2)} (fnargle) {generate_text_with_insults(-3)} quuxnik"
    long_text = generate_text_with_insults(-4, length=100_000)
    texts = [
        toxic_text,
        f"{long_text} {toxic_text}",
        long_text,
        f"{generate_text_with_insults(-5)} bystander " * 3,
    ]
    predictions = sorted(
        model.score(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.predicted for row in predictions] == [1, 1, 0, 0]
    span_texts = [
        [text[span.start : span.end] for span in row.spans]
        for row, text in zip(predictions, texts)
    ]
    assert span_texts == [["Zorblat", "fnargle", "quuxnik"]] * 2 + [[], []]


def test_scores_and_filters_edge_case_documents(spark, model):
    docs_df = make_documents_df(
        spark, EDGE_CASE_DOCUMENTS + [(None, generate_text_with_insults(-1, 3))] * 2
    )
    predictions = model.score(docs_df).collect()
    expected = sort_rows([(doc[0], 0) for doc in EDGE_CASE_DOCUMENTS] + [(None, 1)] * 2)
    assert sort_rows((row.doc_id, row.predicted) for row in predictions) == expected
    scores = {row.doc_id: row.score for row in predictions}
    assert 0 <= scores[1] == scores[2] == scores[3] < 0.1 and scores[8] == scores[9]

    filtered_df = model.drop_toxic(docs_df)
    assert rows(filtered_df, "doc_id") == sort_rows(
        doc[:1] for doc in EDGE_CASE_DOCUMENTS
    )
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark):
    predictions = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, get_sample_dir("sf0.1")).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in predictions.values())
    labelled = [
        (predictions[label["doc_id"]], label["toxic"])
        for label in read_sample_rows("labels", "sf0.1")
    ]
    # About 1 in 16 toxic sample documents is junk text with no toxic word left to detect.
    assert (
        np.mean([row.predicted for row, toxic in labelled if row.held_out and toxic])
        >= 0.9
    )
    assert all(
        row.predicted for row, toxic in labelled if row.held_out and toxic and row.spans
    )
    assert (
        np.mean(
            [row.predicted for row, toxic in labelled if row.held_out and not toxic]
        )
        <= 0.005
    )


def test_handles_empty_tables(spark, frame, model):
    assert rows(model.score(make_documents_df(spark, []))) == []
    docs_df = make_documents_df(spark, [(1, generate_text_with_insults(0, 3))])
    assert rows(
        fit_toxicity_model(docs_df, frame(LABELS_SCHEMA, [])).score(docs_df)
    ) == [(1, 0.5, 0, [])]
