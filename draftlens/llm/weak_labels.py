"""Weak supervision: derive word-level labels from document-level toxicity labels.

A word's *forms* are the word itself and its fixed-length prefixes (stems). A form is a *cue* if its rate is many
times higher in toxic documents and the difference is significant. Words with a cue inherit their document's label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, desc, least, transform

from draftlens.llm.arrays import to_list_array, find_in_sorted, mix, to_struct_array
from draftlens.llm.frames import make_chunked_text_udf
from draftlens.llm.text import WordBatch, iter_chunk_slices, fold_alphanumeric
from draftlens.scaling.workspace import materialize_with_metrics

STEM_LENGTHS = (4, 5, 6)

# Minimum ratio of a cue's relative frequency in toxic documents to its relative frequency in clean ones.
MIN_RATE_RATIO = 10

# Minimum log-likelihood ratio for a cue, against the null hypothesis of equal rates.
MIN_EVIDENCE = 10

# Maximum number of forms to test, taken in descending order of frequency in toxic documents.
MAX_FORMS = 1_000_000

# Bytes of text per chunk when pre-aggregating form counts, before Spark sums the partial counts.
COUNTING_CHUNK_BYTES = 2**19


def hash_word_forms(words: WordBatch) -> np.ndarray:
    """Hash each word and its stems, one column per word. A stem hashes differently from an identical whole word."""
    stems = (
        mix(words.beginnings(length) + (words.lengths > length), seed=length)
        for length in STEM_LENGTHS
    )
    return np.stack([words.hashes, *stems])


def get_adjacent_word_hashes(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and next word's hash for each word, or 0 at text boundaries."""
    prev_hashes = np.roll(words.hashes, 1)
    next_hashes = np.roll(words.hashes, -1)
    non_empty = np.diff(words.offsets) > 0
    prev_hashes[words.offsets[:-1][non_empty]] = next_hashes[
        words.offsets[1:][non_empty] - 1
    ] = 0
    return prev_hashes, next_hashes


def label_spans(labelled: DataFrame) -> DataFrame:
    """Convert ``(text, toxic)`` rows to ``(text, spans)``, with one ``(start, end, toxic)`` span per cue word.

    ``labelled`` must not contain nulls, and is rescanned each time the result is evaluated.
    """
    cues = _find_toxic_cues(labelled)

    def find_cue_spans(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts, fold_alphanumeric)
        forms = hash_word_forms(words)
        cue_indices = np.flatnonzero(
            find_in_sorted(cues, forms.ravel())[1].reshape(forms.shape).any(axis=0)
        )
        spans = to_struct_array(
            start=words.starts[cue_indices],
            end=(words.starts + words.lengths)[cue_indices],
        )
        return to_list_array(spans, np.searchsorted(cue_indices, words.offsets))

    spans = make_chunked_text_udf(
        find_cue_spans, "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
    )("text")
    return labelled.select("text", "toxic", spans.alias("spans")).select(
        "text",
        transform("spans", lambda span: span.withField("toxic", col("toxic"))).alias(
            "spans"
        ),
    )


def _find_toxic_cues(labelled: DataFrame) -> np.ndarray:
    """Return the sorted cue hashes. Only forms that recur in toxic documents are counted in clean ones.

    Near-duplicates of a toxic document would make all its rare words look like cues. They also repeat each word's
    context, so evidence is scaled down to the distinct context count (``variety``), estimated with 64-bit bitmaps.
    """
    distinct_contexts = least(
        bit_count(bit_or("before")), bit_count(bit_or("after"))
    ).alias("variety")
    form_counts = labelled.filter("toxic").mapInArrow(
        _count_forms, "form BIGINT, n BIGINT, before BIGINT, after BIGINT"
    )
    form_counts, metrics = materialize_with_metrics(
        form_counts.groupBy("form").agg(F.sum("n").alias("n"), distinct_contexts),
        n=F.sum("n"),
    )
    candidates = (
        form_counts.filter(col("variety") > 1)
        .orderBy(desc("n"), "form")
        .limit(MAX_FORMS)
        .toArrow()
    )
    forms, toxic_counts, distinct_contexts = (
        column.to_numpy() for column in candidates.sort_by("form").columns
    )
    clean_counts, clean_total = _count_form_occurrences(
        labelled.filter(~col("toxic")), forms
    )
    if not len(forms) or not clean_total:
        return np.zeros(0, np.uint64)

    counts = np.stack([toxic_counts, clean_counts])
    totals = np.array([[metrics["n"]], [clean_total]])
    rates = counts / totals
    pooled_rates = counts.sum(axis=0) / totals.sum()
    evidence = (
        (counts * np.log(np.where(counts > 0, rates / pooled_rates, 1))).sum(axis=0)
        * distinct_contexts
        / toxic_counts
    )
    return np.sort(
        forms[
            (rates[0] >= MIN_RATE_RATIO * rates[1]) & (evidence >= MIN_EVIDENCE)
        ].view(np.uint64)
    )


def _iter_word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[WordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], COUNTING_CHUNK_BYTES):
            yield WordBatch(batch["text"][chunk], fold_alphanumeric)


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _iter_word_batches(batches):
        forms = hash_word_forms(words)
        encoded = pc.dictionary_encode(forms.ravel().view(np.int64))
        codes = encoded.indices.to_numpy()
        columns = {"form": encoded.dictionary, "n": np.bincount(codes)}
        for name, context_hashes in zip(
            ("before", "after"), get_adjacent_word_hashes(words)
        ):
            columns[name] = np.zeros(len(encoded.dictionary), np.int64)
            np.bitwise_or.at(
                columns[name],
                codes,
                np.tile(1 << (context_hashes % 64).astype(np.int64), len(forms)),
            )
        yield pa.record_batch(columns)


def _count_form_occurrences(
    docs: DataFrame, forms: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the count of each of the sorted ``forms`` in ``docs``, and the total count of all forms in ``docs``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(forms) + 1, np.int64)
        for words in _iter_word_batches(batches):
            batch_forms, batch_counts = pc.value_counts(
                hash_word_forms(words).ravel().view(np.int64)
            ).flatten()
            indices, found = find_in_sorted(forms, batch_forms.to_numpy())
            np.add.at(
                counts, np.where(found, indices, len(forms)), batch_counts.to_numpy()
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    indices, sums = (
        docs.mapInArrow(count_partition, "place BIGINT, n BIGINT")
        .groupBy("place")
        .sum("n")
        .toArrow()
        .columns
    )
    counts = np.bincount(indices.to_numpy(), sums.to_numpy(), len(forms) + 1)
    return counts[:-1], int(counts.sum())
