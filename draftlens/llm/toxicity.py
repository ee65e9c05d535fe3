"""Toxic span detection and document scoring with a word-level linear-chain conditional random field (CRF)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    length,
    monotonically_increasing_id,
    xxhash64,
)

from draftlens.llm.arrays import (
    to_list_array,
    matrix_to_list_array,
    mix,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    prefix_sums,
    to_struct_array,
)
from draftlens.llm.crf import FEATURE_BITS, ChainCrf, fit_crf
from draftlens.llm.frames import doc_id, text_or_empty, make_chunked_text_udf
from draftlens.llm.text import WordBatch, iter_chunk_slices, fold_alphanumeric
from draftlens.llm.weak_labels import (
    STEM_LENGTHS,
    get_adjacent_word_hashes,
    label_spans,
    hash_word_forms,
)
from draftlens.scaling.joins import Lookup
from draftlens.scaling.workspace import materialize, materialize_with_metrics

# Documents scoring at or above this threshold are predicted toxic.
TOXICITY_THRESHOLD = 0.7

# Training limits: labelled documents, chains (word sequences used to train the tagger), and words per chain.
MAX_DOCUMENTS = 100_000
MAX_CHAINS = 30_000
CHAIN_WORDS = 16

# L2 penalty on the document score coefficients (the precision of their Gaussian prior).
SCORE_L2_PENALTY = 0.1

# Token features are a bias term, the word's forms and the two adjacent words.
_NUM_FEATURE_TEMPLATES = len(STEM_LENGTHS) + 4
_NUM_DOC_FEATURES = 4
_TYPICAL_WORD_LENGTH = 6
_PREDICTION_SCHEMA = (
    "score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, probability: DOUBLE>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF span tagger and the logistic regression coefficients that map its marginals to a document score."""

    tagger: ChainCrf
    coefficients: np.ndarray

    def score(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return ``(doc_id, score, predicted, spans)`` for each row of ``docs``, based only on its ``text``.

        ``score`` is the probability that the document is toxic, and ``predicted`` is 1 if ``score >= threshold``.
        ``spans`` lists runs of words with a toxic marginal above 0.5, as zero-based, end-exclusive character
        offsets with the mean marginal ``probability``. Each text is tagged as one sequence, regardless of length.

        Null and empty texts get no spans and the baseline score of a document with no toxic signal. Identical
        texts get identical scores. Duplicate rows and null ids are preserved. Empty input gives an empty result.
        """
        scored = docs.select(doc_id(), self._verdict().alias("verdict"))
        predicted = (col("verdict.score") >= threshold).cast("int").alias("predicted")
        return scored.select("doc_id", "verdict.score", predicted, "verdict.spans")

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Filter out the rows of ``docs`` that are predicted toxic, preserving all columns."""
        return docs.filter(self._verdict()["score"] < threshold)

    def _verdict(self) -> Column:
        def predict_batch(texts: pa.Array) -> pa.Array:
            words, marginals = _predict_marginals(self.tagger, texts)
            scores = _sigmoid(
                _compute_doc_features(words, marginals) @ self.coefficients
            )
            return to_struct_array(
                score=scores.round(9), spans=_extract_toxic_spans(words, marginals)
            )

        return make_chunked_text_udf(predict_batch, _PREDICTION_SCHEMA)(text_or_empty())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_chains: int = MAX_CHAINS,
) -> ToxicityModel:
    """Fit a model on the ``docs`` that have a row in ``labels`` (``doc_id`` and a 0/1 ``toxic`` column).

    At most ``max_documents`` labels are sampled by id hash. ``label_spans`` derives word-level labels from
    them, which are used to train the tagger.

    Null ids and labels are ignored. Duplicate ids and texts count once, as toxic if any of their labels is toxic.
    Unless both classes are present, nothing is tagged and all texts get the same score (0.5 with no labels).
    """
    labels = labels.select(
        doc_id(), (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
    sampled_labels = Lookup(_bottom_k_sample(labels, xxhash64("doc_id"), max_documents))
    labelled = _deduplicate_texts(
        sampled_labels.join_to(docs.select(doc_id(), text_or_empty()), "doc_id")
    )
    tagger = fit_span_tagger(label_spans(labelled), max_chains)

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            _compute_doc_features(*_predict_marginals(tagger, texts)).round(9)
        )

    features_col = make_chunked_text_udf(featurize_batch, "ARRAY<DOUBLE>")(
        "text"
    ).alias("summary")
    examples = (
        labelled.select(xxhash64("text").alias("order"), "toxic", features_col)
        .toArrow()
        .sort_by("order")
    )
    features = (
        pc.list_flatten(examples["summary"]).to_numpy().reshape(-1, _NUM_DOC_FEATURES)
    )
    return ToxicityModel(tagger, _fit_logistic(features, examples["toxic"].to_numpy()))


def fit_span_tagger(annotated: DataFrame, max_chains: int = MAX_CHAINS) -> ChainCrf:
    """Fit the CRF tagger on ``text`` and its ``(start, end, toxic)`` ``spans``, given as character offsets.

    Words outside all spans are non-toxic. Texts are split into chains of ``CHAIN_WORDS`` words, and at most
    ``max_chains`` are sampled by hash, stratified so that about half of them overlap a span.
    """
    spans = F.filter(
        "spans", lambda span: span["toxic"].isNotNull() & (span["start"] < span["end"])
    )
    annotated = annotated.select(
        text_or_empty(), spans.alias("spans"), xxhash64("text").alias("identity")
    )
    # Materializing the spans also separates their UDF from the next one, so each task needs only one Python worker.
    estimated_chains = F.sum(length("text")) / _TYPICAL_WORD_LENGTH / CHAIN_WORDS
    annotated, metrics = materialize_with_metrics(
        annotated, plain=estimated_chains, marked=F.sum(array_size("spans"))
    )
    sample_rates = np.array(
        [max_chains / 2 / max(metrics[stratum], 1) for stratum in ("plain", "marked")]
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield _sample_chains(batch[chunk], sample_rates)

    chains = annotated.mapInArrow(
        sample_partition, "order BIGINT, features ARRAY<INT>, tags ARRAY<BOOLEAN>"
    )
    chains = chains.orderBy("order").limit(max_chains).toArrow()
    features = (
        pc.list_flatten(chains["features"])
        .to_numpy()
        .reshape(-1, _NUM_FEATURE_TEMPLATES)
        .T
    )
    tags = pc.list_flatten(chains["tags"]).to_numpy().astype(np.int8)
    return fit_crf(
        features, tags, prefix_sums(pc.list_value_length(chains["tags"]).to_numpy())
    )


def _bottom_k_sample(df: DataFrame, hash_col: Column, k: int) -> DataFrame:
    """Return the ``k`` rows with the lowest 64-bit hashes, prefiltering to avoid shuffling rows far above the cutoff."""
    fraction = (2 * k + 100) / max(df.count(), 1)
    return df.filter(hash_col / 2.0**64 + 0.5 <= fraction).orderBy(hash_col).limit(k)


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """Return one ``(text, toxic)`` row per distinct text. Only hashes are shuffled to find duplicates."""
    key_columns = {"text_hash": xxhash64("text"), "row": monotonically_increasing_id()}
    labelled = materialize(labelled.withColumns(key_columns))
    first_rows = labelled.groupBy("text_hash").agg(
        F.min("row").alias("row"), bool_or("toxic").alias("toxic")
    )
    return (
        Lookup(first_rows.drop("text_hash"))
        .join_to(labelled.select("row", "text"), "row")
        .drop("row")
    )


def _extract_token_features(words: WordBatch) -> np.ndarray:
    context_hashes = (
        mix(hashes, seed) for seed, hashes in enumerate(get_adjacent_word_hashes(words))
    )
    hashes = np.vstack(
        [np.zeros_like(words.hashes), hash_word_forms(words), *context_hashes]
    )
    return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def _sample_chains(docs: pa.RecordBatch, sample_rates: np.ndarray) -> pa.RecordBatch:
    words = WordBatch(docs["text"], fold_alphanumeric)

    # Pack the document index into the upper 32 bits so that offsets are comparable across documents.
    spans = pc.list_flatten(docs["spans"])
    doc_indices = pc.list_parent_indices(docs["spans"]).to_numpy().astype(np.int64)
    starts, ends = (
        np.clip(spans.field(name).to_numpy(), 0, 2**31 - 1) + (doc_indices << 32)
        for name in ("start", "end")
    )
    word_starts = words.starts + (offsets_to_row_indices(words.offsets) << 32)
    first_words = np.searchsorted(word_starts + words.lengths, starts, "right")
    word_counts = np.searchsorted(word_starts, ends) - first_words
    is_toxic = spans.field("toxic").to_numpy(zero_copy_only=False)
    in_span, tags = np.zeros((2, len(word_starts)), bool)
    in_span[concat_ranges(first_words, word_counts)] = tags[
        concat_ranges(first_words[is_toxic], word_counts[is_toxic])
    ] = True

    positions = concat_ranges(np.zeros(len(docs), np.int64), np.diff(words.offsets))
    bounds = np.append(np.flatnonzero(positions % CHAIN_WORDS == 0), len(positions))
    chain_hashes = mix(
        mix(docs["identity"].to_numpy()[word_starts[bounds[:-1]] >> 32])
        + mix(positions[bounds[:-1]])
    )
    sampled = np.flatnonzero(
        chain_hashes / 2.0**64 < sample_rates[row_sums(in_span, bounds).astype(int)]
    )
    tokens = concat_ranges(bounds[sampled], np.diff(bounds)[sampled])
    offsets = prefix_sums(np.diff(bounds)[sampled])
    features = to_list_array(
        _extract_token_features(words)[:, tokens].T.astype(np.int32).ravel(),
        offsets * _NUM_FEATURE_TEMPLATES,
    )
    sort_keys = mix(chain_hashes[sampled]).view(np.int64)
    return pa.record_batch(
        {
            "order": sort_keys,
            "features": features,
            "tags": to_list_array(tags[tokens], offsets),
        }
    )


def _predict_marginals(
    tagger: ChainCrf, texts: pa.Array
) -> tuple[WordBatch, np.ndarray]:
    words = WordBatch(texts, fold_alphanumeric)
    return words, tagger.marginals(_extract_token_features(words), words.offsets)


def _compute_doc_features(words: WordBatch, marginals: np.ndarray) -> np.ndarray:
    """Return one feature row per text: bias, maximum marginal, and the log soft count and density of toxic words.

    Marginals are squared so that many small values in a very long text do not accumulate into a high score.
    """
    word_counts = np.diff(words.offsets)
    max_marginal = np.zeros(len(words.offsets) - 1)
    max_marginal[word_counts > 0] = np.maximum.reduceat(
        marginals, words.offsets[:-1][word_counts > 0]
    )
    soft_count = max_marginal * row_sums(marginals**2, words.offsets)
    density = max_marginal * np.minimum(
        100 * soft_count / np.maximum(word_counts, 1), 1
    )
    return np.stack(
        [np.ones_like(max_marginal), max_marginal, np.log1p(soft_count), density],
        axis=1,
    )


def _extract_toxic_spans(words: WordBatch, marginals: np.ndarray) -> pa.Array:
    toxic_indices = np.flatnonzero(marginals > 0.5)
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | np.isin(
        toxic_indices, words.offsets
    )
    span_offsets = np.append(np.flatnonzero(is_span_start), len(toxic_indices))
    first = toxic_indices[span_offsets[:-1]]
    last = toxic_indices[span_offsets[1:] - 1]
    probability = (
        row_sums(marginals[toxic_indices], span_offsets) / np.diff(span_offsets)
    ).round(9)
    spans = to_struct_array(
        start=words.starts[first],
        end=(words.starts + words.lengths)[last],
        probability=probability,
    )
    return to_list_array(spans, np.searchsorted(first, words.offsets))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression with Newton's method."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + SCORE_L2_PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - SCORE_L2_PENALTY * coefficients
        )
        coefficients += step
        if np.abs(step).max() < 1e-9:
            break
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
