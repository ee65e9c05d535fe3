"""Language identification by selecting the character model with the lowest cross-entropy per symbol."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, pmod, when, xxhash64

from draftlens.llm.arrays import row_sums, to_struct_array
from draftlens.llm.frames import doc_id, text_or_empty, make_chunked_text_udf
from draftlens.llm.kneser_ney import (
    ORDER,
    CharacterModel,
    extract_char_ngrams,
    compute_smoothed_weights,
)
from draftlens.llm.text import iter_chunk_slices
from draftlens.scaling.workspace import materialize

UNDETERMINED = "und"

# Maximum number of n-grams stored across all language models. Each takes at most 24 bytes.
MAX_NGRAMS = 2_000_000

# Each distinct n-gram is looked up once per chunk, so larger chunks need fewer lookups.
NGRAM_CHUNK_BYTES = 2 * 2**20

# One in this many texts is held out from a trial model to measure its scores on unseen data.
CALIBRATION_FOLDS = 5

# Granularity of the rejection thresholds, in bits.
ENTROPY_STEP = 1 / 64

# Candidate scale factors (inverse temperatures) for cross-entropy differences, searched during calibration.
SHARPNESS_GRID = tuple(2.0**power for power in range(-6, 3))

_PREDICTION_SCHEMA = (
    "lang_pred STRING, score DOUBLE, cross_entropy DOUBLE, rejected BOOLEAN"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and cross-entropy rejection thresholds, with a sharpness factor to calibrate scores."""

    models: Mapping[str, CharacterModel]
    thresholds: Mapping[str, float] = field(default_factory=dict)
    sharpness: float = 1.0

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Return ``(doc_id, lang_pred, score, cross_entropy, rejected)`` for every row, predicted from ``text`` only.

        ``lang_pred`` is the language with the lowest ``cross_entropy``, in bits per symbol over the full text.
        ``score`` is its calibrated probability among the trained languages. ``rejected`` flags texts that exceed
        that language's threshold, such as junk or text in an unknown language.

        - Null texts and texts with no letters are labelled "und" and rejected, with score 0 and null
          cross-entropy. The same applies to every text if no language was trained.
        - Ties are broken by language name, in code point order.
        - Duplicate rows and null IDs are reported like any other row. Empty input returns no rows.
        """
        predict_udf = make_chunked_text_udf(
            self._verdicts, _PREDICTION_SCHEMA, NGRAM_CHUNK_BYTES
        )
        return docs_df.select(
            doc_id(), predict_udf(text_or_empty()).alias("verdict")
        ).select("doc_id", "verdict.*")

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (texts, languages) matrix of cross-entropies in bits per symbol, and each text's symbol count."""
        ngrams, offsets = extract_char_ngrams(texts)
        encoded = pa.array(ngrams).dictionary_encode()
        lengths = np.diff(offsets)
        unique_ngrams = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        bits = [
            row_sums(-np.log2(model.probabilities(unique_ngrams))[codes], offsets)
            for model in self.models.values()
        ]
        return np.stack(bits, axis=1) / np.maximum(lengths, 1)[:, None], lengths

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        languages = list(self.models) or [UNDETERMINED]
        fallback = np.zeros((len(texts), 1)), np.zeros(len(texts))
        entropies, lengths = self.cross_entropies(texts) if self.models else fallback
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        is_empty = lengths == 0
        thresholds = np.array(
            [self.thresholds.get(language, math.inf) for language in languages]
        )
        return to_struct_array(
            lang_pred=pa.array([*languages, UNDETERMINED]).take(
                np.where(is_empty, len(languages), best_index)
            ),
            score=np.where(
                is_empty,
                0.0,
                np.exp(_log_posteriors(entropies, lengths, self.sharpness).max(axis=1)),
            ),
            cross_entropy=pa.array(min_entropy, mask=is_empty),
            rejected=is_empty | (min_entropy > thresholds[best_index]),
        )


def fit_language_identifier(
    labelled_df: DataFrame, rejection_rate: float = 0.01, max_grams: int = MAX_NGRAMS
) -> LanguageIdentifier:
    """Train a language identifier on the ``text`` and ``lang`` of all rows of ``labelled_df``, which is scanned twice.

    Rejection thresholds are calibrated on texts held out from a trial model, so that at most about
    ``rejection_rate`` of each language's texts exceed its threshold. A language with too few texts to calibrate
    never rejects. Rows with a null ``lang`` or no letters are ignored, and rows are not deduplicated.
    """
    if not 0 < rejection_rate < 1:
        raise ValueError("The rejection rate must lie between 0 and 1.")
    is_holdout = (pmod(xxhash64(text_or_empty()), lit(CALIBRATION_FOLDS)) == 0).alias(
        "calibrates"
    )
    labelled_df = labelled_df.where(isnotnull("lang")).select(
        text_or_empty(), col("lang").cast("string"), is_holdout
    )
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "lang STRING, calibrates BOOLEAN, gram BIGINT, n BIGINT"
    )
    agg_exprs = F.sum("n").alias("final"), F.sum(
        when(~col("calibrates"), col("n"))
    ).alias("trial")
    counts_df = (
        partial_counts_df.groupBy("lang", "gram")
        .agg(*agg_exprs)
        .unpivot(["lang", "gram"], ["final", "trial"], "use", "n")
    )
    counts_df = materialize(counts_df.where(isnotnull("n")))

    num_languages = max(counts_df.select("lang").distinct().count(), 1)
    if max_grams < num_languages * ORDER:
        raise ValueError(
            f"{max_grams} grams cannot describe {num_languages} languages."
        )
    weights = compute_smoothed_weights(
        counts_df, ["use", "lang"], max_grams // (num_languages * ORDER)
    ).toArrow()
    trial_models, final_models = (
        _build_language_models(weights.filter(pc.field("use") == stage))
        for stage in ("trial", "final")
    )
    if not trial_models:
        return LanguageIdentifier(final_models)
    calibration = _calibrate(
        LanguageIdentifier(trial_models),
        labelled_df.where("calibrates"),
        rejection_rate,
    )
    return LanguageIdentifier(final_models, *calibration)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by(["lang", "calibrates"], use_threads=False)
            .aggregate([])
        )
        for lang, is_holdout in zip(groups["lang"], groups["calibrates"]):
            in_group = pc.and_(
                pc.equal(batch["lang"], lang), pc.equal(batch["calibrates"], is_holdout)
            )
            texts = batch["text"].filter(in_group)
            for chunk in iter_chunk_slices(texts, NGRAM_CHUNK_BYTES):
                ngrams, counts = pc.value_counts(
                    extract_char_ngrams(texts[chunk])[0]
                ).flatten()
                labels = {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "calibrates": pa.repeat(is_holdout, len(ngrams)),
                }
                yield pa.record_batch({**labels, "gram": ngrams, "n": counts})


def _build_language_models(weights: pa.Table) -> dict[str, CharacterModel]:
    languages = sorted(pc.unique(weights["lang"]).to_pylist())
    return {
        language: CharacterModel(weights.filter(pc.field("lang") == language))
        for language in languages
    }


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return log posteriors over languages. Logits scale with sqrt(length) because symbols are highly correlated."""
    logits = (
        -sharpness
        * np.sqrt(lengths)[:, None]
        * (entropies - entropies.min(axis=1, keepdims=True))
    )
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _calibrate(
    identifier: LanguageIdentifier, holdout_df: DataFrame, rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return per-language conformal thresholds and the sharpness that minimises log loss on the holdout set."""
    languages = pa.array(list(identifier.models))
    loss_cols = [f"loss_{i}" for i in range(len(SHARPNESS_GRID))]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], NGRAM_CHUNK_BYTES):
                entropies, lengths = identifier.cross_entropies(batch["text"][chunk])
                label_ids = (
                    pc.index_in(batch["lang"][chunk], languages)
                    .fill_null(-1)
                    .to_numpy()
                )
                valid_rows = np.flatnonzero((lengths > 0) & (label_ids >= 0))
                true_label_index = valid_rows, label_ids[valid_rows]
                losses = [
                    -_log_posteriors(entropies, lengths, sharpness)[true_label_index]
                    for sharpness in SHARPNESS_GRID
                ]
                entropy = (
                    np.ceil(entropies[true_label_index] / ENTROPY_STEP) * ENTROPY_STEP
                )
                yield pa.record_batch(
                    [languages.take(label_ids[valid_rows]), entropy, *losses],
                    ["lang", "entropy", *loss_cols],
                )

    schema = "lang STRING, " + ", ".join(
        f"{name} DOUBLE" for name in ("entropy", *loss_cols)
    )
    agg_exprs = count("*").alias("texts"), *(
        F.sum(name).alias(name) for name in loss_cols
    )
    histogram = (
        holdout_df.mapInArrow(score_batches, schema)
        .groupBy("lang", "entropy")
        .agg(*agg_exprs)
        .toArrow()
        .to_pandas()
    )
    if histogram.empty:
        return {}, 1.0
    thresholds = {}
    for language, lang_histogram in histogram.sort_values("entropy").groupby("lang"):
        reaches_quantile = lang_histogram["texts"].cumsum() >= (
            lang_histogram["texts"].sum() + 1
        ) * (1 - rejection_rate)
        thresholds[language] = min(
            lang_histogram["entropy"][reaches_quantile], default=math.inf
        )
    return thresholds, SHARPNESS_GRID[histogram[loss_cols].sum().round(6).argmin()]
