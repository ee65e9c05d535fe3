"""Interpolated Kneser-Ney character models, with n-grams counted in Spark and scored from sorted hash arrays.

Each n-gram packs up to four 16-bit symbols into one integer, with the last symbol in the lowest bits. Masking
gives a lower-order n-gram, and shifting right gives the context.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    log2,
    shiftrightunsigned,
)

from draftlens.llm.arrays import find_in_sorted, mix, row_sums, prefix_sums
from draftlens.llm.text import CodePointBatch
from draftlens.scaling.joins import Lookup
from draftlens.scaling.workspace import materialize

ORDER = 4
SYMBOL_BITS = 16

_SPACE = ord(" ")

# Code points that exceed 16 bits are hashed into the otherwise unused Unicode surrogate range, so they can collide.
_SURROGATES = range(0xD800, 0xE000)


def extract_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol of each text, as flat values and offsets.

    Symbols are lowercased letters and marks, with a single space after each run of them. Each text is
    left-padded with spaces. Texts with no letters produce no n-grams.
    """
    characters = CodePointBatch(texts)
    symbols = characters.table(_encode_symbol, np.uint16)[characters.points]
    has_letter = row_sums(
        characters.table(str.isalpha, bool)[characters.points], characters.offsets
    )
    in_word = (symbols != _SPACE) & np.repeat(has_letter, np.diff(characters.offsets))
    keep_mask = in_word | np.roll(in_word, 1)
    symbols = symbols[keep_mask]
    offsets = prefix_sums(keep_mask)[characters.offsets]

    starts = offsets[:-1][np.diff(offsets) > 0]
    ngrams = np.empty((len(symbols), ORDER), "<u2")
    for lag in range(ORDER):
        ngrams[:, lag] = symbols
        symbols = np.roll(symbols, 1)
        symbols[starts] = _SPACE
    return ngrams.view("<i8").ravel(), offsets


def compute_smoothed_weights(
    counts_df: DataFrame, model_cols: Sequence[str], max_ngrams_per_order: int
) -> DataFrame:
    """Compute ``(*model_cols, order, gram, weight)`` for all orders from highest-order ``(*model_cols, gram, n)``.

    Lower orders use continuation counts: the number of distinct next-order n-grams that end with an n-gram.
    ``weight`` is the discounted count divided by the context total, with the discount estimated from the
    numbers of n-grams seen once and twice. Each order keeps its most frequent n-grams, up to
    ``max_ngrams_per_order``. Pruned n-grams still count towards the totals, so their probability mass goes to
    the lower orders.
    """
    level_dfs = [counts_df.select(*model_cols, lit(ORDER).alias("order"), "gram", "n")]
    for order in range(ORDER - 1, 0, -1):
        suffix = col("gram").bitwiseAND(_ngram_mask(order)).alias("gram")
        level_dfs.append(
            level_dfs[-1]
            .groupBy(*model_cols, lit(order).alias("order"), suffix)
            .agg(count("*").alias("n"))
        )
    level_cols = [*model_cols, "order"]
    context_total = F.sum("n").over(
        Window.partitionBy(*level_cols, shiftrightunsigned("gram", SYMBOL_BITS))
    )
    ngrams_df = reduce(DataFrame.unionByName, level_dfs).withColumns(
        {"total": context_total, "band": floor(4 * log2("n"))}
    )
    ngrams_df = materialize(ngrams_df)

    count_of_counts = [
        count_if(col("n") == 1).alias("once"),
        count_if(col("n") == 2).alias("twice"),
    ]
    bands_df = ngrams_df.groupBy(*level_cols, "band").agg(
        count("*").alias("grams"), *count_of_counts
    )
    level_window = Window.partitionBy(*level_cols)
    n1, n2 = (F.sum(column).over(level_window) + 1 for column in ("once", "twice"))
    within_limit = (
        F.sum("grams").over(level_window.orderBy(desc("band"))) <= max_ngrams_per_order
    )
    bands_df = bands_df.select(
        *level_cols,
        "band",
        (n1 / (n1 + 2 * n2)).alias("discount"),
        within_limit.alias("stored"),
    )
    weight = (col("n") - col("discount")) / col("total")
    return (
        Lookup(bands_df.filter("stored"))
        .join_to(ngrams_df, [*level_cols, "band"])
        .select(*level_cols, "gram", weight.alias("weight"))
    )


class CharacterModel:
    """A character n-gram model for one language, built from its rows of ``compute_smoothed_weights`` output."""

    def __init__(self, weights: pa.Table) -> None:
        self._levels = []
        for order in range(1, ORDER + 1):
            level = weights.filter(pc.field("order") == order).sort_by("gram")
            ngrams = level["gram"].to_numpy().view(np.uint64)
            discounted_probs = level["weight"].to_numpy()
            contexts, context_indices = np.unique(
                ngrams >> SYMBOL_BITS, return_inverse=True
            )
            backoff_weights = 1 - np.bincount(context_indices, discounted_probs)
            self._levels.append(
                (
                    _SortedHashMap(ngrams, discounted_probs, absent=0),
                    _SortedHashMap(contexts, backoff_weights, absent=1),
                )
            )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol given its context."""
        probability = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order, (weights, backoff_weights) in enumerate(self._levels, 1):
            suffix = ngrams.view(np.uint64) & np.uint64(_ngram_mask(order))
            probability = (
                weights[suffix] + backoff_weights[suffix >> SYMBOL_BITS] * probability
            )
        return probability


class _SortedHashMap:
    """A read-only map that binary-searches sorted key hashes and returns ``absent`` for missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, absent: float) -> None:
        order = np.argsort(mix(keys))
        self._hashes = mix(keys)[order]
        self._values = np.append(values[order], absent).astype(np.float32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        encoded = pa.array(keys).dictionary_encode()
        positions, found = find_in_sorted(
            self._hashes, mix(encoded.dictionary.to_numpy())
        )
        return self._values[np.where(found, positions, -1)][encoded.indices.to_numpy()]


def _encode_symbol(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point < 2**SYMBOL_BITS
        else _SURROGATES[code_point % len(_SURROGATES)]
    )


def _ngram_mask(order: int) -> int:
    return 2 ** (SYMBOL_BITS * order) - 1
