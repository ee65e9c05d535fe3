"""Detect license notices anywhere in a document with windowed MinHash LSH, using only built-in functions.

A notice is a tiny part of its document, so signatures are computed over sliding *windows* of shingles with
50% overlap. Each template is indexed by the LSH bands of all its windows. It uses the widest window that
guarantees enough similarity to a document window, and each width uses as many bands as its worst-case
similarity requires.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from draftlens.functions.columns import evaluate_once, let
from draftlens.llm.frames import array_literal, doc_id, text_or_empty
from draftlens.scaling.joins import Lookup

SHINGLE_SIZE = 3

# Window widths in shingles. Wider windows give fewer false positives, and narrower ones suit short notices.
WINDOW_WIDTHS = (1, 4, 16)

# A template uses the widest window that guarantees this Jaccard similarity.
MIN_JACCARD_SIMILARITY = 0.5

ROWS_PER_BAND = 2


@dataclass(frozen=True)
class LicenseMatchConfig:
    """Thresholds for matching documents against license templates.

    A document matches if it contains at least ``min_percent`` of the template's distinct shingles.
    ``miss_rate`` bounds the false negative rate: the probability that a matching passage, formed by
    replacing some of the template's words, shares no LSH band with the template.
    """

    min_percent: int = 80
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100 or not 0 < self.miss_rate < 1:
            raise ValueError(
                f"{self} needs a percentage up to 100 and a probability between 0 and 1."
            )

    def resemblance(self, length: int, width: int) -> float:
        """Return a lower bound on the best window's Jaccard similarity for a matching passage of ``length`` shingles.

        At any passage offset, one window covers ``overlap`` of its shingles, and ``num_disjoint`` disjoint
        windows lie entirely within it. At least one of those has no more than the average number of replaced shingles.
        """
        stride = _window_stride(width)
        overlap = min(length, width, math.ceil((length + width - stride) / 2))
        num_disjoint = max((length - stride + 1) // width, 1)
        num_unchanged = max(
            overlap - length * (100 - self.min_percent) // 100 // num_disjoint, 0
        )
        return num_unchanged / (width + min(width, length) - num_unchanged)

    def width(self, length: int) -> int:
        """Return the window width for a template of ``length`` shingles."""
        return max(
            width
            for width in WINDOW_WIDTHS
            if self.resemblance(length, width) >= MIN_JACCARD_SIMILARITY
        )

    def bands(self, length: int) -> int:
        """Return the number of bands needed to meet ``miss_rate`` for a template of ``length`` shingles."""
        collision_prob = self.resemblance(length, self.width(length)) ** ROWS_PER_BAND
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log(1 - collision_prob))
        )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    config: LicenseMatchConfig = LicenseMatchConfig(),
) -> DataFrame:
    """Return ``(doc_id, license, category, containment, licenses)`` for every document.

    ``docs`` has ``doc_id`` and ``text``; ``templates`` has ``license``, ``category`` and ``text``. Text is
    tokenized into lower-cased runs of letters and digits. ``licenses`` is the sorted list of verified matches.
    The other columns describe the match with the highest ``containment``. If nothing matches, ``license``
    and ``category`` are null and ``containment`` is 0.

    The documents are scanned twice. The first scan finds candidate templates with LSH, and the second
    verifies them against the full shingle sets.

    - Null and empty texts match nothing. Long texts are not truncated.
    - Ties are broken by the most shared shingles, then by license name.
    - Rows with the same id, including null, are reported as one document with their matches combined.
    - Templates with a null license or fewer words than a shingle are ignored. Duplicate templates count once.
    - Empty ``docs`` returns no rows, and empty ``templates`` gives no matches.
    """
    templates = templates.filter(isnotnull("license")).select(
        "license", "category", _words().alias("words")
    )
    templates = templates.filter(size("words") >= SHINGLE_SIZE).distinct()
    templates = Lookup(templates.withColumn("template", monotonically_increasing_id()))
    docs = docs.select(doc_id(), text_or_empty()).withColumn(
        "text_hash", xxhash64("text")
    )

    candidates = Lookup(_find_candidate_templates(docs, templates.rows, config))
    candidate_docs = candidates.join_to(docs, "text_hash", spread_by=["doc_id"])
    candidate_docs = candidate_docs.select(
        "doc_id", "templates", evaluate_once(let(_words(), _shingle_set)).alias("held")
    )
    pairs = templates.join_to(
        candidate_docs.select("doc_id", "held", explode("templates").alias("template")),
        "template",
    )
    template_shingles = _shingle_set(col("words"))
    sizes = struct(
        size(array_intersect("held", template_shingles)).alias("common"),
        size(template_shingles).alias("whole"),
    )
    pairs = pairs.select("doc_id", "license", "category", inline(array(sizes)))
    num_shared = col("common").cast("long")
    template_size = col("whole").cast("long")
    match = struct(
        (-num_shared / template_size).alias("negated"),
        -num_shared,
        "license",
        "category",
    ).alias("match")
    matches = pairs.filter(
        100 * num_shared >= config.min_percent * template_size
    ).select("doc_id", match)

    agg_exprs = F.min("match").alias("best"), sort_array(
        collect_set("match.license")
    ).alias("licenses")
    by_document = (
        matches.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*agg_exprs)
    )
    containment = coalesce(-col("best.negated"), lit(0.0)).alias("containment")
    return by_document.select(
        "doc_id", "best.license", "best.category", containment, "licenses"
    )


def _find_candidate_templates(
    docs: DataFrame, templates: DataFrame, config: LicenseMatchConfig
) -> DataFrame:
    """Return ``(text_hash, templates)`` for the texts that share an LSH band with any template."""
    length = size("words") - (SHINGLE_SIZE - 1)
    lengths = [row[0] for row in templates.select(length).distinct().collect()] or [1]
    widths = [config.width(length) for length in lengths]
    bands_by_width = dict(sorted(zip(widths, map(config.bands, lengths))))

    width_by_length = map_from_arrays(
        array_literal(lengths, "int"), array_literal(widths, "int")
    )
    hashed_templates = templates.select(
        "template",
        width_by_length[length].alias("width"),
        _shingle_hashes(col("words")),
    )
    index = Lookup(
        _compute_lsh_buckets(
            hashed_templates.withColumn("stride", lit(1)), "template", bands_by_width
        ).distinct()
    )

    window_params = (
        struct(lit(width).alias("width"), lit(_window_stride(width)).alias("stride"))
        for width in bands_by_width
    )
    hashed_docs = docs.select("text_hash", _shingle_hashes(_words())).select(
        "*", inline(array(*window_params))
    )
    collisions = index.join_to(
        _compute_lsh_buckets(hashed_docs, "text_hash", bands_by_width), "bucket"
    )
    return collisions.groupBy("text_hash").agg(
        collect_set("template").alias("templates")
    )


def _compute_lsh_buckets(
    df: DataFrame, id_col: str, bands_by_width: dict[int, int]
) -> DataFrame:
    """Return ``(id_col, bucket)`` for every band of every window over ``hashes``, using each row's ``width`` and ``stride``.

    Only generators and plain expressions are used, so Spark compiles them into nested loops that buffer no rows.
    """
    width = col("width")
    stride = col("stride")
    last_index = size("hashes") - 1
    starts = when(
        last_index >= 0,
        sequence(lit(0), greatest(last_index - width + stride, lit(0)), stride),
    )
    windows = df.select(id_col, "width", "hashes", explode(starts).alias("start"))
    windows = windows.withColumn(
        "window", evaluate_once(F.slice("hashes", col("start") + 1, width))
    )

    def select_by_width(values: Iterable[Column | int]) -> Column:
        return coalesce(
            *(
                when(width == window_width, value)
                for window_width, value in zip(bands_by_width, values)
            ),
            lit(0),
        )

    # Use non-nullable shingle columns, or the generated loop would be too large for the JVM to compile.
    # Short windows are padded with their first shingle, which does not affect the minimum hash.
    shingles = {
        f"shingle_{i}": coalesce(get("window", i), "first")
        for i in range(max(bands_by_width))
    }
    salts = {
        f"salt_{row}": xxhash64(col("band") * ROWS_PER_BAND + row)
        for row in range(ROWS_PER_BAND)
    }

    def compute_bucket(window_width: int) -> Column:
        shingle_cols = [col(name) for name in shingles][:window_width]
        hashes = (
            [xxhash64(shingle.bitwiseXOR(col(salt))) for shingle in shingle_cols]
            for salt in salts
        )
        return xxhash64(
            lit(window_width),
            *(least(*row) if window_width > 1 else row[0] for row in hashes),
        )

    return (
        windows.withColumn(
            "band", explode(sequence(lit(1), select_by_width(bands_by_width.values())))
        )
        .withColumn("first", coalesce(get("window", 0), lit(0)))
        .withColumns({**shingles, **salts})
        .select(
            id_col, select_by_width(map(compute_bucket, bands_by_width)).alias("bucket")
        )
    )


def _window_stride(width: int) -> int:
    return max(width // 2, 1)


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column, combine) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - (SHINGLE_SIZE - 1), lit(0)))
    return transform(
        start_words,
        lambda word, i: combine(
            word, *(words[i + offset] for offset in range(1, SHINGLE_SIZE))
        ),
    )


def _shingle_hashes(words: Column) -> Column:
    return evaluate_once(
        let(words, lambda words: _build_shingles(words, xxhash64))
    ).alias("hashes")


def _shingle_set(words: Column) -> Column:
    return array_distinct(_build_shingles(words, lambda *parts: concat_ws(" ", *parts)))
