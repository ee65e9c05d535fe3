"""Detect near-duplicate documents with SuperMinHash LSH, exact verification and union-find.

The texts are scanned twice. The first scan computes a compact sketch of each document.
Documents with identical shingle sets collapse into one *node*, so exact duplicates add no further cost. The
second scan builds full shingle sets only for the nodes that share an LSH band with another node.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from draftlens.llm import superminhash
from draftlens.llm.arrays import (
    RollingHash,
    distinct,
    to_list_array,
    matrix_to_list_array,
    concat_ranges,
    prefix_sums,
    to_struct_array,
)
from draftlens.llm.components import connected_components
from draftlens.llm.frames import (
    doc_id,
    text_or_empty,
    make_chunked_text_udf,
    row_as_struct,
)
from draftlens.llm.text import WordBatch, fold_ascii
from draftlens.llm.verification import verify_candidate_links
from draftlens.scaling.joins import Lookup
from draftlens.scaling.workspace import materialize

# A chunk's shortest text determines how many ranks SuperMinHash iterates over, so amortize that cost over many texts.
SKETCH_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    With the default bands, the false negative rate is about one in ten million for a pair at exactly 80%
    similarity, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"{self} needs positive sizes and a percentage of at most 100."
            )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``, which has ``doc_id`` and ``text``.

    Text is split on ASCII whitespace, with A to Z lower-cased. A document's shingle set holds its distinct
    n-grams of ``shingle_words`` words, or its whole word sequence if it is shorter. Two documents are linked if
    their full sets, as 64-bit hashes, have a Jaccard similarity of at least ``min_percent``. ``component_id`` is
    the minimum id in the connected component, and ``kept`` is true if that is the row's own id.

    - Null or whitespace-only texts have an empty set and are never linked. Long texts are not truncated.
    - Each row is evaluated on its own text, even if its id or the entire row is duplicated.
    - ``component_id`` is null only if the component has no non-null id. Empty input returns no rows.
    """
    return _assign_components(docs, config).drop("key")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated to one.
    """
    key_counts = _assign_components(docs, config).groupBy("key", "kept").count()
    duplicate_keys = key_counts.filter(~col("kept") | (col("count") > 1)).drop("count")
    duplicate_keys = Lookup(duplicate_keys, repeated=count_if("kept"))
    keyed_docs = docs.select(_row_key(), row_as_struct())
    deduplicated = duplicate_keys.join_to(
        keyed_docs, "key", "left_anti", spread_by=["key"]
    )
    if duplicate_keys.measured["repeated"]:
        exact_duplicates = duplicate_keys.join_to(
            keyed_docs, "key", spread_by=["key"]
        ).filter("kept")
        deduplicated = deduplicated.unionByName(
            exact_duplicates.groupBy("key").agg(
                min_by("row", to_json("row")).alias("row")
            )
        )
    return deduplicated.select("row.*")


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes of each text, as flat values and offsets."""
    words = WordBatch(texts, fold_ascii)
    word_counts = np.diff(words.offsets)
    shingle_lengths = np.minimum(word_counts, shingle_words)
    window_counts = np.where(word_counts > 0, word_counts - shingle_lengths + 1, 0)
    shingles = RollingHash(words.hashes).windows(
        concat_ranges(words.offsets[:-1], window_counts),
        np.repeat(shingle_lengths, window_counts),
    )
    shingle_sets = [
        distinct(hashes) for hashes in np.split(shingles, np.cumsum(window_counts)[:-1])
    ]
    return np.concatenate(shingle_sets), prefix_sums(
        np.array([len(hashes) for hashes in shingle_sets])
    )


def _row_key() -> Column:
    """Build a join key from the id and text hash, which works even when ids are null or duplicated."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias("key")


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = materialize(
        docs.select(_row_key(), _sketch_column(config)).select("key", "sketch.*")
    )
    nodes = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            first("bands").alias("bands"),
            F.max("key").alias("key"),
            F.min("key.doc_id").alias("least_id"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    candidate_groups = _build_candidate_groups(nodes)
    candidate_keys = Lookup(
        nodes.join(candidate_groups, "node", "left_semi").select("key", "node")
    )
    texts = candidate_keys.join_to(
        docs.select(_row_key(), text_or_empty()), "key", spread_by=["key"]
    )
    shingle_sets = materialize(
        texts.select("node", _shingles_column(config)).dropDuplicates(["node"])
    )

    components = connected_components(
        verify_candidate_links(candidate_groups, shingle_sets, config.min_percent)
    )
    nodes_with_root = nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    groups = nodes_with_root.groupBy("root").agg(
        F.min("least_id").alias("group_id"), F.sum("copies").alias("documents")
    )
    groups = Lookup(groups.filter(col("documents") > 1).drop("documents"))
    group_by_digest = Lookup(
        groups.join_to(nodes_with_root.select("digest", "root"), "root").drop("root")
    )

    component_id = coalesce("group_id", "key.doc_id")
    return group_by_digest.join_to(sketches.drop("bands"), "digest", "left").select(
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
        "key",
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return distinct ``(leader, node, n_shingles)`` rows, such that any two nodes sharing a band share a leader.

    A bucket's leader is its most central member, the one whose shared buckets have the largest total size. A
    cluster of near-duplicates is therefore grouped under one leader instead of being verified once per band.
    """
    node_buckets = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    shared_buckets = Lookup(
        node_buckets.groupBy("bucket").count().filter(col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(
        shared_buckets.join_to(node_buckets, "bucket")
        .withColumn("company", centrality)
        .drop("count")
    )
    leaders = Lookup(
        members.groupBy("bucket").agg(
            max_by("node", struct("company", "node")).alias("leader")
        )
    )
    return materialize(
        leaders.join_to(members, "bucket")
        .select("leader", "node", "n_shingles")
        .distinct()
    )


def _sketch_column(config: SimilarityConfig) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(texts, config.shingle_words)
        signatures = superminhash.compute_signatures(
            shingles, offsets, config.bands * config.band_rows
        )
        digests = [
            hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
            for hashes in np.split(shingles, offsets[1:-1])
        ]
        bands = matrix_to_list_array(
            superminhash.compute_band_keys(signatures, config.bands).view(np.int64)
        )
        return to_struct_array(
            n_shingles=np.diff(offsets), digest=pa.array(digests), bands=bands
        )

    return_type = "n_shingles BIGINT, digest BINARY, bands ARRAY<BIGINT>"
    return make_chunked_text_udf(compute_sketches, return_type, SKETCH_CHUNK_BYTES)(
        text_or_empty()
    ).alias("sketch")


def _shingles_column(config: SimilarityConfig) -> Column:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        values, offsets = compute_shingle_sets(texts, config.shingle_words)
        return to_list_array(values.view(np.int64), offsets)

    return make_chunked_text_udf(compute_shingles, "ARRAY<BIGINT>")(
        text_or_empty()
    ).alias("shingles")
