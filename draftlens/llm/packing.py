"""Pack token ids into fixed-length training sequences and save them as NumPy matrices.

A document's tokens and end-of-text (EOT) token form a single *segment* if they fit in a sequence. Longer
documents are split into full-length segments plus a remainder, with no truncation. Segments are
hash-partitioned into *shards* of bounded size, which also shuffles the sources together. Each shard is
packed with best-fit decreasing and saved as one ``.npz`` file containing:

``input_ids``
    The sequences, one per row, padded with the EOT token.
``position_resets``
    ``np.packbits`` of a mask of the same shape, true where a segment begins and positions restart at 0.
``cu_seqlens``
    The end offset of each segment within its row (cumulative segment lengths), in row order.
``row_offsets``
    Row ``i`` contains the segments from ``row_offsets[i]`` up to ``row_offsets[i + 1]``.
``doc_ids``, ``has_doc_id``, ``doc_offsets``
    For each segment, its document id, whether that id is non-null, and its token offset in the document.
"""

from __future__ import annotations

import base64
import io
import math
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, regexp_extract, xxhash64

from draftlens.llm.arrays import to_list_array, matrix_to_list_array, mix, prefix_sums
from draftlens.llm.best_fit import best_fit_decreasing
from draftlens.llm.frames import doc_id, text_or_empty
from draftlens.llm.pieces import cut_before_spaces
from draftlens.llm.text import iter_chunk_slices
from draftlens.scaling.workspace import get_partition_count
from draftlens.sources.folders import Folder
from draftlens.sources.task_files import TaskFolder

SEQUENCE_LENGTH = 2_048

# Target average size of the input text per shard.
SHARD_TEXT_BYTES = 16 * 2**20

# Bytes of text a task tokenizes at a time. Tokenization needs about ten times this much memory.
ENCODED_CHUNK_BYTES = 4 * 2**20

# Approximate number of tokens per batch when reading sequences back.
BATCH_TOKENS = 2**19

# Pre-tokenization regex used with the byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer's regex engine overflows on a million consecutive whitespace characters, so cap the match length.
_BOUNDED_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!", r"\s{1,500000}(?!")

MANIFEST_SCHEMA = "shard INT, file STRING, sequences BIGINT, segments BIGINT, tokens BIGINT, crc32 BIGINT"
SEQUENCES_SCHEMA = (
    "shard INT, sequence INT, n_tokens INT, input_ids ARRAY<INT>, cu_seqlens ARRAY<INT>,"
    " position_resets ARRAY<INT>, doc_ids ARRAY<BIGINT>, doc_offsets ARRAY<BIGINT>"
)
_SEGMENTS_SCHEMA = "draw BIGINT, doc_id BIGINT, doc_offset BIGINT, ids BINARY"
_SEGMENT_OVERHEAD_BYTES = 32
_MANIFEST_FOLDER = "manifest"

# Delimiter for encoding many pieces in one call. It cannot occur in a piece, which would have been split at the space.
_PIECE_SEPARATOR = "< >"


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. The EOT token id (``end_marker``) is the highest rank plus one."""

    ranks: Mapping[bytes, int]

    @classmethod
    def load(cls, rank_file: str) -> Vocabulary:
        """Load a ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def end_marker(self) -> int:
        return max(self.ranks.values()) + 1

    @cached_property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if self.end_marker < 2**16 else "<u4")

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        special_tokens = {_PIECE_SEPARATOR: self.end_marker}
        return tiktoken.Encoding(
            "corpus",
            pat_str=_BOUNDED_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's token ids followed by the EOT token, as the raw bytes of an ``id_type`` array."""
        pieces = cut_before_spaces(texts)
        joined_text = _PIECE_SEPARATOR.join(["", *pieces.distinct, ""])
        encoded = self._encoding.encode_to_numpy(joined_text, allowed_special="all")
        separator_indices = np.flatnonzero(encoded == self.end_marker)
        piece_offsets = separator_indices - np.arange(len(separator_indices))
        token_ids = to_list_array(
            np.delete(encoded, separator_indices).astype(self.id_type), piece_offsets
        ).take(pieces.codes)
        flat_ids = token_ids.values.to_numpy()
        text_offsets = token_ids.offsets.to_numpy()[pieces.offsets].tolist()
        eot_bytes = np.array(self.end_marker, self.id_type).tobytes()
        return (
            flat_ids[start:stop].tobytes() + eot_bytes
            for start, stop in zip(text_offsets, text_offsets[1:])
        )


def write_packed(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Tokenize and pack ``docs_df`` (``doc_id``, ``text``) into a new ``output_dir`` and return the manifest.

    The manifest has one row per file, including the CRC-32 of its id matrix. It is written last, so it marks
    the output as complete. Token ids are shuffled rather than text, and task retries are idempotent.

    - A null or empty text produces a single EOT token. Long texts are split, never truncated.
    - Duplicate rows are each packed, and are assigned to shards independently. Null ids are preserved.
    - Segments of equal length are placed in hash order. Empty input produces no shard files.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    spark = docs_df.sparkSession
    output_folder = Folder(spark, output_dir)
    if output_folder.names():
        raise FileExistsError(f"{output_dir} is not empty.")
    output_folder.create()
    output_uri = output_folder.uri()

    docs_df = docs_df.select(doc_id(), text_or_empty())
    total_bytes = docs_df.agg(
        F.sum(octet_length("text").cast("long") + _SEGMENT_OVERHEAD_BYTES)
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / shard_text_bytes)
    id_type = vocabulary.id_type
    pad_id = vocabulary.end_marker

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _split_into_segments(batches, vocabulary, sequence_length)

    def write_shard(segments: pa.Table) -> pa.Table:
        return _save_shard(
            segments["shard"][0].as_py(),
            _pack_shard(segments, sequence_length, id_type, pad_id),
            output_uri,
        )

    segments_df = docs_df.withColumn("identity", xxhash64("doc_id", "text")).mapInArrow(
        split_documents, _SEGMENTS_SCHEMA
    )
    sharded_df = segments_df.withColumn(
        "shard", pmod("draw", lit(num_shards)).cast("int")
    )
    sharded_df = sharded_df.repartitionById(
        min(num_shards, 4 * get_partition_count(spark)), "shard"
    )
    sharded_df.groupBy("shard").applyInArrow(write_shard, MANIFEST_SCHEMA).hint(
        "rebalance"
    ).write.parquet(f"{output_dir}/{_MANIFEST_FOLDER}")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(
        f"{output_dir}/{_MANIFEST_FOLDER}"
    )


def read_packed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the sequences saved by ``write_packed``, one per row.

    Segment ``i`` of a row is ``input_ids[cu_seqlens[i]:cu_seqlens[i + 1]]``, and its positions restart at
    ``position_resets[i]``. It contains the tokens of ``doc_ids[i]`` starting at ``doc_offsets[i]``. The ids
    after the first ``n_tokens`` are padding.
    """
    if not Folder(spark, input_dir).holds(f"{_MANIFEST_FOLDER}/_SUCCESS"):
        raise FileNotFoundError(
            f"{input_dir} holds no complete set of packed sequences."
        )

    def unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, content in zip(batch["shard"].to_pylist(), batch["content"]):
                yield from _iter_sequence_batches(
                    shard_id, dict(np.load(pa.BufferReader(content.as_buffer())))
                )

    files_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="shard-*.npz", recursiveFileLookup=True
    )
    shard_col = regexp_extract("path", r"(\d+)\.npz$", 1).cast("int").alias("shard")
    return files_df.select(shard_col, "content").mapInArrow(
        unpack_shards, SEQUENCES_SCHEMA
    )


def build_position_ids(position_resets: np.ndarray, sequence_length: int) -> np.ndarray:
    """Build the position id matrix from rows of a shard's ``position_resets``. Padding continues the last segment."""
    column_indices = np.arange(sequence_length)
    reset_mask = np.unpackbits(position_resets, axis=1, count=sequence_length)
    return column_indices - np.maximum.accumulate(reset_mask * column_indices, axis=1)


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, sequence_length: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them into segments, each with a shuffle key (``draw``) independent of row order."""
    bytes_per_id = vocabulary.id_type.itemsize
    occurrence_counts: Counter[int] = Counter()
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], ENCODED_CHUNK_BYTES):
            docs = batch[chunk]
            segment_metadata = []
            segment_tokens = []
            for row, (doc_hash, token_bytes) in enumerate(
                zip(docs["identity"].tolist(), vocabulary.encode(docs["text"]))
            ):
                occurrence_counts[doc_hash] += 1
                for offset in range(
                    0, len(token_bytes) // bytes_per_id, sequence_length
                ):
                    segment_metadata.append(
                        (row, doc_hash, occurrence_counts[doc_hash], offset)
                    )
                    segment_tokens.append(
                        token_bytes[
                            offset
                            * bytes_per_id : (offset + sequence_length)
                            * bytes_per_id
                        ]
                    )
            rows, doc_hashes, occurrences, offsets = np.array(segment_metadata).T
            shuffle_keys = mix(
                mix(doc_hashes) + mix(occurrences, seed=1) + mix(offsets, seed=2)
            ).view(np.int64)
            yield pa.record_batch(
                dict(
                    draw=shuffle_keys,
                    doc_id=docs["doc_id"].take(rows),
                    doc_offset=offsets,
                    ids=segment_tokens,
                )
            )


def _pack_shard(
    segments: pa.Table, sequence_length: int, id_type: np.dtype, pad_id: int
) -> dict[str, np.ndarray]:
    """Bin-pack one shard's segments into sequences and return the arrays for its ``.npz`` file."""
    segments = segments.sort_by("draw")
    lengths = pc.binary_length(segments["ids"]).to_numpy() // id_type.itemsize
    rows, starts = best_fit_decreasing(lengths, sequence_length)
    input_ids = np.full((rows.max() + 1, sequence_length), pad_id, id_type)
    for token_bytes, row, start, length in zip(
        segments["ids"].to_pylist(), rows.tolist(), starts.tolist(), lengths.tolist()
    ):
        input_ids[row, start : start + length] = np.frombuffer(token_bytes, id_type)
    reset_mask = np.zeros(input_ids.shape, bool)
    reset_mask[rows, starts] = True
    sort_order = np.lexsort((starts, rows))
    return {
        "input_ids": input_ids,
        "position_resets": np.packbits(reset_mask, axis=1),
        "cu_seqlens": (starts + lengths)[sort_order].astype(np.int32),
        "row_offsets": prefix_sums(np.bincount(rows)),
        "doc_ids": segments["doc_id"].fill_null(0).to_numpy()[sort_order],
        "has_doc_id": segments["doc_id"].is_valid().to_numpy()[sort_order],
        "doc_offsets": segments["doc_offset"].to_numpy()[sort_order],
    }


def _save_shard(
    shard_id: int, arrays: dict[str, np.ndarray], output_uri: str
) -> pa.Table:
    """Write one shard file and return its manifest row."""
    file_name = f"shard-{shard_id:07d}.npz"
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    TaskFolder(output_uri).write(file_name, buffer.getbuffer())
    manifest_row = {
        "shard": np.int32(shard_id),
        "file": file_name,
        "sequences": len(arrays["input_ids"]),
        "segments": len(arrays["cu_seqlens"]),
        "tokens": int(arrays["cu_seqlens"][arrays["row_offsets"][1:] - 1].sum()),
        "crc32": zlib.crc32(arrays["input_ids"]),
    }
    return pa.Table.from_pylist([manifest_row])


def _iter_sequence_batches(
    shard_id: int, arrays: dict[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    num_sequences, sequence_length = arrays["input_ids"].shape
    batch_size = max(1, BATCH_TOKENS // sequence_length)
    for batch_start in range(0, num_sequences, batch_size):
        row_slice = slice(batch_start, min(batch_start + batch_size, num_sequences))
        row_offsets = arrays["row_offsets"][batch_start : row_slice.stop + 1]
        segment_slice = slice(row_offsets[0], row_offsets[-1])
        offsets = row_offsets - row_offsets[0]
        segment_ends = arrays["cu_seqlens"][segment_slice]
        reset_positions = np.nonzero(
            np.unpackbits(arrays["position_resets"][row_slice], axis=1)
        )[1]
        doc_ids = pa.array(
            arrays["doc_ids"][segment_slice], mask=~arrays["has_doc_id"][segment_slice]
        )
        columns = {
            "shard": np.full(row_slice.stop - batch_start, shard_id, np.int32),
            "sequence": np.arange(batch_start, row_slice.stop, dtype=np.int32),
            "n_tokens": segment_ends[offsets[1:] - 1],
            "input_ids": matrix_to_list_array(
                arrays["input_ids"][row_slice].astype(np.int32)
            ),
            "cu_seqlens": to_list_array(
                np.insert(segment_ends, offsets[:-1], 0),
                offsets + np.arange(len(offsets)),
            ),
            "position_resets": to_list_array(reset_positions.astype(np.int32), offsets),
            "doc_ids": to_list_array(doc_ids, offsets),
            "doc_offsets": to_list_array(arrays["doc_offsets"][segment_slice], offsets),
        }
        yield pa.record_batch(columns)
