"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, split, struct

from draftlens.llm.text import CHUNK_BYTES, iter_chunk_slices


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to BIGINT."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def make_chunked_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column in chunks of bounded size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[chunk]) for chunk in iter_chunk_slices(texts, chunk_bytes)]
            )

    return arrow_udf(apply, return_type)


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a non-empty array literal without the per-element JVM calls that ``F.lit`` would make."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def row_as_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")
