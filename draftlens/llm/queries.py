"""Predefined queries for the corpus operators. Each takes ``(spark, data_dir)`` and processes its entire table."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from draftlens.llm import license_templates, urls
from draftlens.llm.decontamination import find_contamination
from draftlens.llm.language import fit_language_identifier
from draftlens.llm.licenses import scan_licenses
from draftlens.llm.mixing import ValuesByGroup, CorpusMixer, allocate_by_weight
from draftlens.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from draftlens.llm.neighbours import build_index
from draftlens.llm.packing import Vocabulary, read_packed, write_packed
from draftlens.llm.pieces import resolve_tokenizer_path
from draftlens.llm.tables import read_corpus, read_table
from draftlens.llm.token_counts import count_tokens
from draftlens.llm.toxicity import fit_toxicity_model
from draftlens.scaling.workspace import make_scratch_path

# Each rule is (host, path, verdict).
URL_RULES = [
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
]

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.tiktoken"
TOKEN_LIMIT = 2_048

# Vectors whose id is a multiple of QUERY_ID_STEP are used as queries, each retrieving NUM_NEIGHBOURS neighbours.
QUERY_ID_STEP = 20
NUM_NEIGHBOURS = 20

# Mixing weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to mark each page as allowed or blocked."""
    return urls.apply_url_rules(
        read_table(spark, data_dir, "pages"),
        _table(spark, urls.RULES_SCHEMA, URL_RULES),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_into_shared_folder(read_corpus(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are ``held_out`` from training."""
    docs_df = read_corpus(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    predictions_df = fit_language_identifier(docs_df.where(~is_held_out)).identify(
        docs_df
    )
    return predictions_df.select("doc_id", is_held_out, *predictions_df.columns[1:])


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, flagging those that exceed the context length as ``over_limit``."""
    counts_df = count_tokens(
        read_corpus(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    is_over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", is_over_limit, "n_whole")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that have leaked into each document."""
    return find_contamination(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and find its toxic spans. One third of the labels are ``held_out`` from training."""
    docs_df = read_corpus(spark, data_dir)
    is_held_out = _in_fold(1, of=3)
    scored_df = fit_toxicity_model(
        docs_df, read_table(spark, data_dir, "labels").where(~is_held_out)
    ).score(docs_df)
    return scored_df.select("doc_id", is_held_out, *scored_df.columns[1:])


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of every twentieth embedding, excluding self-matches."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return build_index(vectors_df).search(
        vectors_df.where(col("vec_id") % QUERY_ID_STEP == 0), NUM_NEIGHBOURS
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the text of common licenses in each document."""
    templates_df = _table(
        spark, license_templates.TEMPLATE_SCHEMA, license_templates.TEMPLATES
    )
    return scan_licenses(read_corpus(spark, data_dir), templates_df)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    mixer = CorpusMixer(read_corpus(spark, data_dir))
    source_sizes = mixer.sizes("source")
    targets = source_targets(source_sizes)
    source_stats = (
        ([source], size, targets[source]) for source, size in source_sizes.items()
    )
    source_stats = _table(
        spark, "values ARRAY<STRING>, source_size BIGINT, target DOUBLE", source_stats
    )
    # Safe to broadcast: ``mixer.sizes`` has already checked the number of sources.
    plan_df = mixer.plan({"source": targets}).join(broadcast(source_stats), "values")
    source_col = col("values")[0].alias("source")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", source_col, "rate", "copies"
    )


def source_targets(source_sizes: ValuesByGroup) -> dict[str | None, float]:
    """Allocate the total corpus size across its sources, assigning ``SOURCE_WEIGHTS`` round-robin."""
    return allocate_by_weight(
        source_sizes, dict(zip(source_sizes, cycle(SOURCE_WEIGHTS)))
    )


def pack_into_shared_folder(docs_df: DataFrame) -> DataFrame:
    """Write ``docs_df`` as token id matrices to a new shared scratch directory and read the sequences back."""
    output_dir = make_scratch_path(docs_df.sparkSession, "packed")
    write_packed(
        docs_df, Vocabulary.load(resolve_tokenizer_path(PACKING_TOKENIZER)), output_dir
    )
    return read_packed(docs_df.sparkSession, output_dir)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")


def _table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from config rows. Arrow passes them directly to the JVM, so no Python worker is started."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
