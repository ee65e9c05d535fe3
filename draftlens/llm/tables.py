"""Corpus table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.sources.folders import Folder

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

# Spark does not divide a file scan into splits smaller than this.
MIN_SPLIT_BYTES = 4 * 2**20

# Minimum amount of compressed text that justifies the overhead of a separate task.
MIN_TASK_BYTES = 2**19


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to provide one input split per core."""
    docs_df = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    num_files = len(docs_df.inputFiles())
    if num_files >= num_cores:
        return docs_df
    total_bytes = Folder(spark, f"{data_dir}/documents.parquet").size()
    num_partitions = min(num_cores, total_bytes // MIN_TASK_BYTES)
    return (
        docs_df.repartition(num_partitions)
        if num_files < num_partitions and total_bytes < num_cores * MIN_SPLIT_BYTES
        else docs_df
    )
