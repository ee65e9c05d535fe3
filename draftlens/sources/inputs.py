"""Readers for input tables, each stored as a Parquet file or directory ``<name>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from draftlens import schemas
from draftlens.scaling.workspace import repartition_small_scan
from draftlens.sources.folders import Folder


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in the data directory."""
    return Folder(spark, data_dir).holds(f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of pages or payloads, repartitioning small scans so that parsing uses all cores."""
    return repartition_small_scan(read_input(spark, data_dir, name))


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream as they arrive in a directory or its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
