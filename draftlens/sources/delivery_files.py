"""Read and write match deliveries as JSON Lines files: one delivery per line, with its payload as a string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, isnull, trim, when

from draftlens import schemas

UNREADABLE_LINE_ERROR = "unreadable delivery line"

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_delivery_files(raw_matches: DataFrame, output_dir: str) -> None:
    """Write deliveries unchanged to a new directory."""
    raw_matches.write.json(output_dir, timestampFormat=_TIMESTAMP_FORMAT)


def read_delivery_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of delivery files with the ``raw_matches`` schema.

    A line that is malformed or missing an id is not dropped. It is returned as a failed delivery with the
    raw line as its payload, so that it is quarantined downstream.
    """
    parsed_df = spark.read.text(input_dir).select(
        col("value").alias("line"),
        inline(
            array(from_json("value", f"{schemas.RAW_MATCHES}, _corrupt_record STRING"))
        ),
    )
    is_malformed = (
        col("_corrupt_record").isNotNull() | isnull("match_id") | isnull("ingest_seq")
    )
    return parsed_df.filter(trim("line") != "").select(
        "match_id",
        "ingest_seq",
        when(is_malformed, col("line")).otherwise(col("payload")).alias("payload"),
        when(is_malformed, UNREADABLE_LINE_ERROR)
        .otherwise(col("error"))
        .alias("error"),
        "fetched_at",
    )
