"""Read and write matchup pages as one ``<slug>.html`` file per hero.

Characters that are unsafe in file names are percent-encoded, so ``yx/guides`` is saved as
``yx%2Fguides.html``. A slug too long for one file name is split across nested directories ending in "~".
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    try_url_decode,
    when,
)

from draftlens.sources.folders import Folder
from draftlens.sources.task_files import TaskFolder

# Spark would skip a file named ".html" as hidden, so the empty slug needs a placeholder.
_EMPTY_SLUG_PLACEHOLDER = "@"


def write_page_files(pages: DataFrame, output_dir: str) -> None:
    """Write each ``(name, html)`` row byte for byte as a UTF-8 file. Names must be unique.

    Tasks write the files directly, because Spark's text writer appends a newline and generates its own
    file names.
    """
    target = Folder(pages.sparkSession, output_dir)
    target.create()
    uri = target.uri()

    def write_partition(rows: Iterator[Row]) -> None:
        task_folder = TaskFolder(uri)
        for name, html in rows:
            stem = re.sub(
                rb"[^a-z0-9-]", lambda match: b"%%%02X" % match[0][0], name.encode()
            ).decode()
            task_folder.write(
                f"{'~/'.join(re.findall('.{1,200}', stem or _EMPTY_SLUG_PLACEHOLDER))}.html",
                html.encode(),
            )

    pages.select("name", "html").foreachPartition(write_partition)


def read_page_files(
    spark: SparkSession, input_dir: str, fetch_seq: int = 0
) -> DataFrame:
    """Read each ``*.html`` file as one matchup page row ``(name, fetch_seq, html)``."""
    stem = regexp_extract(replace("path", lit("~/")), r"([^/]*)\.html$", 1)
    decoded_name = coalesce(try_url_decode(replace(stem, lit("+"), lit("%2B"))), stem)
    files_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.html", recursiveFileLookup=True
    )
    return files_df.select(
        when(stem == _EMPTY_SLUG_PLACEHOLDER, "").otherwise(decoded_name).alias("name"),
        lit(fetch_seq).cast("long").alias("fetch_seq"),
        col("content").cast("string").alias("html"),
    )
