"""Checkpointing and partitioning utilities. Intermediate results go to a shared directory to survive executor loss."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Target average number of narrow rows per sort task, about 100 MB.
ROWS_PER_TASK = 1_000_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder that lasts as long as the process. A cluster
    without one is an error, because its executors could not read each other's files.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="draftlens-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint. This also keeps any generated ids stable."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, float]]:
    """Materialize ``rows`` and collect numeric aggregate ``metrics`` in the same pass. Null metrics become 0."""
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, {
        name: value or 0 for name, value in observation.get.items()
    }


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so partitions on a lost executor can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle, by ``keys`` if given. Larger scans are returned unchanged.

    These tables compress so well that a single input split can take minutes to process.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *keys) if 2 * df.rdd.getNumPartitions() <= cores else df
    )


def repartition_for_sort(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Like ``repartition_small_scan``, but also repartition if the input splits have too many rows to sort.

    ``rows`` is the row count of ``df``. Splits are sized by compressed bytes, and a row may compress to
    little more than one byte. ``keys`` must not be skewed.
    """
    if rows > ROWS_PER_TASK * df.rdd.getNumPartitions():
        return df.repartition(get_sort_partition_count(df.sparkSession, rows), *keys)
    return repartition_small_scan(df, *keys)


def get_sort_partition_count(spark: SparkSession, rows: int) -> int:
    """Return ``get_partition_count``, increased if needed to sort the given number of ``rows`` in memory."""
    return max(get_partition_count(spark), math.ceil(rows / ROWS_PER_TASK))


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a stage that is compute-heavy relative to its input size.

    Adaptive query execution sizes partitions by bytes and would run such a stage on too few cores. In local
    mode the count is capped, because more than two tasks per core only add overhead.
    """
    cores = spark.sparkContext.defaultParallelism
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = max(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")), cores
    )
    return min(num_partitions, 2 * cores) if _is_local(spark) else num_partitions


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
