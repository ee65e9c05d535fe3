"""Tests for the utilities that handle large tables and skewed keys."""

import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from draftlens.scaling import joins, workspace
from tests.support import get_physical_plan, rows


def test_filter_by_ids_pushes_down_range_predicates(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "ID_RANGES", 2)
    spark.range(0, 10**7, 1_000).write.parquet(str(tmp_path / "table"))
    source_df = spark.read.parquet(str(tmp_path / "table"))
    ids_df = frame(
        "id BIGINT", [(1_000,), (1_000,), (200_000,), (9_000_000,), (9_000_001,)]
    )
    filtered_df = joins.filter_by_ids(source_df, ids_df, "id")
    assert "LessThanOrEqual(id,200000)" in get_physical_plan(filtered_df)
    assert rows(filtered_df) == [(1_000,), (200_000,), (9_000_000,)]
    assert rows(joins.filter_by_ids(source_df, ids_df.limit(0), "id")) == []


def make_fake_cluster_session(conf):
    """Return a fake cluster SparkSession and a list that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context), checkpoint_dirs


def test_cluster_session_requires_and_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.make_scratch_path(session, "store").startswith(
        "hdfs:///shared/store-"
    )
    assert checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_fake_cluster_session({})[0])
