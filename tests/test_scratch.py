"""Intermediate checkpoints and shuffle files are deleted once they are no longer needed."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from aislewise.sources.scratch import materialize, materialize_with_cleanup
from tests.support import to_sorted_tuples


@pytest.fixture
def ratings(spark):
    return spark.range(600).selectExpr(
        "id % 41 user_id", "id % 53 product_id", "id % 5 + 1D score", "id rated_at"
    )


@pytest.fixture
def no_garbage(ratings, monkeypatch):
    """Keep a reference to every checkpointed DataFrame so Spark's ContextCleaner does not delete its files."""
    original_checkpoint = type(ratings).checkpoint
    retained_dfs = []
    monkeypatch.setattr(
        type(ratings),
        "checkpoint",
        lambda df: retained_dfs.append(original_checkpoint(df)) or retained_dfs[-1],
    )


def list_checkpoints(spark):
    return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*"))


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_materialize_leaves_no_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    counts_df = spark.range(100).selectExpr("id % 2 AS key").groupBy("key").count()
    materialized_df = materialize(counts_df)
    assert list_shuffle_files(spark) <= files_before
    assert (
        to_sorted_tuples(materialized_df)
        == to_sorted_tuples(counts_df)
        == [(0, 50), (1, 50)]
    )


def test_cleanup_removes_only_intermediate_checkpoints(spark):
    input_df = materialize(spark.range(3))
    retained_dfs = []

    def double_ids(df):
        retained_dfs.append(materialize(df.selectExpr("2 * id")))
        return retained_dfs[-1]

    checkpoints_before = list_checkpoints(spark)
    result_df = materialize_with_cleanup(double_ids, input_df)
    assert len(list_checkpoints(spark) - checkpoints_before) == 1
    assert (to_sorted_tuples(input_df), to_sorted_tuples(result_df)) == (
        [(0,), (1,), (2,)],
        [(0,), (2,), (4,)],
    )
