"""Tests that intermediate tables are stored in the shared checkpoint directory and cleanup removes nothing else."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest

from milepost.session import run_concurrently
from milepost.workspace import (
    IterationState,
    materialize,
    materialize_result,
    new_checkpoint_path,
    temporary_workspace,
)
from tests.support import get_file_mtimes


@pytest.fixture
def shared(spark):
    return Path(spark.conf.get("spark.checkpoint.dir"))


def test_temporary_workspace_removes_only_its_own_tables(spark, shared):
    (shared / "another-application").write_text("keep")
    existing_df = materialize(spark.range(3), "earlier")
    mtimes_before = get_file_mtimes(shared)
    with temporary_workspace(spark):
        assert materialize(spark.range(5), "later").count() == 5
        assert get_file_mtimes(shared).keys() > mtimes_before.keys()
    assert (get_file_mtimes(shared), existing_df.count()) == (mtimes_before, 3)


def test_workspace_cleans_up_its_concurrent_steps_but_not_jobs_on_other_threads(
    spark, shared
):
    with temporary_workspace(spark), ThreadPoolExecutor(1) as pool:
        run_concurrently(spark, lambda: materialize(spark.range(2), "own-step"))
        other_thread_df = pool.submit(materialize, spark.range(4), "foreign").result()
    assert (other_thread_df.count(), list(shared.rglob("own-step-*"))) == (4, [])


def test_materialized_result_is_readable_after_intermediate_tables_are_removed(
    spark, shared
):
    result_df = materialize_result(
        spark,
        "result",
        lambda: materialize(spark.range(4), "scaffold").filter("id > 0"),
    )
    assert (result_df.count(), list(shared.rglob("scaffold-*"))) == (3, [])


def test_iteration_state_keeps_only_latest_checkpoint(spark, shared):
    state = IterationState("doubling")
    df = spark.range(1, 2)
    for _ in range(3):
        df = state.advance(df.selectExpr("id * 2 AS id"))
    assert (df.first().id, len(list(shared.rglob("doubling-*")))) == (8, 1)


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_checkpoint_path(mock_spark, "report")
