"""Scratch storage and concurrent Spark actions."""

import time
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from martwright.runtime import (
    CHECKPOINT_SETTING,
    materialize,
    passing_stages,
    run_concurrently,
    get_shared_dir,
)


def first_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert first_file(materialize(spark.range(3))).is_relative_to(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_cluster_without_shared_dir_raises():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"

    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(cluster_session)


def test_cleanup_removes_only_files_materialized_inside_context(spark):
    before_df = materialize(spark.range(3))
    with passing_stages(spark):
        scoped_paths = run_concurrently(
            spark, *[lambda: first_file(materialize(spark.range(3)))] * 2
        )
        assert all(path.exists() for path in scoped_paths)
    after_df = materialize(spark.range(3))

    assert not any(path.exists() for path in scoped_paths)
    assert before_df.count() == after_df.count() == 3


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []

    def slow_step():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert finished
