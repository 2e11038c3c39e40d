"""Tests for the shared scratch directory and concurrent job execution."""

from __future__ import annotations

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from coursehouse.concurrency import map_concurrently, run_concurrently
from coursehouse.workspace import materialize, get_shared_folder, temporary_workspace


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_workspace_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outside_df = materialize(spark.range(3), "outside")
    paths_before = set(checkpoint_dir.rglob("*"))
    with temporary_workspace(spark):
        map_concurrently(
            spark, ["one", "two"], lambda name: materialize(spark.range(3), name)
        )
        assert set(checkpoint_dir.rglob("*")) > paths_before
    assert (set(checkpoint_dir.rglob("*")), outside_df.count()) == (paths_before, 3)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []

    def slow_action():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert finished
