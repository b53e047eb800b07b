"""Tests for the shared and temporary directories that hold intermediate data."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from cinetally import files, workspace
from cinetally.session import run_concurrently


def make_stub_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_session_requires_configured_checkpoint_dir():
    assert (
        workspace.get_shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_session("yarn", None))


def test_local_session_falls_back_to_temp_dir():
    session = make_stub_session("local[2]", None)
    shared_dir = workspace.get_shared_folder(session)
    assert Path(shared_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_temp_dir_is_created_under_shared_dir_and_removed_on_exit(spark):
    with workspace.temporary_folder(spark) as temp_dir:
        assert temp_dir.startswith(workspace.get_shared_folder(spark))
        assert files.exists(spark, temp_dir)
    assert not files.exists(spark, temp_dir)
    assert files.exists(spark, workspace.get_shared_folder(spark))


def test_run_concurrently_raises_after_other_actions_complete(spark):
    other_action = Mock()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, other_action])
    other_action.assert_called_once()
