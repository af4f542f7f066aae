from pathlib import Path
from unittest.mock import Mock

import pytest

from feedloom import files, workspace


def make_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir_without_overriding_it():
    session = make_session("yarn", "hdfs:///shared/")
    assert workspace.new_scratch_path(session, "job").startswith(
        "hdfs:///shared/feedloom/job-"
    )
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_only_local_session_falls_back_to_temp_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(make_session("yarn"))
    session = make_session("local[2]")
    workspace.get_shared_root(session)
    assert Path(*session.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_scratch_writes_under_shared_root_and_deletes_only_its_own_files(spark):
    retained_df = workspace.materialize(spark.range(3))
    with workspace.scratch(spark) as materialize:
        scratch_file = materialize(spark.range(3)).inputFiles()[0]
        assert workspace.get_shared_root(spark).removeprefix("file:") in scratch_file
    assert not files.exists(spark, scratch_file)
    assert retained_df.count() == 3
