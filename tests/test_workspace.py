"""Tests that intermediate data is written to the shared folder and cleanup removes only a run's own folders."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tallymill.workspace import (
    CHECKPOINT_DIR_SETTING,
    checkpoint,
    scratch_folder,
    get_shared_folder,
)
from tests.support import get_file_mtimes


def to_local_path(uri):
    return Path(urlparse(uri).path)


def mock_session_without_workspace_dir(master):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=spark_context, **{"conf.get.return_value": None})


def test_checkpoint_writes_files_to_shared_folder(spark):
    shared_dir = to_local_path(get_shared_folder(spark))
    mtimes_before = get_file_mtimes(shared_dir, "part-00000")
    checkpointed_df = checkpoint(spark.range(5))
    assert get_file_mtimes(shared_dir, "part-00000").keys() - mtimes_before.keys()
    assert checkpointed_df.count() == 5


def test_shared_folder_from_session_config_takes_precedence():
    session = Mock(
        **{"conf.get.side_effect": {CHECKPOINT_DIR_SETTING: "hdfs:///shared"}.get}
    )
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_folder(master):
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_SETTING):
        get_shared_folder(mock_session_without_workspace_dir(master))


def test_local_mode_falls_back_to_temp_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_session_without_workspace_dir("local[2]")
    get_shared_folder(session)
    [checkpoint_dir] = tmp_path.iterdir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(str(checkpoint_dir))


def test_scratch_folder_is_removed_on_error_without_affecting_others(spark):
    with scratch_folder(spark, "outer") as outer_dir:
        with pytest.raises(InterruptedError), scratch_folder(
            spark, "inner"
        ) as inner_dir:
            raise InterruptedError
        assert (
            to_local_path(outer_dir).exists() and not to_local_path(inner_dir).exists()
        )
