from unittest.mock import Mock

import pytest

from tests.support.sessions import create_session_with_settings
from tidewheel.session import (
    CHECKPOINT_DIR,
    MIN_SPLIT_ROWS,
    new_scratch_dir,
    get_shared_dir,
)


def session_without_folder(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first = new_scratch_dir(spark)
    second = new_scratch_dir(spark)
    assert first != second
    assert first.startswith(spark.conf.get(CHECKPOINT_DIR))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.example", "local-cluster[2,1,1]"]
)
def test_cluster_requires_configured_shared_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(session_without_folder(master))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_folder("local[4]")
    shared_dir = get_shared_dir(session)
    assert shared_dir.startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_settings_must_be_positive(spark):
    with pytest.raises(ValueError, match="must be positive"):
        MIN_SPLIT_ROWS.get(create_session_with_settings(spark, {MIN_SPLIT_ROWS.key: 0}))
