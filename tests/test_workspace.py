from unittest.mock import Mock

import pytest

from daymill.session import scoped_settings
from daymill.workspace import cached, scratch_folder, shared_folder


def make_session_without_workspace(master, configured_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_scratch_space_uses_configured_checkpoint_dir(spark, database):
    configured_dir = spark.conf.get("spark.checkpoint.dir")
    assert configured_dir in scratch_folder(spark, "a")
    assert configured_dir in spark.catalog.getDatabase(database).locationUri
    assert scratch_folder(spark, "a") != scratch_folder(spark, "a")


def test_cluster_uses_configured_checkpoint_dir():
    session = make_session_without_workspace("yarn", "hdfs:///checkpoints")
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session_without_workspace("yarn", None))


def test_scoped_settings_are_restored_after_error(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "own.key": "x"}
    with pytest.raises(ZeroDivisionError), scoped_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("own.key", None) is None


def test_cached_unpersists_on_exit(spark):
    with cached(spark.range(5)) as df:
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
