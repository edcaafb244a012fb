"""Tests that intermediate results are written to the cluster's shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from tallyloom.session import map_concurrently
from tallyloom.sources.filesystem import StoragePath
from tallyloom.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)


def make_fake_session(master, checkpoint_dir=None):
    """Return a SparkSession stub with the given master and checkpoint directory."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_folder(make_fake_session("yarn", "hdfs:///checkpoints"))
        == "hdfs:///checkpoints"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_session(master))


def test_local_session_creates_and_reuses_default_checkpoint_dir():
    session = make_fake_session("local[2]")
    checkpoint_dirs = [None]
    session.sparkContext.setCheckpointDir = checkpoint_dirs.append
    session.sparkContext.getCheckpointDir = lambda: checkpoint_dirs[-1]
    assert (
        get_checkpoint_folder(session)
        == get_checkpoint_folder(session)
        == checkpoint_dirs[1]
    )


def test_materialize_writes_files_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = get_checkpoint_folder(spark).removeprefix("file:")
    assert files and all(checkpoint_dir in file for file in files)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_folder = scratch_folder(spark)
    with scratch_scope():
        scoped_folders = [
            scratch_folder(spark),
            *map_concurrently(spark, scratch_folder, [spark]),
        ]
    assert StoragePath(spark, unscoped_folder).exists()
    assert not any(StoragePath(spark, folder).exists() for folder in scoped_folders)
