"""Tests for table state after failed writes and for scratch directory management."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from rosterflow import scratch
from rosterflow.session import overridden
from rosterflow.sources import files
from rosterflow.sources.folders import MicroBatchTable, SnapshotTable


@pytest.fixture
def failing(spark):
    return spark.range(4).selectExpr("if(id = 3, raise_error('disk full'), id) AS id")


def test_failed_write_preserves_previous_snapshot(spark, tmp_path, failing):
    snapshot_table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        snapshot_table.read()
    snapshot_table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        snapshot_table.replace(failing)
    assert snapshot_table.read().count() == 2
    snapshot_table.replace(spark.range(1))
    assert snapshot_table.read().count() == 1


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path, failing):
    batch_table = MicroBatchTable(spark, str(tmp_path), "id BIGINT")
    with pytest.raises(PySparkException):
        batch_table.append(failing, "first")
    assert batch_table.read().count() == 0
    for batch_name in ("first", "first", "second"):
        batch_table.append(spark.range(2), batch_name)
    assert batch_table.read().count() == 4


def test_append_commits_when_success_markers_are_disabled(spark, tmp_path, configure):
    configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    batch_table = MicroBatchTable(spark, str(tmp_path), "id BIGINT")
    batch_table.append(spark.range(2), "first")
    assert batch_table.read().count() == 2


def test_scratch_data_is_written_to_shared_dir(spark, shared_folder):
    assert scratch.create_scratch_dir(spark).startswith(scratch.get_shared_dir(spark))
    scratch_files = scratch.materialize(spark.range(3)).inputFiles()
    assert scratch_files and all(str(shared_folder) in file for file in scratch_files)


def test_scratch_scope_removes_only_its_own_data(spark, shared_folder):
    (shared_folder / "mine").mkdir()
    existing_df = scratch.materialize(spark.range(3))
    paths_before = set(shared_folder.iterdir())
    with pytest.raises(KeyError), scratch.scratch_scope():
        scratch.materialize(existing_df)
        assert len(set(shared_folder.iterdir()) - paths_before) == 1
        raise KeyError
    assert set(shared_folder.iterdir()) == paths_before
    assert existing_df.count() == 3


def test_self_cleaning_removes_intermediate_results(spark, shared_folder):

    @scratch.self_cleaning
    def double_rows(df, times):
        df = scratch.materialize(df.union(df))
        return double_rows(df, times - 1) if times > 1 else df

    assert double_rows(spark.range(3), times=2).count() == 12
    assert len(list(shared_folder.iterdir())) == 1


def test_materialize_bounds_size_estimates_in_iterative_joins(spark):
    df = spark.range(100)
    for _ in range(4):
        df = scratch.materialize(df.join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1024**2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.SHARED_DIR_SETTING):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_only_scratch_subdirectory_is_marked_delete_on_exit(spark, tmp_path):
    def cancel_delete_on_exit(path):
        fs, hadoop_path = files._get_fs_and_path(spark, path)
        return fs.cancelDeleteOnExit(hadoop_path)

    assert cancel_delete_on_exit(files.ScratchDirectory(spark, str(tmp_path)).path)
    assert not cancel_delete_on_exit(str(tmp_path))


def test_overridden_config_is_restored_after_error(spark):
    with pytest.raises(KeyError), overridden(spark, "spark.sql.shuffle.partitions", 3):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
