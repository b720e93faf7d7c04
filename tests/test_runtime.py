"""Test intermediate result storage and cleanup, scan repartitioning and concurrent jobs."""

from types import SimpleNamespace

import pytest

from matchyard import runtime
from matchyard.sinks.folders import Folder


def test_spool_writes_to_configured_folder(spark):
    folder = spark.conf.get(runtime.SHARED_FOLDER_SETTING, "matchyard-")
    files = runtime.spool(spark.range(3)).inputFiles()
    assert files and all(folder in file for file in files)


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_files_spooled_in_scope(spark):
    outer_df = runtime.spool(spark.range(3))
    with runtime.scratch_scope(spark):
        scoped_df = runtime.spool(outer_df)
        assert scoped_df.count() == 3
    assert not Folder(spark, scoped_df.inputFiles()[0]).exists()
    assert outer_df.count() == 3


def test_repartitions_only_scans_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    serial_df, parallel_df = (
        spark.range(100, numPartitions=n) for n in (1, parallelism)
    )
    assert (
        runtime.repartition_small_scan(serial_df, "id").rdd.getNumPartitions()
        == parallelism
    )
    assert runtime.repartition_small_scan(parallel_df, "id") is parallel_df


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    done = []
    with pytest.raises(ExceptionGroup, match="failed: bad"):
        runtime.run_concurrently(
            spark, {"bad": lambda: 1 / 0, "good": lambda: done.append(True)}
        )
    assert done
