"""Spark session settings, shared scratch storage, and materialization and concurrency helpers."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from itertools import batched
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from matchyard.sinks.folders import Folder

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # JSON allows duplicate keys (the last value is used), but Spark rejects them by default.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; resource sizing is left to the cluster."""
    builder = SparkSession.builder.appName("matchyard")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder shared by the cluster"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="matchyard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a new shared scratch directory, deleted when its `scratch_scope` or application ends."""
    if scope := _scratch_scope.get():
        return scope.new_child(prefix)
    return Folder(spark, shared_folder(spark)).temporary(prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it does not accumulate in long-running jobs."""
    with Folder(spark, shared_folder(spark)).draft() as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` like `checkpoint`, but as Parquet for pruning and accurate size statistics."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "spool")
    rows.write.parquet(
        folder.path, mode="append", partitionBy=list(partition_by) or None
    )
    return spark.read.schema(rows.schema).parquet(folder.path)


def spool_and_observe(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Return the result of `spool` and a small aggregate metric collected during the write."""
    observation = Observation()
    return (
        spool(rows.observe(observation, metric.alias("summary"))),
        observation.get["summary"],
    )


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame, T], DataFrame],
    inputs: Iterable[T],
    steps_per_job: int = 1,
) -> DataFrame:
    """Apply `step` to `state` once per input, materializing the state after every job.

    This limits recomputation after executor loss to one job. Steps within a job reuse the shuffle
    of any shared join input, but must reference the state only once, or the plan doubles per step.
    """
    for batch in batched(inputs, steps_per_job):
        state = spool(reduce(step, batch, state))
    return state


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(PARTITIONS_SETTING))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key` before expensive per-row work if it would underuse the cores.

    Large inputs already have enough partitions and are not shuffled. For small inputs the partition
    count grows by at most 4x, to avoid writing thousands of small files on a large cluster.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    return (
        df.repartition(min(cores, 4 * num_partitions), key)
        if 0 < 2 * num_partitions <= cores
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. a run report, as a local relation that needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark jobs concurrently and return their results by name.

    A failed job does not cancel the others. Errors are raised as an `ExceptionGroup` once all finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    errors = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    if errors:
        raise ExceptionGroup(f"failed: {', '.join(errors)}", list(errors.values()))
    return {name: future.result() for name, future in futures.items()}
