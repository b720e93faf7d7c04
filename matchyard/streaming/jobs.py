"""Base classes and helpers for streaming jobs: file sources, warehouse checkpoints and triggers."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from matchyard.operators.reshape import union_all
from matchyard.plans.warehouse import Warehouse
from matchyard.runtime import scratch_scope, spool
from matchyard.schemas import MATCHES
from matchyard.sinks.tables import KeyedTable

log = logging.getLogger(__name__)


def file_stream_reader(
    spark: SparkSession, max_batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a reader that reads each new file once. `max_batch_bytes` splits a backlog into micro-batches."""
    # By default Spark ignores files modified more than a week before the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files that arrive under `path`."""
    reader = file_stream_reader(spark, max_batch_bytes).schema(schema)
    return reader.parquet(path, recursiveFileLookup=True)


def read_raw_stream(
    warehouse: Warehouse, table_name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream all rows of a raw table, including its history and subsequent appends."""
    table = warehouse.raw(table_name)
    paths = [table.folder.path]
    if table.history:
        # The history may be a single file, which a streaming source accepts only as a glob pattern.
        parent, _, basename = table.history.path.rpartition("/")
        paths.append(f"{parent}/{{{basename}}}")
    return union_all(
        read_parquet_stream(warehouse.spark, path, table.schema, max_batch_bytes)
        for path in paths
    )


class StreamJob(ABC):
    """A streaming query and the table it maintains, both stored under `name` in a warehouse.

    Progress is checkpointed in the warehouse, so a new job on the same warehouse resumes the old one.
    """

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.folder = warehouse.folder(self.name)
        self.state = warehouse.stream_folder(self.name)

    def source(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Return the job's default source stream."""
        return read_raw_stream(self.warehouse, MATCHES.name, max_batch_bytes)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before it reaches the sink. Aggregations emit only updated groups."""
        return stream_df

    @abstractmethod
    def take_in(self, batch_df: DataFrame) -> None:
        """Write one micro-batch, which may be replayed after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self,
        stream_df: DataFrame | None = None,
        every: str | None = None,
        max_batch_bytes: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '5 minutes'), or else run until caught up.

        `max_batch_bytes` splits a backlog into micro-batches and applies only to the default source.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(
                self.source(max_batch_bytes) if stream_df is None else stream_df
            )
            .writeStream.queryName(f"{self.warehouse.name}_{self.name}")
            .outputMode("update")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
            .start(checkpointLocation=(self.state / "checkpoint").path)
        )

    def catch_up(self, stream_df: DataFrame | None = None) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream_df).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.warehouse.spark):
            self.take_in(batch_df)
        log.info("%s: micro-batch %d is stored", self.name, batch_id)


class TableJob(StreamJob):
    """A job that maintains `table` and publishes it as a SQL view under the job's name."""

    table: KeyedTable

    view: ClassVar[str] = "SELECT * FROM {rows}"
    """SQL template for the published view over the table's rows."""

    def read(self) -> DataFrame:
        return self.warehouse.spark.sql(self._view_text())

    def publish(self) -> None:
        """Create or replace the catalog view over the table's current contents."""
        view_name = self.warehouse.qualified(self.name)
        self.warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {self._view_text()}"
        )

    def _view_text(self) -> str:
        return self.view.format(rows=f"({self.table.as_sql()})")

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._run_batch(batch_df, batch_id)
        self.publish()


class AggregationJob(TableJob):
    """A job that upserts the results of a streaming aggregation into its table."""

    def take_in(self, batch_df: DataFrame) -> None:
        self.table.upsert(spool(batch_df))
