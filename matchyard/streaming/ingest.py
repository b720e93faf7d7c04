"""Streaming ingestion of landed responses, and monitoring of the resulting raw rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.operators.reshape import union_with_source
from matchyard.plans.landed_files import load_files
from matchyard.plans.loading import load_all
from matchyard.plans.warehouse import Warehouse
from matchyard.runtime import spool
from matchyard.schemas import FINISHED, RAW_TABLES, STRING, TIMESTAMP_NTZ, LONG, fields
from matchyard.sinks.tables import KeyedTable, partition_by_year
from matchyard.sources.landing import read_empty_responses, read_landed_responses
from matchyard.streaming.jobs import (
    StreamJob,
    AggregationJob,
    file_stream_reader,
    read_raw_stream,
)


class RawLoad(StreamJob):
    """Appends a stream of responses to the five raw tables, each response exactly once.

    The job shares the batch load's receipts, which also record rejected responses. A replayed
    micro-batch therefore appends only what was not committed on the first attempt.
    """

    name = "raw_load"

    def source(self, max_batch_bytes: int | None = None) -> DataFrame:
        raise ValueError("responses land outside the warehouse, so pass their stream")

    def take_in(self, batch_df: DataFrame) -> None:
        # Materialize first: a micro-batch is always read in full, but the loads mostly need only its ids.
        load_all(self.warehouse, spool(batch_df))

    def read(self) -> DataFrame:
        """Return the id, name and timestamps of every row across all raw tables."""
        return union_with_source(
            {
                name: self.warehouse.read(name).selectExpr(
                    f"{table.columns[0]} AS record_id",
                    f"{table.columns[1]} AS record_name",
                    f"{table.second_id} AS roster_team_id",
                    "modified_at",
                    "ingested_at",
                )
                for name, table in RAW_TABLES.items()
            }
        )


class FolderLoadJob(RawLoad):
    """A `RawLoad` over a landing directory of JSON files. Each file is loaded or reported once."""

    def __init__(self, warehouse: Warehouse, landing_dir: str):
        super().__init__(warehouse)
        self.landing = landing_dir

    def source(self, max_batch_bytes: int | None = None) -> DataFrame:
        return read_landed_responses(
            file_stream_reader(self.warehouse.spark, max_batch_bytes), self.landing
        )

    def take_in(self, batch_df: DataFrame) -> None:
        empty_responses_df = read_empty_responses(self.warehouse.spark, self.landing)
        load_files(self.warehouse, spool(batch_df).unionByName(empty_responses_df))


class LeagueWindows(AggregationJob):
    """Counts raw match rows per league in seven-day sliding windows that start at each midnight.

    State is bounded to one row per league and day, regardless of input volume.
    """

    name = "league_ingest_windows"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = fields(
            window_start=TIMESTAMP_NTZ,
            league_id=LONG,
            row_count=LONG,
            finished_rows=LONG,
            last_ingested_at=TIMESTAMP_NTZ,
        )
        key_columns = ["window_start", "league_id"]
        self.table = KeyedTable(
            self.folder, schema, key_columns, partition_by_year("window_start")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        windows_df = stream_df.groupBy(
            F.window("ingested_at", "7 days", "1 day"), "league_id"
        ).agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if(match_status = '{FINISHED}') AS finished_rows"),
            F.expr("max(ingested_at) AS last_ingested_at"),
        )
        return windows_df.selectExpr(
            "window.start AS window_start", "* EXCEPT (window)"
        )


def extract_load_timestamps(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the `LoadRuns` input: each raw row's table name, ingestion timestamp and `lacks_id` flag."""
    return union_with_source(
        {
            name: df.selectExpr(
                "ingested_at", f"{RAW_TABLES[name].key[0]} IS NULL AS lacks_id"
            )
            for name, df in raw_tables.items()
        }
    )


class LoadRuns(AggregationJob):
    """Sessionizes `extract_load_timestamps` into load runs: a gap longer than `GAP` starts a new run.

    Rows in one tumbling window of that length always belong to the same run, so the stream only
    aggregates those windows, which late rows update in place. The view merges the windows into runs.
    Each table has at most 48 windows per day, regardless of input volume.
    """

    name = "load_runs"

    GAP = "30 minutes"

    view = f"""
        WITH spans AS (
            SELECT *, started_at - lag(ended_at) OVER (PARTITION BY table_name ORDER BY span)
                      > INTERVAL {GAP} AS starts_run
            FROM {{rows}}
        ), numbered AS (
            SELECT *, count_if(starts_run) OVER (PARTITION BY table_name ORDER BY span) AS run
            FROM spans
        )
        SELECT table_name, min(started_at) AS started_at, max(ended_at) AS ended_at,
               sum(row_count) AS row_count, sum(null_id_rows) AS null_id_rows
        FROM numbered GROUP BY table_name, run
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = fields(
            table_name=STRING,
            span=TIMESTAMP_NTZ,
            started_at=TIMESTAMP_NTZ,
            ended_at=TIMESTAMP_NTZ,
            row_count=LONG,
            null_id_rows=LONG,
        )
        self.table = KeyedTable(
            self.folder, schema, ["table_name", "span"], partition_by_year("span")
        )

    def source(self, max_batch_bytes: int | None = None) -> DataFrame:
        streams = {
            name: read_raw_stream(self.warehouse, name, max_batch_bytes)
            for name in RAW_TABLES
        }
        return extract_load_timestamps(streams)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        windows_df = stream_df.groupBy(
            "table_name", F.window("ingested_at", self.GAP)
        ).agg(
            F.expr("min(ingested_at) AS started_at"),
            F.expr("max(ingested_at) AS ended_at"),
            F.expr("count(*) AS row_count"),
            F.expr("count_if(lacks_id) AS null_id_rows"),
        )
        return windows_df.selectExpr("window.start AS span", "* EXCEPT (window)")
