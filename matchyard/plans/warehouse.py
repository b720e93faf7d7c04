"""Storage layout and catalog registration for warehouse tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchyard.functions.times import timestamp_ntz_literal
from matchyard.runtime import scratch_folder, run_concurrently
from matchyard.schemas import RAW_TABLES
from matchyard.sinks.folders import Folder
from matchyard.sinks.tables import (
    AppendOnlyTable,
    SnapshotTable,
    sql_string,
    get_stored_schema,
    list_superseded_folders,
)
from matchyard.sources.tables import table_path

RAW = "raw"
ANALYTICS = "analytics"
AUDIT = "audit"

_SETTINGS_FILE = "warehouse.json"
_STREAMS_FOLDER = "streams"


class Warehouse:
    """Manages three schemas under one root: `<name>_raw`, `<name>_analytics` and `<name>_audit`.

    The files are the source of truth and the catalog only references them, so a warehouse can be
    reopened without a metastore. Missing objects are created and existing ones are preserved.
    If `history_dir` is given on creation, its raw tables provide the warehouse's initial raw rows.
    They are read in place and never copied or modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "matchyard",
        history_dir: str | None = None,
    ):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"a warehouse name is a lower-case identifier, not {name!r}"
            )
        self.spark = spark
        self.name = name
        self.root = Folder(spark, root)
        self.history_dir = self._remember_history(history_dir)
        self._growing: dict[str, AppendOnlyTable] = {}
        for layer in (RAW, ANALYTICS, AUDIT):
            self._create_schema(layer)

    @classmethod
    def scratch(cls, spark: SparkSession, history_dir: str | None = None) -> Warehouse:
        """Create a temporary warehouse in the shared folder for the lifetime of the application."""
        name = f"scratch_{uuid.uuid4().hex[:12]}"
        return cls(spark, scratch_folder(spark, "warehouse").path, name, history_dir)

    def qualified(self, name: str) -> str:
        """Return the schema-qualified name of a raw table or model."""
        return f"{self.name}_{RAW if name in RAW_TABLES else ANALYTICS}.{name}"

    def read(self, name: str) -> DataFrame:
        """Read a raw table or a previously built model."""
        if name in RAW_TABLES:
            return self.raw(name).read()
        return self.spark.table(self.qualified(name))

    def raw(self, name: str) -> AppendOnlyTable:
        return self._append_only(RAW, name, RAW_TABLES[name].schema)

    def audit(self, name: str, schema: StructType) -> AppendOnlyTable:
        """Get or create an audit table for logging warehouse operations."""
        return self._append_only(AUDIT, name, schema)

    def attach_logs(self) -> None:
        """Register the raw tables and existing audit tables in this session's catalog."""
        for name in RAW_TABLES:
            self.raw(name)
        for name in (self.root / AUDIT).names("*"):
            if schema := get_stored_schema(self.root / AUDIT / name):
                self.audit(name, schema)

    def record(self, name: str, report_df: DataFrame) -> DataFrame:
        """Append a report to an audit table with a UTC timestamp and read the new rows back."""
        if report_df.isLocal():
            report_df = report_df.coalesce(1)
        timestamped_df = report_df.withColumn(
            "recorded_at", timestamp_ntz_literal(datetime.now(UTC))
        )
        table = self.audit(name, timestamped_df.schema.toNullable())
        previous_version = table.version
        table.append(timestamped_df, after=previous_version)
        return table.read_appended(previous_version, table.version).drop("recorded_at")

    def snapshot(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.qualified(name), self.folder(name))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an analytics table with `df` and read it back."""
        table = self.snapshot(name)
        table.replace(df)
        return table.read()

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish multiple tables concurrently."""
        jobs = {name: partial(self.publish, name, df) for name, df in tables.items()}
        return run_concurrently(self.spark, jobs)

    def stream_folder(self, name: str) -> Folder:
        """Return the folder for a stream's checkpoint and state tables."""
        return self.root / _STREAMS_FOLDER / name

    def folder(self, name: str) -> Folder:
        """Return the storage folder of an analytics table."""
        return self.root / ANALYTICS / name

    def superseded(self, versions_to_keep: int) -> list[Folder]:
        """List folders that can be deleted while retaining each table's last `versions_to_keep`."""
        table_dirs = [self.folder(name) for name in (self.root / ANALYTICS).names("*")]
        for stream_dir in map(
            self.stream_folder, (self.root / _STREAMS_FOLDER).names("*")
        ):
            table_dirs += [stream_dir / name for name in stream_dir.names("*")]
        return [
            folder
            for table_dir in table_dirs
            for folder in list_superseded_folders(table_dir, versions_to_keep)
        ]

    def _append_only(
        self, layer: str, name: str, schema: StructType
    ) -> AppendOnlyTable:
        qualified_name = f"{self.name}_{layer}.{name}"
        if qualified_name not in self._growing:
            history_folder = self._history_of(name) if layer == RAW else None
            table = AppendOnlyTable(
                qualified_name, self.root / layer / name, schema, history_folder
            )
            table.create()
            self._growing[qualified_name] = table
        return self._growing[qualified_name]

    def _history_of(self, name: str) -> Folder | None:
        history_folder = self.history_dir and Folder(
            self.spark, table_path(self.history_dir, name)
        )
        return history_folder if history_folder and history_folder.exists() else None

    def _remember_history(self, history_dir: str | None) -> str | None:
        history_folder = history_dir and Folder(self.spark, history_dir)
        if history_folder and not history_folder.exists():
            raise FileNotFoundError(f"no history at {history_dir}")
        uri = history_folder.uri if history_folder else None
        if not (self.root / _SETTINGS_FILE).exists():
            self.root.write_json(_SETTINGS_FILE, {"history_dir": uri})
            return uri
        stored_uri = self.root.read_json(_SETTINGS_FILE)["history_dir"]
        if uri not in (None, stored_uri):
            raise ValueError(
                f"{self.root.path} was created with history {stored_uri}, not {uri}"
            )
        return stored_uri

    def _create_schema(self, layer: str) -> None:
        schema = f"{self.name}_{layer}"
        location = (self.root / layer).uri
        if not self.spark.catalog.databaseExists(schema):
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {sql_string(location)}"
            )
            return
        registered_location = unquote(
            self.spark.catalog.getDatabase(schema).locationUri
        )
        if Folder(self.spark, registered_location).uri != location:
            raise ValueError(f"schema {schema} belongs to a warehouse in another place")
