"""Compaction of raw history by collapsing consecutive duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.operators.timeline import Timeline
from matchyard.plans.warehouse import Warehouse
from matchyard.schemas import RawTable


def _has_key_and_timestamp(table: RawTable) -> str:
    return " AND ".join(
        f"{column} IS NOT NULL" for column in (*table.key, "ingested_at")
    )


def collapse_consecutive_duplicates(history: DataFrame, table: RawTable) -> DataFrame:
    """Collapse each key's consecutive rows with identical content into a single version.

    Reverting to earlier content starts a new version. Rows with a null key or ingestion timestamp
    are excluded; see `get_rows_missing_key_or_timestamp`.
    """
    timeline = Timeline.of(
        history.filter(_has_key_and_timestamp(table)), table.key, table.version_order()
    )
    return timeline.number_runs("version_no", table.content).aggregate(
        [*table.content, "version_no"],
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count("*").alias("sightings"),
    )


def get_rows_missing_key_or_timestamp(history: DataFrame, table: RawTable) -> DataFrame:
    return history.filter(f"NOT ({_has_key_and_timestamp(table)})")


def compact(warehouse: Warehouse, table: RawTable) -> DataFrame:
    """Publish and return `<table>_compacted`, quarantining excluded rows in `<table>_set_aside`.

    Together, the two tables account for every raw row. The raw table is not modified.
    """
    history = warehouse.read(table.name)
    compacted_name = f"{table.name}_compacted"
    quarantine_name = f"{table.name}_set_aside"
    tables = {
        compacted_name: collapse_consecutive_duplicates(history, table),
        quarantine_name: get_rows_missing_key_or_timestamp(history, table),
    }
    return warehouse.publish_all(tables)[compacted_name]
