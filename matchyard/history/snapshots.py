"""Point-in-time snapshots of raw tables and diffs between them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.functions.times import timestamp_ntz_literal
from matchyard.operators.versions import current_rows, differing_columns
from matchyard.schemas import MATCHES, RawTable


def snapshot(history: DataFrame, table: RawTable, as_of: datetime) -> DataFrame:
    """Return the latest row per key among those ingested strictly before `as_of`."""
    return current_rows(
        history.filter(F.col("ingested_at") < timestamp_ntz_literal(as_of)), table
    )


def diff_snapshots(
    history: DataFrame, table: RawTable, start: datetime, end: datetime
) -> DataFrame:
    """Return the `old` and `new` content of each record that differs between two snapshots.

    Rows with a null key are ignored. `change` is 'inserted' or 'updated', and updates list their
    `changed_columns`. A record can differ only if it was ingested between `start` and `end`, so
    each row is read for only one side of the join.
    """
    if end < start:
        raise ValueError(f"the later moment, {end}, is before the earlier one, {start}")
    keyed_rows = history.dropna(subset=list(table.key))
    rows_since_start = keyed_rows.filter(
        F.col("ingested_at") >= timestamp_ntz_literal(start)
    )
    content = F.struct(*table.content)
    old = snapshot(keyed_rows, table, start).select(*table.key, content.alias("old"))
    new = snapshot(rows_since_start, table, end).select(
        *table.key, content.alias("new")
    )
    is_insert = F.col("old").isNull()
    changed_columns = F.concat_ws(",", differing_columns("old", "new", table.content))
    return (
        new.join(old, list(table.key), "left")
        .filter("NOT old <=> new")
        .withColumn("change", F.when(is_insert, "inserted").otherwise("updated"))
        .withColumn("changed_columns", F.when(~is_insert, changed_columns))
    )


def diff_match_snapshots(
    matches: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Apply `diff_snapshots` to matches, returning the old and new status and winner."""
    return diff_snapshots(matches, MATCHES, start, end).selectExpr(
        "match_id",
        "change",
        "changed_columns",
        "old.match_status AS old_status",
        "new.match_status AS new_status",
        "old.winner_id AS old_winner_id",
        "new.winner_id AS new_winner_id",
    )
