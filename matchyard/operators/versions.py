"""Operators for deduplicating and comparing record versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchyard.operators.joins import lookup_join
from matchyard.operators.reshape import union_with_source
from matchyard.schemas import RawTable

_RANK = "_version_rank"


def _rank_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    partition_sql = ", ".join(f"`{key}`" for key in keys)
    order_sql = ", ".join(f"`{column}` DESC NULLS FIRST" for column in order_by)
    return f"row_number() OVER (PARTITION BY {partition_sql} ORDER BY {order_sql}) AS {_RANK}"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ranked by `order_by` descending with nulls first.

    Null keys are grouped like any other value. Spark also applies the rank limit before the
    shuffle, so each task emits at most one row per key regardless of the number of versions.
    """
    return (
        df.selectExpr("*", _rank_sql(keys, order_by)).filter(f"{_RANK} = 1").drop(_RANK)
    )


def latest_per_key_sql(
    source: str, keys: Sequence[str], order_by: Sequence[str]
) -> str:
    """Return the SQL equivalent of `latest_per_key` for a view over a catalog table."""
    ranked_sql = f"SELECT *, {_rank_sql(keys, order_by)} FROM {source}"
    return f"SELECT * EXCEPT ({_RANK}) FROM ({ranked_sql}) WHERE {_RANK} = 1"


def current_rows(
    history: DataFrame, table: RawTable, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest version of each raw record, with its key and `columns` (default: all)."""
    if columns is not None and set(columns) <= set(table.key):
        return history.select(*table.key).distinct()
    latest = latest_per_key(history, table.key, table.version_order(columns))
    return (
        latest
        if columns is None
        else latest.select(*dict.fromkeys([*table.key, *columns]))
    )


def last_row_per_stamp(
    history: DataFrame, table: RawTable, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key and `ingested_at`, dropping rows where either is null."""
    keys = [*table.key, "ingested_at"]
    latest = latest_per_key(
        history.dropna(subset=keys), keys, table.version_order(columns)[1:]
    )
    return latest.select(*keys, *columns)


def version_sort_key(order_by: Sequence[str]) -> Column:
    """Return a sort key matching the `latest_per_key` ordering, for use with `max` and `max_by`."""
    return F.expr(
        f"struct({', '.join(f'`{name}` IS NULL, `{name}`' for name in order_by)})"
    )


def differing_columns(old: str, new: str, columns: Sequence[str]) -> Column:
    """Return the names of `columns` that differ between two structs, using null-safe equality."""
    exprs = [
        f"IF({old}.`{name}` <=> {new}.`{name}`, NULL, '{name}')" for name in columns
    ]
    return F.expr(f"array_compact(array({', '.join(exprs)}))")


def distinct_new_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return distinct rows not in `existing`. Unlike EXCEPT, deduplicates before the shuffle."""
    combined = union_with_source({"new": df, "seen": existing}, "_from")
    flagged = combined.groupBy(*df.columns).agg(
        F.expr("any(_from = 'seen') AS _is_seen")
    )
    return flagged.filter("NOT _is_seen").drop("_is_seen")


def label_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a `change` column to `after`: 'inserted', 'updated' or 'kept' relative to `before`."""
    previous = before.select(*keys, F.struct(*after.columns).alias("_before"))
    change_type = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(F.col("_before") == F.struct(*after.columns), "kept")
        .otherwise("updated")
    )
    joined = lookup_join(after, previous, keys, nulls_match=True)
    return joined.select(*after.columns, change_type.alias("change"))
