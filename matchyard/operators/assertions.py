"""Building blocks for data quality checks: unique, not null and not empty."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.operators.reshape import union_with_source, unpivot_slots


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `name` and `row_count` of each table, including empty tables."""
    counts = {
        name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()
    }
    return union_with_source(counts, "name")


def repeated_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `n_records` count, ignoring keys that contain a null."""
    key_counts = (
        rows.dropna(subset=list(key)).groupBy(*key).agg(F.count("*").alias("n_records"))
    )
    return key_counts.filter(F.col("n_records") > 1)


def find_null_violations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, with the null column in `column_name`."""
    null_checks = [
        {"column_name": f"IF(`{column}` IS NULL, '{column}', NULL)"}
        for column in columns
    ]
    return unpivot_slots(rows, rows.columns, null_checks, required="column_name")


def key_health(
    rows: DataFrame, key: Sequence[str], not_null: Sequence[str] = ()
) -> DataFrame:
    """Compute a one-row summary of a table's data quality checks in a single pass.

    The columns are `row_count`; `null_key_rows`, the rows with a null in `key`; `repeated_keys`,
    the duplicate non-null keys; and `nulls`, a map from each `not_null` column to its null count.
    """
    key_counts = rows.groupBy(*key).agg(
        F.expr("count(*) AS _rows"),
        *[
            F.expr(f"count_if(`{name}` IS NULL) AS `_nulls_{name}`")
            for name in not_null
        ],
    )
    has_null_key = " OR ".join(["false", *(f"`{name}` IS NULL" for name in key)])
    null_counts_sql = ", ".join(
        f"'{name}', coalesce(sum(`_nulls_{name}`), 0)" for name in not_null
    )
    return key_counts.selectExpr(
        "coalesce(sum(_rows), 0) AS row_count",
        f"coalesce(sum(_rows) FILTER (WHERE {has_null_key}), 0) AS null_key_rows",
        f"count_if(_rows > 1 AND NOT ({has_null_key})) AS repeated_keys",
        f"CAST(map({null_counts_sql}) AS map<string, bigint>) AS nulls",
    )
