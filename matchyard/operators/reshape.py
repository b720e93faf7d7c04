"""Union tables, explode arrays and unpivot repeated column groups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

Slot = Mapping[str, str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    tables: Mapping[str, DataFrame], source_column: str = "table_name"
) -> DataFrame:
    """Union `tables`, prepending `source_column` with the name of each row's source table."""
    return union_all(
        df.selectExpr(f"'{name}' AS {source_column}", "*")
        for name, df in tables.items()
    )


def fan_out(
    df: DataFrame, keep_columns: Sequence[str], array_expr: str, output_column: str
) -> DataFrame:
    """Explode `array_expr` into `output_column` and a 0-based `position`. Null arrays yield no rows.

    With a plain explode, Spark adds a filter for empty arrays and pushes it down, which would
    evaluate an expensive array expression twice.
    """
    exploded = df.selectExpr(
        *keep_columns, f"posexplode_outer({array_expr}) AS (position, {output_column})"
    )
    return exploded.filter("position IS NOT NULL")


def _slot_rows_sql(slots: Sequence[Slot]) -> str:
    structs = [
        f"struct({', '.join(f'{expr} AS `{name}`' for name, expr in slot.items())})"
        for slot in slots
    ]
    return f"inline(array({', '.join(structs)}))"


def unpivot_slots(
    df: DataFrame,
    keep_columns: Sequence[str],
    slots: Sequence[Slot],
    required: str | None = None,
) -> DataFrame:
    """Unpivot to one row per input row and slot, dropping rows whose `required` column is null.

    A slot maps output columns to SQL expressions. The input is scanned once, not once per slot.
    """
    unpivoted = df.selectExpr(*keep_columns, _slot_rows_sql(slots))
    return unpivoted.filter(f"`{required}` IS NOT NULL") if required else unpivoted


def unpivot_slots_sql(
    source_table: str, keep_columns: Sequence[str], slots: Sequence[Slot], required: str
) -> str:
    """Build the view SQL equivalent to `unpivot_slots` over a catalog table."""
    unpivot_sql = (
        f"SELECT {', '.join(keep_columns)}, {_slot_rows_sql(slots)} FROM {source_table}"
    )
    return f"SELECT * FROM ({unpivot_sql}) WHERE `{required}` IS NOT NULL"
