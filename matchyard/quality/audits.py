"""Audits of the raw tables as stored, including duplicates and older record versions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchyard.functions.times import truncate_to_day
from matchyard.operators.assertions import repeated_keys
from matchyard.operators.reshape import union_with_source, union_all
from matchyard.runtime import create_local_df
from matchyard.schemas import RAW_TABLES


def find_duplicate_ids(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate IDs in each raw table that has a single-column key."""
    keys_by_table = {name: RAW_TABLES[name].key for name in raw_tables}
    return union_with_source(
        {
            name: repeated_keys(raw_tables[name], key).toDF("record_id", "n_records")
            for name, key in keys_by_table.items()
            if len(key) == 1
        }
    )


def count_rows_per_day(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per raw table and ingestion date. A null `ingested_at` yields a null date."""
    ingest_date = truncate_to_day("ingested_at").alias("ingest_date")
    dates_df = union_with_source(
        {name: df.select(ingest_date) for name, df in raw_tables.items()}
    )
    return dates_df.groupBy("table_name", "ingest_date").agg(
        F.count("*").alias("row_count")
    )


def summarize_daily_loads(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct IDs, new IDs and days since the prior load per table and ingestion date.

    Both windows run over daily aggregates, so their partition sizes are bounded by the number of
    days rather than by data volume.
    """
    id_columns = ["id", "second_id"]
    ids_df = union_with_source(
        {name: _ids_by_day(df, name) for name, df in raw_tables.items()}
    )
    first_seen_date = F.min("ingest_date").over(
        Window.partitionBy("table_name", *id_columns)
    )
    date_window = Window.partitionBy("table_name").orderBy("ingest_date")
    previous_date = F.lag("ingest_date").over(date_window)
    return (
        ids_df.groupBy("table_name", *id_columns, "ingest_date")
        .count()
        .withColumn("is_first", F.col("ingest_date") == first_seen_date)
        .groupBy("table_name", "ingest_date")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(id IS NULL, count, 0)) AS null_id_rows"),
            F.expr("count(id) AS distinct_ids"),
            F.expr("count_if(id IS NOT NULL AND is_first) AS new_ids"),
        )
        .withColumn("days_since_previous", F.datediff("ingest_date", previous_date))
    )


def _ids_by_day(df: DataFrame, table_name: str) -> DataFrame:
    """Select each row's ingestion date and its key as `id` and `second_id`.

    `id` is null if any key column is null.
    """
    first_key, second_key = (*RAW_TABLES[table_name].key, "0L")[:2]
    return df.filter("ingested_at IS NOT NULL").select(
        F.expr(f"IF({second_key} IS NULL, NULL, {first_key}) AS id"),
        F.expr(f"{second_key} AS second_id"),
        truncate_to_day("ingested_at").alias("ingest_date"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and maximum string length for every column.

    Columns of the same data type share one aggregation, and partial aggregation combines equal
    values before the shuffle. Each column is read only once.
    """
    columns = [(name, *column) for name, df in tables.items() for column in df.dtypes]
    dfs_by_type = defaultdict(list)
    for index, (name, column, dtype) in enumerate(columns):
        dfs_by_type[dtype].append(
            tables[name].selectExpr(f"{index} AS number", f"`{column}` AS value")
        )
    stats_df = union_all(
        _compute_column_stats(union_all(dfs), dtype)
        for dtype, dfs in dfs_by_type.items()
    )
    column_names_df = create_local_df(
        stats_df.sparkSession,
        [(index, name, column) for index, (name, column, _) in enumerate(columns)],
        "number int, table_name string, column_name string",
    )
    profile_df = column_names_df.join(stats_df, "number", "left").drop("number")
    return profile_df.fillna(0, subset=["row_count", "null_count", "distinct_count"])


def _compute_column_stats(values_df: DataFrame, dtype: str) -> DataFrame:
    max_length_sql = "max(length(value))" if dtype == "string" else "int(NULL)"
    return (
        values_df.groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr(f"{max_length_sql} AS max_length"),
        )
    )
