"""Readers for a data directory: one Parquet file or directory per table, named `<table>.parquet`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchyard.operators.versions import current_rows
from matchyard.schemas import INPUT_SCHEMAS, RAW_TABLES, RawTable


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in RAW_TABLES}


def read_current(
    spark: SparkSession,
    data_dir: str,
    table: RawTable,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the current rows of a raw table. Pass `columns` to prune the columns that follow them."""
    return current_rows(read_table(spark, data_dir, table.name), table, columns)
