"""Conform DataFrames to the columns, column order and types of a target schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matchyard.functions.conversion import is_invalid_cast, try_cast_string
from matchyard.operators.joins import anti_join


def _get_fields_to_cast(df: DataFrame, schema: StructType) -> list[StructField]:
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    return [
        f
        for f in schema
        if f.name in string_columns and not isinstance(f.dataType, StringType)
    ]


def _strict_cast_sql(field: StructField) -> str:
    column = f"`{field.name}`"
    error_sql = f"raise_error('{field.name} is not a {field.dataType.simpleString()}: ' || {column})"
    return f"coalesce({try_cast_string(column, field.dataType)}, IF({column} IS NULL, NULL, {error_sql}))"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to `schema` by name, filling missing columns with null and dropping extra ones.

    A string that cannot be cast fails the job instead of becoming null.
    """
    fields_to_cast = _get_fields_to_cast(df, schema)

    def cast_sql(field: StructField) -> str:
        if field in fields_to_cast:
            return _strict_cast_sql(field)
        source_sql = f"`{field.name}`" if field.name in df.columns else "NULL"
        return f"CAST({source_sql} AS {field.dataType.simpleString()})"

    return df.selectExpr(*(f"{cast_sql(field)} AS `{field.name}`" for field in schema))


def find_invalid_batches(
    df: DataFrame, schema: StructType, batch_column: str
) -> DataFrame:
    """Return one row per batch with a failed string cast, with an example `column_name` and `value`."""
    cast_errors = [
        F.when(
            F.expr(is_invalid_cast(f"`{field.name}`", field.dataType)),
            F.struct(
                F.lit(field.name).alias("column_name"), F.col(field.name).alias("value")
            ),
        )
        for field in _get_fields_to_cast(df, schema)
    ]
    no_error = F.lit(None).cast("struct<column_name: string, value: string>")
    return (
        df.select(batch_column, F.coalesce(*cast_errors, no_error).alias("fault"))
        .filter(F.col("fault").isNotNull())
        .groupBy(batch_column)
        .agg(F.min("fault").alias("fault"))
        .select(batch_column, "fault.*")
    )


def conform_valid_batches(
    df: DataFrame, schema: StructType, batch_column: str, invalid_batches: DataFrame
) -> DataFrame:
    """Drop the rows of `invalid_batches` and apply `conform_to_schema` to the rest."""
    return conform_to_schema(anti_join(df, invalid_batches, [batch_column]), schema)
