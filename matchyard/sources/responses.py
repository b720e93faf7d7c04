"""Validate landed responses by entity, HTTP status and JSON array structure."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchyard.operators.reshape import fan_out
from matchyard.schemas import STRING, fields
from matchyard.sources.records import parse_records, with_parsed

ENTITIES = ("leagues", "tournaments", "teams", "matches")
FIRST_ERROR_STATUS = 400

_MINIMAL_RECORD_SCHEMA = fields(id=STRING)


def validate_responses(
    responses_df: DataFrame,
    record_schema: StructType = _MINIMAL_RECORD_SCHEMA,
    array_limits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Apply `parse_records`, rejecting unsupported entities and HTTP errors without parsing the body."""
    rejection_reason = F.when(
        ~F.col("entity").isin(*ENTITIES), "unsupported_entity"
    ).when(F.col("http_status") >= FIRST_ERROR_STATUS, "http_error")
    body = F.when(rejection_reason.isNull(), F.col("body"))
    parsed_df = parse_records(responses_df, body, record_schema, array_limits)
    return parsed_df.withColumn("verdict", F.coalesce(rejection_reason, "verdict"))


def filter_successful_responses(responses_df: DataFrame, *entities: str) -> DataFrame:
    """Return the responses for `entities` that have a non-error HTTP status."""
    return responses_df.filter(
        F.col("entity").isin(*entities) & (F.col("http_status") < FIRST_ERROR_STATUS)
    )


def explode_json_arrays(responses_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode each JSON array body into one row per `element`, with its zero-based `position`."""
    return fan_out(
        with_parsed(responses_df, F.col("body")),
        keep_columns,
        "parsed.elements",
        "element",
    )
