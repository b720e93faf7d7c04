"""Inspect and profile API responses without loading them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.functions.json_values import (
    is_object,
    json_type,
    member,
    object_to_map,
    get_string_or_default,
)
from matchyard.operators.reshape import union_all
from matchyard.runtime import checkpoint, create_local_df
from matchyard.sources.feeds import (
    FEEDS,
    REJECTED,
    decode,
    compute_outcomes,
    filter_unsupported_responses,
)
from matchyard.sources.records import OK
from matchyard.sources.responses import (
    ENTITIES,
    validate_responses,
    explode_json_arrays,
    filter_successful_responses,
)


def get_response_verdicts(responses_df: DataFrame) -> DataFrame:
    """Return each response's `verdict`, with `record_count` if valid or `body` if invalid."""
    return validate_responses(responses_df).select(
        "response_id",
        "entity",
        "verdict",
        F.array_size("records").cast("bigint").alias("record_count"),
        F.when(F.col("verdict") != OK, F.col("body")).alias("body"),
    )


def preview_load_outcomes(responses_df: DataFrame) -> DataFrame:
    """Return the dry-run load outcome for each response and target raw table."""
    outcome_dfs = [
        compute_outcomes(decode(responses_df, feed), feed).withColumn(
            "table_name", F.lit(name)
        )
        for name, feed in FEEDS.items()
    ]
    unsupported_df = filter_unsupported_responses(responses_df).select(
        "response_id",
        F.lit(REJECTED).alias("outcome"),
        F.lit(0).cast("bigint").alias("rows_loaded"),
        F.lit("unsupported_entity").alias("reason"),
    )
    return union_all([*outcome_dfs, unsupported_df]).select(
        "response_id", "table_name", "outcome", "rows_loaded", "reason"
    )


def check_record_shapes(
    responses_df: DataFrame, required_keys: Sequence[str] = ("id", "name")
) -> DataFrame:
    """Check that each entity has records, and count the records missing each required key."""
    elements_df = explode_json_arrays(
        filter_successful_responses(responses_df, *ENTITIES), "entity"
    )
    counts_df = elements_df.groupBy("entity").agg(
        F.count("*").alias("records"),
        *[
            F.count_if(member(F.col("element"), key).isNull()).alias(f"missing_{key}")
            for key in required_keys
        ],
    )
    entities_df = create_local_df(
        responses_df.sparkSession, [(name,) for name in ENTITIES], "entity string"
    )
    passed = F.col("records") > 0
    for key in required_keys:
        passed &= F.col(f"missing_{key}") == 0
    return (
        entities_df.join(counts_df, "entity", "left")
        .fillna(0)
        .withColumn("passed", passed)
    )


def extract_path_values(
    responses_df: DataFrame,
    entity: str,
    paths: Mapping[str, Sequence[str]],
    default: str | None,
) -> DataFrame:
    """Extract the string at each JSON path from every `entity` record, or `default` if missing."""
    element = F.col("element")
    return explode_json_arrays(
        filter_successful_responses(responses_df, entity), "response_id"
    ).select(
        "response_id",
        "position",
        *[
            get_string_or_default(element, path, default).alias(name)
            for name, path in paths.items()
        ],
    )


def profile_field_drift(responses_df: DataFrame) -> DataFrame:
    """Return frequency and first/last seen times per entity, top-level field and JSON type."""
    elements_df = explode_json_arrays(
        filter_successful_responses(responses_df, *ENTITIES), "entity", "fetched_at"
    )
    exploded_fields = F.posexplode_outer(object_to_map(F.col("element"))).alias(
        "place", "field_name", "value"
    )
    field_stats_df = checkpoint(
        elements_df.filter(is_object(F.col("element")))
        .select("entity", "fetched_at", exploded_fields)
        .groupBy("entity", "field_name", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.expr("count(*) AS records"),
            F.expr("min(fetched_at) AS first_seen_at"),
            F.expr("max(fetched_at) AS last_seen_at"),
            F.expr("count_if(coalesce(place, 0) = 0) AS records_opened"),
        )
    )
    totals_df = field_stats_df.groupBy("entity").agg(
        F.expr("sum(records_opened) AS all_records")
    )
    return (
        field_stats_df.filter("field_name IS NOT NULL")
        .join(F.broadcast(totals_df), "entity")
        .selectExpr(
            "entity",
            "field_name",
            "json_type",
            "records",
            "records / all_records AS share",
            "first_seen_at",
            "last_seen_at",
        )
    )
