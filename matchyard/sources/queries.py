"""Queries over the landed API responses in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchyard.plans.loading import quarantine
from matchyard.plans.warehouse import Warehouse
from matchyard.runtime import checkpoint, repartition_small_scan
from matchyard.sources import inspection
from matchyard.sources.records import OK
from matchyard.sources.tables import read_responses


def _read_repartitioned_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_responses(spark, data_dir), "response_id")


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a verdict for each response, and quarantine invalid responses with their body."""
    verdicts_df = checkpoint(
        inspection.get_response_verdicts(_read_repartitioned_responses(spark, data_dir))
    )
    quarantine(Warehouse.scratch(spark), verdicts_df.filter(F.col("verdict") != OK))
    return verdicts_df.drop("body")


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the load outcome and added row count for each response and target raw table."""
    return inspection.preview_load_outcomes(
        _read_repartitioned_responses(spark, data_dir)
    ).drop("reason")


def record_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test that each entity has records and that every record has an id and a name."""
    return inspection.check_record_shapes(
        _read_repartitioned_responses(spark, data_dir)
    )


def nested_lookup_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each match record's league and game: 'unknown' if missing, null if explicitly null."""
    paths = {"league_name": ("league", "name"), "videogame_name": ("videogame", "name")}
    return inspection.extract_path_values(
        _read_repartitioned_responses(spark, data_dir), "matches", paths, "unknown"
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each entity's fields and JSON types, with their frequency and first and last seen times."""
    return inspection.profile_field_drift(
        _read_repartitioned_responses(spark, data_dir)
    )
