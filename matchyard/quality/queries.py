"""Data quality tests, checks and audits, exposed as queries over a data directory's raw tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from matchyard.analytics.results import OPPONENT_COLUMNS
from matchyard.operators.assertions import count_rows
from matchyard.plans.build import build_models
from matchyard.plans.models import CORE_MODELS, DERIVED_MODELS, STAGING_MODELS
from matchyard.plans.warehouse import Warehouse
from matchyard.quality import audits, data_tests, identity, integrity
from matchyard.schemas import MATCHES, ROSTERS, TEAMS, TOURNAMENTS
from matchyard.sources.tables import read_current, read_raw_tables, read_table


def _build_warehouse(
    spark: SparkSession, data_dir: str, models: Iterable[str]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, data_dir)
    build_models(warehouse, models)
    return warehouse


def data_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of every unique and not-null test on staging, dimension and fact models."""
    warehouse = _build_warehouse(spark, data_dir, CORE_MODELS)
    return data_tests.run_data_tests(warehouse, CORE_MODELS).report


def not_null_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging rows that fail a not-null test, with their ingestion timestamps."""
    return data_tests.find_staging_null_failures(
        _build_warehouse(spark, data_dir, STAGING_MODELS)
    )


def mart_grain_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that models without a unique test have exactly one row per grain key."""
    models = ["fact_tournament_team_participation", *DERIVED_MODELS]
    return data_tests.check_grain(_build_warehouse(spark, data_dir, models), models)


def unique_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids in the raw tables, with their row counts."""
    return audits.find_duplicate_ids(read_raw_tables(spark, data_dir))


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw table's row count and whether it is non-empty, as a post-load smoke test."""
    counts = count_rows(read_raw_tables(spark, data_dir))
    return counts.selectExpr(
        "name AS table_name", "row_count", "row_count > 0 AS has_rows"
    )


def daily_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily row, distinct id and new id counts per raw table, and days since the last load."""
    return audits.summarize_daily_loads(read_raw_tables(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: null count, distinct count and maximum string length."""
    return audits.profile_columns(read_raw_tables(spark, data_dir))


def relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league, tournament and team ids that are referenced but were never loaded."""
    return integrity.find_dangling_references(read_raw_tables(spark, data_dir))


def match_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current matches whose opponents, winner, timestamps or league are inconsistent."""
    tournaments = read_current(spark, data_dir, TOURNAMENTS, ["league_id"])
    return integrity.find_match_issues(
        read_current(spark, data_dir, MATCHES), tournaments
    )


def roster_match_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each tournament's roster with the teams that appear in its matches."""
    matches = read_current(
        spark, data_dir, MATCHES, ["tournament_id", *OPPONENT_COLUMNS]
    )
    return integrity.reconcile_rosters_with_matches(
        matches, read_table(spark, data_dir, ROSTERS.name)
    )


def stale_current_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose latest load contains an older version than a previous load."""
    return integrity.find_stale_matches(read_table(spark, data_dir, MATCHES.name))


def duplicate_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams whose name appears under multiple ids, ignoring case and extra whitespace."""
    return identity.find_duplicate_names(
        read_current(spark, data_dir, TEAMS, ["team_name"])
    )


def team_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every team id to its canonical club id, across rebrands and name variants."""
    return identity.resolve_clubs(
        read_table(spark, data_dir, TEAMS.name),
        read_current(spark, data_dir, MATCHES, OPPONENT_COLUMNS),
        read_table(spark, data_dir, ROSTERS.name),
    )
