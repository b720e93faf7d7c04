"""Warehouse jobs exposed as queries over a data directory.

Each job runs in a scratch warehouse in the shared folder and returns the data it wrote there. The
data directory is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchyard.operators.assertions import count_rows
from matchyard.operators.numbering import asc_nulls_last, assign_chunks
from matchyard.operators.versions import label_changes, latest_per_key
from matchyard.plans import marts
from matchyard.plans.build import (
    build_models,
    build_data_dictionary,
    record_build_report,
)
from matchyard.plans.daily import run_daily
from matchyard.plans.loading import (
    load_all,
    load_flat_batches,
    load_responses,
    get_rejected_responses,
)
from matchyard.plans.models import CORE_MODELS
from matchyard.plans.players import backfill_players
from matchyard.plans.refresh import MART, SOURCES, ActivityMart
from matchyard.plans.warehouse import Warehouse
from matchyard.runtime import create_local_df
from matchyard.schemas import (
    LEAGUES,
    MATCHES,
    RAW_TABLES,
    ROSTERS,
    TEAMS,
    TOURNAMENTS,
    RawTable,
)
from matchyard.sources.tables import read_current, read_responses, read_table


def _build_and_read_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, data_dir)
    build_models(warehouse, [model_name])
    return warehouse.read(model_name)


def _load_raw_table(spark: SparkSession, data_dir: str, table: RawTable) -> DataFrame:
    responses_df = read_responses(spark, data_dir)
    return load_responses(Warehouse.scratch(spark), table.name, responses_df).appended()


def load_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed league responses and return the rows appended to the raw table."""
    return _load_raw_table(spark, data_dir, LEAGUES)


def load_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed tournament responses and return the appended rows, league and game flattened."""
    return _load_raw_table(spark, data_dir, TOURNAMENTS)


def load_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed team responses and return the rows appended to the raw table."""
    return _load_raw_table(spark, data_dir, TEAMS)


def load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed match responses and return the appended rows, each with two opponent slots."""
    return _load_raw_table(spark, data_dir, MATCHES)


def load_tournament_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed tournament responses and return the appended roster rows, one per listed team."""
    return _load_raw_table(spark, data_dir, ROSTERS)


def conform_team_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flat, string-typed team records and return the appended rows.

    A single invalid value rejects its entire batch.
    """
    batches_df = read_table(spark, data_dir, "flat_team_batches")
    return load_flat_batches(
        Warehouse.scratch(spark), TEAMS.name, batches_df
    ).appended()


def teams_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw team table after a load: history and new rows, including duplicates."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_responses(warehouse, TEAMS.name, read_responses(spark, data_dir))
    return warehouse.read(TEAMS.name)


def load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses rejected by the five loads, with target table and rejection reason."""
    warehouse = Warehouse.scratch(spark)
    load_all(warehouse, read_responses(spark, data_dir))
    return get_rejected_responses(warehouse).drop("body")


def load_chunk_numbering(
    spark: SparkSession, data_dir: str, chunk_size: int = 50
) -> DataFrame:
    """Split the raw match history into consecutive chunks of `chunk_size` rows, in load order."""
    history_df = read_table(spark, data_dir, MATCHES.name).select(
        "match_id", "ingested_at"
    )
    return assign_chunks(
        history_df, asc_nulls_last("ingested_at", "match_id"), chunk_size
    )


def stg_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of the most recently ingested record for each league."""
    return _build_and_read_model(spark, data_dir, "stg_leagues")


def stg_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of the most recently ingested record for each tournament."""
    return _build_and_read_model(spark, data_dir, "stg_tournaments")


def stg_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of the most recently ingested record for each team."""
    return _build_and_read_model(spark, data_dir, "stg_teams")


def stg_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of the most recently ingested record for each match."""
    return _build_and_read_model(spark, data_dir, "stg_matches")


def stg_tournament_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of the most recently ingested record for each tournament-team pair."""
    return _build_and_read_model(spark, data_dir, "stg_tournament_rosters")


def dim_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension table of current league records."""
    return _build_and_read_model(spark, data_dir, "dim_leagues")


def dim_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension table of current tournament records."""
    return _build_and_read_model(spark, data_dir, "dim_tournaments")


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension table of current team records."""
    return _build_and_read_model(spark, data_dir, "dim_teams")


def fact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of current match records, with schedule, opponents and outcome."""
    return _build_and_read_model(spark, data_dir, "fact_matches")


def fact_tournament_team_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of every team ever listed for each tournament."""
    return _build_and_read_model(spark, data_dir, "fact_tournament_team_participation")


def int_match_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the intermediate view with one row per match and participant, flagging winners."""
    return _build_and_read_model(spark, data_dir, "int_match_opponents")


def mart_team_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of results per team and match, with current team acronym and location."""
    return _build_and_read_model(spark, data_dir, "mart_team_match_results")


def mart_tournament_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of tournaments with their team counts and match counts by status."""
    return _build_and_read_model(spark, data_dir, "mart_tournament_activity")


def tournament_team_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct teams per tournament ID, including IDs missing from the dimension."""
    return marts.team_counts(read_table(spark, data_dir, ROSTERS.name))


def tournament_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, finished and upcoming matches per tournament ID.

    Includes IDs missing from the dimension.
    """
    return marts.match_counts(
        read_current(spark, data_dir, MATCHES, marts.COUNTED_MATCH_COLUMNS)
    )


def latest_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest event by applying staging deduplication to a generic event log."""
    events_df = read_table(spark, data_dir, "events")
    return latest_per_key(
        events_df, ["user_id"], ["ts", "event_id", "event_type", "value", "props"]
    )


def selective_model_run(
    spark: SparkSession,
    data_dir: str,
    models: tuple[str, ...] = ("mart_team_match_results",),
) -> DataFrame:
    """Build only `models` and their upstream dependencies, returning one row per built model."""
    warehouse = Warehouse.scratch(spark, data_dir)
    report_df = record_build_report(warehouse, build_models(warehouse, models))
    return report_df.select("model", "depth", "row_count")


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models, rebuild them in place, and return the final build report."""
    warehouse = Warehouse.scratch(spark, data_dir)
    build_models(warehouse)
    report_df = record_build_report(warehouse, build_models(warehouse))
    return report_df.select("model", "materialization", "row_count", "has_rows")


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five raw tables, then build and test the staging, dimension and fact models.

    Returns one summary row per table.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    return run_daily(warehouse, read_responses(spark, data_dir), CORE_MODELS).summary


def responses_to_team_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new matches and teams to the history and publish the team results mart."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_all(warehouse, read_responses(spark, data_dir), [MATCHES.name, TEAMS.name])
    build_models(warehouse, ["mart_team_match_results"])
    return warehouse.read("mart_team_match_results")


def tournament_activity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the activity mart from landed responses and return each row with its change type."""
    warehouse = Warehouse.scratch(spark, data_dir)
    mart = ActivityMart(warehouse)
    mart.refresh()
    before_df = mart.read()
    load_all(
        warehouse, read_responses(spark, data_dir), [table.name for table in SOURCES]
    )
    for _ in ("refresh", "repeat"):
        ActivityMart(warehouse).refresh()
    return label_changes(before_df, warehouse.read(MART), TOURNAMENTS.key)


def selective_load_run(
    spark: SparkSession,
    data_dir: str,
    initial_tables: tuple[str, ...] = (ROSTERS.name,),
) -> DataFrame:
    """Load only `initial_tables`, then all five, returning one row per run and raw table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    report_rows = []
    for run_number, requested_tables in enumerate(
        (initial_tables, tuple(RAW_TABLES)), start=1
    ):
        loads = load_all(warehouse, read_responses(spark, data_dir), requested_tables)
        row_counts_df = count_rows({name: warehouse.read(name) for name in RAW_TABLES})
        for name, row_count in row_counts_df.collect():
            load_counts = (
                (loads[name].rows, loads[name].rejected) if name in loads else (0, 0)
            )
            report_rows.append(
                (run_number, name, name in loads, *load_counts, row_count)
            )
    schema = """run_number int, table_name string, requested boolean, rows_added bigint,
                responses_rejected bigint, row_count bigint"""
    return create_local_df(spark, report_rows, schema)


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and list their columns with the descriptions stored in the catalog."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return build_data_dictionary(warehouse, build_models(warehouse))


def roster_player_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill participation at player grain from each team's latest lineup in the player feed."""
    feed_df = read_table(spark, data_dir, "roster_players")
    return backfill_players(Warehouse.scratch(spark, data_dir), feed_df)
