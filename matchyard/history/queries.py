"""Historical queries over the raw tables in a data folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchyard.analytics.results import OPPONENT_COLUMNS
from matchyard.history import careers, compaction, periods, rosters, snapshots
from matchyard.plans.warehouse import Warehouse
from matchyard.schemas import MATCHES, ROSTERS, TEAMS
from matchyard.sources.tables import read_current, read_table


def matches_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Return a snapshot of the matches ingested strictly before `as_of`."""
    return snapshots.snapshot(read_table(spark, data_dir, MATCHES.name), MATCHES, as_of)


def match_change_feed(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 6, 1),
    end: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Return matches inserted or updated between two timestamps, with the changed columns."""
    return snapshots.diff_match_snapshots(
        read_table(spark, data_dir, MATCHES.name), start, end
    )


def raw_matches_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the match history into a new table, collapsing consecutive duplicates."""
    return compaction.compact(Warehouse.scratch(spark, data_dir), MATCHES)


def dim_teams_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 team dimension, with a validity period for each version."""
    versions = periods.build_team_scd2(read_table(spark, data_dir, TEAMS.name))
    return Warehouse.scratch(spark).publish("dim_teams_history", versions)


def team_as_of_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match participant's name, acronym and location as of the scheduled start."""
    matches = read_current(
        spark, data_dir, MATCHES, ["scheduled_at", *OPPONENT_COLUMNS]
    )
    return periods.join_teams_as_of_match(
        matches, read_table(spark, data_dir, TEAMS.name)
    )


def withdrawn_participations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams still in the participation fact table that their tournament no longer lists."""
    return rosters.find_withdrawals(read_table(spark, data_dir, ROSTERS.name))


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's career as consecutive team stints."""
    return careers.build_team_stints(read_table(spark, data_dir, "roster_players"))
