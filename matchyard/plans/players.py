"""Backfill the player columns that tournament responses leave null.

The player feed has one row per fetch and lineup player: `tournament_id`, `team_id`, `player_id`,
`player_name`, `player_role` and `ingested_at`. Rows from the same fetch share an `ingested_at`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.operators.joins import anti_join, lookup_join
from matchyard.operators.versions import latest_per_key
from matchyard.plans.build import build_models
from matchyard.plans.warehouse import Warehouse
from matchyard.runtime import run_concurrently, spool
from matchyard.schemas import ROSTERS

TEAM_FACT = "fact_tournament_team_participation"
PLAYER_FACT = "fact_tournament_player_participation"
UNLISTED_PLAYERS_TABLE = "players_of_unlisted_teams"

PLAYER_COLUMNS = ("player_id", "player_name", "player_role")


def get_current_lineups(feed_df: DataFrame) -> DataFrame:
    """Return the deduplicated players from the latest fetch for each tournament and team.

    Players absent from that fetch have left the lineup, even if the fetch is a single row with a
    null player. Rows with a null tournament ID, team ID or ingestion timestamp are ignored.
    """
    fetch_key = [*ROSTERS.key, "ingested_at"]
    player_key = [*ROSTERS.key, "player_id"]
    valid_df = feed_df.dropna(subset=fetch_key)
    latest_fetch_df = valid_df.groupBy(*ROSTERS.key).agg(
        F.max("ingested_at").alias("ingested_at")
    )
    players_df = valid_df.filter("player_id IS NOT NULL")
    deduped_df = latest_per_key(
        players_df, player_key, ["ingested_at", "player_name", "player_role"]
    )
    return lookup_join(deduped_df, latest_fetch_df, fetch_key, "inner").select(
        *ROSTERS.key, *PLAYER_COLUMNS
    )


def build_player_participation(
    participation_df: DataFrame, lineups_df: DataFrame
) -> DataFrame:
    """Expand team participation to player grain. Teams without a lineup keep their original row."""
    matched_df = lookup_join(
        lineups_df, participation_df.drop(*PLAYER_COLUMNS), ROSTERS.key, "inner"
    )
    unmatched_df = anti_join(
        participation_df, lineups_df.select(*ROSTERS.key).distinct(), ROSTERS.key
    )
    return unmatched_df.unionByName(matched_df)


def backfill_players(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Publish and return participation at player grain without modifying the raw rosters.

    Players whose team was never listed for the tournament are written to a separate table.
    """
    job_results = run_concurrently(
        warehouse.spark,
        {
            "teams": partial(build_models, warehouse, [TEAM_FACT]),
            "lineups": partial(spool, get_current_lineups(feed_df)),
        },
    )
    participation_df = warehouse.read(TEAM_FACT)
    lineups_df = job_results["lineups"]
    tables = {
        PLAYER_FACT: build_player_participation(participation_df, lineups_df),
        UNLISTED_PLAYERS_TABLE: anti_join(lineups_df, participation_df, ROSTERS.key),
    }
    return warehouse.publish_all(tables)[PLAYER_FACT]
