"""Team membership history for each player."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.operators.timeline import Timeline

_OBSERVATION_COLUMNS = ["player_id", "ingested_at", "team_id"]


def build_team_stints(roster_players: DataFrame) -> DataFrame:
    """Group a player's consecutive observations with the same team into stints, numbered from 1.

    Observations are ordered by `ingested_at`, then `team_id`. Returning to a former team starts a
    new stint. Rows with a null `player_id`, `team_id` or `ingested_at` are ignored.
    """
    observations = roster_players.dropna(subset=_OBSERVATION_COLUMNS).select(
        *_OBSERVATION_COLUMNS, "tournament_id"
    )
    timeline = Timeline.of(
        observations,
        _OBSERVATION_COLUMNS[:1],
        _OBSERVATION_COLUMNS[1:],
        lambda df: df.distinct(),
    )
    stints = (
        timeline.lag("team_before", "team_id")
        .running_totals(stint_number="int(NOT team_before <=> team_id)")
        .aggregate(
            ["player_id", "stint_number", "team_id"],
            F.expr("max(nullif(team_before, team_id)) AS previous_team_id"),
            F.expr("min(ingested_at) AS first_seen_at"),
            F.expr("max(ingested_at) AS last_seen_at"),
            F.expr("count(DISTINCT tournament_id) AS tournaments"),
        )
    )
    return stints.withColumn("stint_number", F.col("stint_number").cast("int"))
