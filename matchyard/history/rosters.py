"""Change detection across tournament roster snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.operators.joins import lookup_join
from matchyard.operators.timeline import Timeline


def find_withdrawals(rosters: DataFrame) -> DataFrame:
    """Return previously listed teams that are missing from a tournament's latest roster.

    The source has no withdrawal event; it just stops listing the team. Each ingestion timestamp
    of a tournament is one roster snapshot, and a team counts as withdrawn if another snapshot
    follows the last one that includes it.
    """
    valid_rosters = rosters.dropna(subset=["tournament_id", "ingested_at"])
    snapshots = valid_rosters.selectExpr(
        "tournament_id", "ingested_at AS last_listed_at"
    ).distinct()
    superseded = (
        Timeline.of(snapshots, ["tournament_id"], ["last_listed_at"])
        .lag("missing_since", "last_listed_at", -1)
        .rows()
        .filter("missing_since IS NOT NULL")
    )
    listing_periods = (
        valid_rosters.filter("team_id IS NOT NULL")
        .groupBy("tournament_id", "team_id")
        .agg(
            F.min("ingested_at").alias("first_listed_at"),
            F.max("ingested_at").alias("last_listed_at"),
            F.count_distinct("ingested_at").alias("times_listed"),
        )
    )
    return lookup_join(
        listing_periods, superseded, ["tournament_id", "last_listed_at"], "inner"
    ).select(
        "tournament_id",
        "team_id",
        "first_listed_at",
        "last_listed_at",
        "missing_since",
        "times_listed",
    )
