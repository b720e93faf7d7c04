"""Transformations for the intermediate model and the two marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchyard.operators.joins import lookup_join
from matchyard.operators.reshape import union_all, unpivot_slots, unpivot_slots_sql
from matchyard.schemas import FINISHED, TOURNAMENTS, UPCOMING

MATCH_CONTEXT = (
    "match_id",
    "match_status",
    "scheduled_at",
    "begin_at",
    "end_at",
    "tournament_id",
    "tournament_name",
    "league_id",
    "league_name",
    "videogame_name",
)
TEAM_DETAILS = ("team_acronym", "team_location")
TOURNAMENT_COLUMNS = tuple(
    column for column in TOURNAMENTS.content if column != "modified_at"
)
MATCH_COUNTS = ("total_matches", "finished_matches", "upcoming_matches")
ACTIVITY_COUNTS = ("team_count", *MATCH_COUNTS)

# Columns that `match_counts` requires in addition to the match id.
COUNTED_MATCH_COLUMNS = ("match_status", "tournament_id")

_OPPONENT_SLOTS = [
    {
        "team_id": f"opponent_{slot}_id",
        "team_name": f"opponent_{slot}_name",
        "is_winner": f"winner_id <=> opponent_{slot}_id",
    }
    for slot in (1, 2)
]


def match_opponents(matches: DataFrame) -> DataFrame:
    """Unpivot matches to one row per non-null opponent. `is_winner` is never null."""
    return unpivot_slots(matches, MATCH_CONTEXT, _OPPONENT_SLOTS, required="team_id")


def match_opponents_sql(matches: str) -> str:
    return unpivot_slots_sql(
        matches, MATCH_CONTEXT, _OPPONENT_SLOTS, required="team_id"
    )


def team_match_results(opponents: DataFrame, teams: DataFrame) -> DataFrame:
    """Enrich opponents with their current acronym and location, keeping the match-time name."""
    return lookup_join(opponents, teams.select("team_id", *TEAM_DETAILS), ["team_id"])


def team_counts(participation: DataFrame) -> DataFrame:
    """Count the distinct teams ever listed for each tournament."""
    valid = participation.filter(F.col("tournament_id").isNotNull())
    return valid.groupBy("tournament_id").agg(
        F.count_distinct("team_id").alias("team_count")
    )


def match_counts(matches: DataFrame, weight: Column | None = None) -> DataFrame:
    """Count total, finished and upcoming matches per tournament, weighted by `weight` (default: 1).

    `matches` has one row per match, so sums can replace distinct counts, and each task shuffles
    one row per tournament regardless of tournament size.
    """
    weight = F.lit(1) if weight is None else weight

    def count_with_status(status: str) -> Column:
        return F.sum(F.when(F.col("match_status") == status, weight).otherwise(0))

    valid = matches.filter(
        F.col("match_id").isNotNull() & F.col("tournament_id").isNotNull()
    )
    return valid.groupBy("tournament_id").agg(
        F.sum(weight).alias("total_matches"),
        count_with_status(FINISHED).alias("finished_matches"),
        count_with_status(UPCOMING).alias("upcoming_matches"),
    )


def sum_counts(*counts: DataFrame) -> DataFrame:
    """Sum each count column per tournament, treating columns missing from an input as zero."""
    combined = union_all(counts)
    count_cols = [name for name in combined.columns if name != "tournament_id"]
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols]
    return combined.groupBy("tournament_id").agg(*sums)


def tournament_activity(
    tournaments: DataFrame, matches: DataFrame, participation: DataFrame
) -> DataFrame:
    """Return every tournament with its team and match counts, defaulting to zero."""
    return (
        tournaments.select(*TOURNAMENT_COLUMNS)
        .join(team_counts(participation), "tournament_id", "left")
        .join(match_counts(matches), "tournament_id", "left")
        .fillna(0, subset=list(ACTIVITY_COUNTS))
    )
