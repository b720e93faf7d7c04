"""Match filters and projections shared by the team reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchyard.operators.reshape import unpivot_slots
from matchyard.schemas import FINISHED

OPPONENT_COLUMNS = ("opponent_1_id", "opponent_2_id")

# Match columns required by `get_team_results`, `meetings` and `filter_decided_matches`.
OUTCOME_COLUMNS = ("match_status", "winner_id", *OPPONENT_COLUMNS)

_SIDE_PROJECTIONS = [
    {"slot": "1", "team_id": "opponent_1_id", "opponent_id": "opponent_2_id"},
    {"slot": "2", "team_id": "opponent_2_id", "opponent_id": "opponent_1_id"},
]


def sides(matches: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot matches to one row per populated `slot`, with its `team_id` and `opponent_id`."""
    return unpivot_slots(matches, keep_cols, _SIDE_PROJECTIONS, required="team_id")


def get_match_participants(matches: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per match and `team_id`, even if the team fills both slots."""
    side_projections = [
        {"team_id": "opponent_1_id"},
        {"team_id": "nullif(opponent_2_id, opponent_1_id)"},
    ]
    return unpivot_slots(matches, keep_cols, side_projections, required="team_id")


def finished(matches: DataFrame) -> DataFrame:
    return matches.filter(f"match_status = '{FINISHED}'")


def get_team_results(matches: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per populated slot of each finished match, with a non-null `is_winner`."""
    return sides(finished(matches), *keep_cols, "winner_id").selectExpr(
        *keep_cols,
        "slot",
        "team_id",
        "opponent_id",
        "winner_id <=> team_id AS is_winner",
    )


def meetings(matches: DataFrame) -> DataFrame:
    """Return finished matches between two different teams."""
    return finished(matches).filter("opponent_1_id != opponent_2_id")


def filter_decided_matches(matches: DataFrame) -> DataFrame:
    """Return finished matches between two different teams where one of them is the winner."""
    return meetings(matches).filter("winner_id IN (opponent_1_id, opponent_2_id)")


def with_ordered_team_pair(matches: DataFrame) -> DataFrame:
    """Add the lower opponent ID as `team_a_id` and the higher as `team_b_id`."""
    return matches.selectExpr(
        "*",
        "least(opponent_1_id, opponent_2_id) AS team_a_id",
        "greatest(opponent_1_id, opponent_2_id) AS team_b_id",
    )
