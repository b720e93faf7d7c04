"""Team performance reports: win rates, recent form, streaks and head-to-head records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.analytics.results import (
    OPPONENT_COLUMNS,
    with_ordered_team_pair,
    finished,
    meetings,
    get_team_results,
)
from matchyard.functions.times import truncate_to_month
from matchyard.operators.joins import lookup_join
from matchyard.operators.reshape import unpivot_slots
from matchyard.operators.timeline import Timeline
from matchyard.runtime import spool


def aggregate_results(results: DataFrame, *group_cols: str) -> DataFrame:
    """Count matches `played` and `wins` per group."""
    return results.groupBy(*group_cols).agg(
        F.expr("count(*) AS played"), F.expr("count_if(is_winner) AS wins")
    )


def compute_win_rates(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the current name, match count, wins and win rate of each team with a result."""
    team_stats = aggregate_results(get_team_results(matches), "team_id").join(
        teams, "team_id", "left"
    )
    return team_stats.selectExpr(
        "team_id", "team_name", "played", "wins", "wins / played AS win_rate"
    )


def compute_monthly_performance(matches: DataFrame) -> DataFrame:
    """Compute each team's monthly, previous-month and rolling three-month win rates.

    Windows run over monthly aggregates, so each team's partition has at most 12 rows per year.
    """
    dated_matches = matches.withColumn(
        "month", truncate_to_month("scheduled_at")
    ).filter("month IS NOT NULL")
    window_prefix = (
        "PARTITION BY team_id ORDER BY year(month) * 12 + month(month) RANGE BETWEEN"
    )
    previous_month_window = f"{window_prefix} 1 PRECEDING AND 1 PRECEDING"
    rolling_window = f"{window_prefix} 2 PRECEDING AND CURRENT ROW"
    return aggregate_results(
        get_team_results(dated_matches, "month"), "team_id", "month"
    ).selectExpr(
        "*",
        "wins / played AS win_rate",
        f"max(wins / played) OVER ({previous_month_window}) AS previous_win_rate",
        f"sum(wins) OVER ({rolling_window}) / sum(played) OVER ({rolling_window}) AS rolling_win_rate",
    )


def _build_result_timeline(matches: DataFrame) -> Timeline:
    """Build a timeline of each team's scheduled results, with `match_no` and `wins_to_date`."""
    dated_results = get_team_results(
        matches.filter("scheduled_at IS NOT NULL"), "match_id", "scheduled_at"
    )
    timeline = Timeline.of(
        spool(dated_results), ["team_id"], ["scheduled_at", "match_id", "slot"]
    )
    return timeline.running_totals(match_no="1", wins_to_date="int(is_winner)")


def build_match_history(matches: DataFrame, window_size: int = 10) -> DataFrame:
    """Return ordered team results with cumulative wins and win rate over `window_size` matches."""
    timeline = (
        _build_result_timeline(matches)
        .lag("previous_at", "scheduled_at")
        .lag("earlier_wins", "wins_to_date", window_size)
    )
    recent_wins = "(wins_to_date - coalesce(earlier_wins, 0))"
    return timeline.rows().selectExpr(
        "team_id",
        "match_no",
        "match_id",
        "scheduled_at",
        "opponent_id",
        "is_winner",
        "wins_to_date",
        f"{recent_wins} / least(match_no, {window_size}) AS recent_win_rate",
        "previous_at",
    )


def compute_win_streaks(matches: DataFrame) -> DataFrame:
    """Compute each team's longest win and winless streaks and current streak (negative if winless).

    The running count of the opposite outcome is constant within a streak, so it serves as its ID.
    """
    streak_id = F.expr("IF(is_winner, match_no - wins_to_date, wins_to_date)")
    streaks = _build_result_timeline(matches).aggregate(
        ["team_id", "is_winner", streak_id],
        F.expr("count(*) AS length"),
        F.expr("max(match_no) AS ends_with"),
    )
    return streaks.groupBy("team_id").agg(
        F.expr("max(IF(is_winner, length, 0)) AS longest_win_streak"),
        F.expr("max(IF(is_winner, 0, length)) AS longest_winless_streak"),
        F.expr("max_by(IF(is_winner, length, -length), ends_with) AS current_streak"),
    )


def compute_head_to_head(matches: DataFrame) -> DataFrame:
    """Compute the head-to-head record for each pair of teams that have played each other."""
    return (
        with_ordered_team_pair(meetings(matches))
        .groupBy("team_a_id", "team_b_id")
        .agg(
            F.expr("count(*) AS meetings"),
            F.expr("count_if(winner_id = team_a_id) AS wins_a"),
            F.expr("count_if(winner_id = team_b_id) AS wins_b"),
            F.expr(
                "count(*) - count_if(winner_id IN (team_a_id, team_b_id)) AS undecided"
            ),
            F.expr("max(scheduled_at) AS last_met_at"),
        )
    )


def compute_location_matchups(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute win rates by game, team location and opponent location.

    Matches are pre-aggregated in slot order, so only the aggregates need to be unpivoted.
    """
    enriched_matches = finished(matches).dropna(subset=list(OPPONENT_COLUMNS))
    for slot, opponent_col in enumerate(OPPONENT_COLUMNS, start=1):
        team_locations = teams.selectExpr(
            f"team_id AS {opponent_col}", f"team_location AS location_{slot}"
        )
        enriched_matches = lookup_join(enriched_matches, team_locations, [opponent_col])
    location_pair_stats = enriched_matches.groupBy(
        "videogame_name", "location_1", "location_2"
    ).agg(
        F.expr("count(*) AS played"),
        F.expr("count_if(winner_id = opponent_1_id) AS wins_1"),
        F.expr("count_if(winner_id = opponent_2_id) AS wins_2"),
    )
    side_projections = [
        {
            "team_location": "location_1",
            "opponent_location": "location_2",
            "wins": "wins_1",
        },
        {
            "team_location": "location_2",
            "opponent_location": "location_1",
            "wins": "wins_2",
        },
    ]
    return (
        unpivot_slots(
            location_pair_stats, ["videogame_name", "played"], side_projections
        )
        .groupBy("videogame_name", "team_location", "opponent_location")
        .agg(F.expr("sum(played) AS played"), F.expr("sum(wins) AS wins"))
        .selectExpr("*", "wins / played AS win_rate")
    )
