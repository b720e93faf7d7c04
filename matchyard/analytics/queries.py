"""Queries that run the analytics reports on the raw tables in a data directory.

Each query lists its required columns, so only those and their tie-breakers are read. With a built
warehouse, pass its dimension and fact tables to the underlying report functions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchyard.analytics import estimates, ratings, schedule, teams, tournaments
from matchyard.analytics.results import OPPONENT_COLUMNS, OUTCOME_COLUMNS
from matchyard.plans.marts import COUNTED_MATCH_COLUMNS, tournament_activity
from matchyard.schemas import LEAGUES, MATCHES, ROSTERS, TEAMS, TOURNAMENTS
from matchyard.sources.tables import read_current, read_raw_tables, read_table


def _read_match_outcomes(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    return read_current(spark, data_dir, MATCHES, [*OUTCOME_COLUMNS, *extra_cols])


def _load_tournament_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return tournament_activity(
        read_current(spark, data_dir, TOURNAMENTS),
        read_current(spark, data_dir, MATCHES, COUNTED_MATCH_COLUMNS),
        read_table(spark, data_dir, ROSTERS.name),
    )


def team_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's current name, finished match count, wins and win rate."""
    team_names = read_current(spark, data_dir, TEAMS, ["team_name"])
    return teams.compute_win_rates(_read_match_outcomes(spark, data_dir), team_names)


def team_match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's ordered results with cumulative wins and a rolling 10-match win rate."""
    return teams.build_match_history(
        _read_match_outcomes(spark, data_dir, "scheduled_at")
    )


def team_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's monthly, previous-month and rolling three-month win rates."""
    return teams.compute_monthly_performance(
        _read_match_outcomes(spark, data_dir, "scheduled_at")
    )


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning and winless streaks and its current streak."""
    return teams.compute_win_streaks(
        _read_match_outcomes(spark, data_dir, "scheduled_at")
    )


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count, wins per team and latest match date for each pair of opponents."""
    return teams.compute_head_to_head(
        _read_match_outcomes(spark, data_dir, "scheduled_at")
    )


def location_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win rates by game, team location and opponent location."""
    team_locations = read_current(spark, data_dir, TEAMS, ["team_location"])
    return teams.compute_location_matchups(
        _read_match_outcomes(spark, data_dir, "videogame_name"), team_locations
    )


def tournament_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the teams in each tournament by matches won."""
    return tournaments.compute_standings(
        _read_match_outcomes(spark, data_dir, "tournament_id")
    )


def tournament_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tournaments and their matches by game and tournament size."""
    return tournaments.compute_size_distribution(
        _load_tournament_activity(spark, data_dir)
    )


def most_active_tournaments(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` tournaments per game, ranked by match count and then team count."""
    return tournaments.get_most_active_tournaments(
        _load_tournament_activity(spark, data_dir), top_n
    )


def league_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tournaments, distinct teams and matches for each league."""
    return tournaments.summarize_leagues(
        read_current(spark, data_dir, LEAGUES, ["league_name"]),
        read_current(spark, data_dir, TOURNAMENTS, ["begin_at", "league_id"]),
        read_current(spark, data_dir, MATCHES, COUNTED_MATCH_COLUMNS),
        read_table(spark, data_dir, ROSTERS.name),
    )


def similar_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tournament pairs with similar team sets, such as stages of the same event."""
    return tournaments.find_similar_tournaments(
        read_table(spark, data_dir, ROSTERS.name)
    )


def match_page_slice(
    spark: SparkSession, data_dir: str, page: int = 2, per_page: int = 50
) -> DataFrame:
    """Return one page of matches, sorted by scheduled time descending."""
    matches = read_current(spark, data_dir, MATCHES, schedule.MATCH_LIST_COLUMNS)
    return schedule.get_match_page(matches, page, per_page)


def match_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and tournaments by game, league and month, with subtotals and a grand total."""
    columns = [
        "match_status",
        "scheduled_at",
        "tournament_id",
        "league_id",
        "videogame_name",
    ]
    return schedule.compute_activity_rollup(
        read_current(spark, data_dir, MATCHES, columns)
    )


def match_timing_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of match duration and start delay per game and best-of format."""
    matches = read_current(spark, data_dir, MATCHES, schedule.TIMING_COLUMNS)
    return schedule.compute_timing_percentiles(matches)


def peak_concurrent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent matches per game and day."""
    matches = read_current(
        spark, data_dir, MATCHES, ["begin_at", "end_at", "videogame_name"]
    )
    return schedule.compute_peak_concurrency(matches)


def team_schedule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose recorded times overlap other matches of the same team."""
    matches = read_current(
        spark, data_dir, MATCHES, ["begin_at", "end_at", *OPPONENT_COLUMNS]
    )
    return schedule.find_schedule_overlaps(matches)


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating after processing its decided matches month by month."""
    return ratings.compute_elo_ratings(
        _read_match_outcomes(spark, data_dir, "scheduled_at")
    )


def team_win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's PageRank score, which gives more weight to wins over successful teams."""
    return ratings.compute_team_page_rank(_read_match_outcomes(spark, data_dir))


def team_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the match graph; results are only comparable within one."""
    return ratings.find_team_components(
        read_current(spark, data_dir, MATCHES, OPPONENT_COLUMNS)
    )


def approx_league_team_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct team counts for each league."""
    matches = read_current(
        spark, data_dir, MATCHES, ["scheduled_at", "league_id", *OPPONENT_COLUMNS]
    )
    return estimates.estimate_league_team_counts(matches)


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag quantiles per raw table and month."""
    return estimates.estimate_ingest_lag_quantiles(read_raw_tables(spark, data_dir))


def approx_frequent_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which teams fill at least 0.5% of the opponent slots in the raw match feed."""
    return estimates.estimate_frequent_teams(read_table(spark, data_dir, MATCHES.name))
