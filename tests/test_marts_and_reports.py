"""Tests for the marts and the reports built on the fact tables."""

from matchyard.analytics import schedule, teams, tournaments
from matchyard.plans import marts
from matchyard.schemas import ROSTERS, TEAMS, TOURNAMENTS
from tests.support.compare import assert_rows_equal
from tests.support.rows import day, make_df, matches, played


def test_match_yields_one_row_per_non_null_opponent_and_is_winner_is_never_null(spark):
    match_rows = [
        played(1, 2, 2),
        played(1, None),
        played(None, None, 1),
        played(3, 3, 3),
    ]
    assert_rows_equal(
        marts.match_opponents(matches(spark, match_rows)).select(
            "match_id", "team_id", "is_winner"
        ),
        [(1, 1, False), (1, 2, True), (2, 1, False), (4, 3, True), (4, 3, True)],
    )


def test_results_use_team_name_from_match_and_keep_unmatched_teams(spark):
    opponents_df = marts.match_opponents(
        matches(spark, [played(1, 2, opponent_1_name="Then")])
    )
    teams_df = make_df(
        spark, TEAMS, [{"team_id": 1, "team_name": "Now", "team_acronym": "NOW"}, {}]
    )
    assert_rows_equal(
        marts.team_match_results(opponents_df, teams_df).select(
            "team_id", "team_name", "team_acronym"
        ),
        [(1, "Then", "NOW"), (2, None, None)],
    )


def test_activity_counts_exact_statuses_and_is_zero_without_matches(spark):
    statuses = ["finished", "Finished", "not_started", "running", None]
    match_rows = [
        {"tournament_id": t, "match_status": s} for s in statuses for t in (1, 9, None)
    ]
    roster_rows = [
        {"tournament_id": 1, "team_id": team_id} for team_id in (5, 5, 6, None)
    ]
    tournaments_df = make_df(
        spark, TOURNAMENTS, [{"tournament_id": t} for t in (1, 2, None)]
    )
    activity_df = marts.tournament_activity(
        tournaments_df, matches(spark, match_rows), make_df(spark, ROSTERS, roster_rows)
    )
    assert_rows_equal(
        activity_df.select("tournament_id", *marts.ACTIVITY_COUNTS),
        [(1, 2, 5, 1, 1), (2, 0, 0, 0, 0), (None, 0, 0, 0, 0)],
    )


def test_draw_breaks_streak_but_canceled_match_does_not(spark):
    winners = [1, 1, 2, 1, None, 1, 2, None]
    match_rows = [
        played(1, 2, winner, scheduled_at=day(n)) for n, winner in enumerate(winners)
    ]
    match_rows[2]["match_status"] = "canceled"
    assert_rows_equal(
        teams.compute_win_streaks(matches(spark, match_rows)),
        [(1, 3, 2, -2), (2, 1, 5, -1)],
    )


def test_teams_with_equal_wins_share_a_rank(spark):
    match_rows = [played(winner, 4, winner, tournament_id=1) for winner in (1, 1, 2, 3)]
    standings_df = tournaments.compute_standings(matches(spark, match_rows))
    assert_rows_equal(
        standings_df.select("team_id", "place"), [(1, 1), (2, 2), (3, 2), (4, 4)]
    )


def test_back_to_back_matches_do_not_overlap(spark):
    hour_ranges = [(20, 26), (24, 25), (25, 27), (27, 28), (25, 25)]
    match_rows = [
        played(1, 1, begin_at=day(hours=begin), end_at=day(hours=end))
        for begin, end in hour_ranges
    ]
    overlaps_df = schedule.find_schedule_overlaps(matches(spark, match_rows))
    assert_rows_equal(
        overlaps_df.select("match_id", "overlapping"), [(1, 2), (2, 1), (3, 1)]
    )
    assert_rows_equal(
        schedule.compute_peak_concurrency(matches(spark, match_rows)).drop(
            "videogame_name"
        ),
        [(day(0).date(), 1, 1, day(hours=20)), (day(1).date(), 3, 2, day(1))],
    )
