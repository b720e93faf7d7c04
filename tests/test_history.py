"""Tests for history compaction, SCD Type 2 periods, snapshots and roster withdrawals."""

import pytest

from matchyard.history import compaction, periods, rosters, snapshots
from matchyard.schemas import LEAGUES, MATCHES, ROSTERS, TEAMS
from matchyard.sources.tables import read_table
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.rows import day, make_df, matches, played


def make_daily_fetches(column, values, **fixed_fields):
    """Build one record per ingestion day, setting `column` to each of `values` in turn."""
    return [
        {column: value, "ingested_at": day(n), **fixed_fields}
        for n, value in enumerate(values)
    ]


def test_compaction_accounts_for_every_row_and_leaves_raw_table_unchanged(
    spark, warehouse
):
    rows = make_daily_fetches("league_name", "AABA", league_id=1) + [
        {"league_id": 1},
        {"ingested_at": day()},
    ]
    warehouse.raw(LEAGUES.name).append(make_df(spark, LEAGUES, rows))
    compacted_df = compaction.compact(warehouse, LEAGUES)
    assert_rows_equal(
        compacted_df.select(
            "version_no", "league_name", "last_ingested_at", "sightings"
        ),
        [(1, "A", day(1), 2), (2, "B", day(2), 1), (3, "A", day(3), 1)],
    )
    assert_rows_equal(
        warehouse.read("raw_leagues_set_aside"), make_df(spark, LEAGUES, rows[4:])
    )
    assert_rows_equal(warehouse.read(LEAGUES.name), make_df(spark, LEAGUES, rows))


def test_reverting_to_previous_name_starts_new_scd2_period(spark):
    teams_df = make_df(
        spark, TEAMS, make_daily_fetches("team_name", ["A", "A", None, "A"], team_id=1)
    )
    assert_rows_equal(
        periods.build_team_scd2(teams_df).select(
            "team_name", "valid_from", "valid_to", "is_current"
        ),
        [
            ("A", day(0), day(2), False),
            (None, day(2), day(3), False),
            ("A", day(3), None, True),
        ],
    )


def test_as_of_join_uses_team_version_at_scheduled_start(spark):
    teams_df = make_df(
        spark, TEAMS, make_daily_fetches("team_name", "AB", team_id=1) * 2
    )
    name_by_start = {
        None: None,
        day(-1): None,
        day(1, microseconds=-1): "A",
        day(1): "B",
    }
    matches_df = matches(
        spark, [played(1, None, scheduled_at=start) for start in name_by_start]
    )
    joined_df = periods.join_teams_as_of_match(matches_df, teams_df)
    assert_rows_equal(
        joined_df.select("scheduled_at", "team_name"), name_by_start.items()
    )


def test_snapshot_diff_excludes_reverted_changes(spark):
    rows = make_daily_fetches("winner_id", [1, 2, 1], match_id=1) + make_daily_fetches(
        "winner_id", [1, 2], match_id=2
    )
    rows += [
        {"match_id": 3, "ingested_at": day(1)},
        {"match_id": 4, "ingested_at": day(3)},
    ]
    history_df = make_df(spark, MATCHES, rows)
    assert_rows_equal(
        snapshots.diff_match_snapshots(history_df, day(1), day(3)).drop(
            "old_status", "new_status"
        ),
        [(2, "updated", "winner_id", 1, 2), (3, "inserted", None, None, None)],
    )
    with pytest.raises(ValueError, match="before the earlier"):
        snapshots.diff_match_snapshots(history_df, day(3), day(1))


def test_snapshot_cutoff_is_pushed_down_to_scan(spark, odd_dir):
    snapshot_df = snapshots.snapshot(
        read_table(spark, odd_dir, MATCHES.name), MATCHES, day()
    )
    assert (
        "LessThan(ingested_at"
        in get_physical_plan(snapshot_df).split("PushedFilters")[1]
    )


def test_withdrawals_exclude_teams_that_rejoined(spark):
    roster_rows = [
        {"tournament_id": 1, "team_id": team_id, "ingested_at": day(day_offset)}
        for day_offset, team_ids in enumerate([[1, 2, 2], [None], [1]])
        for team_id in team_ids
    ]
    withdrawals_df = rosters.find_withdrawals(make_df(spark, ROSTERS, roster_rows))
    assert_rows_equal(withdrawals_df, [(1, 2, day(0), day(0), day(1), 1)])
