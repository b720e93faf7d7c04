"""Test ratings against brute-force results and estimates against their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from matchyard.analytics import estimates, queries
from matchyard.analytics.plain_sql import MATCH_SIDES, TEAM_RESULTS
from matchyard.schemas import RAW_TABLES
from tests.support import by_hand
from tests.support.compare import assert_rows_equal, run_sql

WINS_SQL = f"({TEAM_RESULTS}) WHERE is_winner AND team_id <> opponent_id"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_elo_ratings(spark, data_dir):
    month = "date_trunc('month', scheduled_at) AS month"
    results_sql = (
        f"SELECT {month}, opponent_id, team_id FROM {WINS_SQL} AND month IS NOT NULL"
    )
    expected = by_hand.elo(run_sql(data_dir, results_sql).fetchall())
    actual = {
        row[0]: row[1:] for row in queries.team_elo_ratings(spark, data_dir).collect()
    }
    assert actual == {
        team: pytest.approx(row, abs=1e-9) for team, row in expected.items()
    }


def test_win_graph_rank(spark, data_dir):
    edges = run_sql(data_dir, f"SELECT opponent_id, team_id FROM {WINS_SQL}").fetchall()
    losers, winners = zip(*edges)
    actual = {
        row[0]: row[1:]
        for row in queries.team_win_graph_rank(spark, data_dir).collect()
    }
    assert actual == {
        team: pytest.approx((score, winners.count(team), losers.count(team)), abs=1e-12)
        for team, score in by_hand.page_rank(edges, 20).items()
    }


def test_team_circuits_match_connected_components(spark, data_dir):
    edges = run_sql(
        data_dir, f"SELECT team_id, opponent_id FROM ({MATCH_SIDES})"
    ).fetchall()
    assert_rows_equal(queries.team_circuits(spark, data_dir), by_hand.components(edges))


def test_approx_league_team_counts_are_within_tolerance(spark, data_dir):
    exact_counts_sql = f"""
        SELECT league_id, month, count(DISTINCT row(match_id)), count(DISTINCT team_id)
        FROM (SELECT *, date_trunc('month', scheduled_at)::DATE AS month FROM ({MATCH_SIDES}))
        WHERE league_id IS NOT NULL AND month IS NOT NULL GROUP BY league_id, ROLLUP (month)
    """
    actual = queries.approx_league_team_counts(spark, data_dir).collect()
    assert {row[:3]: row[3] for row in actual} == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=1)
        for row in run_sql(data_dir, exact_counts_sql).fetchall()
    }


def test_ingest_lag_quantile_rank_error_is_within_one_percent(spark, data_dir):
    lags_sql = " UNION ALL ".join(f"""
        SELECT '{name}', date_trunc('month', ingested_at)::DATE,
               list(floor(epoch(ingested_at - modified_at)))
        FROM {name} WHERE ingested_at - modified_at IS NOT NULL GROUP BY ALL
        """ for name in RAW_TABLES)
    lags = {row[:2]: sorted(row[2]) for row in run_sql(data_dir, lags_sql).fetchall()}
    actual = queries.approx_ingest_lag_quantiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in actual], [(*group, len(lags[group])) for group in lags]
    )
    for row in actual:
        for quantile, lag in zip((0.5, 0.9, 0.99), row[3:]):
            low_rank = bisect_left(lags[row[:2]], lag)
            high_rank = bisect_right(lags[row[:2]], lag)
            assert low_rank < high_rank
            assert low_rank <= (quantile + 0.01) * row.row_count + 1
            assert high_rank >= (quantile - 0.01) * row.row_count - 1


def test_finds_frequent_teams_when_cardinality_exceeds_sketch_capacity(spark):
    hot_id_sql = (
        "CASE WHEN id < 1000 THEN -1 WHEN id < 1799 THEN -2 WHEN id < 40000 THEN -3 END"
    )
    matches = spark.range(100_000, numPartitions=3).selectExpr(
        "id AS opponent_1_id", f"coalesce({hot_id_sql}, id + 100000) AS opponent_2_id"
    )
    null_opponents = spark.sql("SELECT NULL, NULL")
    actual = estimates.estimate_frequent_teams(matches.union(null_opponents)).collect()
    assert {row.total_appearances for row in actual} == {200_000}
    assert dict(row[:2] for row in actual) == pytest.approx(
        {-1: 1_000, -3: 38_201}, abs=200
    )
