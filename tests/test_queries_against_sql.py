"""Compare each query that has a SQL equivalent with the result of running that SQL in DuckDB."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from matchyard.cli import discover_queries
from matchyard.operators.timeline import HOT_KEY_SETTING
from tests.support.compare import assert_matches_sql, get_physical_plan

# Approximate, iterative and heuristic queries, each covered by its own tests.
QUERIES_WITHOUT_SQL = {
    "approx_frequent_teams",
    "approx_ingest_lag_quantiles",
    "approx_league_team_counts",
    "load_rejections",
    "match_duration_prediction",
    "match_volume_backtest",
    "match_volume_forecast",
    "match_winner_prediction",
    "team_circuits",
    "team_elo_ratings",
    "team_identity_resolution",
    "team_segments",
    "team_win_graph_rank",
}
FREE_TEXT_QUERIES = {"warehouse_catalog"}
QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL - FREE_TEXT_QUERIES)


def check(spark, data_dir, name):
    sql_module = importlib.import_module(
        QUERIES[name].__module__.replace("queries", "plain_sql")
    )
    result = QUERIES[name](spark, data_dir)
    assert not re.search("Cartesian|NestedLoop|EvalPython", get_physical_plan(result))
    assert_matches_sql(result, data_dir, getattr(sql_module, name.upper()))


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark jobs."""
    hot_key_session = spark.newSession()
    hot_key_session.conf.set(HOT_KEY_SETTING, "5")
    pool = ThreadPoolExecutor(max_workers=4)

    def submit_comparison(tables, name):
        session = hot_key_session if tables == "odd_dir" else spark
        return (tables, name), pool.submit(
            check, session, request.getfixturevalue(tables), name
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    yield dict(submit_comparison(**item.callspec.params) for item in selected_tests)
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
