"""Helpers for comparing results as multisets of rows and inspecting query plans."""

from collections import Counter

import duckdb

from matchyard.schemas import INPUT_SCHEMAS
from matchyard.sources.tables import table_path


def _normalize_row(row):
    return tuple(
        round(value, 9) if isinstance(value, float) else value for value in row
    )


def row_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset, rounding floats."""
    return Counter(
        map(_normalize_row, rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_rows_equal(actual, expected):
    actual = row_multiset(actual)
    expected = row_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (unexpected[:5], missing[:5]) == ([], [])


def run_sql(data_dir, sql):
    """Return the DuckDB relation for `sql` over the tables in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection.sql(sql)


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` has the same column names, types and rows as the DuckDB query."""
    actual = duckdb.connect().from_arrow(df.toArrow())
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.columns
    assert list(map(str, actual.types)) == list(map(str, expected.types))
    assert_rows_equal(actual.fetchall(), expected.fetchall())


def get_physical_plan(df):
    """Return the physical plan as text. After `df` is collected, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df, column):
    """Execute `df` and count the rows read by scans whose schema includes `column`."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan().plan()
    leaves = plan.collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    matching_scans = [scan for scan in scans if column in scan.schema().fieldNames()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)
