"""What the queries of this package return, restated in DuckDB SQL for the tests to compare."""

from matchyard.analytics.plain_sql import MATCH_SIDES
from matchyard.plans import plain_sql as models
from matchyard.schemas import RAW_TABLES, STRING

_STAGED = {
    "raw_leagues": models.STG_LEAGUES,
    "raw_tournaments": models.STG_TOURNAMENTS,
    "raw_teams": models.STG_TEAMS,
    "raw_matches": models.STG_MATCHES,
    "raw_tournament_rosters": models.STG_TOURNAMENT_ROSTERS,
}

_NOT_NULL_TESTS = [f"""
    SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS test_name,
           count(*) - count({column}) AS failures
    FROM ({_STAGED[table]})
    """ for model, table, columns in models.TESTED_MODELS for column in columns]

_UNIQUE_TESTS = [
    f"""
    SELECT '{model}', '{key}', 'unique', count({key})
    FROM (SELECT {key} FROM ({_STAGED[table]}) GROUP BY ALL HAVING count(*) > 1)
    """
    for model, table, (key, *_) in models.TESTED_MODELS
    if table != "raw_tournament_rosters"
]

DATA_TEST_REPORT = f"""
    SELECT *, failures = 0 AS passed FROM ({" UNION ALL ".join(_NOT_NULL_TESTS + _UNIQUE_TESTS)})
"""

NOT_NULL_TEST_FAILURES = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, '{column}' AS column_name, {columns[0]} AS record_id,
           {"team_id" if table == "raw_tournament_rosters" else "NULL::BIGINT"} AS roster_team_id,
           ingested_at
    FROM ({_STAGED[table]}) WHERE {column} IS NULL
    """
    for model, table, columns in models.TESTED_MODELS
    if model.startswith("stg_")
    for column in columns
)

MART_GRAIN_TESTS = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, count(*) AS row_count, count(*) FILTER (has_null) AS null_key_rows,
           count(DISTINCT grain) FILTER (times > 1 AND NOT has_null) AS repeated_keys,
           null_key_rows + repeated_keys = 0 AS passed
    FROM (
        SELECT [{grain}] AS grain, list_count(grain) < len(grain) AS has_null,
               count(*) OVER (PARTITION BY {grain}) AS times
        FROM ({rows})
    )
    """
    for model, grain, rows in (
        (
            "fact_tournament_team_participation",
            "tournament_id, team_id",
            models.FACT_TOURNAMENT_TEAM_PARTICIPATION,
        ),
        ("int_match_opponents", "match_id, team_id", models.INT_MATCH_OPPONENTS),
        (
            "mart_team_match_results",
            "match_id, team_id",
            models.MART_TEAM_MATCH_RESULTS,
        ),
        ("mart_tournament_activity", "tournament_id", models.MART_TOURNAMENT_ACTIVITY),
    )
)

UNIQUE_TEST_FAILURES = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, {table.key[0]} AS record_id, count(*) AS n_records
    FROM {name} WHERE record_id IS NOT NULL GROUP BY record_id HAVING n_records > 1
    """ for name, table in RAW_TABLES.items() if len(table.key) == 1)

RAW_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, row_count > 0 AS has_rows FROM {name}"
    for name in RAW_TABLES
)

DAILY_LOAD_AUDIT = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, ingest_date, count(*) AS row_count,
           count(*) - count(id) AS null_id_rows, count(DISTINCT id) AS distinct_ids,
           count(DISTINCT id) FILTER (ingest_date = first_date) AS new_ids,
           (ingest_date - lag(ingest_date) OVER (ORDER BY ingest_date))::INT AS days_since_previous
    FROM (
        SELECT {" || '/' || ".join(table.key)} AS id, ingested_at::DATE AS ingest_date,
               min(ingest_date) OVER (PARTITION BY id) AS first_date
        FROM {name} WHERE ingested_at IS NOT NULL
    )
    GROUP BY ingest_date
    """ for name, table in RAW_TABLES.items())

RAW_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count,
           count(DISTINCT {field.name}) AS distinct_count,
           {f"max(length({field.name}))" if field.dataType == STRING else "NULL"}::INT AS max_length
    FROM {name}
    """ for name, table in RAW_TABLES.items() for field in table.schema)

RELATIONSHIP_CHECKS = " UNION ALL ".join(
    f"""
    SELECT '{label}.{column}' AS reference, r.{column} AS missing_id, count(*) AS n_rows
    FROM ({rows}) r ANTI JOIN raw_{target}s t ON t.{target}_id = r.{column}
    WHERE r.{column} IS NOT NULL GROUP BY missing_id
    """
    for label, rows, column, target in (
        ("matches", models.STG_MATCHES, "league_id", "league"),
        ("matches", models.STG_MATCHES, "tournament_id", "tournament"),
        ("matches", models.STG_MATCHES, "opponent_1_id", "team"),
        ("matches", models.STG_MATCHES, "opponent_2_id", "team"),
        ("matches", models.STG_MATCHES, "winner_id", "team"),
        ("tournaments", models.STG_TOURNAMENTS, "league_id", "league"),
        ("rosters", models.STG_TOURNAMENT_ROSTERS, "tournament_id", "tournament"),
        ("rosters", models.STG_TOURNAMENT_ROSTERS, "team_id", "team"),
    )
)

MATCH_CONSISTENCY_CHECKS = " UNION ALL ".join(
    f"""
    SELECT match_id, '{issue}' AS issue, tournament_id
    FROM ({models.STG_MATCHES}) m LEFT JOIN ({models.STG_TOURNAMENTS}) t USING (tournament_id)
    WHERE {condition}
    """
    for issue, condition in {
        "same_opponents": "opponent_1_id = opponent_2_id",
        "winner_not_opponent": (
            "winner_id IS NOT NULL AND (winner_id IN (opponent_1_id, opponent_2_id)) IS NOT TRUE"
        ),
        "finished_without_winner": (
            "match_status = 'finished' AND winner_id IS NULL AND number_of_games & 1 = 1"
        ),
        "ends_before_begin": "m.end_at < m.begin_at",
        "league_differs": "m.league_id <> t.league_id",
    }.items()
)

ROSTER_MATCH_RECONCILIATION = f"""
    WITH played AS (
        SELECT tournament_id, team_id, count(*) AS times
        FROM (SELECT DISTINCT match_id, tournament_id, team_id FROM ({MATCH_SIDES})) GROUP BY ALL
    ), listed AS (
        SELECT DISTINCT tournament_id, team_id, true AS is_listed FROM raw_tournament_rosters
    )
    SELECT tournament_id, team_id,
           CASE WHEN times IS NULL THEN 'listed_only' WHEN is_listed THEN 'both'
                ELSE 'played_only' END AS presence,
           coalesce(times, 0) AS matches
    FROM played FULL JOIN listed USING (tournament_id, team_id)
    WHERE tournament_id IS NOT NULL AND team_id IS NOT NULL
"""

STALE_CURRENT_MATCHES = f"""
    SELECT match_id, c.modified_at AS current_modified_at, c.match_status AS current_status,
           n.modified_at AS newest_modified_at, n.match_status AS newest_status
    FROM ({models.STG_MATCHES}) c JOIN (
        SELECT * FROM raw_matches WHERE modified_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY match_id ORDER BY modified_at DESC, {models.version_order_sql("raw_matches")}
        ) = 1
    ) n USING (match_id)
    WHERE c.modified_at < n.modified_at
"""

DUPLICATE_TEAM_NAMES = rf"""
    SELECT team_id, team_name, name_key, min(team_id) OVER namesakes AS first_team_id,
           count(*) OVER namesakes AS group_size
    FROM (
        SELECT *, trim(regexp_replace(lower(team_name), '[ \t\r\n]+', ' ', 'g'), ' ') AS name_key
        FROM ({models.STG_TEAMS})
    )
    WHERE team_id IS NOT NULL AND name_key <> ''
    WINDOW namesakes AS (PARTITION BY name_key) QUALIFY group_size > 1
"""
