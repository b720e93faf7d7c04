"""DuckDB reference SQL for this package's queries, used as expected results in tests."""

from matchyard.schemas import RAW_TABLES, STRING, TIMESTAMP_NTZ, LONG
from matchyard.sources.plain_sql import ACCEPTED_RESPONSES, LIST_ELEMENTS, LOAD_OUTCOMES


def version_order_sql(table: str) -> str:
    """Return the ORDER BY expressions that sort a raw table's record versions, latest first."""
    columns = ["ingested_at", "modified_at", *RAW_TABLES[table].columns[:-2]]
    return ", ".join(f"{column} DESC NULLS FIRST" for column in columns)


def _staging_sql(table: str, source_sql: str | None = None) -> str:
    key = ", ".join(RAW_TABLES[table].key)
    return f"""
        SELECT * FROM {f"({source_sql})" if source_sql else table}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {version_order_sql(table)}) = 1
    """


def _load_sql(table: str, json_paths: str, records_sql: str = LIST_ELEMENTS) -> str:
    """Return SQL that extracts raw table rows from accepted responses.

    `json_paths` is a whitespace-separated list with one path per column except `ingested_at`.
    """
    sql_types = {LONG: "BIGINT", STRING: "VARCHAR", TIMESTAMP_NTZ: "TIMESTAMP"}
    columns = [
        f"try_cast(element ->> '$.{path}' AS {sql_types[field.dataType]}) AS {field.name}"
        for field, path in zip(
            RAW_TABLES[table].schema[:-1], json_paths.split(), strict=True
        )
    ]
    return f"""
        WITH accepted AS MATERIALIZED (
            SELECT * FROM ({records_sql}) WHERE response_id IN ({ACCEPTED_RESPONSES[table]})
        )
        SELECT {", ".join(columns)}, fetched_at + to_microseconds(position) AS ingested_at
        FROM accepted
    """


LOAD_LEAGUES = _load_sql("raw_leagues", "id name slug url modified_at")

LOAD_TEAMS = _load_sql("raw_teams", "id name acronym slug location modified_at")

LOAD_TOURNAMENTS = _load_sql(
    "raw_tournaments",
    "id name slug status begin_at end_at league.id league.name videogame.name modified_at",
)

LOAD_MATCHES = _load_sql(
    "raw_matches",
    """id name status scheduled_at begin_at end_at tournament.id tournament.name league.id
       league.name videogame.name number_of_games winner.id winner_type
       opponents[0].opponent.id opponents[0].opponent.name
       opponents[1].opponent.id opponents[1].opponent.name modified_at""",
)

LOAD_TOURNAMENT_ROSTERS = _load_sql(
    "raw_tournament_rosters",
    "id name team.id team.name player.id player.name player.role modified_at",
    f"""
    SELECT response_id, fetched_at, position,
           json_object('id', element -> '$.id', 'name', element -> '$.name',
                       'modified_at', element -> '$.modified_at',
                       'team', unnest(json_extract(element, '$.teams[*]'))) AS element
    FROM ({LIST_ELEMENTS})
    """,
)

LOADED_ROWS = {
    "raw_leagues": LOAD_LEAGUES,
    "raw_tournaments": LOAD_TOURNAMENTS,
    "raw_teams": LOAD_TEAMS,
    "raw_matches": LOAD_MATCHES,
    "raw_tournament_rosters": LOAD_TOURNAMENT_ROSTERS,
}

RAW_AFTER_LOAD = {
    table: f"SELECT * FROM {table} UNION ALL SELECT * FROM ({sql})"
    for table, sql in LOADED_ROWS.items()
}

STAGED_AFTER_LOAD = {
    table: _staging_sql(table, sql) for table, sql in RAW_AFTER_LOAD.items()
}

TEAMS_AFTER_LOAD = RAW_AFTER_LOAD["raw_teams"]

CONFORM_TEAM_BATCHES = """
    SELECT try_cast(b.team_id AS BIGINT) AS team_id, team_name, team_acronym, team_slug,
           NULL::VARCHAR AS team_location, try_cast(b.modified_at AS TIMESTAMP) AS modified_at,
           try_cast(b.ingested_at AS TIMESTAMP) AS ingested_at
    FROM flat_team_batches b
    WHERE batch_id NOT IN (
        SELECT batch_id FROM flat_team_batches
        WHERE (team_id IS NOT NULL AND try_cast(team_id AS BIGINT) IS NULL)
           OR NOT regexp_full_match(team_id, '[+-]?[0-9]+')
           OR (modified_at IS NOT NULL AND try_cast(modified_at AS TIMESTAMP) IS NULL)
           OR (ingested_at IS NOT NULL AND try_cast(ingested_at AS TIMESTAMP) IS NULL)
    )
"""

LOAD_CHUNK_NUMBERING = """
    SELECT place // 50 AS chunk_id, (place % 50)::INT AS position, match_id, ingested_at
    FROM (
        SELECT *, row_number() OVER (ORDER BY ingested_at, match_id) - 1 AS place FROM raw_matches
    )
"""

STG_LEAGUES = _staging_sql("raw_leagues")
STG_TOURNAMENTS = _staging_sql("raw_tournaments")
STG_TEAMS = _staging_sql("raw_teams")
STG_MATCHES = _staging_sql("raw_matches")
STG_TOURNAMENT_ROSTERS = _staging_sql("raw_tournament_rosters")

DIM_LEAGUES = f"SELECT * EXCLUDE (ingested_at) FROM ({STG_LEAGUES})"
DIM_TOURNAMENTS = f"SELECT * EXCLUDE (ingested_at) FROM ({STG_TOURNAMENTS})"
DIM_TEAMS = f"SELECT * EXCLUDE (ingested_at) FROM ({STG_TEAMS})"
FACT_MATCHES = f"SELECT * EXCLUDE (ingested_at) FROM ({STG_MATCHES})"
FACT_TOURNAMENT_TEAM_PARTICIPATION = (
    f"SELECT * EXCLUDE (ingested_at) FROM ({STG_TOURNAMENT_ROSTERS})"
)

LATEST_EVENT_PER_USER = """
    SELECT * FROM events
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY ts DESC NULLS FIRST, event_id DESC NULLS FIRST, event_type DESC NULLS FIRST,
                 value DESC NULLS FIRST, props DESC NULLS FIRST
    ) = 1
"""


def _opponents_sql(matches_sql: str) -> str:
    slot_queries = [f"""
        SELECT match_id, match_status, scheduled_at, begin_at, end_at, tournament_id,
               tournament_name, league_id, league_name, videogame_name,
               opponent_{slot}_id AS team_id, opponent_{slot}_name AS team_name,
               coalesce(winner_id = team_id, false) AS is_winner
        FROM matches WHERE team_id IS NOT NULL
        """ for slot in (1, 2)]
    return f"WITH matches AS ({matches_sql}) {' UNION ALL '.join(slot_queries)}"


def _team_results_sql(matches_sql: str, teams_sql: str) -> str:
    return f"""
        SELECT o.*, team_acronym, team_location
        FROM ({_opponents_sql(matches_sql)}) o LEFT JOIN ({teams_sql}) USING (team_id)
    """


def _team_counts_sql(rosters_sql: str) -> str:
    return f"""
        SELECT tournament_id, count(team_id) AS team_count
        FROM ({rosters_sql}) WHERE tournament_id IS NOT NULL GROUP BY ALL
    """


def _match_counts_sql(matches_sql: str) -> str:
    return f"""
        SELECT tournament_id, count(*) AS total_matches,
               count(*) FILTER (match_status = 'finished') AS finished_matches,
               count(*) FILTER (match_status = 'not_started') AS upcoming_matches
        FROM ({matches_sql}) WHERE tournament_id IS NOT NULL AND match_id IS NOT NULL GROUP BY ALL
    """


def _activity_sql(tournaments_sql: str, matches_sql: str, rosters_sql: str) -> str:
    return f"""
        SELECT t.* EXCLUDE (modified_at, ingested_at), coalesce(COLUMNS('_count$|_matches$'), 0)
        FROM ({tournaments_sql}) t
        LEFT JOIN ({_team_counts_sql(rosters_sql)}) USING (tournament_id)
        LEFT JOIN ({_match_counts_sql(matches_sql)}) USING (tournament_id)
    """


def label_changes_sql(before_sql: str, after_sql: str, key: str) -> str:
    """Return SQL labeling `after_sql` rows as inserted, updated or kept versus `before_sql`."""
    return f"""
        WITH a AS ({after_sql}), b AS (SELECT {key}, b AS content FROM ({before_sql}) b)
        SELECT a.*, CASE WHEN content IS NULL THEN 'inserted'
                         WHEN content IS DISTINCT FROM a THEN 'updated' ELSE 'kept' END AS change
        FROM a LEFT JOIN b ON a.{key} IS NOT DISTINCT FROM b.{key}
    """


INT_MATCH_OPPONENTS = _opponents_sql(STG_MATCHES)
MART_TEAM_MATCH_RESULTS = _team_results_sql(STG_MATCHES, STG_TEAMS)
TOURNAMENT_TEAM_COUNTS = _team_counts_sql(STG_TOURNAMENT_ROSTERS)
TOURNAMENT_MATCH_COUNTS = _match_counts_sql(STG_MATCHES)
MART_TOURNAMENT_ACTIVITY = _activity_sql(
    STG_TOURNAMENTS, STG_MATCHES, STG_TOURNAMENT_ROSTERS
)

RESPONSES_TO_TEAM_MATCH_RESULTS = _team_results_sql(
    STAGED_AFTER_LOAD["raw_matches"], STAGED_AFTER_LOAD["raw_teams"]
)

TOURNAMENT_ACTIVITY_REFRESH = label_changes_sql(
    MART_TOURNAMENT_ACTIVITY,
    _activity_sql(
        STAGED_AFTER_LOAD["raw_tournaments"],
        STAGED_AFTER_LOAD["raw_matches"],
        STAGED_AFTER_LOAD["raw_tournament_rosters"],
    ),
    "tournament_id",
)

SELECTIVE_MODEL_RUN = f"""
    SELECT unnest(['stg_matches', 'fact_matches']) AS model, unnest([1, 2]) AS depth,
           count(*) AS row_count
    FROM ({STG_MATCHES})
    UNION ALL
    SELECT unnest(['stg_teams', 'dim_teams']), unnest([1, 2]), count(*) FROM ({STG_TEAMS})
    UNION ALL
    SELECT unnest(['int_match_opponents', 'mart_team_match_results']), unnest([3, 4]), count(*)
    FROM ({INT_MATCH_OPPONENTS})
"""

WAREHOUSE_REBUILD = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, '{materialization}' AS materialization, count(*) AS row_count,
           count(*) > 0 AS has_rows
    FROM ({model_sql})
    """
    for model, materialization, model_sql in (
        ("stg_leagues", "view", STG_LEAGUES),
        ("stg_tournaments", "view", STG_TOURNAMENTS),
        ("stg_teams", "view", STG_TEAMS),
        ("stg_matches", "view", STG_MATCHES),
        ("stg_tournament_rosters", "view", STG_TOURNAMENT_ROSTERS),
        ("int_match_opponents", "view", INT_MATCH_OPPONENTS),
        ("dim_leagues", "table", DIM_LEAGUES),
        ("dim_tournaments", "table", DIM_TOURNAMENTS),
        ("dim_teams", "table", DIM_TEAMS),
        ("fact_matches", "table", FACT_MATCHES),
        (
            "fact_tournament_team_participation",
            "table",
            FACT_TOURNAMENT_TEAM_PARTICIPATION,
        ),
        ("mart_team_match_results", "table", MART_TEAM_MATCH_RESULTS),
        ("mart_tournament_activity", "table", MART_TOURNAMENT_ACTIVITY),
    )
)

# (model name, raw table whose latest records it holds, not-null columns) per tested model.
TESTED_MODELS = (
    ("stg_leagues", "raw_leagues", ("league_id", "league_name")),
    ("stg_tournaments", "raw_tournaments", ("tournament_id", "tournament_name")),
    ("stg_teams", "raw_teams", ("team_id", "team_name")),
    ("stg_matches", "raw_matches", ("match_id",)),
    ("stg_tournament_rosters", "raw_tournament_rosters", ("tournament_id", "team_id")),
    ("dim_leagues", "raw_leagues", ("league_id",)),
    ("dim_tournaments", "raw_tournaments", ("tournament_id",)),
    ("dim_teams", "raw_teams", ("team_id",)),
    ("fact_matches", "raw_matches", ("match_id",)),
    (
        "fact_tournament_team_participation",
        "raw_tournament_rosters",
        ("tournament_id", "team_id"),
    ),
)

DAILY_WAREHOUSE_RUN = " UNION ALL ".join(
    [
        *(f"""
            SELECT '{table}' AS name, count(*) - (SELECT count(*) FROM {table}) AS rows_added,
                   count(*) AS row_count, 0::BIGINT AS failed_tests
            FROM ({sql})
            """ for table, sql in RAW_AFTER_LOAD.items()),
        *(f"""
            SELECT '{model}', NULL, count(*),
                   {" + ".join(f"(count({column}) < count(*))::BIGINT" for column in columns)}
            FROM ({STAGED_AFTER_LOAD[table]})
            """ for model, table, columns in TESTED_MODELS),
    ]
)

SELECTIVE_LOAD_RUN = " UNION ALL ".join(
    f"""
    SELECT {run} AS run_number, '{table}' AS table_name, {run >= first_load_run} AS requested,
           coalesce(sum(rows_loaded) FILTER ({run == first_load_run}), 0)::BIGINT AS rows_added,
           count(*) FILTER (outcome = 'rejected' AND {run == first_load_run}) AS responses_rejected,
           (SELECT count(*) FROM {table})
           + coalesce(sum(rows_loaded) FILTER ({run >= first_load_run}), 0)::BIGINT AS row_count
    FROM ({LOAD_OUTCOMES}) AS outcomes WHERE outcomes.table_name = '{table}'
    """
    for table, first_load_run in (
        dict.fromkeys(RAW_TABLES, 2) | {"raw_tournament_rosters": 1}
    ).items()
    for run in (1, 2)
)

ROSTER_PLAYER_BACKFILL = f"""
    WITH newest AS (
        SELECT * FROM roster_players
        QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY tournament_id, team_id)
    ), lineups AS (
        SELECT * FROM newest WHERE player_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY tournament_id, team_id, player_id
            ORDER BY player_name DESC NULLS FIRST, player_role DESC NULLS FIRST
        ) = 1
    ), teams AS ({FACT_TOURNAMENT_TEAM_PARTICIPATION})
    SELECT tournament_id, tournament_name, team_id, team_name,
           lineups.player_id, lineups.player_name, lineups.player_role, modified_at
    FROM teams JOIN lineups USING (tournament_id, team_id)
    UNION ALL
    SELECT * FROM teams ANTI JOIN lineups USING (tournament_id, team_id)
"""
