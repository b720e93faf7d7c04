"""DuckDB SQL reference implementations of this package's queries, used to verify them in tests."""

_ENTITIES = "'leagues', 'tournaments', 'teams', 'matches'"

_DOCUMENTS = "SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS doc FROM api_responses"

LIST_RESPONSES = f"""
    SELECT *, json_extract(doc, '$[*]') AS elements FROM ({_DOCUMENTS})
    WHERE entity IN ({_ENTITIES}) AND http_status < 400 AND json_type(doc) = 'ARRAY'
"""

LIST_ELEMENTS = f"""
    SELECT response_id, entity, fetched_at, unnest(elements) AS element,
           (generate_subscripts(elements, 1) - 1)::INT AS position
    FROM ({LIST_RESPONSES})
"""

RESPONSE_VALIDATION = f"""
    SELECT response_id, entity,
           CASE WHEN entity NOT IN ({_ENTITIES}) THEN 'unsupported_entity'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN doc IS NULL THEN 'invalid_json'
                WHEN json_type(doc) <> 'ARRAY' THEN 'not_a_list'
                WHEN NOT list_has_all(['OBJECT'], json_type(doc, '$[*]')) THEN 'non_object_record'
                ELSE 'ok' END AS verdict,
           CASE WHEN verdict = 'ok' THEN json_array_length(doc)::BIGINT END AS record_count
    FROM ({_DOCUMENTS})
"""

RECORD_SHAPE_CHECK = f"""
    SELECT entity, count(position) AS records,
           records - count(*) FILTER (json_exists(element, '$.id')) AS missing_id,
           records - count(*) FILTER (json_exists(element, '$.name')) AS missing_name,
           records > 0 AND missing_id = 0 AND missing_name = 0 AS passed
    FROM (SELECT unnest([{_ENTITIES}]) AS entity) LEFT JOIN ({LIST_ELEMENTS}) USING (entity)
    GROUP BY entity
"""

NESTED_LOOKUP_DEFAULT = f"""
    SELECT response_id, position,
           CASE WHEN json_exists(element, '$.league.name')
                THEN element ->> '$.league.name' ELSE 'unknown' END AS league_name,
           CASE WHEN json_exists(element, '$.videogame.name')
                THEN element ->> '$.videogame.name' ELSE 'unknown' END AS videogame_name
    FROM ({LIST_ELEMENTS}) WHERE entity = 'matches'
"""

PAYLOAD_FIELD_DRIFT = f"""
    WITH objects AS (
        SELECT *, count(*) OVER (PARTITION BY entity) AS total
        FROM ({LIST_ELEMENTS}) WHERE json_type(element) = 'OBJECT'
    ), keyed AS (
        SELECT *, unnest(json_keys(element)) AS field_name,
               lower(unnest(json_type(element, '$.*'))) AS kind
        FROM objects
    )
    SELECT entity, field_name,
           CASE WHEN kind IN ('null', 'boolean', 'array', 'object') THEN kind
                WHEN kind = 'varchar' THEN 'string' ELSE 'number' END AS json_type,
           count(*) AS records, count(*) / max(total) AS share,
           min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
    FROM keyed GROUP BY ALL
"""


def _json_type_check_sql(path: str, expected_type: str) -> str:
    return f"coalesce(json_type(element, '$.{path}'), 'NULL') IN ('NULL', '{expected_type}')"


def _accepted_responses_sql(
    entity: str,
    object_paths: str = "",
    bigint_paths: str = "",
    timestamp_paths: str = "",
    also: str = "true",
) -> str:
    """Build SQL for `entity` array responses in which each path has its expected type or is null."""
    checks = ["json_type(element) = 'OBJECT'", also]
    checks += [_json_type_check_sql(path, "OBJECT") for path in object_paths.split()]
    for paths, sql_type in (
        (f"id {bigint_paths}", "BIGINT"),
        (f"modified_at {timestamp_paths}", "TIMESTAMP"),
    ):
        exprs = [f"(element ->> '$.{path}')" for path in paths.split()]
        checks += [
            f"({expr} IS NULL OR try_cast({expr} AS {sql_type}) IS NOT NULL)"
            for expr in exprs
        ]
    return f"""
        SELECT response_id FROM ({LIST_RESPONSES}) WHERE entity = '{entity}'
        EXCEPT SELECT response_id FROM ({LIST_ELEMENTS}) WHERE ({" AND ".join(checks)}) IS NOT TRUE
    """


ACCEPTED_RESPONSES = {
    "raw_leagues": _accepted_responses_sql("leagues"),
    "raw_teams": _accepted_responses_sql("teams"),
    "raw_tournaments": _accepted_responses_sql(
        "tournaments", "league videogame", "league.id", "begin_at end_at"
    ),
    "raw_matches": _accepted_responses_sql(
        "matches",
        "tournament league videogame winner"
        " opponents[0] opponents[0].opponent opponents[1] opponents[1].opponent",
        "tournament.id league.id number_of_games winner.id"
        " opponents[0].opponent.id opponents[1].opponent.id",
        "scheduled_at begin_at end_at",
        _json_type_check_sql("opponents", "ARRAY"),
    ),
    "raw_tournament_rosters": _accepted_responses_sql(
        "tournaments",
        also=_json_type_check_sql("teams", "ARRAY")
        + " AND list_has_all(['OBJECT'], json_type(element, '$.teams[*]'))",
    ),
}

_ALL_ACCEPTED = " UNION ALL ".join(
    f"SELECT response_id, '{table_name}' AS table_name, true AS accepted FROM ({query})"
    for table_name, query in ACCEPTED_RESPONSES.items()
)

LOAD_OUTCOMES = f"""
    WITH routes(entity, table_name) AS (
        VALUES ('leagues', 'raw_leagues'), ('teams', 'raw_teams'), ('matches', 'raw_matches'),
               ('tournaments', 'raw_tournaments'), ('tournaments', 'raw_tournament_rosters')
    ), sizes AS (
        SELECT response_id, count(*) AS records, sum(json_array_length(element, '$.teams')) AS teams
        FROM ({LIST_ELEMENTS}) GROUP BY response_id
    ), counted AS (
        SELECT response_id, table_name, accepted,
               coalesce(CASE WHEN accepted IS NULL THEN 0
                             WHEN table_name = 'raw_tournament_rosters' THEN teams
                             ELSE records END, 0)::BIGINT AS rows_loaded
        FROM api_responses LEFT JOIN routes USING (entity) LEFT JOIN sizes USING (response_id)
        LEFT JOIN ({_ALL_ACCEPTED}) USING (response_id, table_name)
    )
    SELECT response_id, table_name,
           CASE WHEN accepted IS NULL THEN 'rejected' WHEN rows_loaded = 0 THEN 'empty'
                ELSE 'loaded' END AS outcome,
           rows_loaded
    FROM counted
"""
