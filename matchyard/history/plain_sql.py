"""DuckDB reference SQL for this package's queries, used by the tests to verify results."""

from matchyard.analytics.plain_sql import MATCH_SIDES
from matchyard.plans.plain_sql import version_order_sql
from matchyard.schemas import MATCHES

_MATCH_CONTENT_COLUMNS = ", ".join(MATCHES.content)


def _build_match_snapshot_sql(as_of_date: str) -> str:
    return f"""
        SELECT * FROM raw_matches WHERE ingested_at < TIMESTAMP '{as_of_date}'
        QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY {version_order_sql("raw_matches")}) = 1
    """


def build_change_detection_sql(table: str, key: str, tracked_columns: str) -> str:
    """Build SQL for each record's first load and every load in which `tracked_columns` changed."""
    return f"""
        SELECT * FROM (
            SELECT * FROM {table} WHERE {key} IS NOT NULL AND ingested_at IS NOT NULL
            QUALIFY row_number() OVER (
                PARTITION BY {key}, ingested_at ORDER BY {version_order_sql(table)}
            ) = 1
        )
        QUALIFY row({tracked_columns}) IS DISTINCT FROM
                lag(row({tracked_columns})) OVER (PARTITION BY {key} ORDER BY ingested_at)
    """


MATCHES_AS_OF = _build_match_snapshot_sql("2025-01-01")

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN o.{column} IS DISTINCT FROM n.{column} THEN '{column}' END"
    for column in MATCHES.content
)

MATCH_CHANGE_FEED = f"""
    SELECT n.match_id, if(o.match_id IS NULL, 'inserted', 'updated') AS change,
           CASE WHEN change = 'updated' THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END
               AS changed_columns,
           o.match_status AS old_status, n.match_status AS new_status,
           o.winner_id AS old_winner_id, n.winner_id AS new_winner_id
    FROM ({_build_match_snapshot_sql("2025-07-01")}) n
    LEFT JOIN ({_build_match_snapshot_sql("2025-06-01")}) o ON o.match_id = n.match_id
    WHERE n.match_id IS NOT NULL AND changed_columns IS DISTINCT FROM ''
"""

RAW_MATCHES_COMPACTION = f"""
    WITH placed AS (
        SELECT *, row_number() OVER (ORDER BY ingested_at, modified_at, {_MATCH_CONTENT_COLUMNS}) AS place
        FROM raw_matches WHERE match_id IS NOT NULL AND ingested_at IS NOT NULL
    ), marked AS (
        SELECT *, row({_MATCH_CONTENT_COLUMNS}) IS DISTINCT FROM
                  lag(row({_MATCH_CONTENT_COLUMNS})) OVER (PARTITION BY match_id ORDER BY place) AS differs
        FROM placed
    ), numbered AS (
        SELECT *,
               count(*) FILTER (differs) OVER (PARTITION BY match_id ORDER BY place) AS version_no
        FROM marked
    )
    SELECT {_MATCH_CONTENT_COLUMNS}, version_no, min(ingested_at) AS first_ingested_at,
           max(ingested_at) AS last_ingested_at, count(*) AS sightings
    FROM numbered GROUP BY ALL
"""

_TEAM_ATTRIBUTES = "team_name, team_acronym, team_slug, team_location"

DIM_TEAMS_HISTORY = f"""
    SELECT team_id, row_number() OVER versions AS version_no, {_TEAM_ATTRIBUTES},
           ingested_at AS valid_from, lead(ingested_at) OVER versions AS valid_to,
           valid_to IS NULL AS is_current
    FROM ({build_change_detection_sql("raw_teams", "team_id", _TEAM_ATTRIBUTES)})
    WINDOW versions AS (PARTITION BY team_id ORDER BY ingested_at)
"""

TEAM_AS_OF_MATCH = f"""
    SELECT match_id, slot, s.team_id, scheduled_at, team_name, team_acronym, team_location,
           t.ingested_at AS known_at
    FROM ({MATCH_SIDES}) s
    LEFT JOIN (
        SELECT *, row_number() OVER (ORDER BY {version_order_sql("raw_teams")}) AS age FROM raw_teams
    ) t ON t.team_id = s.team_id AND t.ingested_at <= scheduled_at
    QUALIFY row_number() OVER (PARTITION BY match_id, slot ORDER BY age) = 1
"""

WITHDRAWN_PARTICIPATIONS = """
    WITH spans AS (
        SELECT tournament_id, team_id, min(ingested_at) AS first_listed_at,
               max(ingested_at) AS last_listed_at, count(DISTINCT ingested_at) AS times_listed
        FROM raw_tournament_rosters WHERE team_id IS NOT NULL GROUP BY ALL
    )
    SELECT s.tournament_id, team_id, first_listed_at, last_listed_at,
           min(ingested_at) AS missing_since, times_listed
    FROM spans s JOIN (SELECT DISTINCT tournament_id, ingested_at FROM raw_tournament_rosters) l
      ON l.tournament_id = s.tournament_id AND ingested_at > last_listed_at
    GROUP BY ALL
"""

PLAYER_TEAM_STINTS = """
    WITH sightings AS (
        SELECT *, lag(team_id) OVER (PARTITION BY player_id ORDER BY ingested_at, team_id) AS last
        FROM (SELECT DISTINCT player_id, team_id, ingested_at FROM roster_players)
        WHERE COLUMNS(*) IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (last IS DISTINCT FROM team_id)
                  OVER (PARTITION BY player_id ORDER BY ingested_at, team_id)::INT AS stint_number
        FROM sightings
    )
    SELECT player_id, stint_number, team_id, first(last ORDER BY ingested_at) AS previous_team_id,
           min(ingested_at) AS first_seen_at, max(ingested_at) AS last_seen_at,
           count(DISTINCT tournament_id) AS tournaments
    FROM numbered JOIN roster_players USING (player_id, team_id, ingested_at)
    GROUP BY player_id, stint_number, team_id
"""
