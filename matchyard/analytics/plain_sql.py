"""DuckDB reference SQL that tests use to verify the results of the analytics queries."""

from matchyard.plans.plain_sql import (
    MART_TOURNAMENT_ACTIVITY,
    STG_LEAGUES,
    STG_MATCHES,
    STG_TEAMS,
)

MATCH_SIDES = f"""
    SELECT * FROM (
        SELECT *, unnest([1, 2]) AS slot, unnest([opponent_1_id, opponent_2_id]) AS team_id,
               unnest([opponent_2_id, opponent_1_id]) AS opponent_id
        FROM ({STG_MATCHES})
    ) WHERE team_id IS NOT NULL
"""

TEAM_RESULTS = f"""
    SELECT *, coalesce(winner_id = team_id, false) AS is_winner
    FROM ({MATCH_SIDES}) WHERE match_status = 'finished'
"""

_RESULT_AGGREGATES = "count(*) AS played, count(*) FILTER (is_winner) AS wins"

TEAM_WIN_RATES = f"""
    SELECT team_id, team_name, {_RESULT_AGGREGATES}, wins / played AS win_rate
    FROM ({TEAM_RESULTS}) LEFT JOIN ({STG_TEAMS}) USING (team_id) GROUP BY team_id, team_name
"""

TEAM_MATCH_HISTORY = f"""
    SELECT team_id, row_number() OVER career AS match_no, match_id, scheduled_at, opponent_id,
           is_winner, count(*) FILTER (is_winner) OVER career AS wins_to_date,
           avg(is_winner::INT) OVER (career ROWS 9 PRECEDING) AS recent_win_rate,
           lag(scheduled_at) OVER career AS previous_at
    FROM ({TEAM_RESULTS}) WHERE scheduled_at IS NOT NULL
    WINDOW career AS (PARTITION BY team_id ORDER BY scheduled_at, match_id, slot)
"""

TEAM_MONTHLY_PERFORMANCE = f"""
    WITH months AS (
        SELECT team_id, date_trunc('month', scheduled_at)::DATE AS month, {_RESULT_AGGREGATES}
        FROM ({TEAM_RESULTS}) WHERE scheduled_at IS NOT NULL GROUP BY ALL
    )
    SELECT m.*, m.wins / m.played AS win_rate,
           max(e.wins / e.played) FILTER (e.month = m.month - INTERVAL 1 MONTH)
               AS previous_win_rate,
           sum(e.wins) / sum(e.played) AS rolling_win_rate
    FROM months m JOIN months e
      ON e.team_id = m.team_id AND e.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month
    GROUP BY ALL
"""

TEAM_WIN_STREAKS = f"""
    WITH marked AS (
        SELECT *, match_no - rank() OVER (PARTITION BY team_id, is_winner ORDER BY match_no) AS run
        FROM ({TEAM_MATCH_HISTORY})
    ), runs AS (
        SELECT team_id, sum(if(is_winner, 1, -1))::BIGINT AS signed, max(match_no) AS last_no
        FROM marked GROUP BY team_id, is_winner, run
    )
    SELECT team_id, greatest(max(signed), 0) AS longest_win_streak,
           greatest(-min(signed), 0) AS longest_winless_streak,
           arg_max(signed, last_no) AS current_streak
    FROM runs GROUP BY team_id
"""

HEAD_TO_HEAD_RECORDS = f"""
    SELECT team_id AS team_a_id, opponent_id AS team_b_id, count(*) AS meetings,
           count(*) FILTER (winner_id = team_id) AS wins_a,
           count(*) FILTER (winner_id = opponent_id) AS wins_b,
           meetings - wins_a - wins_b AS undecided, max(scheduled_at) AS last_met_at
    FROM ({TEAM_RESULTS}) WHERE team_id < opponent_id GROUP BY team_id, opponent_id
"""

LOCATION_MATCHUPS = f"""
    WITH teams AS ({STG_TEAMS})
    SELECT videogame_name, own.team_location, other.team_location AS opponent_location, {_RESULT_AGGREGATES},
           wins / played AS win_rate
    FROM ({TEAM_RESULTS}) r
    LEFT JOIN teams own ON own.team_id = r.team_id
    LEFT JOIN teams other ON other.team_id = r.opponent_id
    WHERE opponent_id IS NOT NULL GROUP BY 1, 2, 3
"""

TOURNAMENT_STANDINGS = f"""
    SELECT tournament_id, team_id, {_RESULT_AGGREGATES},
           rank() OVER (PARTITION BY tournament_id ORDER BY wins DESC) AS place,
           count(*) OVER (PARTITION BY tournament_id) AS field_size
    FROM ({TEAM_RESULTS}) WHERE tournament_id IS NOT NULL GROUP BY tournament_id, team_id
"""

TOURNAMENT_SIZE_DISTRIBUTION = f"""
    SELECT videogame_name, team_count, count(*) AS tournaments,
           sum(total_matches)::BIGINT AS total_matches,
           count(*) / sum(count(*)) OVER (PARTITION BY videogame_name) AS share
    FROM ({MART_TOURNAMENT_ACTIVITY}) GROUP BY videogame_name, team_count
"""

MOST_ACTIVE_TOURNAMENTS = f"""
    SELECT videogame_name,
           row_number() OVER (
               PARTITION BY videogame_name
               ORDER BY total_matches DESC, team_count DESC, tournament_id
           )::INT AS place,
           tournament_id, tournament_name, league_name, total_matches, team_count
    FROM ({MART_TOURNAMENT_ACTIVITY}) WHERE tournament_id IS NOT NULL QUALIFY place <= 10
"""

LEAGUE_ACTIVITY_SUMMARY = f"""
    WITH activity AS ({MART_TOURNAMENT_ACTIVITY})
    SELECT l.league_id, l.league_name, count(a.league_id) AS tournaments,
           (SELECT count(DISTINCT team_id)
            FROM activity own JOIN raw_tournament_rosters USING (tournament_id)
            WHERE own.league_id = l.league_id) AS distinct_teams,
           coalesce(sum(COLUMNS('_matches$')), 0)::BIGINT, max(begin_at) AS last_begin_at
    FROM ({STG_LEAGUES}) l LEFT JOIN activity a ON a.league_id = l.league_id
    GROUP BY l.league_id, l.league_name
"""

SIMILAR_TOURNAMENTS = """
    WITH fields AS (
        SELECT tournament_id, team_id, count(*) OVER (PARTITION BY tournament_id) AS size
        FROM raw_tournament_rosters WHERE tournament_id IS NOT NULL AND team_id IS NOT NULL
        GROUP BY tournament_id, team_id QUALIFY size >= 4
    )
    SELECT a.tournament_id AS tournament_a_id, b.tournament_id AS tournament_b_id,
           count(*) AS shared_teams, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM fields a JOIN fields b ON a.team_id = b.team_id AND a.tournament_id < b.tournament_id
    GROUP BY 1, 2, a.size, b.size HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
"""

MATCH_PAGE_SLICE = f"""
    SELECT row_number() OVER (ORDER BY scheduled_at DESC NULLS LAST, match_id) AS position,
           match_id, match_name, match_status, scheduled_at
    FROM ({STG_MATCHES}) QUALIFY position BETWEEN 51 AND 100
"""

MATCH_ACTIVITY_ROLLUP = f"""
    SELECT (3 - bit_count(grouping(videogame_name, league_id, month)))::INT AS level,
           videogame_name, league_id, month, count(*) AS matches,
           count(*) FILTER (match_status = 'finished') AS finished_matches,
           count(DISTINCT tournament_id) AS tournaments
    FROM (SELECT *, date_trunc('month', scheduled_at)::DATE AS month FROM ({STG_MATCHES}))
    GROUP BY ROLLUP (videogame_name, league_id, month) HAVING count(*) > 0
"""

MATCH_TIMING_PERCENTILES = f"""
    WITH sorted AS (
        SELECT videogame_name, number_of_games, count(*) AS matches,
               list_sort(list(floor(epoch(end_at - begin_at))::BIGINT)) AS durations,
               list_sort(list(floor(epoch(begin_at - scheduled_at))::BIGINT)) AS delays
        FROM ({STG_MATCHES})
        WHERE match_status = 'finished' AND scheduled_at IS NOT NULL AND end_at >= begin_at
        GROUP BY ALL
    )
    SELECT videogame_name, number_of_games, matches,
           durations[(matches * 50 + 99) // 100] AS duration_p50,
           durations[(matches * 90 + 99) // 100] AS duration_p90,
           durations[(matches * 99 + 99) // 100] AS duration_p99,
           delays[(matches * 50 + 99) // 100] AS delay_p50,
           delays[(matches * 90 + 99) // 100] AS delay_p90
    FROM sorted
"""

PEAK_CONCURRENT_MATCHES = f"""
    WITH runs AS (SELECT * FROM ({STG_MATCHES}) WHERE begin_at < end_at), loads AS (
        SELECT m.videogame_name, m.begin_at, count(*) AS running
        FROM runs m JOIN runs o ON m.videogame_name IS NOT DISTINCT FROM o.videogame_name
                               AND o.begin_at <= m.begin_at AND m.begin_at < o.end_at
        GROUP BY m.match_id, m.videogame_name, m.begin_at
    )
    SELECT videogame_name, begin_at::DATE AS begin_date, count(*) AS matches_begun,
           max(running) AS peak_matches, first(begin_at ORDER BY running DESC, begin_at) AS peak_at
    FROM loads GROUP BY ALL
"""

TEAM_SCHEDULE_OVERLAPS = f"""
    WITH bookings AS (
        SELECT DISTINCT team_id, match_id, begin_at, end_at
        FROM ({MATCH_SIDES}) WHERE match_id IS NOT NULL AND begin_at < end_at
    )
    SELECT b.*, count(*) AS overlapping
    FROM bookings b JOIN bookings o ON b.team_id = o.team_id AND b.match_id <> o.match_id
                                   AND b.begin_at < o.end_at AND o.begin_at < b.end_at
    GROUP BY ALL
"""
