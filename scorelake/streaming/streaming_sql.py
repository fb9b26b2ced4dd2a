"""DuckDB reference queries for the live tables after their streams are fully processed."""

from scorelake.feeds import feeds_sql as feeds
from scorelake.plans.unify_sql import BUILD_UNIFIED
from scorelake.reports.rows_sql import KPI_AGGREGATES, RECORD_AGGREGATES
from scorelake.reports.teams_sql import BY_NAME

STREAM_INGEST_SCOREBOARD = f"SELECT * FROM {feeds.ALL_GAMES}"

STREAM_LATEST_SCORES = f"""
SELECT * EXCLUDE (event_pos)
FROM {feeds.first(feeds.ALL_GAMES, "game_id, team_id", f"{feeds.NEWEST_FIRST}, {feeds.FEED_ORDER}")}
"""

STREAM_LIVE_STANDINGS = f"""
SELECT season, team_id, count(*) AS games, {RECORD_AGGREGATES}
FROM ({STREAM_LATEST_SCORES})
GROUP BY season, team_id
"""

_FETCH_OUTCOMES = " UNION ".join(
    f"SELECT '{source}' AS source, response_id, fetched_at, {feeds.FAILURE} AS failure FROM {log}"
    for source, log in [
        ("scoreboard", "scoreboard_responses"),
        ("teams", "team_responses"),
        ("venues", "venue_responses"),
        ("timezones", "timezone_responses"),
    ]
)

STREAM_FETCH_HEALTH = f"""
SELECT source, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) AS responses, count(*) FILTER (failure IS NULL) AS accepted,
       count(*) FILTER (failure = 'transport') AS transport_failures,
       count(*) FILTER (failure = 'http') AS http_failures,
       count(*) FILTER (failure = 'malformed') AS malformed
FROM ({_FETCH_OUTCOMES})
GROUP BY source, hour_start
"""

STREAM_LATE_RESPONSES = """
SELECT *, (epoch_us(newest_seen) - epoch_us(fetched_at)) // 1000000 AS seconds_late
FROM (SELECT *, max(fetched_at) OVER (PARTITION BY league_id ORDER BY response_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
      FROM (SELECT DISTINCT response_id, league_id, fetched_at FROM scoreboard_responses))
WHERE fetched_at < newest_seen - INTERVAL 1 HOUR
"""

STREAM_UNIFIED = BUILD_UNIFIED

STREAM_TEAM_SUMMARY = f"""
SELECT team_team_name, {KPI_AGGREGATES}, avg(point_diff) AS avg_point_diff, max(date) AS last_date
{BY_NAME}
"""

STREAM_PAIR_SIDES = """
SELECT game_id, date, home.row_no AS home_row_no, away.row_no AS away_row_no,
       home.team_score AS home_score, away.team_score AS away_score,
       [home.team_id, home.opponent_id, home.team_score, home.opponent_score] IS NOT DISTINCT FROM
       [away.opponent_id, away.team_id, away.opponent_score, away.team_score] AS mirrored
FROM team_games AS home JOIN team_games AS away USING (game_id, date)
WHERE home.is_home = 1 AND away.is_home = 0
"""
