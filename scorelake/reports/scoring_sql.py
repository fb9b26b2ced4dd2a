"""DuckDB SQL equivalents of the reports in ``scoring``."""

from scorelake.reports.rows_sql import GAMES, KPI_AGGREGATES, RESULTS

KPI_SUMMARY = f"SELECT {KPI_AGGREGATES} FROM {GAMES}"

WEEKLY_POINTS = """
SELECT week, avg(team_score) AS avg_points_for, avg(opponent_score) AS avg_points_allowed
FROM team_games
WHERE week IS NOT NULL
GROUP BY week
ORDER BY week
"""

HOME_AWAY_SCORING = """
SELECT 'Home' AS side, avg(team_score) AS avg_points FROM team_games WHERE is_home = 1
UNION ALL
SELECT 'Away', avg(team_score) FROM team_games WHERE is_home = 0
"""

SCORE_HISTOGRAM = """
WITH span AS (
    SELECT CASE WHEN min(team_score) = max(team_score) THEN 0.5 ELSE 0 END AS padding,
           coalesce(min(team_score), 0) - padding AS low,
           coalesce(max(team_score), 1) + padding - low AS width
    FROM team_games)
SELECT bin::INT AS bin, low + width * bin / 15 AS bin_low, low + width * (bin + 1) / 15 AS bin_high,
       (SELECT count(*) FROM team_games
        WHERE (team_score - low) * 15 >= width * bin
          AND ((team_score - low) * 15 < width * (bin + 1) OR bin = 14)) AS row_count
FROM span, range(15) AS bins(bin)
ORDER BY bin
"""

SCORING_CUBE = f"""
SELECT grouping(season, seasontype, week, is_home)::INT AS pooled,
       season, seasontype, week, is_home, {KPI_AGGREGATES}
FROM {GAMES}
GROUP BY CUBE (season, seasontype, week, is_home)
HAVING games > 0
"""

LOCAL_KICKOFF_SCORING = f"""
SELECT coalesce(isodow(timezone(zones.name, date)), -1)::INT AS local_weekday,
       coalesce(hour(timezone(zones.name, date)), -1)::INT AS local_hour,
       count(*) AS games, avg(team_score + opponent_score) AS avg_total_points,
       avg(is_win) AS home_win_rate
FROM {RESULTS} LEFT JOIN pg_timezone_names() AS zones ON zones.name = timezone
WHERE is_home = 1
GROUP BY ALL
"""
