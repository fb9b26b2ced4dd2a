"""DuckDB SQL equivalents of the reports in ``form``."""

from scorelake.reports.rows_sql import RESULTS

ROLLING_FORM = f"""
SELECT team_id, game_id, date, count(*) OVER five AS prior_games,
       avg(team_score) OVER five AS form_points_for,
       avg(opponent_score) OVER five AS form_points_against,
       avg(is_win) OVER five AS form_win_rate
FROM {RESULTS}
WINDOW five AS (PARTITION BY team_id ORDER BY date, game_id
                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

WIN_STREAKS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY date, game_id) AS nth,
           nth - row_number() OVER (PARTITION BY team_id, is_win ORDER BY date, game_id) AS island
    FROM {RESULTS}),
streaks AS (
    SELECT team_id, count(*) AS wins, min(date) AS began, max(date) AS ended, max(nth) AS last_nth
    FROM numbered WHERE is_win = 1 GROUP BY team_id, island)
SELECT team_id, coalesce(max(wins), 0) AS longest_streak,
       first(began ORDER BY wins DESC, last_nth) AS streak_start,
       first(ended ORDER BY wins DESC, last_nth) AS streak_end,
       coalesce(max(wins) FILTER (last_nth = played), 0) AS current_streak
FROM (SELECT team_id, count(*) AS played FROM numbered GROUP BY team_id)
LEFT JOIN streaks USING (team_id)
GROUP BY team_id
"""

REST_AND_TRAVEL = f"""
SELECT team_id, game_id, season, previous_game_id, rest_days,
       CASE WHEN isfinite(lat + lon + old_lat + old_lon) THEN 2 * 6371 * asin(sqrt(
           pow(sin((lat - old_lat) / 2), 2)
           + cos(lat) * cos(old_lat) * pow(sin((lon - old_lon) / 2), 2))) END AS travel_km,
       point_diff
FROM (SELECT *, lag(game_id) OVER games AS previous_game_id,
             (epoch_us(date) - lag(epoch_us(date)) OVER games) / 86400e6 AS rest_days,
             radians(venue_lat) AS lat, lag(lat) OVER games AS old_lat,
             radians(venue_lon) AS lon, lag(lon) OVER games AS old_lon
      FROM {RESULTS} WHERE season IS NOT NULL
      WINDOW games AS (PARTITION BY team_id, season ORDER BY date, game_id))
"""
