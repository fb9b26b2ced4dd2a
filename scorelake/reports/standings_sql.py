"""DuckDB SQL equivalents of the reports in ``standings``."""

from scorelake.feeds.feeds_sql import CURRENT_GAMES, CURRENT_TEAMS
from scorelake.reports.rows_sql import RECORD_AGGREGATES, RESULTS

SEASON_STANDINGS = f"""
WITH placed AS (
    SELECT *, rank() OVER (PARTITION BY season
                           ORDER BY win_rate DESC, points_for - points_against DESC) AS place
    FROM (SELECT season, team_id, {RECORD_AGGREGATES}, wins / count(*) AS win_rate
          FROM {RESULTS} WHERE seasontype = 2 AND season IS NOT NULL
          GROUP BY season, team_id))
SELECT placed.*, previous.place - placed.place AS places_gained
FROM placed
LEFT JOIN placed AS previous
       ON previous.team_id = placed.team_id AND previous.season = placed.season - 1
"""

HEAD_TO_HEAD = f"""
SELECT team_id, opponent_id, count(*) AS games, {RECORD_AGGREGATES},
       last(game_id ORDER BY date, game_id) AS last_game_id, max(date) AS last_date,
       last(point_diff ORDER BY date, game_id) AS last_point_diff
FROM {RESULTS}
WHERE team_id <> opponent_id
GROUP BY team_id, opponent_id
"""

STRENGTH_OF_SCHEDULE = f"""
WITH played AS (FROM {RESULTS} WHERE season IS NOT NULL AND team_id <> opponent_id)
SELECT season, team_id, count(*) AS games, avg(is_win) AS win_rate,
       count(their_rate) AS rated_games, avg(their_rate) AS opponent_win_rate
FROM (SELECT *, (SELECT avg(is_win) FROM played AS theirs
                 WHERE theirs.season = own.season AND theirs.team_id = own.opponent_id
                   AND theirs.opponent_id <> own.team_id) AS their_rate
      FROM played AS own)
GROUP BY season, team_id
"""

VENUE_HOME_ADVANTAGE = f"""
WITH results AS {RESULTS}, at_home AS (FROM results WHERE is_home = 1 AND venue_id IS NOT NULL)
SELECT *, avg_home_margin - avg_away_margin AS home_edge
FROM (SELECT venue_id, count(*) AS games, avg(is_win) AS home_win_rate,
             avg(point_diff) AS avg_home_margin
      FROM at_home GROUP BY venue_id)
LEFT JOIN (SELECT hosts.venue_id, avg(point_diff) AS avg_away_margin
           FROM (SELECT DISTINCT venue_id, team_id FROM at_home) AS hosts
           JOIN results USING (team_id)
           WHERE is_home = 0 GROUP BY hosts.venue_id) USING (venue_id)
"""

FEED_TO_LEADERBOARD = f"""
SELECT season,
       (row_number() OVER (PARTITION BY season
                           ORDER BY win_rate DESC, avg_point_diff DESC, team_id))::INT AS place,
       team_id, team_name, games, win_rate, avg_point_diff
FROM (SELECT season, team_id, count(*) AS games,
             count(*) FILTER (team_score > opponent_score) / games AS win_rate,
             sum(team_score - opponent_score) / games AS avg_point_diff
      FROM {CURRENT_GAMES} GROUP BY season, team_id)
LEFT JOIN {CURRENT_TEAMS} USING (team_id)
QUALIFY place <= 10
"""
