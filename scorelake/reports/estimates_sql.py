"""Exact DuckDB SQL counterparts of the reports in ``estimates``."""

FREQUENT_SCORELINES = """
SELECT greatest(team_score, opponent_score) AS high_score,
       least(team_score, opponent_score) AS low_score, count(*) AS games
FROM team_games
WHERE is_home = 1 AND team_score IS NOT NULL AND opponent_score IS NOT NULL
GROUP BY high_score, low_score
QUALIFY 200 * games >= sum(games) OVER ()
"""

EXACT_DISTINCT_COUNTS = """
WITH seasons AS (SELECT DISTINCT season FROM team_games)
SELECT season_from, season_to, count(*) AS row_count, count(DISTINCT game_id) AS games,
       count(DISTINCT team_id) AS teams,
       count(DISTINCT list_sort([team_id, opponent_id])) AS matchups
FROM seasons AS starts(season_from), seasons AS ends(season_to), team_games
WHERE season BETWEEN season_from AND season_to
GROUP BY season_from, season_to
"""
