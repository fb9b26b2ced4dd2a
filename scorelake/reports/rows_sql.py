"""DuckDB SQL equivalents of the views in ``rows``."""

GAMES = """(
    SELECT *, team_score - opponent_score AS point_diff,
           coalesce(team_score > opponent_score, false)::BIGINT AS is_win
    FROM team_games)"""

RESULTS = f"""(
    FROM {GAMES} WHERE point_diff IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY game_id, team_id))"""

RECORD_AGGREGATES = """
    count(*) FILTER (team_score > opponent_score) AS wins,
    count(*) FILTER (team_score < opponent_score) AS losses,
    count(*) FILTER (team_score = opponent_score) AS ties,
    sum(team_score)::BIGINT AS points_for, sum(opponent_score)::BIGINT AS points_against
"""

KPI_AGGREGATES = """
    count(row_no) AS games, avg(team_score) AS avg_points_for,
    avg(opponent_score) AS avg_points_against, avg(is_win) AS win_rate
"""

DERIVE_OUTCOMES = f"""
SELECT row_no, game_id, team_id, season, week, team_score, opponent_score, point_diff, is_win
FROM {GAMES}
"""
