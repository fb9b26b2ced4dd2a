"""DuckDB SQL equivalents of the reports in ``teams``."""

from scorelake.reports.rows_sql import GAMES, KPI_AGGREGATES

BY_NAME = f"FROM {GAMES} WHERE team_team_name IS NOT NULL GROUP BY team_team_name"

OFFENSE_VS_DEFENSE = f"""
SELECT team_team_name, avg(team_score) AS points_for, avg(opponent_score) AS points_allowed
{BY_NAME}
"""

TEAM_RANKINGS = f"""
SELECT team_team_name, count(team_score) AS games, avg(team_score) AS avg_points,
       avg(opponent_score) AS avg_allowed, avg(is_win) AS win_rate,
       avg_points - avg_allowed AS point_diff
{BY_NAME}
ORDER BY avg_points - avg_allowed DESC NULLS LAST, team_team_name
"""

TEAM_SUMMARY = f"""
SELECT team_team_name, {KPI_AGGREGATES}, avg(point_diff) AS avg_point_diff
{BY_NAME}
ORDER BY win_rate DESC, avg_point_diff DESC NULLS LAST, team_team_name
"""
