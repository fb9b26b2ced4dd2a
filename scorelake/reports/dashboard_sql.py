"""DuckDB SQL equivalents of the jobs in ``dashboard``."""

from scorelake.reports.rows_sql import GAMES


def _step(source: str, column: str, predicate: str) -> str:
    """Build a filter subquery that keeps all of a selection's rows if ``column`` is all null."""
    return f"""(
        FROM {source}
        QUALIFY count({column}) OVER (PARTITION BY selection_id) = 0
             OR {column} IS NOT NULL AND {predicate})"""


def _between(column: str) -> str:
    return f"{column} BETWEEN coalesce({column}_from, {column}) AND coalesce({column}_to, {column})"


_STEPS = f"""
WITH by_season AS {_step(f"dashboard_selections, {GAMES}", "season", _between("season"))},
by_type AS {_step("by_season", "seasontype", "seasontype IN coalesce(season_types, [seasontype])")},
by_week AS {_step("by_type", "week", _between("week"))},
selected AS (
    FROM by_week
    WHERE CASE home_filter WHEN 'Home only' THEN is_home = 1 WHEN 'Away only' THEN is_home = 0
               ELSE true END
      AND CASE WHEN team_mode = 'Single team' AND team_a <> '' THEN team_team_name = team_a
               WHEN team_mode = 'Compare two teams' AND team_a <> '' AND team_b <> ''
                    THEN team_team_name IN (team_a, team_b)
               ELSE true END)
"""

FILTER_CASCADE = f"{_STEPS} SELECT selection_id, row_no, game_id, team_id FROM selected"

PREVIEW_ROWS = f"""{_STEPS}
SELECT * EXCLUDE (season_from, season_to, season_types, week_from, week_to, home_filter,
                  team_mode, team_a, team_b)
FROM selected
QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY row_no) <= 200
ORDER BY selection_id, row_no
"""

FILTER_BOUNDS = f"""{_STEPS}
SELECT selection_id,
       (SELECT min(season) FROM team_games) AS season_min,
       (SELECT max(season) FROM team_games) AS season_max,
       coalesce(offered_types, []) AS offered_types, week_min, week_max
FROM dashboard_selections
LEFT JOIN (SELECT selection_id, list(DISTINCT seasontype ORDER BY seasontype) AS offered_types
           FROM by_season WHERE seasontype IS NOT NULL GROUP BY ALL) USING (selection_id)
LEFT JOIN (SELECT selection_id, min(week) AS week_min, max(week) AS week_max
           FROM by_type GROUP BY ALL) USING (selection_id)
"""

DISTINCT_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS value,
               row_number() OVER (ORDER BY {name}) AS sort_pos
        FROM team_games WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in ("seasontype", "week", "team_team_name")
)

_HALVES = ", ".join(
    f"""count(*) FILTER (team_team_name = team_{team}) AS {team}_games,
        avg(team_score) FILTER (team_team_name = team_{team}) AS {team}_points_for,
        avg(opponent_score) FILTER (team_team_name = team_{team}) AS {team}_points_against,
        avg(is_win) FILTER (team_team_name = team_{team}) AS {team}_win_rate"""
    for team in "ab"
)

TEAM_COMPARISON = f"""{_STEPS}
SELECT selection_id, season, {_HALVES},
       count(*) FILTER (team_team_name = team_a AND opp_team_name = team_b) AS meetings
FROM selected
WHERE team_mode = 'Compare two teams' AND team_a <> '' AND team_b <> '' AND season IS NOT NULL
GROUP BY selection_id, season
"""

DASHBOARD_REFRESH = f"""{_STEPS}
SELECT selection_id, panel, label, count(row_no) AS games, avg(team_score) AS avg_points_for,
       avg(opponent_score) AS avg_points_against, avg(point_diff) AS avg_point_diff,
       avg(is_win) AS win_rate
FROM (SELECT selection_id, row_no, team_score, opponent_score, point_diff, is_win,
             unnest(['total', 'side', 'week', 'team']) AS panel,
             unnest(['all', CASE is_home WHEN 1 THEN 'Home' WHEN 0 THEN 'Away' END,
                     week::VARCHAR, team_team_name]) AS label
      FROM selected
      UNION ALL BY NAME
      SELECT selection_id, unnest(['total', 'side', 'side']) AS panel,
             unnest(['all', 'Home', 'Away']) AS label
      FROM dashboard_selections)
WHERE label IS NOT NULL
GROUP BY selection_id, panel, label
"""

DASHBOARD_HISTOGRAMS = f"""{_STEPS},
spans AS (
    SELECT selection_id, CASE WHEN min(team_score) = max(team_score) THEN 0.5 ELSE 0 END AS padding,
           coalesce(min(team_score), 0) - padding AS low,
           coalesce(max(team_score), 1) + padding - low AS width
    FROM dashboard_selections LEFT JOIN selected USING (selection_id)
    GROUP BY selection_id)
SELECT selection_id, bin::INT AS bin,
       low + width * bin / 15 AS bin_low, low + width * (bin + 1) / 15 AS bin_high,
       (SELECT count(*) FROM selected
        WHERE selected.selection_id = spans.selection_id AND (team_score - low) * 15 >= width * bin
          AND ((team_score - low) * 15 < width * (bin + 1) OR bin = 14)) AS row_count
FROM spans, range(15) AS bins(bin)
"""

DASHBOARD_RANKINGS = f"""{_STEPS}
SELECT selection_id, team_team_name, count(team_score) AS games, avg(team_score) AS avg_points,
       avg(opponent_score) AS avg_allowed, avg(is_win) AS win_rate,
       avg_points - avg_allowed AS point_diff
FROM selected
WHERE team_team_name IS NOT NULL
GROUP BY selection_id, team_team_name
"""
