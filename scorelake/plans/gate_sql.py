"""DuckDB SQL equivalents of the jobs in ``gate``."""

VALIDATE_UNIFIED = """
WITH present AS (SELECT column_name FROM (DESCRIBE team_games))
SELECT rule, column_name, violations, violations = 0 AS passed,
       (SELECT count(*) FROM team_games) AS row_count,
       (SELECT count(*) FROM present)::INT AS column_count
FROM (
    SELECT 'non_empty' AS rule, '*' AS column_name, (count(*) = 0)::BIGINT AS violations
    FROM team_games
    UNION ALL
    SELECT 'required_column', name, (name NOT IN (FROM present))::BIGINT
    FROM unnest(['game_id', 'date', 'team_id', 'opponent_id', 'is_home', 'team_score',
                 'opponent_score', 'season', 'seasontype', 'week']) AS required(name)
    UNION ALL
    SELECT 'non_null', 'team_score', count(*) - count(team_score) FROM team_games
    UNION ALL
    SELECT 'non_null', 'opponent_score', count(*) - count(opponent_score) FROM team_games
    UNION ALL
    SELECT 'range', 'week', count(*) FILTER (week IS NULL OR week < 1 OR week > 18) FROM team_games)
"""

PUBLISH_VALID_SEASONS = """
SELECT season, count(*) AS row_count,
       count(*) FILTER (team_score IS NULL OR opponent_score IS NULL) AS null_scores,
       count(*) FILTER (week IS NULL OR week < 1 OR week > 18) AS bad_weeks,
       null_scores + bad_weeks = 0 AS published,
       CASE WHEN published THEN row_count ELSE 0 END AS stored_rows
FROM team_games
GROUP BY season
"""

GAME_PAIR_CHECK = """
SELECT games.game_id, row_count,
       CASE WHEN row_count = 1 THEN 'one_row'
            WHEN row_count > 2 THEN 'extra_rows'
            WHEN a.team_id = b.team_id OR a.team_id <> b.opponent_id
              OR b.team_id <> a.opponent_id THEN 'teams'
            WHEN list_sort([a.is_home, b.is_home]) <> [0, 1] THEN 'sides'
            WHEN a.team_score IS DISTINCT FROM b.opponent_score
              OR b.team_score IS DISTINCT FROM a.opponent_score THEN 'scores'
            WHEN (a.date, a.venue_id, a.season, a.seasontype, a.week) IS DISTINCT FROM
                 (b.date, b.venue_id, b.season, b.seasontype, b.week) THEN 'details' END AS problem
FROM (SELECT game_id, count(*) AS row_count, min(row_no) AS first_no, max(row_no) AS last_no
      FROM team_games GROUP BY game_id) AS games
JOIN team_games AS a ON a.row_no = first_no
JOIN team_games AS b ON b.row_no = last_no
WHERE problem IS NOT NULL
"""
