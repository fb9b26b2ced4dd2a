"""DuckDB SQL equivalents of the jobs in ``profile``."""

from scorelake import datasets, schemas
from scorelake.functions import parsing_sql as parse
from scorelake.plans.clean_sql import CLEAN_SCOREBOARD, RAW_SCHEMAS, typed_rows

SEASON_ROW_COUNTS = f"""
SELECT season, count(*) AS row_count
FROM (SELECT {parse.integer("season")} AS season FROM scoreboard_raw)
WHERE season IS NOT NULL
GROUP BY season
ORDER BY row_count DESC, season
"""

_MISSING_COUNTS = " UNION ALL ".join(
    f"""SELECT '{rules.dataset}' AS dataset, '{name}' AS column_name, {position} AS place,
               count(*) FILTER ({parse.missing(name)}) AS violations
        FROM {rules.dataset}_raw"""
    for rules in datasets.ALL
    for position, name in enumerate(rules.non_nullable)
)

CHECK_NON_NULL = f"""
SELECT dataset, column_name, violations, violations = 0 AS passed,
       violations > 0 AND violations = sum(violations) OVER (PARTITION BY dataset ORDER BY place)
           AS stops_run
FROM ({_MISSING_COUNTS})
"""

_CELLS = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{name}' AS column_name, {name} AS spelling,
               CASE WHEN {parse.missing(name)} THEN 'missing'
                    WHEN {parse.PARSERS[dtype](name)} IS NULL THEN 'invalid'
                    ELSE 'valid' END AS state
        FROM {dataset}_raw
        UNION ALL SELECT '{dataset}', '{name}', NULL, 'listed even if the table is empty'"""
    for dataset, schema in RAW_SCHEMAS.items()
    for name, dtype in schema.items()
    if dtype in ("bigint", "double", "timestamp")
)

COERCION_FAILURES = f"""
SELECT dataset, column_name,
       coalesce(sum(n) FILTER (state = 'missing'), 0)::BIGINT AS missing_values,
       coalesce(sum(n) FILTER (state = 'invalid'), 0)::BIGINT AS invalid_values,
       coalesce(sum(n) FILTER (state = 'valid'), 0)::BIGINT AS valid_values,
       first(spelling ORDER BY n DESC, spelling) FILTER (state = 'invalid') AS top_invalid,
       coalesce(max(n) FILTER (state = 'invalid'), 0) AS top_invalid_count
FROM (SELECT *, count(*) AS n FROM ({_CELLS}) GROUP BY ALL)
GROUP BY dataset, column_name
"""

_FIRST_INVALID_COLUMN = " ".join(
    f"WHEN typed.{name} IS NULL THEN {{'name': '{name}', 'spelling': raw.{name}}}"
    for name in datasets.REQUIRED_GAME_COLUMNS
)
_DIFFERS = " OR ".join(
    f"typed.{name} IS DISTINCT FROM kept.{name}" for name in schemas.SCOREBOARD
)

REJECTED_ROWS = f"""
WITH typed AS {typed_rows(datasets.SCOREBOARD)}
SELECT line_no,
       CASE WHEN {parse.missing("unusable.spelling")} THEN 'missing' ELSE 'invalid' END AS reason,
       unusable.name AS column_name, unusable.spelling AS raw_value,
       NULL::BIGINT AS kept_line_no, NULL::BOOLEAN AS contradicts
FROM (SELECT line_no, CASE {_FIRST_INVALID_COLUMN} END AS unusable
      FROM typed JOIN scoreboard_raw AS raw USING (line_no)
      WHERE NOT is_valid)
UNION ALL
SELECT typed.line_no, 'duplicate', NULL, NULL, kept.line_no, {_DIFFERS}
FROM typed JOIN ({CLEAN_SCOREBOARD}) AS kept USING (game_id, team_id)
WHERE is_valid AND typed.line_no <> kept.line_no
"""

JOIN_COVERAGE = f"""
WITH games AS ({CLEAN_SCOREBOARD}),
used AS (
    SELECT 'team' AS role, 'teams' AS dataset, team_id AS id, date FROM games
    UNION ALL SELECT 'opponent', 'teams', opponent_id, date FROM games
    UNION ALL SELECT 'venue', 'venues', venue_id, date FROM games WHERE venue_id IS NOT NULL),
listed AS (
    SELECT 'teams' AS dataset, team_id AS id, is_valid FROM {typed_rows(datasets.TEAMS)}
    UNION SELECT 'venues', venue_id, is_valid FROM {typed_rows(datasets.VENUES)})
SELECT role, id AS missing_id, count(*) AS row_count, min(date) AS first_date,
       max(date) AS last_date, count(is_valid) > 0 AS was_dropped
FROM (FROM used ANTI JOIN (FROM listed WHERE is_valid) USING (dataset, id))
LEFT JOIN listed USING (dataset, id)
GROUP BY role, id
"""
