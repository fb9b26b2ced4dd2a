"""DuckDB SQL equivalents of the jobs in ``updates``."""

from scorelake import schemas
from scorelake.feeds import feeds_sql as feeds

_EARLIEST = feeds.first(
    feeds.accepted("scoreboard_responses"), "url", feeds.OLDEST_FIRST
)
_FIRST_LOAD = feeds.valid_games(_EARLIEST)
_LATEST_LOAD = feeds.valid_games(feeds.current("scoreboard_responses"))
_WEEKLY_KEY = "season, seasontype, week, game_id, team_id"

REFRESH_ONE_WEEK = f"""
SELECT * EXCLUDE (fetched_at, event_pos)
FROM (FROM {feeds.first(_FIRST_LOAD, _WEEKLY_KEY, feeds.FEED_ORDER)}
      WHERE [season, seasontype, week] <> [2023, 2, 1]
      UNION ALL
      FROM {feeds.first(_LATEST_LOAD, _WEEKLY_KEY, feeds.FEED_ORDER)}
      WHERE [season, seasontype, week] = [2023, 2, 1])
"""

_STORED = ", ".join(name for name in schemas.SCOREBOARD if name != "venue_name")

SCOREBOARD_UPSERT = f"""
WITH known AS (SELECT {_STORED} FROM {feeds.first("team_games", "game_id, team_id", "row_no")}),
changes AS (SELECT {_STORED} FROM {feeds.CURRENT_GAMES})
SELECT *, 'kept' AS action FROM known ANTI JOIN changes USING (game_id, team_id)
UNION ALL
SELECT *, 'inserted' FROM changes ANTI JOIN known USING (game_id, team_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM changes INTERSECT FROM known)
UNION ALL
SELECT *, 'updated' FROM (FROM changes EXCEPT FROM known) SEMI JOIN known USING (game_id, team_id)
"""

_DIFFERING = ", ".join(
    f"CASE WHEN was.{name} IS DISTINCT FROM now.{name} THEN '{name}' END"
    for name in schemas.SCOREBOARD
)

REFRESH_DIFF = f"""
SELECT game_id, team_id,
       CASE WHEN was.date IS NULL THEN 'added' WHEN now.date IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN list_filter([{_DIFFERING}], lambda c: c IS NOT NULL)
            ELSE [] END AS changed_columns,
       was.team_score AS old_team_score, was.opponent_score AS old_opponent_score,
       now.team_score AS new_team_score, now.opponent_score AS new_opponent_score
FROM {feeds.first(_FIRST_LOAD, "game_id, team_id", feeds.FEED_ORDER)} AS was
FULL JOIN {feeds.CURRENT_GAMES} AS now USING (game_id, team_id)
WHERE change <> 'changed' OR len(changed_columns) > 0
"""
