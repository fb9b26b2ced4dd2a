"""DuckDB SQL equivalents of the jobs in ``history``."""

from scorelake.feeds import feeds_sql as feeds

SCORE_CORRECTIONS = f"""
SELECT game_id, team_id, response_id, fetched_at,
       lag(team_score) OVER fetches AS old_team_score,
       lag(opponent_score) OVER fetches AS old_opponent_score,
       team_score, opponent_score
FROM {feeds.first(feeds.ALL_GAMES, "response_id, game_id, team_id", feeds.FEED_ORDER)}
WINDOW fetches AS (PARTITION BY game_id, team_id ORDER BY fetched_at, response_id)
QUALIFY old_team_score <> team_score OR old_opponent_score <> opponent_score
"""

TEAM_NAME_HISTORY = f"""
WITH marked AS (
    SELECT *, team_name IS DISTINCT FROM
              lag(team_name) OVER (PARTITION BY team_id ORDER BY fetched_at) AS renamed
    FROM {feeds.TEAM_SNAPSHOTS}),
numbered AS (
    SELECT *, (sum(renamed::INT) OVER (PARTITION BY team_id ORDER BY fetched_at))::INT AS version
    FROM marked)
SELECT team_id, version, team_name, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY team_id ORDER BY version) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY team_id, version, team_name
"""

TEAM_NAMES_AT_KICKOFF = f"""
WITH sightings AS {feeds.TEAM_SNAPSHOTS}
SELECT game_id, game.team_id, date, opponent_id, own.team_name, other.team_name AS opponent_name
FROM {feeds.CURRENT_GAMES} AS game
ASOF LEFT JOIN sightings AS own ON own.team_id = game.team_id AND date >= own.fetched_at
ASOF LEFT JOIN sightings AS other ON other.team_id = opponent_id AND date >= other.fetched_at
"""
