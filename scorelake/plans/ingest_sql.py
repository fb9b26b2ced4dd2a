"""DuckDB SQL equivalents of the jobs in ``ingest``."""

from scorelake.feeds import feeds_sql as feeds
from scorelake.functions import parsing_sql as parse

INGEST_SCOREBOARD = f"""
SELECT * EXCLUDE (fetched_at) FROM {feeds.flatten_games(feeds.accepted("scoreboard_responses"))}
"""

INGEST_TEAMS = f"""
SELECT * EXCLUDE (fetched_at) FROM {feeds.flatten_teams(feeds.current("team_responses"))}
"""

INGEST_VENUES = f"SELECT * FROM {feeds.FLAT_VENUES}"

FAILED_BATCHES = f"""
WITH judged AS (SELECT DISTINCT *, {feeds.FAILURE} AS reason FROM scoreboard_responses)
SELECT response_id, league_id, season, seasontype, week, status, reason,
       EXISTS (FROM judged AS later
               WHERE later.reason IS NULL AND later.url = failed.url
                 AND later.fetched_at > failed.fetched_at) AS recovered
FROM judged AS failed
WHERE reason IS NOT NULL
"""

PAYLOAD_EVENT_COUNTS = f"""
WITH good AS {feeds.accepted("scoreboard_responses")},
events AS (
    SELECT response_id, event_pos,
           coalesce(json_array_length(event, '$.competitions'), 0) > 0 AS has_competition,
           list_transform(json_extract(event, '$.competitions[0].competitors[*]'),
                          lambda c: c ->> 'homeAway') AS tags,
           len(tags) >= 2 AS is_game,
           list_filter(range(1, len(tags) + 1), lambda i: tags[i] = 'home')[-1] AS home,
           list_filter(range(1, len(tags) + 1), lambda i: tags[i] = 'away')[-1] AS away
    FROM {feeds.unnest_json_array("good", "$.events", "event")})
SELECT response_id,
       count(event_pos) AS event_count,
       count(*) FILTER (NOT has_competition) AS no_competition,
       count(*) FILTER (has_competition AND NOT is_game) AS too_few_competitors,
       count(*) FILTER (is_game) AS games,
       count(*) FILTER (is_game AND (home IS NULL OR away IS NULL)) AS guessed_sides,
       count(*) FILTER (is_game AND coalesce(home, 1) = coalesce(away, 2)) AS same_competitor
FROM good LEFT JOIN events USING (response_id)
GROUP BY response_id
"""

RESOLVE_VENUE_REFS = f"""
SELECT response_id, item_pos, item_kind, url, outcome, detail ->> 'id' AS venue_id
FROM {feeds.VENUE_ITEMS}
"""

TIMEZONE_BACKFILL = f"""
SELECT line_no, venue_id, coalesce(given, looked_up) AS timezone,
       CASE WHEN given IS NOT NULL THEN 'given'
            WHEN venue_lat IS NULL OR venue_lon IS NULL THEN 'no_coordinates'
            WHEN looked_up IS NOT NULL THEN 'lookup'
            ELSE 'not_found' END AS source
FROM (SELECT line_no, venue_id, {parse.text("timezone")} AS given,
             {parse.number("venue_lat")} AS venue_lat, {parse.number("venue_lon")} AS venue_lon
      FROM venues_raw)
LEFT JOIN (SELECT venue_lat, venue_lon, {parse.text("timezone")} AS looked_up
           FROM {feeds.CURRENT_TIMEZONES}) USING (venue_lat, venue_lon)
"""
