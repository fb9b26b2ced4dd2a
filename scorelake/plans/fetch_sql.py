"""DuckDB SQL equivalents of the jobs in ``fetch``."""

from scorelake.feeds.feeds_sql import CURRENT_TIMEZONES, VENUE_ITEMS, accepted, current
from scorelake.functions import parsing_sql as parse

_CALENDAR = """
    (SELECT season, 2::BIGINT AS seasontype, week
     FROM range(2020, 2026) AS seasons(season), range(1, 18) AS weeks(week))
"""

REQUEST_GRID = f"""
SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY season, week) AS request_seq,
       'https://feed.scores.example/v2/leagues/' || league_id || '/scoreboard?dates=' || season
           || '&seasontype=' || seasontype || '&week=' || week AS url
FROM (SELECT DISTINCT league_id FROM team_responses), {_CALENDAR}
"""

STALE_REQUESTS = f"""
SELECT league_id, season, seasontype, week, max(fetched_at) AS last_accepted_at,
       CASE WHEN last_accepted_at IS NULL THEN 'never' ELSE 'expired' END AS reason
FROM (FROM (SELECT DISTINCT league_id FROM scoreboard_responses), {_CALENDAR})
LEFT JOIN {accepted("scoreboard_responses")} USING (league_id, season, seasontype, week)
GROUP BY league_id, season, seasontype, week
HAVING last_accepted_at IS NULL
    OR last_accepted_at <= (SELECT max(fetched_at) FROM scoreboard_responses) - INTERVAL 1 HOUR
"""

VENUE_FOLLOWUPS = f"""
SELECT 'detail' AS kind, url, NULL::DOUBLE AS venue_lat, NULL::DOUBLE AS venue_lon,
       count(*) AS waiting_items
FROM {VENUE_ITEMS} WHERE outcome = 'dead' GROUP BY url
UNION ALL
SELECT 'timezone', NULL, venue_lat, venue_lon, count(*)
FROM (SELECT {parse.number("(detail ->> '$.geo.latitude')")} AS venue_lat,
             {parse.number("(detail ->> '$.geo.longitude')")} AS venue_lon
      FROM {VENUE_ITEMS})
ANTI JOIN {CURRENT_TIMEZONES} USING (venue_lat, venue_lon)
WHERE venue_lat IS NOT NULL AND venue_lon IS NOT NULL
GROUP BY venue_lat, venue_lon
"""

RESPONSE_CACHE_UPSERT = f"""
SELECT url, response_id, league_id, fetched_at, fetched_at + INTERVAL 1 HOUR AS expires_at, body
FROM {current("scoreboard_responses")}
"""
