"""Shared DuckDB subqueries for filtering and flattening feed responses."""

from scorelake import datasets, schemas
from scorelake.functions import parsing_sql as parse

FAILURE = """
    CASE WHEN error IS NOT NULL OR status IS NULL THEN 'transport'
         WHEN status >= 400 THEN 'http'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
         WHEN json_type(body) <> 'OBJECT' THEN 'malformed' END
"""

NEWEST_FIRST = "fetched_at DESC, response_id DESC"
OLDEST_FIRST = "fetched_at, response_id"
FEED_ORDER = "response_id, event_pos, is_home DESC"


def first(relation: str, keys: str, order_by: str) -> str:
    """Build a subquery that keeps the first row per key, sorted by ``order_by``."""
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def accepted(log: str) -> str:
    """Build a subquery that selects the distinct accepted responses in a log."""
    return f"(SELECT DISTINCT * FROM {log} WHERE {FAILURE} IS NULL)"


def current(log: str, request_keys: str = "url") -> str:
    """Build a subquery that selects the latest accepted response per request."""
    return first(accepted(log), request_keys, NEWEST_FIRST)


def unnest_json_array(relation: str, path: str, alias: str) -> str:
    """Build a subquery that unnests the JSON array at ``path`` in the response body.

    Each row has the element in ``<alias>`` and its zero-based index in ``<alias>_pos``.
    """
    array_expr = f"json_extract(body, '{path}[*]')"
    return f"""(
        SELECT * EXCLUDE (body), unnest({array_expr}) AS {alias},
               (generate_subscripts({array_expr}, 1) - 1)::INT AS {alias}_pos
        FROM {relation})"""


def flatten_games(responses: str) -> str:
    """Build a subquery that flattens scoreboards into home and away rows of raw strings."""

    def competitor_sql(tag: str, default_pos: int) -> str:
        matches = f"list_filter(competitors, lambda c: (c ->> 'homeAway') = '{tag}')"
        return f"coalesce({matches}[-1], competitors[{default_pos}])"

    return f"""(
        SELECT response_id, fetched_at, event_pos,
               event ->> 'id' AS game_id, event ->> 'date' AS date,
               sides[2 - is_home] ->> '$.team.id' AS team_id,
               sides[1 + is_home] ->> '$.team.id' AS opponent_id,
               is_home,
               sides[2 - is_home] ->> 'score' AS team_score,
               sides[1 + is_home] ->> 'score' AS opponent_score,
               venue ->> 'id' AS venue_id,
               coalesce(nullif(venue ->> 'fullName', ''), venue ->> 'name') AS venue_name,
               season, seasontype, week
        FROM (SELECT *, json_extract(event, '$.competitions[0].venue') AS venue,
                     json_extract(event, '$.competitions[0].competitors[*]') AS competitors,
                     [{competitor_sql("home", 1)}, {competitor_sql("away", 2)}] AS sides
              FROM {unnest_json_array(responses, "$.events", "event")}),
             range(2) AS both_sides(is_home)
        WHERE len(competitors) >= 2)"""


def valid_games(responses: str) -> str:
    """Build a subquery that extracts valid, typed game rows from scoreboard responses."""
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in datasets.REQUIRED_GAME_COLUMNS
    )
    return f"""(
        FROM (SELECT response_id, fetched_at, event_pos, {parse.typed(schemas.SCOREBOARD)}
              FROM {flatten_games(responses)})
        WHERE {not_null_filter})"""


def flatten_teams(responses: str) -> str:
    """Build a subquery that flattens team lists into one row of raw strings per entry."""
    return f"""(
        SELECT league_id, response_id, fetched_at, entry_pos,
               entry ->> '$.team.id' AS team_id,
               entry ->> '$.team.displayName' AS team_name,
               entry ->> '$.team.abbreviation' AS team_abbreviation,
               entry ->> '$.team.location' AS team_location,
               entry ->> '$.team.color' AS team_color,
               entry ->> '$.team.alternateColor' AS team_alternate_color,
               entry ->> '$.team.logos[0].href' AS team_logo
        FROM {unnest_json_array(responses, "$.sports[0].leagues[0].teams", "entry")})"""


def valid_teams(responses: str) -> str:
    """Build a subquery that extracts valid, typed team rows from team lists."""
    return f"""(
        FROM (SELECT response_id, fetched_at, entry_pos, {parse.typed(schemas.TEAMS)}
              FROM {flatten_teams(responses)})
        WHERE team_id IS NOT NULL AND team_name IS NOT NULL)"""


ALL_GAMES = valid_games(accepted("scoreboard_responses"))
CURRENT_GAMES = first(
    valid_games(current("scoreboard_responses")), "game_id, team_id", FEED_ORDER
)
CURRENT_TEAMS = first(
    valid_teams(current("team_responses")), "team_id", "response_id, entry_pos"
)
TEAM_SNAPSHOTS = first(
    valid_teams(accepted("team_responses")),
    "team_id, fetched_at",
    "response_id DESC, entry_pos",
)

_CURRENT_VENUES = current("venue_responses", "kind, url")
_VENUE_LISTS = f"(FROM {_CURRENT_VENUES} WHERE kind = 'list')"

VENUE_ITEMS = f"""(
    SELECT items.*,
           CASE WHEN item_kind = 'inline' THEN item ELSE details.body::JSON END AS detail,
           CASE WHEN item_kind = 'other' THEN 'skipped'
                WHEN detail IS NULL THEN 'dead'
                WHEN len(json_keys(detail)) = 0 THEN 'empty'
                ELSE 'resolved' END AS outcome
    FROM (SELECT league_id, response_id, item_pos, item,
                 CASE WHEN json_type(item) = 'VARCHAR' THEN 'url'
                      WHEN (item ->> '$."$ref"') IS NOT NULL THEN 'ref'
                      WHEN json_type(item) = 'OBJECT' THEN 'inline'
                      ELSE 'other' END AS item_kind,
                 CASE WHEN item_kind = 'url' THEN item ->> '$' ELSE item ->> '$."$ref"' END AS url
          FROM {unnest_json_array(_VENUE_LISTS, "$.items", "item")}) AS items
    LEFT JOIN {_CURRENT_VENUES} AS details
           ON details.kind = 'detail' AND details.url = items.url)"""

CURRENT_TIMEZONES = f"""(
    SELECT latitude AS venue_lat, longitude AS venue_lon, body ->> 'timezone' AS timezone
    FROM {current("timezone_responses", "latitude, longitude")})"""

FLAT_VENUES = f"""(
    FROM (SELECT league_id, response_id, item_pos,
                 detail ->> 'id' AS venue_id,
                 coalesce(nullif(detail ->> 'fullName', ''), detail ->> 'name') AS venue_name,
                 detail ->> '$.address.city' AS venue_city,
                 detail ->> '$.address.state' AS venue_state,
                 detail ->> '$.address.zipCode' AS venue_zip,
                 detail ->> 'capacity' AS venue_capacity,
                 CASE WHEN json_type(detail, 'grass') = 'BOOLEAN'
                      THEN (detail ->> 'grass') = 'true' END AS venue_grass,
                 {parse.number("(detail ->> '$.geo.latitude')")} AS venue_lat,
                 {parse.number("(detail ->> '$.geo.longitude')")} AS venue_lon
          FROM {VENUE_ITEMS}
          QUALIFY outcome = 'resolved'
              AND NOT bool_or(outcome = 'dead') OVER (PARTITION BY response_id))
    LEFT JOIN {CURRENT_TIMEZONES} USING (venue_lat, venue_lon))"""
