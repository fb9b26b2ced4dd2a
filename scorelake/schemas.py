"""Column names and Spark types of the tables shared between jobs."""

from collections.abc import Mapping

SCOREBOARD = {
    "game_id": "bigint",
    "date": "timestamp",
    "team_id": "bigint",
    "opponent_id": "bigint",
    "is_home": "bigint",
    "team_score": "bigint",
    "opponent_score": "bigint",
    "venue_id": "bigint",
    "venue_name": "string",
    "season": "bigint",
    "seasontype": "bigint",
    "week": "bigint",
}

TEAMS = {
    "team_id": "bigint",
    "team_name": "string",
    "team_abbreviation": "string",
    "team_location": "string",
    "team_color": "string",
    "team_alternate_color": "string",
    "team_logo": "string",
}

VENUES = {
    "venue_id": "bigint",
    "venue_name": "string",
    "venue_city": "string",
    "venue_state": "string",
    "venue_zip": "string",
    "venue_capacity": "bigint",
    "venue_grass": "boolean",
    "venue_lat": "double",
    "venue_lon": "double",
    "timezone": "string",
}

_TEAM_DETAILS = {name: dtype for name, dtype in TEAMS.items() if name != "team_id"}

# Scoreboard columns, followed by the team, opponent and venue columns.
WIDE = {
    **{
        "venue_name_x" if name == "venue_name" else name: dtype
        for name, dtype in SCOREBOARD.items()
    },
    **{f"team_{name}": dtype for name, dtype in _TEAM_DETAILS.items()},
    **{f"opp_{name}": dtype for name, dtype in _TEAM_DETAILS.items()},
    **{
        "venue_name_y" if name == "venue_name" else name: dtype
        for name, dtype in VENUES.items()
    },
}

# A game has two rows, one for each team.
TEAM_GAME_KEY = ("game_id", "team_id")

SCORE_COLUMNS = ("team_score", "opponent_score")

# Columns that identify a schedule week, from coarsest to finest.
WEEK_KEY = ("season", "seasontype", "week")

# Response columns common to all response logs.
RESPONSE_FIELDS = {
    "status": "int",
    "body": "string",
    "error": "string",
    "fetched_at": "timestamp",
}

# Request columns of each response log.
REQUESTS = {
    "scoreboard_responses": {
        "league_id": "bigint",
        "url": "string",
        "season": "bigint",
        "seasontype": "bigint",
        "week": "bigint",
    },
    "team_responses": {"league_id": "bigint", "url": "string"},
    "venue_responses": {"league_id": "bigint", "kind": "string", "url": "string"},
    "timezone_responses": {"latitude": "double", "longitude": "double"},
}

RESPONSE_LOGS = {
    name: {"response_id": "bigint", **fields, **RESPONSE_FIELDS}
    for name, fields in REQUESTS.items()
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
