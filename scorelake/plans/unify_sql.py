"""DuckDB SQL equivalents of the jobs in ``unify``."""

from scorelake import schemas
from scorelake.functions import parsing_sql as parse
from scorelake.plans.clean_sql import CLEAN_SCOREBOARD, CLEAN_TEAMS, CLEAN_VENUES

_TEAM_DETAILS = [name for name in schemas.TEAMS if name != "team_id"]


def wide_table(games: str, teams: str, venues: str) -> str:
    """Build the query that left-joins clean games to teams and venues."""
    columns = [
        *[
            f"game.{name} AS {alias}"
            for name, alias in zip(schemas.SCOREBOARD, schemas.WIDE)
        ],
        *[f"team.{name} AS team_{name}" for name in _TEAM_DETAILS],
        *[f"opponent.{name} AS opp_{name}" for name in _TEAM_DETAILS],
        "venue.venue_name AS venue_name_y",
        *[f"venue.{name}" for name in schemas.VENUES if name not in schemas.SCOREBOARD],
    ]
    return f"""
        WITH teams AS ({teams})
        SELECT {", ".join(columns)}
        FROM ({games}) AS game
        LEFT JOIN teams AS team ON team.team_id = game.team_id
        LEFT JOIN teams AS opponent ON opponent.team_id = game.opponent_id
        LEFT JOIN ({venues}) AS venue ON venue.venue_id = game.venue_id"""


BUILD_UNIFIED = wide_table(CLEAN_SCOREBOARD, CLEAN_TEAMS, CLEAN_VENUES)

_TEXT_COLUMNS = [
    *[prefix + name for prefix in ("team_", "opp_") for name in _TEAM_DETAILS],
    *[
        "venue_name_x",
        "venue_name_y",
        "venue_city",
        "venue_state",
        "venue_zip",
        "timezone",
    ],
]

CSV_EXPORT_UNIFIED = f"""
SELECT * REPLACE ({", ".join(f"{parse.text(name)} AS {name}" for name in _TEXT_COLUMNS)})
FROM team_games
"""
