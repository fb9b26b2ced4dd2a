"""DuckDB SQL equivalents of the refresh result and its per-stage row counts."""

from scorelake import schemas
from scorelake.feeds import feeds_sql as feeds
from scorelake.functions import parsing_sql as parse
from scorelake.plans.unify_sql import wide_table

_VALID_VENUES = f"""(
    FROM (SELECT response_id, item_pos, {parse.typed(schemas.VENUES)} FROM {feeds.FLAT_VENUES})
    WHERE venue_id IS NOT NULL AND venue_name IS NOT NULL)"""
_CURRENT_VENUES = feeds.first(_VALID_VENUES, "venue_id", "response_id, item_pos")

FULL_REFRESH = wide_table(feeds.CURRENT_GAMES, feeds.CURRENT_TEAMS, _CURRENT_VENUES)

_STAGE_OUTPUTS = {
    "ingest_teams": feeds.flatten_teams(feeds.current("team_responses")),
    "ingest_venues": feeds.FLAT_VENUES,
    "ingest_scoreboard": feeds.flatten_games(feeds.current("scoreboard_responses")),
    "clean_teams": feeds.CURRENT_TEAMS,
    "clean_venues": _CURRENT_VENUES,
    "clean_scoreboard": feeds.CURRENT_GAMES,
    "join": feeds.CURRENT_GAMES,
    "validate": feeds.CURRENT_GAMES,
}

STAGE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS row_count FROM {relation}"
    for stage_no, (stage, relation) in enumerate(_STAGE_OUTPUTS.items(), start=1)
)
