"""Flatten scoreboard responses (one per league and week) into two rows per game."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake import datasets, schemas
from scorelake.feeds import responses
from scorelake.feeds.venues import display_name
from scorelake.functions.documents import leaf_as_string
from scorelake.operators import cleaning

FIELDS = """
    events array<struct<
        id string,
        date string,
        competitions array<struct<
            venue struct<id string, fullName string, name string>,
            competitors array<struct<homeAway string, score string, team struct<id string>>>
        >>
    >>
"""

# Sort columns that reproduce the feed's delivery order. side_pos is 0 for home and 1 for away.
FEED_ORDER = ("response_id", "event_pos", "side_pos")

_PLACEHOLDER_GAME_JSON = '{"events": [{"competitions": [{"competitors": [{}, {}]}]}]}'


def flatten_games(decoded: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten decoded responses into a home row and an away row per game, without a shuffle.

    The output has the ``FEED_ORDER`` columns, the response's ``passthrough_cols`` and the
    scoreboard columns. Body values remain strings, leaving validation to the cleaning step.
    Season, season type and week always come from the request, not the body.
    """
    event = F.col("event")
    venue = F.get(event["competitions"], 0)["venue"]
    competitors = _competitors(event)
    home, away = (
        F.element_at(competitors, pos) for pos in _home_away_positions(competitors)
    )
    response_cols = ["response_id", *passthrough_cols, *schemas.WEEK_KEY]
    games = (
        decoded.select(
            *response_cols, F.posexplode("doc.events").alias("event_pos", "event")
        )
        .filter(_is_game(event))
        .select(
            *response_cols,
            "event_pos",
            leaf_as_string(event["id"]).alias("game_id"),
            leaf_as_string(event["date"]).alias("date"),
            leaf_as_string(venue["id"]).alias("venue_id"),
            display_name(venue).alias("venue_name"),
            F.array(home, away).alias("sides"),
        )
    )
    side_pos = F.col("side_pos")
    team = F.col("sides")[side_pos]
    opponent = F.col("sides")[1 - side_pos]
    return (
        games.withColumn("side_pos", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                "team_id": leaf_as_string(team["team"]["id"]),
                "opponent_id": leaf_as_string(opponent["team"]["id"]),
                "is_home": (1 - side_pos).cast("bigint"),
                "team_score": leaf_as_string(team["score"]),
                "opponent_score": leaf_as_string(opponent["score"]),
            }
        )
        .select(*FEED_ORDER, *passthrough_cols, *schemas.SCOREBOARD)
    )


def flatten_games_outer(decoded: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Like ``flatten_games``, but emit one row flagged ``is_blank`` per response with no games."""
    flagged_df = decoded.withColumn("is_blank", flat_row_count() == 0)
    placeholder = F.from_json(F.lit(_PLACEHOLDER_GAME_JSON), FIELDS)
    padded_df = flagged_df.withColumn(
        "doc", F.when(F.col("is_blank"), placeholder).otherwise(F.col("doc"))
    )
    return flatten_games(padded_df, *passthrough_cols, "is_blank").filter(
        "NOT is_blank OR side_pos = 0"
    )


def extract_valid_games(decoded: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return valid, typed game rows without deduplicating across responses."""
    return cleaning.filter_valid_rows(
        flatten_games(decoded, *passthrough_cols), datasets.SCOREBOARD
    )


def current_games(log: DataFrame) -> DataFrame:
    """Return the cleaned scoreboard from the current responses, one row per game and team."""
    games = flatten_games(responses.current(log, FIELDS))
    return cleaning.clean(games, datasets.SCOREBOARD, FEED_ORDER)


def flat_row_count() -> Column:
    """Return the number of rows that ``flatten_games`` produces for a decoded response."""
    return 2 * F.coalesce(F.size(F.filter("doc.events", _is_game)), F.lit(0)).cast(
        "bigint"
    )


def event_counts(decoded: DataFrame) -> DataFrame:
    """Count the events per response that flattening keeps, skips or infers home/away for."""

    def count_matching(array_col: str, predicate) -> Column:
        return F.size(F.filter(array_col, predicate)).cast("bigint")

    def has_competition(event: Column) -> Column:
        return F.size(event["competitions"]) > 0

    def is_missing_side_tag(event: Column) -> Column:
        tags = _competitors(event)["homeAway"]
        return (
            F.least(F.array_position(tags, "home"), F.array_position(tags, "away")) == 0
        )

    def has_same_home_and_away(event: Column) -> Column:
        home_pos, away_pos = _home_away_positions(_competitors(event))
        return home_pos == away_pos

    events_df = decoded.withColumn("events", F.coalesce("doc.events", F.array()))
    event_count = F.size("events").cast("bigint")
    with_competition_count = count_matching("events", has_competition)
    game_count = F.size("game_events").cast("bigint")
    return events_df.withColumn("game_events", F.filter("events", _is_game)).select(
        "response_id",
        event_count.alias("event_count"),
        (event_count - with_competition_count).alias("no_competition"),
        (with_competition_count - game_count).alias("too_few_competitors"),
        game_count.alias("games"),
        count_matching("game_events", is_missing_side_tag).alias("guessed_sides"),
        count_matching("game_events", has_same_home_and_away).alias("same_competitor"),
    )


def _competitors(event: Column) -> Column:
    """Return the competitors of the event's first competition, ignoring any later competitions."""
    return F.get(event["competitions"], 0)["competitors"]


def _is_game(event: Column) -> Column:
    return F.size(_competitors(event)) >= 2


def _home_away_positions(competitors: Column) -> tuple[Column, Column]:
    """Return the one-based array positions of the home and away competitors.

    Each is the last competitor with the matching tag. If a tag is missing, home defaults to 1 and
    away to 2, so a partially tagged game can resolve both to the same competitor.
    """
    reversed_tags = F.reverse(competitors["homeAway"])

    def find_last_position(tag: str, default_pos: int) -> Column:
        reverse_pos = F.array_position(reversed_tags, tag).cast("int")
        return F.when(reverse_pos > 0, F.size(competitors) + 1 - reverse_pos).otherwise(
            default_pos
        )

    return find_last_position("home", 1), find_last_position("away", 2)
