"""Flatten team list responses into one row per entry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake import datasets
from scorelake.feeds import responses
from scorelake.functions.documents import leaf_as_string
from scorelake.operators import cleaning
from scorelake.operators.dedupe import keep_first

FIELDS = """
    sports array<struct<leagues array<struct<teams array<struct<team struct<
        id string,
        displayName string,
        abbreviation string,
        location string,
        color string,
        alternateColor string,
        logos array<struct<href string>>
    >>>>>>>
"""

FEED_ORDER = ("response_id", "entry_pos")


def flatten_teams(decoded: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row of raw strings per team entry in the first league of the first sport.

    The output starts with the response's ``passthrough_cols`` and the ``FEED_ORDER`` columns. An
    entry without a team produces null team columns, so the cleaning step can count and drop it.
    """
    league = F.get(F.get("doc.sports", 0)["leagues"], 0)
    entries = F.posexplode(league["teams"]).alias("entry_pos", "entry")
    team = F.col("entry.team")
    return decoded.select(*passthrough_cols, "response_id", entries).select(
        *passthrough_cols,
        *FEED_ORDER,
        leaf_as_string(team["id"]).alias("team_id"),
        leaf_as_string(team["displayName"]).alias("team_name"),
        leaf_as_string(team["abbreviation"]).alias("team_abbreviation"),
        leaf_as_string(team["location"]).alias("team_location"),
        leaf_as_string(team["color"]).alias("team_color"),
        leaf_as_string(team["alternateColor"]).alias("team_alternate_color"),
        leaf_as_string(F.get(team["logos"], 0)["href"]).alias("team_logo"),
    )


def current_teams(log: DataFrame) -> DataFrame:
    """Return the cleaned team table from the current responses, one row per team."""
    return cleaning.clean(
        flatten_teams(responses.current(log, FIELDS)), datasets.TEAMS, FEED_ORDER
    )


def sightings(log: DataFrame) -> DataFrame:
    """Return a snapshot of each team's name per fetch time: team_id, fetched_at, team_name.

    Ties on the same timestamp are broken by highest ``response_id``, then lowest ``entry_pos``.
    """
    entries = flatten_teams(responses.accepted(log, FIELDS), "fetched_at")
    team_names = entries.select(*FEED_ORDER, "team_id", "fetched_at", "team_name")
    valid_df = cleaning.filter_valid_rows(team_names, datasets.TEAMS)
    order_by = [F.desc("response_id"), "entry_pos"]
    return keep_first(valid_df, ["team_id", "fetched_at"], order_by).drop(*FEED_ORDER)
