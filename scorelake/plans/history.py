"""Change history derived from repeated fetches: score corrections and team renames.

The guest team appears in nearly every list and a large share of all games. To handle this skew,
all ordered per-team operations use a ``Timeline``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.feeds import responses, scoreboard, teams
from scorelake.operators.batches import union_by_name
from scorelake.operators.dedupe import keep_first
from scorelake.operators.timeline import Timeline
from scorelake.schemas import TEAM_GAME_KEY
from scorelake.sources.inputs import read_table
from scorelake.sources.lake import Lake
from scorelake.sources.scratch import stage


def find_score_changes(response_log: DataFrame) -> DataFrame:
    """Return the team-game rows whose scores differ from the previous fetch."""
    score_cols = ["team_score", "opponent_score"]
    order_cols = ["fetched_at", "response_id"]
    games = scoreboard.extract_valid_games(
        responses.accepted(response_log, scoreboard.FIELDS), "fetched_at"
    )
    deduped = keep_first(games, [*TEAM_GAME_KEY, "response_id"], scoreboard.FEED_ORDER)
    snapshots = stage(
        deduped.select(*TEAM_GAME_KEY, *order_cols, *score_cols), "scores_seen"
    )
    old_score_cols = [f"old_{name}" for name in score_cols]
    with_previous = Timeline.of(snapshots, TEAM_GAME_KEY, order_cols).look_back(
        snapshots,
        1,
        lambda window: {f"old_{name}": F.lag(name).over(window) for name in score_cols},
    )
    has_changed = F.isnotnull("old_team_score") & (
        F.array(*score_cols) != F.array(*old_score_cols)
    )
    return with_previous.filter(has_changed).select(
        *TEAM_GAME_KEY, "response_id", "fetched_at", *old_score_cols, *score_cols
    )


def score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every score change across repeated fetches, including in-game score updates."""
    return find_score_changes(read_table(spark, data_dir, "scoreboard_responses"))


def build_team_name_history(team_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of team names with version, validity period and snapshot count.

    Reverting to an earlier name starts a new version. A team's latest version has a null ``valid_to``.
    """
    snapshots = stage(teams.sightings(team_log), "sightings")
    timeline = Timeline.of(snapshots, ["team_id"], ["fetched_at"])
    team_name = F.col("team_name")
    flagged = timeline.look_back(
        snapshots,
        1,
        lambda window: {
            "renamed": ~team_name.eqNullSafe(F.lag(team_name).over(window))
        },
    )
    versioned = timeline.running(
        flagged, own_version=(F.sum, F.col("renamed").cast("bigint"))
    )
    # A rename also closes the previous version, so its row is included in both groups.
    own_version = F.col("own_version")
    versions = F.sequence(own_version - F.col("renamed").cast("bigint"), own_version)
    is_own_version = F.col("version") == own_version
    return (
        versioned.withColumn("version", F.explode(versions.cast("array<int>")))
        .filter(F.col("version") > 0)
        .groupBy("team_id", "version")
        .agg(
            F.max(F.when(is_own_version, team_name)).alias("team_name"),
            F.min("fetched_at").alias("valid_from"),
            F.max(F.when(~is_own_version, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(is_own_version).alias("sightings"),
        )
    )


def team_name_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the history of team names, with the period in which each was valid."""
    versions = build_team_name_history(read_table(spark, data_dir, "team_responses"))
    return Lake.at(spark, out_dir).write_table("team_name_history", versions).rows


def with_names_at_kickoff(games: DataFrame, team_snapshots: DataFrame) -> DataFrame:
    """As-of join each team-game row to the latest team and opponent names at or before kickoff.

    A plain join on team would pair each game with all of that team's snapshots. Instead, both are
    unioned into one timeline per team, and the latest snapshot is forward-filled onto each game.
    """
    game_cols = [*TEAM_GAME_KEY, "date", "opponent_id"]
    game_events = games.select(
        *game_cols,
        F.lit(True).alias("is_game"),
        F.explode(F.array("team_id", "opponent_id")).alias("named_id"),
    )
    snapshot_events = team_snapshots.select(
        F.col("team_id").alias("named_id"),
        F.col("fetched_at").alias("date"),
        F.lit(False).alias("is_game"),
        F.struct("fetched_at", "team_name").alias("sighting"),
    )
    events = stage(union_by_name([game_events, snapshot_events]), "name_events")
    timeline = Timeline.of(events, ["named_id"], ["date", "is_game", *TEAM_GAME_KEY])
    latest_name = F.col("latest.team_name")
    named_id = F.col("named_id")
    return (
        timeline.running(events, latest=(F.max, F.col("sighting")))
        .filter("is_game")
        .groupBy(*game_cols)
        .agg(
            F.max(F.when(named_id == F.col("team_id"), latest_name)).alias("team_name"),
            F.max(F.when(named_id == F.col("opponent_id"), latest_name)).alias(
                "opponent_name"
            ),
        )
    )


def team_names_at_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current games with their team names as of kickoff."""
    games = scoreboard.current_games(
        read_table(spark, data_dir, "scoreboard_responses")
    )
    team_snapshots = teams.sightings(read_table(spark, data_dir, "team_responses"))
    return with_names_at_kickoff(games, team_snapshots)
