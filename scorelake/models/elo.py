"""Elo ratings, updated weekly, so that beating a strong opponent counts for more.

Each week depends on the previous one, so weeks run sequentially. Within a week, all teams and
seasons are rated in parallel. The iteration count depends on the number of weeks, not data volume.
Between checkpoints, only the teams that play in those weeks are processed.
"""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.datasets import read_games
from scorelake.functions import outcomes
from scorelake.operators.batches import union_by_name
from scorelake.operators.joins import Salting, find_hot_keys, is_hot
from scorelake.reports.rows import results
from scorelake.schemas import WEEK_KEY
from scorelake.session import shuffle_partitions
from scorelake.sources.scratch import checkpoint, stage

INITIAL_RATING = 1500.0
# Maximum rating change per week.
K_FACTOR = 20
# Rating difference that corresponds to 10:1 odds of winning.
ELO_SCALE = 400

WEEKS_PER_CHECKPOINT = 8

_PERIOD_KEY = ("seasontype", "week")
_TEAM_KEY = ("season", "team_id")


def compute_season_ratings(games: DataFrame) -> DataFrame:
    """Compute each team's game count and final rating per season. Ratings reset every season."""
    actual = ((F.signum(outcomes.margin()) + 1) / 2).alias("actual")
    df = results(games).dropna(subset=WEEK_KEY)
    df = df.select(*WEEK_KEY, "game_id", "team_id", "opponent_id", actual)
    df = stage(
        df.repartitionByRange(*_PERIOD_KEY, "game_id", "team_id"),
        "outcomes",
        _PERIOD_KEY,
    )
    teams = (
        df.selectExpr(
            "season", "stack(2, team_id, 1, opponent_id, 0) AS (team_id, own)"
        )
        .groupBy(*_TEAM_KEY)
        .agg(F.sum("own").alias("games"), F.count("*").alias("appearances"))
    )
    teams = stage(teams, "teams")
    hot_keys_by_period = _hot_teams_by_period(
        df, find_hot_keys(teams, _TEAM_KEY, weight="appearances")
    )

    ratings = teams.select(*_TEAM_KEY, F.lit(INITIAL_RATING).alias("rating"))
    for period_batch in batched(sorted(hot_keys_by_period), WEEKS_PER_CHECKPOINT):
        week_dfs = [_filter_by_week(df, *period) for period in period_batch]
        active_teams = (
            _stack_team_and_opponent_rows(union_by_name(week_dfs))
            .select(*_TEAM_KEY)
            .distinct()
        )
        active_ratings = ratings.join(active_teams, list(_TEAM_KEY), "semi")
        for period, week_df in zip(period_batch, week_dfs):
            salting = Salting.of(games.sparkSession, hot_keys_by_period[period])
            active_ratings = _update_ratings_for_week(active_ratings, week_df, salting)
        ratings = checkpoint(
            active_ratings.unionByName(
                ratings.join(active_teams, list(_TEAM_KEY), "anti")
            )
        )
    return (
        teams.filter(F.col("games") > 0)
        .drop("appearances")
        .join(ratings, list(_TEAM_KEY))
    )


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating at the end of each season."""
    return compute_season_ratings(read_games(spark, data_dir))


def _filter_by_week(df: DataFrame, seasontype: int, week: int) -> DataFrame:
    return df.filter((F.col("seasontype") == seasontype) & (F.col("week") == week))


def _stack_team_and_opponent_rows(df: DataFrame) -> DataFrame:
    """Emit each row twice: once unchanged and once with the opponent as ``team_id``."""
    return df.withColumn("team_id", F.explode(F.array("team_id", "opponent_id")))


def _hot_teams_by_period(
    df: DataFrame, season_hot_keys: list[int]
) -> dict[tuple, list[int]]:
    """Map every period in ``df`` to the season-level hot keys that are also hot in that period."""
    key_hash = F.when(is_hot(_TEAM_KEY, season_hot_keys), F.xxhash64(*_TEAM_KEY))
    counts = (
        _stack_team_and_opponent_rows(df)
        .groupBy(*_PERIOD_KEY, key_hash.alias("hash"))
        .count()
    )
    period_total = F.sum("count").over(Window.partitionBy(*_PERIOD_KEY))
    counts = counts.withColumn(
        "share", F.ceil(period_total / shuffle_partitions(df.sparkSession))
    )
    hot_keys = F.collect_list(F.when(F.col("count") > F.col("share"), F.col("hash")))
    periods = counts.groupBy(*_PERIOD_KEY).agg(hot_keys).collect()
    return {(seasontype, week): hashes for seasontype, week, hashes in periods}


def _update_ratings_for_week(
    ratings: DataFrame, week_df: DataFrame, salting: Salting
) -> DataFrame:
    """Apply one week's results to the ratings. Teams that did not play are unchanged.

    Uses message passing: each team sends its rating to itself and its opponents. Joining once for
    each side would reference ``ratings`` twice and double the query plan every week. Hot team keys
    are salted for both sending and receiving; with no hot keys, the update is a single shuffle.
    """
    requests = week_df.select(
        "season",
        F.col("opponent_id").alias("team_id"),
        salting.one(["season", "opponent_id"], ["game_id", "team_id"]).alias("salt"),
        F.col("team_id").alias("asking_id"),
        salting.one(_TEAM_KEY, ["game_id"]).alias("asking_salt"),
        "actual",
    )
    join_keys = [*_TEAM_KEY, "salt"] if salting.hot else list(_TEAM_KEY)
    messages_expr = """
        stack(2, team_id, salt, rating, NULL, NULL, asking_id, asking_salt, NULL, rating, actual)
        AS (team_id, salt, own, opposing, actual)
    """
    team_rating = F.max("own").over(Window.partitionBy(*join_keys))
    expected = 1 / (1 + F.pow(10.0, (F.col("opposing") - team_rating) / ELO_SCALE))
    rating_delta = K_FACTOR * F.coalesce(F.avg("surprise"), F.lit(0.0))
    return (
        ratings.withColumn("salt", salting.all(_TEAM_KEY))
        .join(
            requests.select(*join_keys, "asking_id", "asking_salt", "actual"),
            join_keys,
            "left",
        )
        .selectExpr("season", messages_expr)
        .filter(F.isnotnull("team_id"))
        .withColumn("surprise", F.col("actual") - expected)
        .groupBy(*_TEAM_KEY)
        .agg((F.max("own") + rating_delta).alias("rating"))
    )
