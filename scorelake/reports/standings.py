"""Win-loss records and rankings by season, opponent and venue.

Rows are aggregated before any join. The joins are salted to handle skew, as nearly every team
plays the guest team.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.datasets import read_games
from scorelake.feeds import scoreboard, teams
from scorelake.functions import outcomes
from scorelake.operators.dedupe import top_per_key
from scorelake.operators.joins import lookup_join
from scorelake.operators.timeline import Timeline
from scorelake.reports.rows import results
from scorelake.sources.inputs import read_table
from scorelake.sources.scratch import stage

REGULAR_SEASON = 2


def standings(games: DataFrame) -> DataFrame:
    """Compute each team's regular-season record, rank, and rank change from the previous season.

    Teams are ranked by win rate, then point difference, and ties share a rank. A season is too
    large to rank in one task, so ranks are derived from a ``Timeline`` running count of teams over
    the distinct sort keys.
    """
    regular_season = results(games).filter(
        (F.col("seasontype") == REGULAR_SEASON) & F.isnotnull("season")
    )
    records = (
        regular_season.groupBy("season", "team_id")
        .agg(*outcomes.record(), outcomes.win_rate().alias("win_rate"))
        .drop("games")
    )
    sort_keys = {
        "behind": -F.col("win_rate"),
        "deficit": F.col("points_against") - F.col("points_for"),
    }
    keyed_records = stage(records.withColumns(sort_keys), "records")
    team_counts = keyed_records.groupBy("season", *sort_keys).count()
    ranks = (
        Timeline.of(keyed_records, ["season"], list(sort_keys))
        .running(team_counts, teams_so_far=(F.sum, F.col("count")))
        .withColumn("place", F.col("teams_so_far") - F.col("count") + 1)
    )
    # A team has one row per season, so the window partitions stay small.
    team_window = Window.partitionBy("team_id").orderBy("season")
    previous_rank = F.max("place").over(team_window.rangeBetween(-1, -1))
    return lookup_join(
        keyed_records, ranks, ["season", *sort_keys], spread_by=["team_id"]
    ).select(
        *records.columns,
        "place",
        (previous_rank - F.col("place")).alias("places_gained"),
    )


def compute_head_to_head_records(games: DataFrame) -> DataFrame:
    """Compute each team's record and latest game against each opponent, from its own rows."""
    latest = F.max(F.struct("date", "game_id", outcomes.margin().alias("margin")))
    return (
        results(games)
        .filter(F.col("team_id") != F.col("opponent_id"))
        .groupBy("team_id", "opponent_id")
        .agg(
            *outcomes.record(),
            latest["game_id"].alias("last_game_id"),
            latest["date"].alias("last_date"),
            latest["margin"].alias("last_point_diff"),
        )
    )


def aggregate_season_matchups(games: DataFrame) -> DataFrame:
    """Sum games, wins and margin by season, team and opponent, excluding self-matchups."""
    return (
        results(games)
        .filter(F.isnotnull("season") & (F.col("team_id") != F.col("opponent_id")))
        .groupBy("season", "team_id", "opponent_id")
        .agg(*_games_wins_and_margin())
    )


def schedule_strength(games: DataFrame) -> DataFrame:
    """Compute, per team and season, its opponents' mean win rate against all other teams."""
    team = F.col("team_id")
    opponent = F.col("opponent_id")
    # Each window partition has at most two rows, one for each team in the pair.
    pair_window = Window.partitionBy(
        "season", F.least(team, opponent), F.greatest(team, opponent)
    )
    reverse_totals = {
        f"mutual_{c}": F.sum(c).over(pair_window) - F.col(c) for c in ("games", "wins")
    }
    matchups = stage(
        aggregate_season_matchups(games).withColumns(reverse_totals), "meetings"
    )
    opponent_totals = matchups.groupBy("season", team.alias("opponent_id")).agg(
        F.sum("games").alias("their_games"), F.sum("wins").alias("their_wins")
    )
    win_rate_vs_others = F.try_divide(
        F.col("their_wins") - F.col("mutual_wins"),
        F.col("their_games") - F.col("mutual_games"),
    )
    rated_games = F.sum(
        F.when(win_rate_vs_others.isNotNull(), F.col("games")).otherwise(0)
    )
    return (
        lookup_join(
            matchups, opponent_totals, ["season", "opponent_id"], spread_by=["team_id"]
        )
        .groupBy("season", "team_id")
        .agg(
            F.sum("games").alias("games"),
            (F.sum("wins") / F.sum("games")).alias("win_rate"),
            rated_games.alias("rated_games"),
            F.try_divide(F.sum(win_rate_vs_others * F.col("games")), rated_games).alias(
                "opponent_win_rate"
            ),
        )
    )


def home_advantage_by_venue(games: DataFrame) -> DataFrame:
    """Compare each venue's mean home margin with the mean away margin of its home teams."""
    is_home = F.col("is_home") == 1
    totals = stage(
        results(games)
        .filter(F.col("is_home").isin(0, 1))
        .groupBy(
            "team_id", "is_home", F.when(is_home, F.col("venue_id")).alias("venue_id")
        )
        .agg(*_games_wins_and_margin()),
        "venue_totals",
    )
    home_totals = totals.filter(F.isnotnull("venue_id"))
    away_totals = totals.filter(~is_home).selectExpr(
        "team_id", "games AS away_games", "margin AS away_margin"
    )
    return (
        lookup_join(home_totals, away_totals, ["team_id"], spread_by=["venue_id"])
        .groupBy("venue_id")
        .agg(
            F.sum("games").alias("games"),
            (F.sum("wins") / F.sum("games")).alias("home_win_rate"),
            (F.sum("margin") / F.sum("games")).alias("avg_home_margin"),
            (F.sum("away_margin") / F.sum("away_games")).alias("avg_away_margin"),
        )
        .withColumn("home_edge", F.col("avg_home_margin") - F.col("avg_away_margin"))
    )


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's regular-season record, rank, and rank change from the previous season."""
    return standings(read_games(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's record and latest game against each of its opponents."""
    return compute_head_to_head_records(read_games(spark, data_dir))


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strength of schedule per team and season, from opponents' win rates against others."""
    return schedule_strength(read_games(spark, data_dir))


def venue_home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report home advantage at each venue, relative to its home teams' away results."""
    return home_advantage_by_venue(read_games(spark, data_dir))


def feed_to_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Report each season's top teams by win rate, directly from the logged feed responses."""
    games = scoreboard.current_games(
        read_table(spark, data_dir, "scoreboard_responses")
    )
    team_lookup = teams.current_teams(read_table(spark, data_dir, "team_responses"))
    season_stats = games.groupBy("season", "team_id").agg(*outcomes.summary_aggs())
    sort_order = [F.desc("win_rate"), F.desc("avg_point_diff"), "team_id"]
    return (
        top_per_key(season_stats, ["season"], sort_order, places, "place")
        .join(team_lookup, "team_id", "left")
        .select(
            "season",
            "place",
            "team_id",
            "team_name",
            "games",
            "win_rate",
            "avg_point_diff",
        )
    )


def _games_wins_and_margin() -> list[Column]:
    return [
        F.count("*").alias("games"),
        F.sum(outcomes.is_win()).alias("wins"),
        F.sum(outcomes.margin()).alias("margin"),
    ]
