"""The dashboard's team tables, grouped by display name without deduplicating rows.

The functions that take ``games`` work on the whole wide table or on any selection from it.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from scorelake.functions import outcomes
from scorelake.reports.selection import Selection, read_selected


def group_by_team_name(games: DataFrame) -> GroupedData:
    """Group rows by team name, excluding null names. Ids that share a name form one group."""
    return games.filter(F.isnotnull("team_team_name")).groupBy("team_team_name")


def offense_and_defense(games: DataFrame) -> DataFrame:
    """Compute each team's mean points scored and mean points allowed."""
    return group_by_team_name(games).agg(
        F.avg("team_score").alias("points_for"),
        F.avg("opponent_score").alias("points_allowed"),
    )


def rank_teams(games: DataFrame) -> DataFrame:
    """Rank teams by mean points scored minus mean points allowed, in descending order.

    Unlike in ``summarize_teams``, ``games`` counts only rows with a score, and ``point_diff`` is
    a difference of means rather than a mean of differences. The two tables differ only where
    scores are null.
    """
    return (
        group_by_team_name(games)
        .agg(
            F.count("team_score").alias("games"),
            F.avg("team_score").alias("avg_points"),
            F.avg("opponent_score").alias("avg_allowed"),
            outcomes.win_rate().alias("win_rate"),
        )
        .withColumn("point_diff", F.col("avg_points") - F.col("avg_allowed"))
        .orderBy(F.desc_nulls_last("point_diff"), "team_team_name")
    )


def summarize_teams(games: DataFrame) -> DataFrame:
    """Compute each team's games, mean scores, win rate and mean margin, highest win rate first."""
    sort_order = [F.desc_nulls_last("win_rate"), F.desc_nulls_last("avg_point_diff")]
    return (
        group_by_team_name(games)
        .agg(*outcomes.summary_aggs())
        .orderBy(*sort_order, "team_team_name")
    )


def offense_vs_defense(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Report each team's mean points scored versus its mean points allowed."""
    return offense_and_defense(read_selected(spark, data_dir, selection))


def team_rankings(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Report all teams, ranked by mean points scored minus mean points allowed."""
    return rank_teams(read_selected(spark, data_dir, selection))


def team_summary(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Report summary statistics for every team, highest win rate first."""
    return summarize_teams(read_selected(spark, data_dir, selection))
