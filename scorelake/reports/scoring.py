"""Scoring reports: overall and by week, home/away side, calendar period and time of day.

The functions that take ``games`` work on the whole wide table or on any selection from it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.datasets import read_games
from scorelake.functions import outcomes
from scorelake.functions.places import local_time
from scorelake.operators.histogram import histogram
from scorelake.reports.rows import results
from scorelake.reports.selection import Selection, read_selected
from scorelake.schemas import WEEK_KEY
from scorelake.sources.scratch import stage

HISTOGRAM_BINS = 15

# Sentinel weekday and hour for games whose venue has no valid time zone.
UNKNOWN_TIME = -1


def side_label() -> Column:
    """Map ``is_home`` to 'Home' (1) or 'Away' (0), or to null for any other value."""
    return F.when(F.col("is_home") == 1, "Home").when(F.col("is_home") == 0, "Away")


def headline(games: DataFrame) -> DataFrame:
    """Return one row of KPIs: team-game count, mean points for and against, and win rate."""
    return games.agg(*outcomes.summary_aggs()).drop("avg_point_diff")


def format_kpi_tiles(games: DataFrame) -> DataFrame:
    """Format the ``headline`` KPIs for display: means to two decimals, the win rate to three."""
    decimals = {"games": 0, "avg_points_for": 2, "avg_points_against": 2, "win_rate": 3}
    formatted = {
        name: F.format_number(name, places) for name, places in decimals.items()
    }
    return headline(games).withColumns(formatted).fillna("—")


def points_by_week(games: DataFrame) -> DataFrame:
    """Compute mean points scored and allowed per week number across seasons, sorted by week."""
    return (
        games.filter(F.isnotnull("week"))
        .groupBy("week")
        .agg(
            F.avg("team_score").alias("avg_points_for"),
            F.avg("opponent_score").alias("avg_points_allowed"),
        )
        .orderBy("week")
    )


def points_by_side(games: DataFrame) -> DataFrame:
    """Compute mean home and away points: always two rows, null for a side without scores."""
    means = [
        F.avg(F.when(side_label() == side, F.col("team_score"))).alias(side)
        for side in ("Home", "Away")
    ]
    return games.agg(*means).unpivot([], ["Home", "Away"], "side", "avg_points")


def points_distribution(games: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build a histogram of points scored in a single scan of the table."""
    counts = games.groupBy("team_score").agg(F.count("*").alias("row_count"))
    return histogram(stage(counts, "score_counts"), "team_score", bins).orderBy("bin")


def build_kpi_cube(games: DataFrame) -> DataFrame:
    """Build a cube of the KPIs over season, season type, week and home/away side.

    ``pooled`` is the grouping id, a bitmask (8, 4, 2, 1) of the rolled-up dimensions that
    distinguishes subtotals from null values. Rows are pre-aggregated at the finest grain, so only
    those aggregates are expanded into the 16 grouping sets.
    """
    dimensions = [*WEEK_KEY, "is_home"]
    base_totals = games.groupBy(*dimensions).agg(
        F.count("*").alias("rows"),
        F.sum(outcomes.is_win()).alias("wins"),
        F.sum(F.col("team_score").cast("double")).alias("scored"),
        F.count("team_score").alias("rows_scored"),
        F.sum(F.col("opponent_score").cast("double")).alias("allowed"),
        F.count("opponent_score").alias("rows_allowed"),
    )
    kpis = {
        "games": F.sum("rows"),
        "avg_points_for": F.try_divide(F.sum("scored"), F.sum("rows_scored")),
        "avg_points_against": F.try_divide(F.sum("allowed"), F.sum("rows_allowed")),
        "win_rate": F.sum("wins") / F.sum("rows"),
    }
    grouping_id = F.grouping_id().cast("int").alias("pooled")
    cube = base_totals.cube(*dimensions).agg(
        grouping_id, *[expr.alias(c) for c, expr in kpis.items()]
    )
    return cube.select("pooled", *dimensions, *kpis)


def points_by_local_kickoff(games: DataFrame) -> DataFrame:
    """Aggregate home results by kickoff weekday (1 is Monday) and hour in the venue's time zone."""
    kickoff = F.col("local_kickoff")
    return (
        results(games)
        .filter(F.col("is_home") == 1)
        .withColumn("local_kickoff", local_time(F.col("date"), "timezone"))
        .groupBy(
            F.coalesce(F.weekday(kickoff) + 1, F.lit(UNKNOWN_TIME)).alias(
                "local_weekday"
            ),
            F.coalesce(F.hour(kickoff), F.lit(UNKNOWN_TIME)).alias("local_hour"),
        )
        .agg(
            F.count("*").alias("games"),
            F.avg(F.col("team_score") + F.col("opponent_score")).alias(
                "avg_total_points"
            ),
            outcomes.win_rate().alias("home_win_rate"),
        )
    )


def kpi_summary(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Report the KPIs for the wide table or a selection. A game counts once for each side."""
    return headline(read_selected(spark, data_dir, selection))


def weekly_points(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Report the weekly scoring trend: mean points scored and allowed for each week number."""
    return points_by_week(read_selected(spark, data_dir, selection))


def home_away_scoring(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Report home advantage as the mean points scored at home and away."""
    return points_by_side(read_selected(spark, data_dir, selection))


def score_histogram(
    spark: SparkSession,
    data_dir: str,
    selection: Selection | None = None,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Report the distribution of points scored in equal-width bins."""
    return points_distribution(read_selected(spark, data_dir, selection), bins)


def scoring_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the KPIs for every combination of season, season type, week and side, with totals."""
    return build_kpi_cube(read_games(spark, data_dir))


def local_kickoff_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scoring and home win rate by kickoff weekday and hour in the venue's time zone."""
    return points_by_local_kickoff(read_games(spark, data_dir))
