"""Graph-based team ratings computed from matchups and wins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.datasets import read_games
from scorelake.functions import outcomes
from scorelake.operators.components import connected_components
from scorelake.operators.fixed_point import Solution, solve
from scorelake.operators.joins import lookup_join
from scorelake.reports.rows import results
from scorelake.reports.standings import aggregate_season_matchups
from scorelake.sources.lake import Lake
from scorelake.sources.scratch import stage

# Iteration stops once every value is provably within this relative error of the exact solution.
RELATIVE_ERROR = 0.0009

AVERAGE_RATING = 100.0
# Smoothing prior: add this many draws against an average team to stabilize short seasons.
PRIOR_GAMES = 5

DAMPING = 0.85


def rate_by_margin(lake: Lake, games: DataFrame) -> DataFrame:
    """Rate each team per season in points, as its mean margin plus its opponents' ratings.

    A rating's error is bounded by the largest residual divided by the weight of the prior games in
    that team's equation, so that weight is used as the team's ``scale``.
    """
    team_key = ["season", "team_id"]
    matchups = stage(aggregate_season_matchups(games), "meetings")
    totals = matchups.groupBy(*team_key).agg(
        F.sum("games").alias("all_games"), F.sum("margin")
    )
    totals = stage(totals.toDF(*team_key, "all_games", "all_margin"), "totals")
    smoothed_count = F.col("all_games") + PRIOR_GAMES
    nodes = totals.select(
        "season",
        F.col("team_id").alias("node"),
        (F.col("all_margin") / smoothed_count).alias("base"),
        (PRIOR_GAMES / smoothed_count).alias("scale"),
    )
    edges = lookup_join(matchups, totals, team_key, spread_by=["opponent_id"]).select(
        "season",
        F.col("opponent_id").alias("source"),
        F.col("team_id").alias("target"),
        (F.col("games") / smoothed_count).alias("weight"),
    )
    rating = F.col("value") + AVERAGE_RATING
    solution = solve(
        nodes, edges, RELATIVE_ERROR * F.min(F.abs(rating)), within=["season"]
    )
    _report_convergence(lake, "power_ratings", solution)
    return totals.join(
        solution.values.withColumnRenamed("node", "team_id"), team_key
    ).select(
        *team_key,
        F.col("all_games").alias("games"),
        (F.col("all_margin") / F.col("all_games")).alias("avg_margin"),
        rating.alias("rating"),
    )


def rank_by_wins(lake: Lake, games: DataFrame) -> DataFrame:
    """Compute PageRank over loser-to-winner edges, normalized to a mean score of 1.

    Redistributing the rank of dangling nodes (unbeaten teams) only scales every score by the same
    factor, so it is dropped during iteration and the scores are normalized once at the end. The
    residual relative to the base bounds each score's relative error, and normalization can double
    that error.
    """
    is_win = (outcomes.is_win() == 1) & (F.col("team_id") != F.col("opponent_id"))
    win_counts = (
        results(games).groupBy("opponent_id", "team_id").agg(F.count_if(is_win))
    )
    links = stage(win_counts.toDF("source", "target", "wins"), "wins")
    degrees = stage(
        links.selectExpr(
            "stack(2, target, wins, 0L, source, 0L, wins) AS (team_id, won, lost)"
        )
        .groupBy("team_id")
        .agg(F.sum("won").alias("links_in"), F.sum("lost").alias("links_out")),
        "degrees",
    )
    base = F.lit(1 - DAMPING)
    nodes = degrees.select(
        F.col("team_id").alias("node"), base.alias("base"), base.alias("scale")
    )
    source_degrees = degrees.withColumnRenamed("team_id", "source")
    edges = lookup_join(
        links.filter(F.col("wins") > 0),
        source_degrees,
        ["source"],
        spread_by=["target"],
    )
    weight = (DAMPING * F.col("wins") / F.col("links_out")).alias("weight")
    solution = solve(
        nodes, edges.select("source", "target", weight), F.lit(RELATIVE_ERROR / 2)
    )
    _report_convergence(lake, "win_graph_rank", solution)
    score = F.col("value") / solution.values.agg(F.avg("value")).scalar()
    scores = solution.values.select(
        F.col("node").alias("team_id"), score.alias("score")
    )
    return degrees.join(scores, "team_id")


def power_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rate teams per season by point margin, adjusted for strength of schedule."""
    return rate_by_margin(Lake.at(spark, out_dir), read_games(spark, data_dir))


def win_graph_rank(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank teams across leagues and seasons using PageRank on the win graph."""
    return rank_by_wins(Lake.at(spark, out_dir), read_games(spark, data_dir))


def find_schedule_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the schedule graph's connected components. Ratings are only comparable within one."""
    components = connected_components(
        read_games(spark, data_dir), "team_id", "opponent_id"
    )
    return components.toDF("team_id", "group_id", "group_size")


def _report_convergence(lake: Lake, name: str, solution: Solution) -> None:
    lake.report(
        name, converged=True, passes=solution.passes, residual=solution.residual
    )
