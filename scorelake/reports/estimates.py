"""Exploratory statistics from sketches and aggregates whose size does not grow with the table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.datasets import read_games
from scorelake.schemas import SCORE_COLUMNS
from scorelake.sources.lake import Lake

PERCENTILES = (10, 50, 90, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# An HLL sketch with 2**14 registers takes 8 KB and has a relative error of about 0.8%.
SKETCH_BITS = 14


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of points scored, by season and home/away side."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    quantiles = F.percentile_approx("team_score", probabilities, QUANTILE_ACCURACY)
    return (
        read_games(spark, data_dir)
        .filter(
            F.isnotnull("season")
            & F.isnotnull("team_score")
            & F.col("is_home").isin(0, 1)
        )
        .groupBy("season", "is_home")
        .agg(
            F.count("*").alias("games"),
            *[
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(PERCENTILES)
            ],
        )
    )


def season_sketches(games: DataFrame) -> DataFrame:
    """Build each season's row count and mergeable HLL sketches of games, teams and matchups."""
    team_columns = ("team_id", "opponent_id")
    matchup_hash = F.xxhash64(F.least(*team_columns), F.greatest(*team_columns))
    return (
        games.filter(F.isnotnull("season"))
        .groupBy("season")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("game_id", SKETCH_BITS).alias("games"),
            F.hll_sketch_agg("team_id", SKETCH_BITS).alias("teams"),
            F.hll_sketch_agg(matchup_hash, SKETCH_BITS).alias("matchups"),
        )
    )


def estimate_counts_by_season_range(sketches: DataFrame) -> DataFrame:
    """Merge the output of ``season_sketches`` to estimate counts for every season range."""
    seasons = sketches.agg(F.collect_list("season")).scalar()
    running_window = Window.partitionBy("season_from").orderBy("season")
    return (
        sketches.withColumn("seasons", seasons)
        .withColumn("season_from", F.explode("seasons"))
        .filter(F.col("season_from") <= F.col("season"))
        .select(
            "season_from",
            F.col("season").alias("season_to"),
            F.sum("row_count").over(running_window).alias("row_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name).over(running_window)).alias(
                    name
                )
                for name in ("games", "teams", "matchups")
            ],
        )
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sketches, then estimate distinct games, teams and matchups per season range."""
    sketches = season_sketches(read_games(spark, data_dir))
    stored = Lake.at(spark, out_dir).write_table("dashboard/season_sketches", sketches)
    return estimate_counts_by_season_range(stored.rows)


def frequent_scorelines(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Return scorelines, regardless of winner, found in at least ``share`` of scored home rows.

    Counts are exact: with only a few thousand distinct scorelines, each task's partial aggregate
    is already as small as a sketch would be.
    """
    counts = (
        read_games(spark, data_dir)
        .filter(
            (F.col("is_home") == 1)
            & F.isnotnull("team_score")
            & F.isnotnull("opponent_score")
        )
        .groupBy(
            F.greatest(*SCORE_COLUMNS).alias("high_score"),
            F.least(*SCORE_COLUMNS).alias("low_score"),
        )
        .agg(F.count("*").alias("games"))
    )
    total = counts.agg(F.sum("games")).scalar()
    return counts.filter(F.col("games") / total >= share).orderBy(F.desc("games"))
