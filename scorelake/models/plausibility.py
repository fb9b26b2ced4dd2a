"""Detect implausible scores that pass output validation."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.datasets import read_games
from scorelake.models.forecasts import train_points_model
from scorelake.reports.rows import results
from scorelake.schemas import SCORE_COLUMNS, TEAM_GAME_KEY
from scorelake.sources.lake import Lake
from scorelake.sources.scratch import stage

# About one in a million valid scores is this many standard deviations from its expected value.
OUTLIER_STDDEVS = 5.0

# Ratio of standard deviation to mean absolute deviation for a normal distribution.
_MAE_TO_STDDEV = math.sqrt(math.pi / 2)

REASONS = ("placeholder", "negative", "outlier")


def find_suspect_scores(games: DataFrame, model_path: str) -> DataFrame:
    """Return the rows, including duplicates, whose scores are implausible for their matchup.

    ``reason`` is 'placeholder' for 0-0, 'negative' for a score below zero, and 'outlier' if either
    score is far from its expected value; ``deviations`` is the larger absolute z-score. Expected
    values and the standard deviation are estimated after excluding obviously invalid results, so
    that bad scores cannot inflate the outlier threshold.
    """
    df = games.dropna(subset=SCORE_COLUMNS)
    df = df.select("row_no", *TEAM_GAME_KEY, "opponent_id", "is_home", *SCORE_COLUMNS)
    min_score = F.least(*SCORE_COLUMNS)
    max_score = F.greatest(*SCORE_COLUMNS)
    rule_reason = F.when(min_score < 0, "negative").when(max_score == 0, "placeholder")
    valid_df = stage(results(df).filter(rule_reason.isNull()), "played")
    q1, q3 = valid_df.agg(F.percentile_approx(max_score, [0.25, 0.75], 1000)).first()[
        0
    ] or (0, 0)
    train_df = valid_df.filter(max_score <= q3 + 3 * (q3 - q1))
    model = train_points_model(train_df, model_path)

    abs_errors = [
        F.abs(F.col(name) - F.col(f"expected_{name}")) for name in SCORE_COLUMNS
    ]
    mae = (
        model.score(train_df, "expected_team_score")
        .agg(F.avg(abs_errors[0]))
        .first()[0]
    )
    # Scores are integers, so a standard deviation below one point is not meaningful.
    stddev = max(_MAE_TO_STDDEV * (mae or 0.0), 1.0)
    return (
        model.score(df, "expected_team_score", for_opponent="expected_opponent_score")
        .withColumn("deviations", F.greatest(*abs_errors) / stddev)
        .withColumn(
            "reason", rule_reason.when(F.col("deviations") > OUTLIER_STDDEVS, "outlier")
        )
        .filter(F.isnotnull("reason"))
    )


def suspect_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Model the expected scores of each matchup and quarantine mistyped and placeholder results."""
    lake = Lake.at(spark, out_dir)
    suspect_df = find_suspect_scores(
        read_games(spark, data_dir), lake.path("models/plausibility")
    )
    reason_counts = [
        F.count_if(F.col("reason") == reason).alias(reason) for reason in REASONS
    ]
    write_result = lake.write_table(
        "quarantine/suspect_scores", suspect_df, *reason_counts
    )
    lake.report("suspect_scores", **write_result.measures)
    return write_result.rows
