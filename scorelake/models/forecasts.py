"""Forecast winners and points using team strengths from earlier seasons."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.datasets import read_games
from scorelake.functions import outcomes
from scorelake.models.matchups import MatchupModel
from scorelake.reports.rows import results
from scorelake.schemas import SCORE_COLUMNS, TEAM_GAME_KEY
from scorelake.sources.lake import Lake
from scorelake.sources.scratch import stage

# Light regularization to keep the weights finite on tiny or single-class training sets.
REGULARIZATION = 1e-3

_MATCHUP_KEY = (*TEAM_GAME_KEY, "opponent_id")


def split_train_test_by_season(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split results into a training set (earlier seasons) and a test set (latest season)."""
    df = stage(
        results(games).select(*_MATCHUP_KEY, "is_home", "season", *SCORE_COLUMNS),
        "results",
    )
    latest_season = df.agg(F.max("season")).first()[0]
    return df.filter(F.col("season") < latest_season), df.filter(
        F.col("season") == latest_season
    )


def train_home_win_model(train_df: DataFrame, path: str) -> MatchupModel:
    """Fit and save a logistic regression model that predicts whether the home team wins."""
    home_won = F.when(F.col("is_home") == 1, outcomes.is_win())
    estimator = LogisticRegression(family="binomial", regParam=REGULARIZATION, tol=1e-4)
    return MatchupModel.train(train_df, home_won, estimator, path)


def with_win_probability(model: MatchupModel, home_games: DataFrame) -> DataFrame:
    """Add the home team's ``win_probability``. Also works for unplayed games."""
    predictions = model.score(home_games, "win_probability")
    return predictions.withColumn(
        "win_probability", 1 / (1 + F.exp(-F.col("win_probability")))
    )


def train_points_model(train_df: DataFrame, path: str) -> MatchupModel:
    """Fit and save a linear regression model that predicts a team's points."""
    estimator = LinearRegression(solver="normal", regParam=REGULARIZATION)
    return MatchupModel.train(train_df, F.col("team_score"), estimator, path)


def with_predicted_points(model: MatchupModel, games: DataFrame) -> DataFrame:
    """Add the team's ``predicted_points``. Also works for unplayed games."""
    predictions = model.score(games, "predicted_points")
    return predictions.withColumn(
        "predicted_points", F.greatest("predicted_points", F.lit(0.0))
    )


def home_win_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on earlier seasons and predict home win probabilities for the latest season."""
    lake = Lake.at(spark, out_dir)
    train_df, test_df = split_train_test_by_season(read_games(spark, data_dir))
    model = train_home_win_model(train_df, lake.path("models/home_wins"))
    predictions = with_win_probability(
        model, test_df.filter(F.col("is_home") == 1)
    ).select(
        *_MATCHUP_KEY,
        outcomes.is_win().cast("int").alias("home_won"),
        "win_probability"
    )

    def mean_squared_error(prediction: Column) -> Column:
        return F.avg((prediction - F.col("home_won")) ** 2)

    write_result = lake.write_table(
        "forecasts/home_wins",
        predictions,
        mean_squared_error(F.col("win_probability")).alias("mean_squared_error"),
        mean_squared_error(F.lit(model.baseline)).alias("baseline_error"),
    )
    lake.report("home_win_model", **write_result.measures)
    return write_result.rows


def points_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit offense and defense on earlier seasons and forecast points for the latest season."""
    lake = Lake.at(spark, out_dir)
    train_df, test_df = split_train_test_by_season(read_games(spark, data_dir))
    model = train_points_model(train_df, lake.path("models/points"))
    predictions = with_predicted_points(model, test_df).select(
        *_MATCHUP_KEY, "team_score", "predicted_points"
    )

    def mean_absolute_error(prediction: Column) -> Column:
        return F.avg(F.abs(prediction - F.col("team_score")))

    write_result = lake.write_table(
        "forecasts/points",
        predictions,
        mean_absolute_error(F.col("predicted_points")).alias("mean_absolute_error"),
        mean_absolute_error(F.lit(model.baseline)).alias("baseline_error"),
    )
    lake.report("points_forecast", **write_result.measures)
    return write_result.rows
