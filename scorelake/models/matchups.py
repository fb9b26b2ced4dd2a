"""Linear matchup model based on both teams' offense and defense, plus home advantage."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.operators.cleaning import get_existing_columns
from scorelake.operators.joins import find_hot_keys, lookup_join
from scorelake.schemas import TEAM_GAME_KEY
from scorelake.sources import files
from scorelake.sources.scratch import stage

FEATURES = (
    "team_offense",
    "team_defense",
    "opponent_offense",
    "opponent_defense",
    "at_home",
)
_MIRRORED_FEATURES = (*FEATURES[2:4], *FEATURES[:2], "1 - at_home")

# Smoothing prior: add this many average games per team to stabilize small samples.
PRIOR_GAMES = 10

# Training games use out-of-fold strengths to prevent target leakage.
NUM_FOLDS = 5

_STRENGTHS_SCHEMA = "team_id bigint, offense double, defense double"


@dataclass(frozen=True)
class MatchupModel:
    """Team strengths and the linear weights used to predict from them.

    ``offense`` and ``defense`` are a team's points scored and allowed above average. They have one
    row per team, so they are kept in a DataFrame. ``baseline`` is the mean label.
    """

    strengths: DataFrame
    weights: dict[str, float]
    intercept: float
    baseline: float

    @classmethod
    def train(
        cls, results: DataFrame, label: Column, estimator: Estimator, path: str
    ) -> Self:
        """Fit a model on ``results``, save it to ``path`` and return it.

        Strengths use all rows; weights are fit on rows with a non-null ``label``. ``results`` is
        scanned several times, so it should be materialized. Without labels, all predictions are 0.
        """
        spark = results.sparkSession
        fold = F.pmod(F.xxhash64("game_id"), F.lit(NUM_FOLDS))
        df = results.withColumns({"fold": fold, "label": label.cast("double")})
        avg_score, baseline = df.agg(F.avg("team_score"), F.avg("label")).first()
        fold_sums = stage(
            df.groupBy("team_id", "fold").agg(
                F.count("*").alias("games"),
                F.sum(F.col("team_score") - (avg_score or 0.0)).alias("offense"),
                F.sum(F.col("opponent_score") - (avg_score or 0.0)).alias("defense"),
            ),
            "fold_sums",
        )
        strengths = fold_sums.groupBy("team_id").agg(*_strength_columns(F.sum))
        strengths.write.mode("overwrite").parquet(files.join(path, "strengths"))

        parameters = {"weights": {}, "intercept": 0.0, "baseline": baseline or 0.0}
        if baseline is not None:
            team_window = Window.partitionBy("team_id")
            oof_cols = _strength_columns(
                lambda name: F.sum(name).over(team_window) - F.col(name)
            )
            oof_strengths = fold_sums.select("team_id", "fold", *oof_cols)
            train_df = _with_features(
                df.filter(F.isnotnull("label")), oof_strengths, ["fold"]
            )
            # Materialize the features so the estimator does not recompute the joins on every pass.
            train_df = stage(train_df.select(*FEATURES, "label"), "examples")
            assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
            model = estimator.fit(assembler.transform(train_df))
            parameters["weights"] = dict(
                zip(FEATURES, model.coefficients.toArray().tolist())
            )
            parameters["intercept"] = model.intercept
        files.write_text(
            spark, files.join(path, "parameters.json"), json.dumps(parameters)
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model saved to ``path`` by ``train``."""
        parameters = json.loads(
            files.read_text(spark, files.join(path, "parameters.json"))
        )
        strengths = spark.read.schema(_STRENGTHS_SCHEMA).parquet(
            files.join(path, "strengths")
        )
        return cls(strengths, **parameters)

    def score(
        self, games: DataFrame, output_col: str, for_opponent: str | None = None
    ) -> DataFrame:
        """Add the linear prediction as ``output_col``. Unseen teams are treated as average.

        If set, ``for_opponent`` names an additional column for the opponent's prediction.
        """
        predictions = [self._prediction(FEATURES).alias(output_col)]
        if for_opponent:
            predictions.append(self._prediction(_MIRRORED_FEATURES).alias(for_opponent))
        return _with_features(games, self.strengths).select(
            *games.columns, *predictions
        )

    def _prediction(self, exprs: Sequence[str]) -> Column:
        terms = [
            self.weights.get(name, 0.0) * F.expr(expr)
            for name, expr in zip(FEATURES, exprs)
        ]
        return sum(terms, F.lit(self.intercept))


def _strength_columns(sum_fn: Callable[[str], Column]) -> list[Column]:
    """Build smoothed offense and defense columns. ``sum_fn`` sums a column over training games."""
    smoothed_count = sum_fn("games") + PRIOR_GAMES
    return [
        (sum_fn(name) / smoothed_count).alias(name) for name in ("offense", "defense")
    ]


def _with_features(
    games: DataFrame, strengths: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add the ``FEATURES`` columns. Strengths scale with team count, so they are never collected."""
    hot_keys = find_hot_keys(
        games, ["team_id", *extra_keys], ["opponent_id", *extra_keys]
    )
    salt_cols = get_existing_columns(games, [*TEAM_GAME_KEY, "row_no"])
    for role in ("team", "opponent"):
        join_keys = [f"{role}_id", *extra_keys]
        lookup_df = strengths.toDF(*join_keys, f"{role}_offense", f"{role}_defense")
        games = lookup_join(
            games,
            lookup_df.hint("shuffle_hash"),
            join_keys,
            spread_by=salt_cols,
            hot=hot_keys,
        )
    at_home = (F.col("is_home") == 1).cast("double")
    return games.withColumn("at_home", at_home).fillna(0.0, FEATURES)
