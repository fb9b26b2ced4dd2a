"""Row-level views of the wide table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.datasets import read_games
from scorelake.functions import outcomes
from scorelake.operators import checks
from scorelake.operators.dedupe import keep_first
from scorelake.schemas import SCORE_COLUMNS, TEAM_GAME_KEY

_SAMPLING_BUCKETS = 1_000_000


def results(games: DataFrame) -> DataFrame:
    """Filter to rows with both scores, then deduplicate by game and team, keeping the first."""
    scored = games.filter(F.isnotnull("team_score") & F.isnotnull("opponent_score"))
    return keep_first(scored, TEAM_GAME_KEY, ["row_no"])


def with_outcomes(games: DataFrame) -> DataFrame:
    """Add ``point_diff`` and ``is_win``. Both are null if the table lacks a score column."""
    if checks.absent_columns(games, SCORE_COLUMNS):
        return games.withColumns(
            dict.fromkeys(["point_diff", "is_win"], F.lit(None).cast("bigint"))
        )
    return games.withColumns(
        {"point_diff": outcomes.margin(), "is_win": outcomes.is_win()}
    )


def derive_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the point difference and a win flag for every row of the wide table."""
    games = read_games(spark, data_dir)
    return with_outcomes(
        games.select("row_no", *TEAM_GAME_KEY, "season", "week", *SCORE_COLUMNS)
    )


def sample_games(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample a fraction of the games, returning all rows of each sampled game.

    Sampling hashes the game id, so it is deterministic and adding games never changes which
    existing ones are sampled.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "game_id"), F.lit(_SAMPLING_BUCKETS))
    sampled = read_games(spark, data_dir).filter(bucket < fraction * _SAMPLING_BUCKETS)
    return sampled.select(
        "row_no",
        *TEAM_GAME_KEY,
        "opponent_id",
        "is_home",
        *SCORE_COLUMNS,
        "season",
        "week",
    )
