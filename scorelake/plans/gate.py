"""Output quality gate: checks the wide table must pass before it is published."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake import datasets
from scorelake.concurrency import run_concurrently
from scorelake.datasets import read_games
from scorelake.operators import checks
from scorelake.operators.checks import Check
from scorelake.schemas import SCORE_COLUMNS, WEEK_KEY
from scorelake.sources.lake import Lake

REQUIRED_COLUMNS = (*datasets.REQUIRED_GAME_COLUMNS, *WEEK_KEY)
FIRST_WEEK, LAST_WEEK = 1, 18


def build_quality_checks(wide_df: DataFrame) -> list[Check]:
    """Return the quality checks in the order they are enforced."""
    return [
        checks.non_empty(),
        *[checks.required_column(wide_df, name) for name in REQUIRED_COLUMNS],
        *[checks.non_null(wide_df, name) for name in SCORE_COLUMNS],
        checks.in_range(wide_df, "week", FIRST_WEEK, LAST_WEEK),
    ]


def enforce_quality_gate(wide_df: DataFrame) -> int:
    """Raise ``RuleViolationError`` on the first failed check; otherwise return the row count."""
    return checks.enforce_checks(wide_df, build_quality_checks(wide_df), "output_gate")


def validate_unified(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the wide table and return one row per check. ``strict`` raises on a failure."""
    wide_df = read_games(spark, data_dir)
    if strict:
        enforce_quality_gate(wide_df)
    report_df = checks.report(wide_df, build_quality_checks(wide_df))
    return report_df.drop("stops_run").withColumn(
        "column_count", F.lit(len(wide_df.columns))
    )


def publish_seasons(lake: Lake, wide_df: DataFrame) -> DataFrame:
    """Overwrite valid seasons in ``published_seasons``; return every season's validation result.

    A season with a null score or an invalid week is skipped entirely: its previously published
    partition is left unchanged, and its invalid rows are quarantined.
    """
    has_null_score = F.isnull("team_score") | F.isnull("opponent_score")
    has_invalid_week = F.isnull("week") | ~F.col("week").between(FIRST_WEEK, LAST_WEEK)
    counts_df = wide_df.groupBy("season").agg(
        F.count("*").alias("row_count"),
        F.count_if(has_null_score).alias("null_scores"),
        F.count_if(has_invalid_week).alias("bad_weeks"),
        (F.count_if(has_null_score | has_invalid_week) == 0).alias("published"),
    )
    report_df = lake.write_table("reports/season_verdicts", counts_df).rows

    # Wrap the season in a struct to make the comparison null-safe.
    valid_seasons = (
        report_df.filter("published").agg(F.collect_list(F.struct("season"))).scalar()
    )
    publishable_df = wide_df.filter(F.array_contains(valid_seasons, F.struct("season")))
    invalid_df = wide_df.filter(has_null_score | has_invalid_week)
    run_concurrently(
        lake.spark,
        lambda: lake.replace_partitions(
            "published_seasons", publishable_df, ["season"]
        ),
        lambda: lake.write_table("quarantine/team_games", invalid_df),
    )

    stored_counts_df = (
        lake.read_table("published_seasons", wide_df.schema).groupBy("season").count()
    )
    stored_counts_df = stored_counts_df.toDF("stored_season", "stored_rows")
    return (
        report_df.join(
            stored_counts_df, F.col("season").eqNullSafe(F.col("stored_season")), "left"
        )
        .drop("stored_season")
        .fillna({"stored_rows": 0})
    )


def publish_valid_seasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the wide table per season and publish only the seasons that pass."""
    return publish_seasons(Lake.at(spark, out_dir), read_games(spark, data_dir))


def is_mirrored_pair(
    left: Column, right: Column, team_field: str, opponent_field: str
) -> Column:
    """Check that each row's ``team_field`` equals the other's ``opponent_field`` (null-safe)."""
    return left[team_field].eqNullSafe(right[opponent_field]) & right[
        team_field
    ].eqNullSafe(left[opponent_field])


def find_invalid_game_pairs(wide_df: DataFrame) -> DataFrame:
    """Return the games that are not exactly two mirrored rows, each with its first ``problem``.

    Each game is aggregated to its min and max row, so memory use does not grow with its row count.
    """
    shared_columns = ("date", "venue_id", *WEEK_KEY)
    row = F.struct("is_home", "team_id", "opponent_id", *SCORE_COLUMNS, *shared_columns)
    games_df = wide_df.groupBy("game_id").agg(
        F.count("*").alias("row_count"),
        F.min(row).alias("away"),
        F.max(row).alias("home"),
    )
    home, away = F.col("home"), F.col("away")
    problem = (
        F.when(F.col("row_count") == 1, "one_row")
        .when(F.col("row_count") > 2, "extra_rows")
        .when(home["team_id"] == away["team_id"], "teams")
        .when(~is_mirrored_pair(home, away, "team_id", "opponent_id"), "teams")
        .when((home["is_home"] != 1) | (away["is_home"] != 0), "sides")
        .when(~is_mirrored_pair(home, away, *SCORE_COLUMNS), "scores")
        .when(
            ~F.least(*[home[name].eqNullSafe(away[name]) for name in shared_columns]),
            "details",
        )
    )
    return games_df.select("game_id", "row_count", problem.alias("problem")).dropna(
        subset="problem"
    )


def game_pair_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games in the wide table that are not exactly two mirrored rows."""
    return find_invalid_game_pairs(read_games(spark, data_dir))
