"""Cleaning rules and readers for the flat datasets."""

from dataclasses import replace
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from scorelake import schemas
from scorelake.concurrency import run_concurrently
from scorelake.operators import cleaning
from scorelake.operators.rules import CleaningRules
from scorelake.sources import files
from scorelake.sources.inputs import read_table, table_path
from scorelake.sources.lake import Lake
from scorelake.sources.scratch import stage
from scorelake.sources.tables import SnapshotTable

# Raw tables number their rows in ingestion order.
RAW_ORDER = ("line_no",)

# The minimum columns needed to identify a game, its teams, its date and its result.
REQUIRED_GAME_COLUMNS = (
    "game_id",
    "date",
    "team_id",
    "opponent_id",
    "is_home",
    "team_score",
    "opponent_score",
)

# Every query on the wide table filters by season range.
WIDE_PARTITION_COLUMNS = ("season",)


def _load_packaged_rules(dataset: str) -> CleaningRules:
    resource_path = f"rules/{dataset}.json"
    rules_json = (
        resources.files("scorelake").joinpath(resource_path).read_text(encoding="utf-8")
    )
    return CleaningRules.from_json(rules_json, f"scorelake/{resource_path}")


def _wide_columns_of_type(data_type: str) -> tuple[str, ...]:
    return tuple(
        name for name, column_type in schemas.WIDE.items() if column_type == data_type
    )


ALL = SCOREBOARD, TEAMS, VENUES = tuple(
    map(_load_packaged_rules, ("scoreboard", "teams", "venues"))
)

# These rules only cast types and never drop rows; the output quality gate validates the wide table.
TEAM_GAMES = CleaningRules(
    "team_games",
    numeric_columns=_wide_columns_of_type("double"),
    integer_columns=_wide_columns_of_type("bigint"),
    date_columns=_wide_columns_of_type("timestamp"),
    boolean_columns=_wide_columns_of_type("boolean"),
)


def read_raw(spark: SparkSession, data_dir: str, rules: CleaningRules) -> DataFrame:
    """Read a dataset's raw table."""
    return read_table(spark, data_dir, f"{rules.dataset}_raw")


def clean_rows(
    spark: SparkSession, data_dir: str, rules: CleaningRules, dedupe_later: bool = False
) -> DataFrame:
    """Read and clean a dataset's raw table without writing any output.

    With ``dedupe_later``, keep duplicates and ``line_no`` so that a downstream join can
    deduplicate as part of its own shuffle.
    """
    raw_df = read_raw(spark, data_dir, rules)
    if dedupe_later:
        coerced_df = cleaning.coerce_keys(raw_df, rules)
        return cleaning.clean(coerced_df, replace(rules, dedupe_subset=()), RAW_ORDER)
    return cleaning.clean(raw_df, rules, RAW_ORDER).drop(*RAW_ORDER)


def materialize_lookups(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Materialize the cleaned teams and venues so Spark has size statistics for join planning."""
    teams = clean_rows(spark, data_dir, TEAMS)
    venues = clean_rows(spark, data_dir, VENUES)
    return run_concurrently(
        spark, lambda: stage(teams, "teams"), lambda: stage(venues, "venues")
    )


def get_games_table(spark: SparkSession, data_dir: str) -> SnapshotTable:
    """Return the wide snapshot table that jobs load for reports. It supersedes the input file."""
    return SnapshotTable(
        spark, files.join(data_dir, TEAM_GAMES.dataset), WIDE_PARTITION_COLUMNS
    )


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide table, parsing numeric strings and keeping duplicates and null scores.

    Prefer the snapshot table, then the plain input table, then the lake's unified layer.
    """
    snapshot_table = get_games_table(spark, data_dir)
    lake = Lake(spark, data_dir)
    if snapshot_table.exists():
        games = snapshot_table.read()
    elif lake.has("unified") and not files.exists(
        spark, table_path(data_dir, TEAM_GAMES.dataset)
    ):
        games = lake.read_layer("unified")
    else:
        games = read_table(spark, data_dir, TEAM_GAMES.dataset)
    return cleaning.coerce_mistyped(games, TEAM_GAMES)
