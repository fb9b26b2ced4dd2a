"""Build the wide table used by all reports: team-game rows joined to team, opponent and venue."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake import datasets, schemas
from scorelake.datasets import (
    RAW_ORDER,
    clean_rows,
    read_games,
    read_raw,
    materialize_lookups,
)
from scorelake.functions.parsing import to_text
from scorelake.operators import cleaning
from scorelake.operators.joins import (
    count_rows_and_max_duplicates,
    find_hot_keys,
    estimate_join_tasks,
    lookup_join,
)
from scorelake.operators.sizing import fits_broadcast
from scorelake.schemas import TEAM_GAME_KEY
from scorelake.sources import files
from scorelake.sources.inputs import table_path
from scorelake.sources.lake import Lake, LayerFormat

JOIN_KEYS = ("team_id", "opponent_id", "venue_id")


class JoinStrategy(NamedTuple):
    """The hot keys to salt, such as the placeholder guest team, and the number of join tasks.

    ``few_copies`` is true if no team-game key has more duplicates than the number of rows per task.
    """

    hot: Sequence[int] | None = None
    tasks: int | None = None
    few_copies: bool = False


def choose_join_strategy(
    games: DataFrame, teams: DataFrame, venues: DataFrame, row_count: int | None = None
) -> JoinStrategy:
    """Choose the hot keys and task count that keep rows per task bounded as the input grows."""
    key_sets = [[key] for key in cleaning.get_existing_columns(games, JOIN_KEYS)]
    num_tasks = estimate_join_tasks(games, teams, venues, row_count=row_count)
    return JoinStrategy(
        find_hot_keys(games, *key_sets, lookups=[teams, venues], tasks=num_tasks),
        num_tasks,
    )


def with_team(
    games: DataFrame,
    teams: DataFrame,
    join_key: str,
    prefix: str,
    strategy: JoinStrategy = JoinStrategy(),
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Join the team columns on ``join_key``, prefixing their names with ``prefix``."""
    prefixed_teams = teams.toDF(
        *[join_key if name == "team_id" else prefix + name for name in teams.columns]
    )
    return lookup_join(
        games,
        prefixed_teams,
        [join_key],
        spread_by=TEAM_GAME_KEY,
        first_by=first_by,
        **strategy._asdict(),
    )


def with_venue(
    games: DataFrame, venues: DataFrame, strategy: JoinStrategy = JoinStrategy()
) -> DataFrame:
    """Join the venue columns if both tables have a venue_id.

    Other shared columns get the suffix ``_x`` on the game side and ``_y`` on the venue side.
    """
    common_columns = set(games.columns) & set(venues.columns)
    if "venue_id" not in common_columns:
        return games
    conflicting_columns = common_columns - {"venue_id"}
    return lookup_join(
        games.withColumnsRenamed({name: f"{name}_x" for name in conflicting_columns}),
        venues.withColumnsRenamed({name: f"{name}_y" for name in conflicting_columns}),
        ["venue_id"],
        spread_by=TEAM_GAME_KEY,
        **strategy._asdict(),
    )


def unify(
    games: DataFrame,
    teams: DataFrame,
    venues: DataFrame,
    strategy: JoinStrategy | None = None,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Left-join clean games to teams and venues, leaving nulls where an id has no match.

    With ``first_by``, deduplicate by game and team, keeping the first row in that order.
    """
    strategy = strategy or choose_join_strategy(games, teams, venues)
    with_team_df = with_team(games, teams, "team_id", "team_", strategy, first_by)
    with_opponent_df = with_team(with_team_df, teams, "opponent_id", "opp_", strategy)
    return with_venue(with_opponent_df, venues, strategy)


def unify_layers(lake: Lake) -> DataFrame:
    """Join the three clean layers stored in a lake."""

    def read_clean_layer(dataset: str, schema: dict[str, str]) -> DataFrame:
        df = lake.read_layer(f"clean/{dataset}")
        return df.select(*cleaning.get_existing_columns(df, list(schema)))

    games = read_clean_layer("scoreboard", schemas.SCOREBOARD)
    teams = read_clean_layer("teams", schemas.TEAMS)
    venues = read_clean_layer("venues", schemas.VENUES)
    strategy = choose_join_strategy(
        games, teams, venues, lake.recorded_rows("clean/scoreboard")
    )
    return unify(games, teams, venues, strategy)


def build_unified(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layer_format: LayerFormat = "csv",
) -> DataFrame:
    """Join games, teams and venues, overwrite the unified layer and return it.

    If ``data_dir`` contains the three raw tables, they are cleaned as part of the job. Otherwise
    it must contain the layers written by the cleaning jobs.
    """
    has_raw_tables = files.exists(spark, table_path(data_dir, "scoreboard_raw"))
    wide_df = (
        _unify_raw(spark, data_dir)
        if has_raw_tables
        else unify_layers(Lake(spark, data_dir))
    )
    lake = Lake.at(spark, out_dir, layer_format)
    result = lake.write_layer(
        "unified", wide_df, partition_by=datasets.WIDE_PARTITION_COLUMNS
    )
    lake.report("unify", rows=result.row_count, columns=len(wide_df.columns))
    return result.rows


def _unify_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    teams, venues = materialize_lookups(spark, data_dir)
    # Duplicates barely affect which keys are hot, so count keys before deduplication.
    raw_df = read_raw(spark, data_dir, datasets.SCOREBOARD)
    keys_df = cleaning.coerce_types(
        raw_df.select(*cleaning.get_existing_columns(raw_df, JOIN_KEYS)),
        datasets.SCOREBOARD,
    )
    if fits_broadcast(teams):
        strategy = choose_join_strategy(keys_df, teams, venues)
        return unify(
            clean_rows(spark, data_dir, datasets.SCOREBOARD), teams, venues, strategy
        )
    # The teams join co-locates duplicate rows, so deduplication needs no extra shuffle.
    row_count, max_duplicates = count_rows_and_max_duplicates(
        cleaning.coerce_keys(raw_df, datasets.SCOREBOARD), TEAM_GAME_KEY
    )
    strategy = choose_join_strategy(keys_df, teams, venues, row_count)
    strategy = strategy._replace(
        few_copies=max_duplicates <= row_count / strategy.tasks
    )
    games = clean_rows(spark, data_dir, datasets.SCOREBOARD, dedupe_later=True)
    return unify(games, teams, venues, strategy, first_by=RAW_ORDER).drop(*RAW_ORDER)


def csv_export_unified(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the wide table as CSV with a header and return the data as read back.

    Values round-trip unchanged, except that null marker strings become null.
    """
    games = read_games(spark, data_dir)
    exported_df = (
        Lake.at(spark, out_dir, "csv").write_layer("export/team_games", games).rows
    )
    string_columns = [name for name, dtype in exported_df.dtypes if dtype == "string"]
    return exported_df.withColumns(
        {name: to_text(F.col(name)) for name in string_columns}
    )
