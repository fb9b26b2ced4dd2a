"""Apply incremental updates to stored games and preview what a refresh would change."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake import schemas
from scorelake.datasets import read_games
from scorelake.feeds import responses, scoreboard
from scorelake.operators.batches import build_key_range_filter
from scorelake.operators.dedupe import keep_first
from scorelake.schemas import TEAM_GAME_KEY, WEEK_KEY
from scorelake.sources import files
from scorelake.sources.inputs import read_table
from scorelake.sources.lake import Lake
from scorelake.sources.scratch import stage
from scorelake.sources.tables import MergedTable

WEEKLY_TABLE = "scoreboard_by_week"
WEEKLY_SCHEMA = {"response_id": "bigint", **schemas.SCOREBOARD}
_LOADED_MARKER = f"{WEEKLY_TABLE}/_loaded"

STORED_GAME_COLUMNS = tuple(name for name in schemas.SCOREBOARD if name != "venue_name")
MERGE_ACTIONS = ("inserted", "updated", "unchanged", "kept")


def weekly_rows(decoded_df: DataFrame) -> DataFrame:
    """Extract valid rows from decoded responses, keeping the first per week, game and team."""
    keys = [*WEEK_KEY, *TEAM_GAME_KEY]
    deduped_df = keep_first(
        scoreboard.extract_valid_games(decoded_df), keys, scoreboard.FEED_ORDER
    )
    return deduped_df.select(*WEEKLY_SCHEMA)


def load_weeks(lake: Lake, decoded_df: DataFrame) -> None:
    """Overwrite the weekly table with the games from decoded responses, partitioned by week."""
    # Rebalancing writes a small week to one file while still splitting a large one across tasks.
    weekly_df = weekly_rows(decoded_df).hint("rebalance", *WEEK_KEY)
    lake.write_table(WEEKLY_TABLE, weekly_df, partition_by=WEEK_KEY)
    files.write_text(lake.spark, lake.path(_LOADED_MARKER), "")


def reload_week(
    lake: Lake, response_log: DataFrame, season: int, seasontype: int, week: int
) -> None:
    """Overwrite one week of the weekly table, for all leagues, from its current responses.

    Only that week's response bodies are parsed and only its partition is written.
    """
    in_week = (
        (F.col("season") == season)
        & (F.col("seasontype") == seasontype)
        & (F.col("week") == week)
    )
    weekly_df = weekly_rows(
        responses.current(response_log.filter(in_week), scoreboard.FIELDS)
    )
    row_count = lake.replace_partitions(WEEKLY_TABLE, weekly_df, WEEK_KEY)
    if not row_count:
        # All games were removed. An empty write replaces no partition, so clear it explicitly.
        partition_path = (
            f"{WEEKLY_TABLE}/season={season:d}/seasontype={seasontype:d}/week={week:d}"
        )
        lake.write_table(partition_path, weekly_df.drop(*WEEK_KEY).limit(0))
    lake.report(
        "reload_week", season=season, seasontype=seasontype, week=week, rows=row_count
    )


def refresh_one_week(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: int = 2023,
    seasontype: int = 2,
    week: int = 1,
) -> DataFrame:
    """Reload a single week partition of the stored scoreboard and return the full table.

    If the table does not exist yet, it is initialized from each URL's earliest valid response.
    """
    lake = Lake.at(spark, out_dir)
    response_log = read_table(spark, data_dir, "scoreboard_responses")
    if not files.exists(spark, lake.path(_LOADED_MARKER)):
        load_weeks(
            lake, responses.get_earliest_responses(response_log, scoreboard.FIELDS)
        )
    reload_week(lake, response_log, season, seasontype, week)
    return lake.read_table(WEEKLY_TABLE, schemas.to_ddl(WEEKLY_SCHEMA))


def with_merge_actions(
    changes: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each change with its merge action against a target table with unique keys.

    The ``action`` is 'inserted', 'updated' or 'unchanged'.
    """
    values = F.struct(*[name for name in changes.columns if name not in keys])
    joined_df = changes.join(
        target_df.select(*keys, values.alias("old")), list(keys), "left"
    )
    action = F.when(F.isnull("old"), "inserted").when(
        F.col("old") == values, "unchanged"
    )
    return joined_df.select(
        *changes.columns, action.otherwise("updated").alias("action")
    )


def stored_games(lake: Lake) -> MergedTable:
    """Return the table maintained by ``merge_games``.

    ``revision`` identifies the merge that wrote a row. ``added`` is 1 for the first row of each key
    and 0 for its updates, so the table can be counted without being merged.
    """
    return MergedTable(lake.spark, lake.path("games"), merge=_keep_latest_revision)


def merge_games(lake: Lake, changes: DataFrame) -> DataFrame:
    """Upsert changes into the stored games, report counts per action, and return the table.

    Only inserted and updated rows are written. Rows not in ``changes`` have the action 'kept'.
    """
    table = stored_games(lake)
    keys = list(TEAM_GAME_KEY)
    changes = stage(changes.select(*STORED_GAME_COLUMNS), "changes")
    candidates_df = table.read_unmerged().filter(
        build_key_range_filter(changes, "game_id")
    )
    actions_df = with_merge_actions(
        changes, _keep_latest_revision(candidates_df.join(changes, keys, "semi")), keys
    )
    actions_df = stage(actions_df, "actions")
    action = F.col("action")
    metadata_columns = {
        "revision": F.lit(len(table.batch_ids())),
        "added": (action == "inserted").cast("int"),
    }
    table.add(
        actions_df.filter(action != "unchanged")
        .withColumns(metadata_columns)
        .drop("action")
    )

    counts = Counter(dict(actions_df.groupBy("action").count().collect()))
    counts["kept"] = (
        table.read_unmerged().filter(F.col("added") == 1).count() - counts.total()
    )
    lake.report("merge_games", **{name: counts[name] for name in MERGE_ACTIONS})
    merged_df = table.read().join(actions_df.select(*keys, "action"), keys, "left")
    return merged_df.fillna({"action": "kept"}).select(*STORED_GAME_COLUMNS, "action")


def scoreboard_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly fetched games and corrected scores into the stored games. Nothing is deleted.

    If the lake has no stored games yet, they are initialized from the wide table.
    """
    lake = Lake.at(spark, out_dir)
    if not stored_games(lake).batch_ids():
        initial_games = keep_first(
            read_games(spark, data_dir), TEAM_GAME_KEY, ["row_no"]
        )
        metadata_columns = {"revision": F.lit(0), "added": F.lit(1)}
        stored_games(lake).add_merged(
            initial_games.select(*STORED_GAME_COLUMNS).withColumns(metadata_columns)
        )
    response_log = read_table(spark, data_dir, "scoreboard_responses")
    return merge_games(lake, scoreboard.current_games(response_log))


def changes_since_first_load(response_log: DataFrame) -> DataFrame:
    """Diff the clean scoreboard snapshots built from the earliest and the current responses.

    Both snapshots share the same two aggregations, so each body is parsed once, a response that is
    both earliest and current is flattened once, and no join is needed.
    """
    response = F.struct("response_id", *WEEK_KEY, "doc")
    fetch_order = F.struct("fetched_at", "response_id")
    first, last = F.col("first"), F.col("last")
    is_same_response = first["response_id"] == last["response_id"]
    snapshot_responses = (
        responses.accepted(response_log, scoreboard.FIELDS)
        .groupBy("url")
        .agg(
            F.min_by(response, fetch_order).alias("first"),
            F.max_by(response, fetch_order).alias("last"),
        )
        .select(
            is_same_response.alias("same"),
            F.posexplode(
                F.when(is_same_response, F.array(first)).otherwise(F.array(first, last))
            ),
        )
        .select(
            "col.*",
            (F.col("pos") == 0).alias("in_old"),
            (F.col("same") | (F.col("pos") == 1)).alias("in_new"),
        )
    )

    def get_first_row(snapshot_flag: str) -> Column:
        sort_key = F.when(F.col(snapshot_flag), F.struct(*scoreboard.FEED_ORDER))
        return F.min_by(F.struct(*schemas.SCOREBOARD), sort_key)

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    diff_exprs = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in schemas.SCOREBOARD
    ]
    changed_columns = F.when(
        change_type == "changed", F.array_compact(F.array(*diff_exprs))
    )
    return (
        scoreboard.extract_valid_games(snapshot_responses, "in_old", "in_new")
        .groupBy(*TEAM_GAME_KEY)
        .agg(get_first_row("in_old").alias("old"), get_first_row("in_new").alias("new"))
        .filter(~old.eqNullSafe(new))
        .select(
            *TEAM_GAME_KEY,
            change_type.alias("change"),
            changed_columns.otherwise(F.array()).alias("changed_columns"),
            old["team_score"].alias("old_team_score"),
            old["opponent_score"].alias("old_opponent_score"),
            new["team_score"].alias("new_team_score"),
            new["opponent_score"].alias("new_opponent_score"),
        )
    )


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean scoreboard rows a refresh adds, removes or changes since the first load."""
    return changes_since_first_load(read_table(spark, data_dir, "scoreboard_responses"))


def _keep_latest_revision(games: DataFrame) -> DataFrame:
    added = F.max("added").over(Window.partitionBy(*TEAM_GAME_KEY))
    return keep_first(
        games.withColumn("added", added), TEAM_GAME_KEY, [F.desc("revision")]
    )
