"""Live tables updated from streams of team-game rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorelake import datasets
from scorelake.concurrency import run_concurrently
from scorelake.datasets import RAW_ORDER, read_games, read_raw, materialize_lookups
from scorelake.functions import outcomes
from scorelake.operators import cleaning
from scorelake.operators.dedupe import keep_first
from scorelake.operators.joins import Salting, find_hot_keys
from scorelake.plans.gate import is_mirrored_pair
from scorelake.plans.unify import choose_join_strategy, unify
from scorelake.reports.teams import group_by_team_name
from scorelake.schemas import SCORE_COLUMNS, TEAM_GAME_KEY
from scorelake.session import shuffle_partitions
from scorelake.sources.lake import Lake
from scorelake.sources.tables import BatchTable, MergedTable, RarelyUpdatedTable
from scorelake.streaming import runtime

_GAME_KEY = ("game_id", "kickoff")


def live_wide_table(lake: Lake) -> MergedTable:
    """Return the wide table with line numbers. Keeps the lowest per key, regardless of arrival order."""
    return RarelyUpdatedTable(
        lake.spark,
        lake.path("live/unified"),
        keys=TEAM_GAME_KEY,
        merge=lambda df: keep_first(df, TEAM_GAME_KEY, RAW_ORDER),
    )


def batch_metrics(lake: Lake) -> BatchTable:
    """Return the per-batch metrics of ``live_wide_table``: batch_id, rows_read and rows_not_valid."""
    return BatchTable(lake.spark, lake.path("reports/live_unified"))


def start_unified(
    lake: Lake,
    raw: DataFrame,
    teams: DataFrame,
    venues: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Clean a stream of raw scoreboard rows and join it with the clean teams and venues."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = cleaning.is_valid(batch_df, datasets.SCOREBOARD)
        metrics_df = batch_df.agg(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.count("*").alias("rows_read"),
            F.count_if(~is_valid).alias("rows_not_valid"),
        )

        def upsert_games() -> None:
            join_strategy = choose_join_strategy(batch_df, teams, venues)
            wide_df = unify(
                batch_df.filter(is_valid),
                teams,
                venues,
                join_strategy,
                first_by=RAW_ORDER,
            )
            live_wide_table(lake).add_merged(wide_df, batch_id)

        run_concurrently(
            lake.spark,
            upsert_games,
            lambda: batch_metrics(lake).add(metrics_df, batch_id),
        )

    typed_df = cleaning.coerce_types(raw, datasets.SCOREBOARD)
    return runtime.start(
        lake, "unified", typed_df, runtime.cached(process_batch), every
    )


def live_team_summary(lake: Lake) -> MergedTable:
    """Return the summary table by team name. Game counts only grow, so the highest is the latest."""
    return MergedTable(
        lake.spark,
        lake.path("live/team_summary"),
        merge=lambda teams: keep_first(teams, ["team_team_name"], [F.desc("games")]),
    )


def start_team_summary(
    lake: Lake, games: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the query that updates ``live_team_summary``. Its state is a few running sums per team."""
    summary_df = group_by_team_name(games).agg(
        *outcomes.summary_aggs(), F.max("date").alias("last_date")
    )
    sink = runtime.make_table_sink(live_team_summary(lake))
    return runtime.start(lake, "team_summary", summary_df, sink, every, mode="update")


def game_pairs(lake: Lake) -> BatchTable:
    """Return the table of home/away row pairs, matched on game and kickoff time."""
    return BatchTable(lake.spark, lake.path("live/game_pairs"))


def pair_home_and_away(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the home/away row pairs in which at least one row comes from the current batch.

    The ``mirrored`` column flags pairs whose teams and scores agree. Skewed games are salted:
    their new rows are distributed across tasks, and the matching rows are replicated to each.
    """
    payload = F.struct("row_no", "team_id", "opponent_id", *SCORE_COLUMNS)
    is_home = F.col("is_home") == 1
    # Add only the batch's away rows to the right side, so that two new rows are paired only once.
    right_df = history_df.unionByName(batch_df.filter(~is_home))
    right_df = right_df.select(
        *_GAME_KEY, (~is_home).alias("for_home"), payload.alias("partner")
    )
    left_df = batch_df.select(
        *_GAME_KEY, is_home.alias("for_home"), payload.alias("own")
    )
    join_keys = [*_GAME_KEY, "for_home"]
    right_counts_df = right_df.groupBy(*join_keys).agg(F.count("*").alias("each"))
    key_counts_df = left_df.groupBy(*join_keys).count().join(right_counts_df, join_keys)
    hot_keys = find_hot_keys(
        key_counts_df, join_keys, weight=F.col("count") * F.col("each")
    )
    salting = Salting.of(batch_df.sparkSession, hot_keys)
    left_df = left_df.withColumn("salt", salting.one(join_keys, ["own.row_no"]))
    right_df = right_df.withColumn("salt", salting.all(join_keys))
    # Pin the partition count, because a small input can produce a very large number of pairs.
    partitioned_df = left_df.repartition(
        shuffle_partitions(batch_df.sparkSession), *join_keys, "salt"
    )

    home = F.when(F.col("for_home"), F.col("own")).otherwise(F.col("partner"))
    away = F.when(F.col("for_home"), F.col("partner")).otherwise(F.col("own"))
    teams_match = is_mirrored_pair(home, away, "team_id", "opponent_id")
    return partitioned_df.join(right_df, [*join_keys, "salt"]).select(
        "game_id",
        F.timestamp_micros("kickoff").alias("date"),
        home["row_no"].alias("home_row_no"),
        away["row_no"].alias("away_row_no"),
        home["team_score"].alias("home_score"),
        away["team_score"].alias("away_score"),
        (teams_match & is_mirrored_pair(home, away, *SCORE_COLUMNS)).alias("mirrored"),
    )


def select_pairing_columns(games: DataFrame) -> DataFrame:
    """Select the columns needed to pair home and away rows, with ``kickoff`` in epoch microseconds."""
    sides_df = games.filter(F.col("is_home").isin(0, 1)).withColumn(
        "kickoff", F.unix_micros("date")
    )
    return sides_df.select(
        *_GAME_KEY, "is_home", "row_no", "team_id", "opponent_id", *SCORE_COLUMNS
    )


def start_pairing(
    lake: Lake, games: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the query that appends to ``game_pairs``. Rows never expire, so late data still matches.

    Past rows are stored in a table sorted by kickoff. Each batch reads only the range around its
    own kickoff times.
    """
    history_table = runtime.history(lake, "live/game_sides", "kickoff")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pairs_df = pair_home_and_away(
            batch_df, runtime.earlier(history_table, batch_df, batch_id, "kickoff")
        )
        run_concurrently(
            lake.spark,
            lambda: game_pairs(lake).add(pairs_df, batch_id),
            lambda: history_table.add(batch_df, batch_id),
        )

    return runtime.start(
        lake, "pairs", select_pairing_columns(games), process_batch, every
    )


def stream_unified(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the raw scoreboard into the live wide table and return its contents."""
    lake = Lake.at(spark, out_dir)
    teams, venues = materialize_lookups(spark, data_dir)
    start_query = partial(start_unified, teams=teams, venues=venues)
    runtime.replay(
        lake,
        start_query,
        read_raw(spark, data_dir, datasets.SCOREBOARD),
        name="unified",
    )
    return live_wide_table(lake).read().drop(*RAW_ORDER)


def stream_team_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the wide table into the live team summary and return its contents."""
    lake = Lake.at(spark, out_dir)
    games = read_games(spark, data_dir).select(
        "row_no", "team_team_name", "date", *SCORE_COLUMNS
    )
    runtime.replay(lake, start_team_summary, games, name="team_summary")
    return live_team_summary(lake).read()


def stream_pair_sides(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the wide table, pairing each game's home and away rows, and return the pairs."""
    lake = Lake.at(spark, out_dir)
    games = read_games(spark, data_dir).select(
        "row_no", *datasets.REQUIRED_GAME_COLUMNS
    )
    runtime.replay(lake, start_pairing, games, name="pairs")
    return game_pairs(lake).read()
