"""Tests for streaming crash recovery and out-of-order data. All input is synthetic."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from scorelake import datasets, schemas
from scorelake.sources.inputs import read_table
from scorelake.sources.tables import BatchTable
from scorelake.streaming import games, monitoring, runtime, scores, streaming_sql
from tests.compare import assert_matches_sql, read_records, collect_sorted_rows
from tests.made_up import TABLE_SCHEMAS, event, create_df, game, response, write_tables

SQL_BY_JOB = {
    scores.stream_ingest_scoreboard: streaming_sql.STREAM_INGEST_SCOREBOARD,
    scores.stream_latest_scores: streaming_sql.STREAM_LATEST_SCORES,
    scores.stream_live_standings: streaming_sql.STREAM_LIVE_STANDINGS,
    monitoring.stream_fetch_health: streaming_sql.STREAM_FETCH_HEALTH,
    monitoring.stream_late_responses: streaming_sql.STREAM_LATE_RESPONSES,
    games.stream_unified: streaming_sql.STREAM_UNIFIED,
    games.stream_team_summary: streaming_sql.STREAM_TEAM_SUMMARY,
    games.stream_pair_sides: streaming_sql.STREAM_PAIR_SIDES,
}
parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


def run_all_jobs(spark, data_dir: str, lakes_dir: Path) -> dict[Callable, Future]:
    """Run each job in its own lake. Jobs run concurrently because a single job leaves cores idle."""
    with ThreadPoolExecutor(len(SQL_BY_JOB)) as pool:
        return {
            job: pool.submit(job, spark, data_dir, str(lakes_dir / job.__name__))
            for job in SQL_BY_JOB
        }


@pytest.fixture(scope="module")
def crashed_and_resumed(spark, odd_dir, tmp_path_factory) -> tuple[dict, dict]:
    original_start = runtime.start
    lakes_dir = tmp_path_factory.mktemp("lakes")

    def start_with_failing_sink(lake, name, stream, sink, *args, **kwargs):
        def failing_sink(batch_df, batch_id):
            sink(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("made-up crash")

        return original_start(lake, name, stream, failing_sink, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runtime, "start", start_with_failing_sink)
        crashed_runs = run_all_jobs(spark, odd_dir, lakes_dir)
    return crashed_runs, run_all_jobs(spark, odd_dir, lakes_dir)


@pytest.fixture(scope="module")
def second_runs(spark, odd_dir, tmp_path_factory) -> dict:
    """Run all jobs without one league or every third row, then rerun to backfill the lower IDs."""
    lakes_dir = tmp_path_factory.mktemp("lakes")
    partial_dir = tmp_path_factory.mktemp("partial")
    tables = {name: read_records(odd_dir, name) for name in TABLE_SCHEMAS}
    for name in (*schemas.RESPONSE_LOGS, "scoreboard_raw", "team_games"):
        indexed_rows = enumerate(tables[name])
        tables[name] = [
            row for index, row in indexed_rows if row.get("league_id", index % 3) != 2
        ]
    for first_run in run_all_jobs(
        spark, write_tables(partial_dir, **tables), lakes_dir
    ).values():
        first_run.result()
    return run_all_jobs(spark, odd_dir, lakes_dir)


@parametrize_jobs
def test_crash_between_write_and_checkpoint_creates_no_duplicates(
    crashed_and_resumed, odd_dir, job
):
    crashed_runs, resumed_runs = crashed_and_resumed
    with pytest.raises(StreamingQueryException, match="made-up"):
        crashed_runs[job].result()
    assert_matches_sql(resumed_runs[job].result(), SQL_BY_JOB[job], odd_dir)


@parametrize_jobs
def test_rerun_with_lower_ids_and_duplicates_matches_full_run(
    second_runs, odd_dir, job
):
    assert_matches_sql(second_runs[job].result(), SQL_BY_JOB[job], odd_dir)


@pytest.mark.parametrize(
    ("start", "table", "job"),
    [
        (scores.start_ingest, scores.scoreboard_rows, scores.stream_ingest_scoreboard),
        (scores.start_standings, scores.live_standings, scores.stream_live_standings),
        (
            monitoring.start_fetch_health,
            monitoring.fetch_health,
            monitoring.stream_fetch_health,
        ),
        (
            monitoring.start_late_responses,
            monitoring.late_responses,
            monitoring.stream_late_responses,
        ),
    ],
    ids=["ingest", "standings", "fetch_health", "late_responses"],
)
def test_deduplicates_responses_across_batches(spark, odd_dir, lake, start, table, job):
    source_names = list(monitoring.SOURCES.values())[
        : 4 if table is monitoring.fetch_health else 1
    ]
    for condition in ("response_id < 50", "true"):
        streams = []
        for name in source_names:
            log_df = read_table(spark, odd_dir, name)
            landing_dir = lake.path(f"arrivals/{name}")
            log_df.filter(condition).write.mode("append").parquet(landing_dir)
            streams.append(
                runtime.read_parquet_stream(spark, landing_dir, log_df.schema)
            )
        start(lake, *streams).awaitTermination()
    assert table(lake).batch_ids() == [0, 1]
    assert_matches_sql(table(lake).read(), SQL_BY_JOB[job], odd_dir)


def test_pairing_distributes_skewed_game_across_partitions(spark, as_on_a_cluster):
    rows = [
        row
        for game_id in [0] * 400 + [*range(1, 99)]
        for row in game(game_id, 1, 2, (1, 0))
    ]
    sides_df = games.select_pairing_columns(create_df(spark, "team_games", rows))
    pairs_df = games.pair_home_and_away(
        sides_df.filter("row_no > 200"), sides_df.filter("row_no <= 200")
    )
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 * 400 - 100 * 100 + 98
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_deduplication_keeps_lowest_line_number_when_it_arrives_last(
    spark, odd_dir, lake
):
    teams, venues = datasets.materialize_lookups(spark, odd_dir)
    raw_df = read_table(spark, odd_dir, "scoreboard_raw")

    def start_query(lake, stream_df):
        return games.start_unified(lake, stream_df.drop("arrival"), teams, venues)

    runtime.replay(
        lake,
        start_query,
        raw_df.select((-F.col("line_no")).alias("arrival"), "*"),
        name="raw",
    )
    unified_df = games.live_wide_table(lake).read().drop("line_no")
    assert_matches_sql(unified_df, streaming_sql.STREAM_UNIFIED, odd_dir)
    metrics = collect_sorted_rows(games.batch_metrics(lake).read())
    assert [batch_id for batch_id, _, _ in metrics] == [0, 1, 2]
    assert sum(rows_read for _, rows_read, _ in metrics) == raw_df.count()
    assert all(0 < invalid_count < rows_read for _, rows_read, invalid_count in metrics)


def test_correction_removes_game_from_previous_season(spark, lake):
    responses = [
        response("a", {"events": [event(1, 1, 2, (0, 0))]}, 1, season=2022),
        response("b", {"events": [event(1, 1, 2, (7, 3))]}, 2, season=2023),
        response("c", {"events": [event(1, 1, 2, (0, 9))]}, 0, season=2021),
    ]
    runtime.replay(
        lake,
        scores.start_standings,
        create_df(spark, "scoreboard_responses", responses),
        name="x",
    )
    assert (
        collect_sorted_rows(scores.live_standings(lake).read(up_to=0), "season", "ties")
        == [(2022, 1)] * 2
    )
    assert collect_sorted_rows(scores.live_standings(lake).read()) == [
        (2023, 1, 1, 1, 0, 0, 7, 3),
        (2023, 2, 1, 0, 1, 0, 3, 7),
    ]


def test_rerun_reads_only_appended_rows(spark, lake, tmp_path):
    game_rows = []
    for game_id, score in enumerate([(7, 0), (0, 3)], start=1):
        game_rows += game(game_id, 1, 2, score)
        summary_df = games.stream_team_summary(
            spark, write_tables(tmp_path, team_games=game_rows), lake.root
        )
    assert collect_sorted_rows(
        summary_df, "team_team_name", "games", "avg_point_diff"
    ) == [
        ("Team 1", 2, 2),
        ("Team 2", 2, -2),
    ]


def test_running_query_quarantines_failures_once(spark, lake, tmp_path):
    events = [event(1, 1, 2), event(2, 1, 2, ("TBD", 0))]
    responses = [response("a", {"events": events}), response("b", "<html>")]
    log_df = create_df(spark, "scoreboard_responses", responses)
    landing_dir = str(tmp_path / "landing")
    append_responses = partial(log_df.write.mode("append").parquet, landing_dir)
    append_responses()
    query = scores.start_ingest(
        lake, runtime.read_parquet_stream(spark, landing_dir, log_df.schema), "1 second"
    )
    try:
        query.processAllAvailable()
        append_responses()
        query.processAllAvailable()
    finally:
        query.stop()

    def read_quarantine(name: str):
        return BatchTable(spark, lake.path(f"quarantine/{name}")).read()

    assert len(scores.scoreboard_rows(lake).batch_ids()) >= 2
    assert collect_sorted_rows(
        scores.scoreboard_rows(lake).read(), "game_id", "team_id"
    ) == [(1, 1), (1, 2)]
    assert collect_sorted_rows(read_quarantine("live_rows"), "team_score") == [
        ("0",),
        ("TBD",),
    ]
    assert collect_sorted_rows(
        read_quarantine("live_responses"), "body", "failure"
    ) == [("<html>", "malformed")]
