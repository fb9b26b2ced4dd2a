"""Test joins, quality gates, refreshes and updates of stored tables. All input is synthetic."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scorelake.errors import MissingTableError, RuleViolationError, StageFailed
from scorelake.operators import joins
from scorelake.plans import gate, refresh, refresh_sql, unify, updates
from scorelake.plans.clean import audit_table, clean_teams
from scorelake.sources import csv
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    read_report,
    collect_sorted_rows,
)
from tests.made_up import (
    event,
    create_df,
    game,
    response,
    make_team_list_body,
    write_tables,
)


def create_team_games_df(spark, *games):
    return create_df(spark, "team_games", [row for rows in games for row in rows])


def get_part_file_mtimes(directory: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def test_venue_join_requires_venue_id_on_both_sides(spark):
    games_df = spark.createDataFrame(
        [(1, 1, 2, 5)], ["game_id", "team_id", "opponent_id", "venue_id"]
    )
    teams_df = spark.createDataFrame([(2, "Owls")], ["team_id", "team_name"])
    venues_df = spark.createDataFrame([(5, "Park")], ["venue_id", "venue_name"])
    assert collect_sorted_rows(unify.unify(games_df, teams_df, venues_df)) == [
        (1, 1, 2, 5, None, "Owls", "Park")
    ]
    assert collect_sorted_rows(
        unify.unify(games_df.drop("venue_id"), teams_df, venues_df)
    ) == [(1, 1, 2, None, "Owls")]
    assert (
        "venue_name"
        not in unify.unify(games_df, teams_df, venues_df.drop("venue_id")).columns
    )


@pytest.mark.parametrize("count", [16_000, 64_000])
def test_join_partition_size_stays_bounded_as_input_grows(
    spark, as_on_a_cluster, monkeypatch, count
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1000)
    games_df = spark.range(count).selectExpr(
        "id AS game_id",
        "id % 997 AS team_id",
        "id % 991 AS opponent_id",
        "if(id % 10 = 0, 0, id) AS venue_id",
    )
    teams_df = spark.range(997).selectExpr("id AS team_id", "-id AS team_name")
    venues_df = spark.range(count).selectExpr("id AS venue_id", "-id AS venue_name")
    joined_pdf = (
        unify.unify(games_df, teams_df, venues_df)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert len(joined_pdf) == count
    assert joined_pdf["opp_team_name"].equals(-joined_pdf["opponent_id"])
    assert joined_pdf["venue_name"].equals(-joined_pdf["venue_id"])
    assert joined_pdf["task"].value_counts().max() < 1500


def test_standalone_jobs_exchange_data_through_shared_directory(spark, odd_dir, lake):
    with pytest.raises(MissingTableError, match="raw/teams"):
        clean_teams(spark, lake.root, lake.root)
    with pytest.raises(MissingTableError, match="clean/scoreboard"):
        unify.build_unified(spark, lake.root, lake.root)
    unified_df = refresh.stage_handover(spark, odd_dir, lake.root)
    assert_matches_sql(unified_df, refresh_sql.FULL_REFRESH, odd_dir)
    assert spark.read.parquet(lake.path("reports/gate")).count() == 14

    unaffected_mtimes = {
        **get_part_file_mtimes(lake.path("raw")),
        **get_part_file_mtimes(lake.path("clean/venues")),
    }
    clean_teams(spark.newSession(), lake.root, lake.root)
    rebuilt_df = unify.build_unified(spark.newSession(), lake.root, lake.root)
    assert_matches_sql(rebuilt_df, refresh_sql.FULL_REFRESH, odd_dir)
    assert all(path.suffix == ".csv" for path in unaffected_mtimes)
    assert unaffected_mtimes.items() <= get_part_file_mtimes(lake.root).items()


def test_layers_from_large_sources_are_gzipped_csv_with_headers(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv, "MAX_PLAIN_SOURCE_BYTES", 100)
    lake_dir = tmp_path / "a lake+100%"
    unified_df = refresh.stage_handover(spark, odd_dir, str(lake_dir))
    assert_matches_sql(unified_df, refresh_sql.FULL_REFRESH, odd_dir)
    for layer in ("raw/scoreboard", "clean/scoreboard", "unified"):
        part_files = list(get_part_file_mtimes(lake_dir / layer))
        assert part_files and all(path.name.endswith(".csv.gz") for path in part_files)
        headers = [
            gzip.decompress(path.read_bytes()).splitlines()[0] for path in part_files
        ]
        assert all(b"game_id,date,team_id" in header for header in headers)


def test_quality_gate_fails_on_first_violated_rule(spark):
    valid_df = create_team_games_df(
        spark, game(1, 1, 2, (3, 0), week=1), game(2, 1, 2, (3, 0), week=18)
    )
    invalid_weeks_df = create_team_games_df(
        spark, *[game(1, 1, 2, (3, 0), week=week) for week in (0, 19, None)]
    )
    null_score_df = create_team_games_df(spark, game(1, 1, 2, (None, 0), week=0))
    assert gate.enforce_quality_gate(valid_df) == 4
    for df, error_pattern in [
        (null_score_df.drop("season").limit(0), "no rows"),
        (null_score_df.drop("season", "week"), "required column 'season'"),
        (null_score_df, r"'team_score' is null \(1 violation\)"),
        (invalid_weeks_df, r"'week' is not within 1..18 \(6 violations\)"),
    ]:
        with pytest.raises(RuleViolationError, match=error_pattern):
            gate.enforce_quality_gate(df)


def test_failing_season_retains_previously_published_data(spark, lake):
    initial_games = [
        game(1, 1, 2, (1, 0), season=season) for season in (2021, 2022, None)
    ]
    gate.publish_seasons(lake, create_team_games_df(spark, *initial_games))
    incoming_df = create_team_games_df(
        spark, game(2, 1, 2, (2, 0), season=2021), game(2, 1, 2, (2, None), season=2022)
    )
    status_df = gate.publish_seasons(lake, incoming_df)
    assert collect_sorted_rows(status_df, "season", "published") == [
        (2021, True),
        (2022, False),
    ]
    published_df = spark.read.parquet(lake.path("published_seasons")).where(
        "is_home = 1"
    )
    assert sorted(published_df.columns) == sorted(incoming_df.columns)
    assert collect_sorted_rows(published_df, "season", "game_id") == [
        (None, 1),
        (2021, 2),
        (2022, 1),
    ]
    assert spark.read.parquet(lake.path("quarantine/team_games")).count() == 2


def test_refresh_publishes_only_if_quality_gate_passes(spark, lake, tmp_path):
    def run_refresh(game_id: int, week: int):
        data_dir = write_tables(
            tmp_path / f"week{week}",
            scoreboard_responses=[
                response("u", {"events": [event(game_id, 1, 2)]}, week=week)
            ],
            team_responses=[
                response("t", make_team_list_body({"id": 1, "displayName": "Owls"}))
            ],
        )
        return refresh.full_refresh(spark, data_dir, lake.root)

    run_refresh(game_id=5, week=18)
    assert read_report(lake, "output_gate")["published"]
    assert audit_table(lake).count() == 3
    assert collect_sorted_rows(run_refresh(game_id=6, week=19), "game_id") == [
        (6,),
        (6,),
    ]
    assert "'week' is not within" in read_report(lake, "output_gate")["problem"]
    published_df = refresh.load_published(spark, str(tmp_path), lake.root)
    assert collect_sorted_rows(published_df, "row_no", "game_id", "team_team_name") == [
        (1, 5, "Owls"),
        (2, 5, None),
    ]


def test_resumed_refresh_reuses_completed_stages(spark, odd_dir, lake):
    class FailingRefresh(refresh.Refresh):
        def clean_venues(self):
            super().clean_venues()
            raise OSError("made-up crash")

    failing_refresh = FailingRefresh(lake, odd_dir)
    with pytest.raises(StageFailed, match="Stage 5, clean_venues"):
        failing_refresh.run()
    assert (
        json.loads(Path(lake.path("runs/1/_failed.json")).read_text())["stage"]
        == "clean_venues"
    )
    assert failing_refresh.run_record().count() == 4
    assert not Path(lake.path("clean/scoreboard")).exists()
    completed_mtimes = {
        **get_part_file_mtimes(lake.path("raw")),
        **get_part_file_mtimes(lake.path("clean/teams")),
    }
    failed_stage_mtimes = get_part_file_mtimes(lake.path("clean/venues"))

    resumed_refresh = refresh.Refresh(lake, odd_dir)
    assert_matches_sql(
        resumed_refresh.run(resume=True), refresh_sql.FULL_REFRESH, odd_dir
    )
    run_log_df = resumed_refresh.run_record()
    assert_matches_sql(run_log_df.drop("run_no"), refresh_sql.STAGE_ROW_COUNTS, odd_dir)
    assert [
        run_no for _, run_no in collect_sorted_rows(run_log_df, "stage_no", "run_no")
    ] == [1] * 4 + [2] * 4
    assert completed_mtimes.items() <= get_part_file_mtimes(lake.root).items()
    assert not failed_stage_mtimes.keys() & get_part_file_mtimes(lake.root).keys()


def test_week_reload_overwrites_only_its_partition_even_if_empty(spark, lake, tmp_path):
    responses = [
        response("one", {"events": [event(1, 1, 2)]}, week=1),
        response("two", {"events": [event(2, 1, 2)]}, week=2),
        response("one", {"events": []}, 1, week=1),
        response("two", {"events": [event(3, 1, 2)]}, 1, week=2),
    ]
    data_dir = write_tables(tmp_path, scoreboard_responses=responses)

    def reload_and_collect_games(week: int) -> list[tuple]:
        games_df = updates.refresh_one_week(spark, data_dir, lake.root, 2023, 2, week)
        return collect_sorted_rows(games_df.where("is_home = 1"), "week", "game_id")

    assert reload_and_collect_games(2) == [(1, 1), (2, 3)]
    week_2_mtimes = get_part_file_mtimes(
        lake.path(f"{updates.WEEKLY_TABLE}/season=2023/seasontype=2/week=2")
    )
    assert reload_and_collect_games(1) == reload_and_collect_games(1) == [(2, 3)]
    assert (
        week_2_mtimes
        and week_2_mtimes.items() <= get_part_file_mtimes(lake.root).items()
    )


def test_upsert_is_idempotent(spark, odd_dir, lake):
    first_df = updates.scoreboard_upsert(spark, odd_dir, lake.root)
    counts = read_report(lake, "merge_games")
    assert counts["inserted"] == first_df.where("action = 'inserted'").count() > 0
    assert counts["updated"] > 0
    second_df = updates.scoreboard_upsert(spark, odd_dir, lake.root)
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))
    assert collect_sorted_rows(second_df.select("action").distinct()) == [
        ("kept",),
        ("unchanged",),
    ]


def test_merge_writes_only_changed_rows(spark, lake, tmp_path):
    existing_rows = [
        row for game_id in range(50) for row in game(game_id, 1, 2, (3, 0))
    ]
    updates.scoreboard_upsert(
        spark, write_tables(tmp_path, team_games=existing_rows), lake.root
    )
    original_mtimes = get_part_file_mtimes(lake.path("games"))
    merged_df = updates.merge_games(
        lake, create_team_games_df(spark, game(7, 1, 2, (3, 6)), game(8, 1, 2, (3, 0)))
    )
    assert collect_sorted_rows(
        merged_df.where("action = 'updated'"), "game_id", "team_score"
    ) == [(7, 3), (7, 6)]
    expected_counts = {"inserted": 0, "updated": 2, "unchanged": 2, "kept": 96}
    assert read_report(lake, "merge_games") == expected_counts
    table = updates.stored_games(lake)
    assert table.read_batch(table.batch_ids()[-1]).count() == 2
    assert original_mtimes.items() <= get_part_file_mtimes(lake.path("games")).items()
