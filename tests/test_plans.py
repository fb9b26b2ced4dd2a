"""Test the physical plan properties needed to scale to large tables."""

import re

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrameWriter

from scorelake import datasets
from scorelake.feeds import scoreboard
from scorelake.models import forecasts, plausibility
from scorelake.operators.joins import find_hot_keys
from scorelake.plans import deliveries, history, ingest, refresh, unify
from scorelake.reports import dashboard, form, rows, standings, teams
from scorelake.reports.selection import Selection, select
from tests.compare import assert_same_rows
from tests.large_tables import settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_selection_pushes_down_filters_and_prunes_columns(spark, small_dir, plan_of):
    selection = Selection(season_from=2021, home_filter="Home only")
    plan = plan_of(
        teams.offense_and_defense(
            select(datasets.read_games(spark, small_dir), selection)
        )
    )
    assert "GreaterThanOrEqual(season,2021)" in plan
    assert "EqualTo(is_home,1)" in plan
    assert "venue" not in plan


def test_partial_deduplication_runs_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(rows.results(datasets.read_games(spark, small_dir)))
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


@pytest.mark.parametrize("job", [ingest.ingest_scoreboard, refresh.full_refresh])
def test_each_response_log_is_scanned_once_without_shuffle(
    spark, small_dir, monkeypatch, job
):
    plans = []

    def spy_write(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(spy_write))
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        job(spark, small_dir)
    log_scan_plans = [plan for plan in plans if "_responses.parquet" in plan]
    assert len(log_scan_plans) == (1 if job is ingest.ingest_scoreboard else 4)
    assert all(plan.count("regexp_replace(body") == 1 for plan in log_scan_plans)
    assert not any("Exchange" in plan for plan in log_scan_plans)


def test_current_games_does_not_shuffle_response_bodies(spark, small_dir, plan_of):
    responses_df = spark.read.parquet(f"{small_dir}/scoreboard_responses.parquet")
    plan = plan_of(scoreboard.current_games(responses_df))
    assert plan.count("regexp_replace(body") == 1
    assert plan.count("Exchange") == 2
    assert "body" not in plan[: plan.rindex("Exchange")]


def test_season_filter_prunes_wide_table_partitions(spark, odd_dir, tmp_path, plan_of):
    games_df = datasets.read_games(spark, odd_dir)
    datasets.get_games_table(spark, str(tmp_path)).replace(games_df)
    assert_same_rows(datasets.read_games(spark, str(tmp_path)), games_df)
    plan = plan_of(
        teams.team_summary(spark, str(tmp_path), Selection(season_from=2023))
    )
    assert re.search(r"PartitionFilters: \[[^]]*season#\d+L >= 2023", plan)


def test_small_lookups_are_broadcast_and_skip_hot_key_detection(
    spark, small_dir, plan_of
):
    games_df = datasets.read_games(spark, small_dir).select("game_id", *unify.JOIN_KEYS)
    lookups = datasets.materialize_lookups(spark, small_dir)
    plan = plan_of(unify.unify(games_df, *lookups))
    assert plan.count("BroadcastHashJoin") == 3
    assert "hashpartitioning" not in plan
    single_key_df = spark.range(50_000).selectExpr("1 AS key")
    assert find_hot_keys(single_key_df, ["key"]) and not find_hot_keys(
        single_key_df, ["key"], lookups=lookups
    )


def test_team_strengths_are_not_broadcast(spark, odd_dir, lake, plan_of):
    train_df, test_df = forecasts.split_train_test_by_season(
        datasets.read_games(spark, odd_dir)
    )
    model = forecasts.train_home_win_model(train_df, lake.path("model"))
    plan = plan_of(forecasts.with_win_probability(model, test_df))
    assert "Broadcast" not in plan
    assert plan.count("ShuffledHashJoin") == 2


def test_estimator_iterations_do_not_recompute_joins(
    spark, odd_dir, monkeypatch, plan_of
):
    plans, original_fit = [], LinearRegression.fit

    def spy_fit(estimator, train_df):
        plans.append(plan_of(train_df))
        return original_fit(estimator, train_df)

    monkeypatch.setattr(LinearRegression, "fit", spy_fit)
    plausibility.suspect_scores(spark, odd_dir)
    (plan,) = plans
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        dashboard.filter_cascade,
        dashboard.distinct_values,
        deliveries.csv_scan_union,
        form.rolling_form,
        form.win_streaks,
        history.team_names_at_kickoff,
        standings.season_standings,
        standings.strength_of_schedule,
        standings.venue_home_advantage,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_avoids_single_partition_broadcast_and_python_udfs(
    spark, small_dir, as_on_a_cluster, plan_of, job
):
    plan = plan_of(job(spark, small_dir))
    for forbidden in (
        "SinglePartition",
        "Broadcast",
        "CartesianProduct",
        "Python",
        "InArrow",
    ):
        assert forbidden not in plan
