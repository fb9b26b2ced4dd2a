"""Test dashboard reports against known results and estimates against their error bounds."""

import logging
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import UTC, datetime

import pytest
from pytest import approx

from scorelake.reports import (
    dashboard,
    estimates,
    estimates_sql,
    form,
    rows,
    scoring,
    teams,
)
from scorelake.reports.selection import Selection, select
from tests.compare import read_records, read_report, collect_sorted_rows, run_sql
from tests.made_up import create_df, game, write_tables


@pytest.fixture
def games(spark):
    """Return a DataFrame of four games in which team 9 has a null name."""
    game_rows = [
        *game(1, 1, 2, (24, 10), week=1),
        *game(2, 2, 1, (17, 17), week=2),
        *game(3, 3, 9, (30, 0), week=2),
        *game(4, 1, 3, (3, 6), week=3),
    ]
    game_rows[5]["team_team_name"] = None
    return create_df(spark, "team_games", game_rows)


def test_summary_metrics_match_expected_values(games):
    assert list(map(tuple, teams.summarize_teams(games).collect())) == [
        ("Team 3", 2, 18, 1.5, 1, 16.5),
        ("Team 1", 3, approx(44 / 3), 11, approx(1 / 3), approx(11 / 3)),
        ("Team 2", 2, 13.5, 20.5, 0, -7),
    ]
    assert collect_sorted_rows(scoring.headline(games)) == [(8, 13.375, 13.375, 0.375)]
    assert collect_sorted_rows(scoring.format_kpi_tiles(games)) == [
        ("8", "13.38", "13.38", "0.375")
    ]
    assert collect_sorted_rows(scoring.format_kpi_tiles(games.limit(0))) == [
        ("0", "—", "—", "—")
    ]
    assert collect_sorted_rows(scoring.points_by_week(games)) == [
        (1, 17, 17),
        (2, 16, 16),
        (3, 4.5, 4.5),
    ]
    assert collect_sorted_rows(scoring.points_by_side(games)) == [
        ("Away", 8.25),
        ("Home", 18.5),
    ]


def test_team_ranking_and_summary_handle_null_scores_differently(spark):
    games_df = create_df(
        spark, "team_games", [game(1, 1, 2, (10, 3))[0], game(2, 1, 2, (None, 7))[0]]
    )
    assert collect_sorted_rows(
        teams.rank_teams(games_df), "games", "win_rate", "point_diff"
    ) == [(1, 0.5, 5)]
    assert collect_sorted_rows(
        teams.summarize_teams(games_df), "games", "avg_point_diff"
    ) == [(2, 7)]


def test_filter_is_skipped_only_if_all_remaining_values_are_null(spark):
    game_rows = [
        game(1, 1, 2, (1, 0), seasontype=2, week=5)[0],
        game(2, 1, 2, (1, 0), seasontype=4, week=None)[0],
        game(3, 1, 2, (1, 0), seasontype=4, week=5, season=None)[0],
    ]
    games_df = create_df(spark, "team_games", game_rows)

    def select_game_ids(**filters) -> list[int]:
        return [
            game_id
            for (game_id,) in collect_sorted_rows(
                select(games_df, Selection(**filters)), "game_id"
            )
        ]

    assert select_game_ids() == [1]
    assert select_game_ids(season_types=[4], week_from=9) == [2]
    assert select_game_ids(season_types=[]) == []


def test_filters_and_pick_lists_skip_missing_columns(games):
    selection = Selection(
        week_to=0, home_filter="Home only", team_mode="Single team", team_a="X"
    )
    incomplete_df = games.drop("week", "is_home", "team_team_name", "team_score")
    assert select(incomplete_df, selection).count() == 8
    assert collect_sorted_rows(dashboard.pick_lists(incomplete_df)) == [
        ("seasontype", "2", 1)
    ]
    assert set(
        collect_sorted_rows(rows.with_outcomes(incomplete_df), "point_diff", "is_win")
    ) == {(None, None)}


def test_dashboard_writes_histograms_and_rankings(spark, lake, games):
    selections_df = create_df(spark, "dashboard_selections", [{}, {"season_to": 1999}])
    dashboard.refresh_dashboard(lake, games, selections_df)
    assert read_report(lake, "dashboard") == {
        "absent_columns": [],
        "selections_without_rows": [2],
    }

    def read_dashboard_rows(name: str, selection_id: int) -> list[tuple]:
        df = spark.read.parquet(lake.path(f"dashboard/{name}"))
        return collect_sorted_rows(
            df.filter(f"selection_id = {selection_id}").drop("selection_id")
        )

    assert read_dashboard_rows("histograms", 1) == collect_sorted_rows(
        scoring.points_distribution(games)
    )
    assert read_dashboard_rows("histograms", 2) == collect_sorted_rows(
        scoring.points_distribution(games.limit(0))
    )
    assert read_dashboard_rows("rankings", 1) == collect_sorted_rows(
        teams.rank_teams(games)
    )


def test_dashboard_warns_about_missing_columns(spark, lake, games, caplog):
    selections_df = create_df(spark, "dashboard_selections", [{}])
    with caplog.at_level(logging.WARNING):
        incomplete_df = games.drop("week", "team_team_name", "team_score")
        metrics_df = dashboard.refresh_dashboard(lake, incomplete_df, selections_df)
    assert collect_sorted_rows(metrics_df, "win_rate") == [(None,)] * 3
    assert "week, team_team_name" in caplog.text
    assert collect_sorted_rows(metrics_df, "label", "games") == [
        ("Away", 4),
        ("Home", 4),
        ("all", 8),
    ]


def test_kickoff_follows_daylight_saving_time(spark):
    kickoffs = [
        (1, "America/New_York"),
        (7, "America/New_York"),
        (7, "Mars/Olympus"),
        (7, "PST"),
    ]
    game_rows = [
        game(
            game_id,
            1,
            2,
            (1, 0),
            date=datetime(2024, month, 1, 1, 59, tzinfo=UTC),
            timezone=zone,
        )[0]
        for game_id, (month, zone) in enumerate(kickoffs)
    ]
    hourly_df = scoring.points_by_local_kickoff(
        create_df(spark, "team_games", game_rows)
    )
    expected = [(-1, -1, 2), (7, 20, 1), (7, 21, 1)]
    assert (
        collect_sorted_rows(hourly_df, "local_weekday", "local_hour", "games")
        == expected
    )


def test_travel_distance_is_zero_for_same_venue_and_finite_for_antipodes(spark):
    coordinates = [(40.1, -74.3), (40.1, -74.3), (-40.1, 105.7), (None, 0)]
    game_rows = [
        game(n, 1, 2, (1, 0), venue_lat=lat, venue_lon=lon)[0]
        for n, (lat, lon) in enumerate(coordinates)
    ]
    trips = collect_sorted_rows(
        form.compute_rest_and_travel(create_df(spark, "team_games", game_rows))
    )
    assert [trip[5] for trip in trips] == [None, 0, approx(math.pi * 6371), None]


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for row in read_records(data_dir, "team_games"):
        if None not in (row["season"], row["team_score"]) and row["is_home"] in (0, 1):
            groups[row["season"], row["is_home"]].append(row["team_score"])
    estimated = collect_sorted_rows(estimates.approx_score_quantiles(spark, data_dir))
    assert [row[:3] for row in estimated] == sorted(
        (*key, len(v)) for key, v in groups.items()
    )
    for season, is_home, count, *quantiles in estimated:
        scores = sorted(groups[season, is_home])
        for probability, score in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert score in scores
            assert bisect_left(scores, score) / count <= probability + 0.005
            assert bisect_right(scores, score) / count >= probability - 0.005


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql(estimates_sql.EXACT_DISTINCT_COUNTS, data_dir).to_pylist()
    estimated = collect_sorted_rows(estimates.approx_distinct_counts(spark, data_dir))
    for actual, expected in zip(
        estimated, sorted(tuple(row.values()) for row in exact), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == approx(expected[3:], rel=0.05, abs=2)


def test_samples_ten_percent_of_whole_games_deterministically(
    spark, medium_dir, tmp_path
):
    game_rows = read_records(medium_dir, "team_games")
    sampled = collect_sorted_rows(
        rows.sample_games(spark, medium_dir), "row_no", "game_id"
    )
    sampled_ids = {game_id for _, game_id in sampled}

    def filter_to_sampled_games(records: list[dict]) -> list[tuple]:
        return sorted(
            (row["row_no"], row["game_id"])
            for row in records
            if row["game_id"] in sampled_ids
        )

    assert sampled == filter_to_sampled_games(game_rows)
    for season in {row["season"] for row in game_rows}:
        game_ids = {row["game_id"] for row in game_rows if row["season"] == season}
        assert (
            abs(len(sampled_ids & game_ids) - len(game_ids) / 10)
            <= 1 + 1.5 * len(game_ids) ** 0.5
        )
    reversed_subset_dir = write_tables(tmp_path, team_games=game_rows[::-3])
    resampled = collect_sorted_rows(
        rows.sample_games(spark, reversed_subset_dir), "row_no", "game_id"
    )
    assert resampled == filter_to_sampled_games(game_rows[::-3])
