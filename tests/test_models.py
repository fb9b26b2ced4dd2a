"""Test ratings against brute-force references and forecasts against held-out seasons."""

import math
from collections import defaultdict
from itertools import groupby
from operator import itemgetter
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pytest import approx

from scorelake.models import elo, forecasts, network, plausibility, styles
from scorelake.models.matchups import MatchupModel
from scorelake.reports.rows_sql import RESULTS
from tests.compare import read_records, read_report, collect_sorted_rows, run_sql
from tests.made_up import create_df, game, write_tables


@pytest.fixture(params=["generated", "odd and salted"])
def data_dir(request) -> str:
    if request.param == "generated":
        return request.getfixturevalue("medium_dir")
    request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue("odd_dir")


def query_results(data_dir: str, condition: str = "true") -> list[dict]:
    return run_sql(f"FROM {RESULTS} WHERE {condition}", data_dir).to_pylist()


def test_elo_ratings(spark, data_dir):
    period_key = itemgetter("season", "seasontype", "week")
    results = sorted(
        query_results(data_dir, "season + seasontype + week IS NOT NULL"),
        key=period_key,
    )
    ratings = defaultdict(lambda: 1500.0)
    game_counts = defaultdict(int)
    for (season, _, _), rows in groupby(results, period_key):
        residuals = defaultdict(list)
        for row in rows:
            rating_diff = (
                ratings[season, row["team_id"]] - ratings[season, row["opponent_id"]]
            )
            actual = 0.5 if row["point_diff"] == 0 else row["is_win"]
            residuals[season, row["team_id"]].append(
                actual - 1 / (1 + 10 ** (-rating_diff / 400))
            )
        for team, team_residuals in residuals.items():
            ratings[team] += 20 * fmean(team_residuals)
            game_counts[team] += len(team_residuals)
    expected = [
        (*team, game_counts[team], approx(ratings[team], rel=1e-12))
        for team in sorted(game_counts)
    ]
    assert collect_sorted_rows(elo.elo_ratings(spark, data_dir)) == expected


def test_power_ratings(spark, data_dir, lake):
    rows_by_team = defaultdict(list)
    for row in query_results(data_dir, "season IS NOT NULL AND team_id <> opponent_id"):
        rows_by_team[row["season"], row["team_id"]].append(row)
    team_index = {team: i for i, team in enumerate(sorted(rows_by_team))}
    matrix = 5 * np.eye(len(team_index))
    constants = np.full(len(team_index), 500.0)
    for team, i in team_index.items():
        for row in rows_by_team[team]:
            opponent = row["season"], row["opponent_id"]
            matrix[i, i] += 1
            constants[i] += row["point_diff"] + (0 if opponent in team_index else 100)
            if opponent in team_index:
                matrix[i, team_index[opponent]] -= 1
    margins = {
        team: [row["point_diff"] for row in rows] for team, rows in rows_by_team.items()
    }
    assert collect_sorted_rows(network.power_ratings(spark, data_dir, lake.root)) == [
        (
            *team,
            len(margins[team]),
            approx(fmean(margins[team])),
            approx(rating, rel=1e-3),
        )
        for team, rating in zip(team_index, np.linalg.solve(matrix, constants))
    ]
    assert read_report(lake, "power_ratings")["converged"]


def test_win_graph_rank(spark, data_dir, lake):
    results = query_results(data_dir)
    teams = sorted(
        {row[side] for row in results for side in ("team_id", "opponent_id")}
    )
    adjacency = np.zeros((len(teams), len(teams)))
    for row in results:
        if row["is_win"] and row["team_id"] != row["opponent_id"]:
            adjacency[teams.index(row["team_id"]), teams.index(row["opponent_id"])] += 1
    transition = np.where(
        adjacency.sum(0) > 0,
        adjacency / np.maximum(adjacency.sum(0), 1),
        1 / len(teams),
    )
    scores = np.linalg.solve(
        np.eye(len(teams)) - 0.85 * transition, np.full(len(teams), 0.15)
    )
    assert collect_sorted_rows(network.win_graph_rank(spark, data_dir, lake.root)) == [
        (team, wins, losses, approx(score, rel=1e-3))
        for team, wins, losses, score in zip(
            teams, adjacency.sum(1), adjacency.sum(0), scores
        )
    ]
    assert read_report(lake, "win_graph_rank")["converged"]


def test_schedule_components(spark, data_dir):
    components = {}
    for row in read_records(data_dir, "team_games"):
        left, right = (
            components.get(row[side], {row[side]})
            for side in ("team_id", "opponent_id")
        )
        if left is not right:
            components.update(dict.fromkeys(left | right, left | right))
    expected = [
        (team, min(components[team]), len(components[team]))
        for team in sorted(components)
    ]
    assert (
        collect_sorted_rows(network.find_schedule_components(spark, data_dir))
        == expected
    )


def test_team_style_clusters(spark, data_dir):
    clusters_pdf = styles.team_style_clusters(spark, data_dir).toPandas()
    assert sorted(clusters_pdf["team_id"]) == sorted(
        {row["team_id"] for row in query_results(data_dir)}
    )
    points, assigned_centers = (
        clusters_pdf[list(columns)].to_numpy()
        for columns in (styles.POINT_COLUMNS, styles.CENTER_COLUMNS)
    )
    means_pdf = clusters_pdf.groupby("cluster").mean()
    centers = means_pdf[list(styles.CENTER_COLUMNS)].to_numpy()
    assert list(means_pdf.index) == [0, 1, 2, 3]
    assert centers == approx(means_pdf[list(styles.POINT_COLUMNS)].to_numpy(), abs=0.1)
    squared_distances = ((points - assigned_centers) ** 2).sum(1)
    assert squared_distances == approx(((points[:, None] - centers) ** 2).sum(2).min(1))
    assert squared_distances.sum() <= ((points - points.mean(0)) ** 2).sum() / 2


def test_clustering_with_fewer_distinct_points_than_clusters(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, team_games=[*game(1, 1, 2, (7, 0)), *game(2, 3, 4, (7, 0))]
    )
    clusters_df = styles.team_style_clusters(spark, data_dir)
    assert set(
        collect_sorted_rows(clusters_df, "cluster", "points_for", "center_for")
    ) == {(0, 0, 0), (1, 7, 7)}


def test_home_win_model_beats_home_win_rate_baseline(spark, medium_dir, lake):
    predictions_pdf = forecasts.home_win_model(spark, medium_dir, lake.root).toPandas()
    home_rows = query_results(medium_dir, "is_home = 1 AND season IS NOT NULL")
    latest_season = max(row["season"] for row in home_rows)
    assert len(predictions_pdf) == sum(
        row["season"] == latest_season for row in home_rows
    )
    home_win_rate = fmean(
        row["is_win"] for row in home_rows if row["season"] < latest_season
    )
    mse = (
        (predictions_pdf["win_probability"] - predictions_pdf["home_won"]) ** 2
    ).mean()
    baseline_mse = ((home_win_rate - predictions_pdf["home_won"]) ** 2).mean()
    assert mse < 0.95 * baseline_mse
    report = read_report(lake, "home_win_model")
    assert (report["mean_squared_error"], report["baseline_error"]) == approx(
        (mse, baseline_mse)
    )

    first_row = predictions_pdf.iloc[0]
    upcoming_games = [
        game(1, int(first_row["team_id"]), int(first_row["opponent_id"]), (None, None))[
            0
        ]
    ]
    upcoming_games.append(game(2, -1, -2, (None, None))[0])
    loaded_model = MatchupModel.load(spark, lake.path("models/home_wins"))
    scored_df = forecasts.with_win_probability(
        loaded_model, create_df(spark, "team_games", upcoming_games)
    )
    expected = [
        (1, approx(first_row["win_probability"])),
        (2, approx(home_win_rate, abs=0.1)),
    ]
    assert collect_sorted_rows(scored_df, "game_id", "win_probability") == expected


def test_points_forecast_beats_mean_score_baseline(spark, medium_dir, lake):
    predictions_pdf = forecasts.points_forecast(spark, medium_dir, lake.root).toPandas()
    rows = query_results(medium_dir, "season IS NOT NULL")
    latest_season = max(row["season"] for row in rows)
    mean_score = fmean(
        row["team_score"] for row in rows if row["season"] < latest_season
    )
    mae = (
        (predictions_pdf["predicted_points"] - predictions_pdf["team_score"])
        .abs()
        .mean()
    )
    baseline_mae = (mean_score - predictions_pdf["team_score"]).abs().mean()
    assert len(predictions_pdf) == sum(row["season"] == latest_season for row in rows)
    assert (
        predictions_pdf["predicted_points"].between(0, math.inf, inclusive="left").all()
    )
    assert mae < 0.95 * baseline_mae
    report = read_report(lake, "points_forecast")
    assert (report["mean_absolute_error"], report["baseline_error"]) == approx(
        (mae, baseline_mae)
    )


@pytest.mark.parametrize(
    ("job", "without_training"),
    [(forecasts.home_win_model, 0.5), (forecasts.points_forecast, 0.0)],
)
def test_forecasts_train_only_on_earlier_seasons(
    spark, tmp_path, job, without_training
):
    def predict(subdir: str, train_rows: list[dict], score: tuple) -> list[float]:
        holdout_rows = [
            *game(8, 1, 2, score, season=2024),
            *game(9, 1, 2, score, season=None),
        ]
        data_dir = write_tables(tmp_path / subdir, team_games=train_rows + holdout_rows)
        return [row[-1] for row in collect_sorted_rows(job(spark, data_dir))]

    assert set(predict("untrained", [], (7, 0))) == {without_training}
    home_wins_only = [*game(1, 1, 2, (7, 0)), *game(2, 2, 1, (3, 0))]
    predictions = predict("won", home_wins_only, (50, 0))
    assert all(map(math.isfinite, predictions))
    assert predictions == approx(predict("lost", home_wins_only, (0, 50)))


def test_outlier_detection_accounts_for_matchup(spark, tmp_path):
    # Synthetic league in which team 1 scores about 70 and all other teams about 20.
    rng = Random(0)
    rows = []
    for game_id in range(900):
        team_ids = rng.sample(range(1, 7), 2)
        score = [(70 if team == 1 else 20) + rng.randint(-7, 7) for team in team_ids]
        rows += game(game_id, *team_ids, score)
    anomalies = {
        (70, 20): "outlier",
        (21, 2424): "outlier",
        (0, 0): "placeholder",
        (-7, 3): "negative",
    }
    for game_id, score in enumerate(anomalies, start=1000):
        rows.append(game(game_id, 2, 3, score)[0])
    flagged_df = plausibility.suspect_scores(
        spark, write_tables(tmp_path, team_games=rows)
    )
    expected = sorted((*score, reason) for score, reason in anomalies.items())
    assert (
        collect_sorted_rows(flagged_df, "team_score", "opponent_score", "reason")
        == expected
    )


def test_flags_all_typos_and_placeholders_with_few_false_positives(spark, medium_dir):
    max_scores = {
        row["row_no"]: max(row["team_score"], row["opponent_score"])
        for row in read_records(medium_dir, "team_games")
        if None not in (row["team_score"], row["opponent_score"])
    }
    invalid_rows = {
        row_no for row_no, score in max_scores.items() if score == 0 or score >= 100
    }
    flagged_rows = {
        row_no
        for (row_no,) in collect_sorted_rows(
            plausibility.suspect_scores(spark, medium_dir), "row_no"
        )
    }
    assert invalid_rows and invalid_rows <= flagged_rows
    assert len(flagged_rows - invalid_rows) < len(max_scores) / 1000
