"""Small test cases with hand-calculated expected results. All games and teams are synthetic."""

import pytest
from pyspark.sql import functions as F

from scorelake.plans import history, profile, updates
from scorelake.reports import form, standings
from tests.compare import collect_sorted_rows
from tests.made_up import (
    START,
    event,
    game,
    response,
    make_team_list_body,
    write_tables,
)


@pytest.fixture(scope="module")
def league_dir(tmp_path_factory) -> str:
    """Write a league where team 1 loses, wins twice, has an unscored game, ties, and wins a playoff."""
    games = [
        game(1, 2, 1, (10, 0), season=2022, venue_id=20),
        game(2, 1, 2, (7, 3), venue_id=10),
        game(3, 3, 1, (0, 21), venue_id=30),
        game(4, 1, 3, (None, 5), venue_id=10),
        game(5, 1, 2, (6, 6), venue_id=10),
        game(6, 2, 3, (9, 2), venue_id=20),
        game(7, 1, 3, (1, 0), seasontype=3, venue_id=10),
        game(2, 1, 2, (0, 99), venue_id=10),
    ]
    rows = [row for pair in games for row in pair]
    return write_tables(tmp_path_factory.mktemp("league"), team_games=rows)


def hours_after_start(column: str):
    return (F.unix_seconds(column) - int(START.timestamp())) / 3600


def test_season_standings(spark, league_dir):
    assert collect_sorted_rows(standings.season_standings(spark, league_dir)) == [
        (2022, 1, 0, 1, 0, 0, 10, 0, 2, None),
        (2022, 2, 1, 0, 0, 10, 0, 1, 1, None),
        (2023, 1, 2, 0, 1, 34, 9, 2 / 3, 1, 1),
        (2023, 2, 1, 1, 1, 18, 15, 1 / 3, 2, -1),
        (2023, 3, 0, 2, 0, 2, 30, 0, 3, None),
    ]


def test_head_to_head(spark, league_dir):
    assert collect_sorted_rows(
        standings.head_to_head(spark, league_dir).drop("last_date")
    )[:3] == [
        (1, 2, 3, 1, 1, 1, 13, 19, 5, 0),
        (1, 3, 2, 2, 0, 0, 22, 0, 7, 1),
        (2, 1, 3, 1, 1, 1, 19, 13, 5, 0),
    ]


def test_strength_of_schedule(spark, league_dir):
    assert collect_sorted_rows(standings.strength_of_schedule(spark, league_dir)) == [
        (2022, 1, 1, 0, 0, None),
        (2022, 2, 1, 1, 0, None),
        (2023, 1, 4, 3 / 4, 4, 1 / 2),
        (2023, 2, 3, 1 / 3, 3, pytest.approx(2 / 3)),
        (2023, 3, 3, 0, 3, pytest.approx(1 / 3)),
    ]


def test_venue_home_advantage(spark, league_dir):
    assert collect_sorted_rows(standings.venue_home_advantage(spark, league_dir)) == [
        pytest.approx((10, 3, 2 / 3, 5 / 3, 5.5, 5 / 3 - 5.5)),
        (20, 2, 1, 8.5, -2, 10.5),
        (30, 1, 0, -21, -4, -17),
    ]


def test_win_streaks(spark, league_dir):
    streak_bounds = {
        column: hours_after_start(column) for column in ("streak_start", "streak_end")
    }
    assert collect_sorted_rows(
        form.win_streaks(spark, league_dir).withColumns(streak_bounds)
    ) == [
        (1, 2, 48, 72, 1),
        (2, 1, 24, 24, 1),
        (3, 0, None, None, 0),
    ]


def test_score_corrections_and_refresh_diff(spark, tmp_path):
    responses = [
        response(
            "u", {"events": [event(1, 1, 2, (0, 0)), event(2, 3, 4), event(3, 5, 6)]}, 0
        ),
        response(
            "u", {"events": [event(1, 1, 2, (7, 0)), event(3, 5, 6, ("21.0", 14))]}, 3
        ),
        response("u", {"events": [event(1, 1, 2, (7, 3))]}, 2),
        response("u", "busy", 4, status=503),
        response("v", {"events": []}, 0),
        response("v", {"events": [event(4, 7, 8)]}, 1),
    ]
    data_dir = write_tables(tmp_path, scoreboard_responses=responses)
    corrections_df = history.score_corrections(spark, data_dir).drop("fetched_at")
    assert collect_sorted_rows(corrections_df) == [
        (1, 1, 2, 7, 3, 7, 0),
        (1, 1, 3, 0, 0, 7, 3),
        (1, 2, 2, 3, 7, 0, 7),
        (1, 2, 3, 0, 0, 3, 7),
    ]
    assert collect_sorted_rows(updates.refresh_diff(spark, data_dir)) == [
        (1, 1, "changed", ["team_score"], 0, 0, 7, 0),
        (1, 2, "changed", ["opponent_score"], 0, 0, 0, 7),
        (2, 3, "removed", [], 21, 14, None, None),
        (2, 4, "removed", [], 14, 21, None, None),
        (4, 7, "added", [], None, None, 21, 14),
        (4, 8, "added", [], None, None, 14, 21),
    ]


def test_team_name_history(spark, tmp_path):
    names = ["Owls", "Owls", "N/A", "owls", "Owls"]
    responses = [
        response("u", make_team_list_body({"id": 1, "displayName": name}), n)
        for n, name in enumerate(names)
    ]
    versions_df = history.team_name_history(
        spark, write_tables(tmp_path, team_responses=responses)
    )
    validity_bounds = {
        column: hours_after_start(column) for column in ("valid_from", "valid_to")
    }
    assert collect_sorted_rows(versions_df.withColumns(validity_bounds)) == [
        (1, 1, "Owls", 0, 3, 2),
        (1, 2, "owls", 3, 4, 1),
        (1, 3, "Owls", 4, None, 1),
    ]


def test_rejected_rows(spark, tmp_path):
    valid_row = {
        "game_id": "1",
        "date": "2023-11-05",
        "team_id": "7",
        "opponent_id": "8",
    }
    valid_row |= {"is_home": "1", "team_score": "3", "opponent_score": "0"}
    overrides = [
        {"date": "2023", "team_id": "NA"},
        {"team_score": "N/A"},
        {},
        {"team_id": "7.0"},
    ]
    raw_rows = [valid_row | override for override in [*overrides, {"week": "2"}]]
    assert collect_sorted_rows(
        profile.rejected_rows(spark, write_tables(tmp_path, scoreboard_raw=raw_rows))
    ) == [
        (1, "invalid", "date", "2023", None, None),
        (2, "missing", "team_score", "N/A", None, None),
        (4, "duplicate", None, None, 3, False),
        (5, "duplicate", None, None, 3, True),
    ]
