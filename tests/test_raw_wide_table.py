"""Test shuffle volume when joining raw tables. All rows, including corrupt ones, are synthetic."""

import pytest

from scorelake.plans import unify, unify_sql
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.made_up import AWAY_TEAM_ID, write_tables
from tests.work_done import work_done

ROW_COUNT = 20_000

LOOKUPS = {
    "teams_raw": [
        {"team_id": str(team), "team_name": f"Team {team}"}
        for team in (1, 2, AWAY_TEAM_ID)
    ],
    "venues_raw": [{"venue_id": "1", "venue_name": "Park"}],
}


def make_raw_row(game_id: object, team_id: object, **overrides) -> dict:
    row = {
        "game_id": game_id,
        "date": "2023-11-05",
        "team_id": team_id,
        "opponent_id": 2,
    }
    row |= {
        "is_home": 1,
        "team_score": 7,
        "opponent_score": 0,
        "venue_id": 1,
        **overrides,
    }
    return {name: None if value is None else str(value) for name, value in row.items()}


def build_wide_table(spark, directory, rows: list[dict]):
    data_dir = write_tables(directory, scoreboard_raw=rows, **LOOKUPS)
    with work_done(spark) as metrics:
        wide_df = unify.build_unified(spark, data_dir)
    assert_matches_sql(wide_df, unify_sql.BUILD_UNIFIED, data_dir)
    return wide_df, metrics


def test_games_are_shuffled_only_for_the_three_joins(spark, tmp_path, as_on_a_cluster):
    rows = [
        make_raw_row(n, n % 50 if n % 2 else AWAY_TEAM_ID) for n in range(ROW_COUNT)
    ]
    _, metrics = build_wide_table(spark, tmp_path, rows)
    assert 3 * ROW_COUNT <= metrics["rows_shuffled"] < 3.5 * ROW_COUNT
    assert metrics["rows_read"] < 3.5 * ROW_COUNT


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path, as_on_a_cluster):
    rows = [
        make_raw_row(0 if n % 50 else n, AWAY_TEAM_ID, team_score=n)
        for n in range(ROW_COUNT)
    ]
    _, metrics = build_wide_table(spark, tmp_path, rows)
    assert 0 < metrics["rows_shuffled"] < ROW_COUNT / 4


@pytest.mark.parametrize("deliveries", [0, 1, 30])
def test_joins_first_valid_row_among_nulls_and_duplicates(
    spark, tmp_path, as_on_a_cluster, deliveries
):
    rows = [
        make_raw_row(1, 1, team_score="TBD"),
        make_raw_row("1.0", " 1 ", opponent_id=404, venue_id=None),
        make_raw_row(1, 1),
        make_raw_row(1, 404),
        make_raw_row(None, 1),
        make_raw_row(2, "N/A"),
        {},
    ]
    unique_rows = [make_raw_row(n, n) for n in range(1000, 1100)] if deliveries else []
    wide_df, _ = build_wide_table(spark, tmp_path, rows * deliveries + unique_rows)
    names = collect_sorted_rows(
        wide_df.filter("game_id < 1000"),
        "team_team_name",
        "opp_team_name",
        "venue_name_y",
    )
    assert names == (
        [(None, "Team 2", "Park"), ("Team 1", None, None)] if deliveries else []
    )
