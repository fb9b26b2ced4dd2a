"""Tests for importing external exports and running ad-hoc reports, using synthetic exports."""

from pathlib import Path

import pytest

from scorelake import datasets, schemas
from scorelake.errors import MissingTableError
from scorelake.plans import gate
from scorelake.plans.imports import ExportSource, import_unified
from scorelake.reports import adhoc, teams
from scorelake.reports.selection import Selection
from tests.compare import (
    assert_same_rows,
    read_records,
    read_report,
    collect_sorted_rows,
)
from tests.made_up import game, write_tables
from tests.test_deliveries import DeliveredFile


def test_generated_export_import_matches_reference_parser(
    spark, small_dir, lake, as_on_a_cluster
):
    rules = {None: vars(datasets.TEAM_GAMES)}
    expected = []
    for row in sorted(
        read_records(small_dir, "unified_exports"), key=lambda row: row["file_id"]
    ):
        file = DeliveredFile({**row, "dataset": None}, rules)
        for record in file.records if file.readable else []:
            typed_values = {name: file.typed(record, name) for name in schemas.WIDE}
            is_grass = {"true": True, "false": False}.get(
                record.get("venue_grass", "").lower()
            )
            lineage = {"row_no": len(expected) + 1, "file_id": file.file_id}
            expected.append({**lineage, **typed_values, "venue_grass": is_grass})
    imported_df = import_unified(spark, small_dir, lake.root)
    assert imported_df.dtypes == [
        ("row_no", "bigint"),
        ("file_id", "bigint"),
        *schemas.WIDE.items(),
    ]
    assert imported_df.orderBy("row_no").toArrow().to_pylist() == expected
    assert gate.validate_unified(spark, lake.root).first()["row_count"] == len(expected)

    calendar_filter = (
        "season BETWEEN 2023 AND 2025 AND seasontype = 2 AND week BETWEEN 1 AND 17"
    )
    home_summary_df = teams.summarize_teams(
        imported_df.filter(f"{calendar_filter} AND is_home = 1")
    )
    assert_same_rows(adhoc.recent_home_records(spark, small_dir), home_summary_df)


def test_imports_directory_of_files_with_different_headers(spark, lake, tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "c.csv").write_text(
        'Team Score,extra,TEAM_TEAM_NAME\r\n21.5,x,"A\nB"\r\n3\r\n'
    )
    (export_dir / "b.csv").write_text("week,Week\n1,2\n")
    (export_dir / "a.csv").write_text(
        "\ufeffteam_team_name,team_score\nOwls,21.0\nNA,TBD\n", "utf-8"
    )
    imported_df = import_unified(
        spark, str(tmp_path), lake.root, ExportSource(str(export_dir))
    )
    assert collect_sorted_rows(
        imported_df, "row_no", "file_id", "team_team_name", "team_score"
    ) == [
        (1, 1, "Owls", 21),
        (2, 1, None, None),
        (3, 3, "A\nB", None),
        (4, 3, None, 3),
    ]
    expected_counts = {"files": 3, "unreadable_files": 1, "incomplete_files": 2}
    assert read_report(lake, "import_unified") == expected_counts
    with pytest.raises(MissingTableError, match="nowhere"):
        import_unified(
            spark, str(tmp_path), lake.root, ExportSource(str(tmp_path / "nowhere"))
        )


def test_splittable_export_preserves_row_order(spark, lake, tmp_path):
    export_path = tmp_path / "large.csv"
    export_path.write_text("game_id\n" + "".join(f"{-n}\n" for n in range(1, 500)))
    imported_df = import_unified(
        spark, str(tmp_path), lake.root, ExportSource(str(export_path), True)
    )
    assert collect_sorted_rows(imported_df, "row_no", "file_id", "game_id") == [
        (n, 1, -n) for n in range(1, 500)
    ]


def test_skips_filters_on_columns_missing_from_export(spark, lake, tmp_path):
    export_path = Path(tmp_path, "few.csv")
    export_path.write_text("season,team_score,opponent_score\n2023,7,3\n2024,0,1\n")

    def run_headline_report(**filters) -> list[tuple]:
        report_args = (
            "headline",
            Selection(**filters),
            ExportSource(str(export_path)),
            lake.root,
        )
        return collect_sorted_rows(
            adhoc.adhoc_report(spark, str(tmp_path), *report_args)
        )

    assert run_headline_report(
        season_to=2023, week_from=5, home_filter="Home only"
    ) == [(1, 7, 3, 1)]
    assert "is_home" in read_report(lake, "adhoc_report")["absent_columns"]
    assert run_headline_report(season_from=2030) == [(0, None, None, None)]
    assert read_report(lake, "adhoc_report")["matches_no_rows"]
    export_path.write_text("")
    assert run_headline_report(season_from=2023) == [(0, None, None, None)]


@pytest.mark.parametrize("name", adhoc.REPORTS)
def test_every_report_applies_filters_to_stored_table(spark, tmp_path, name):
    game_rows = game(1, 1, 2, (7, 3)) + game(2, 2, 1, (9, 0), week=2)
    games_df = datasets.read_games(
        spark, write_tables(tmp_path / "all", team_games=game_rows)
    )
    games_df.write.parquet(str(tmp_path / "team_games.parquet"))
    report_df = adhoc.adhoc_report(spark, str(tmp_path), name, Selection(week_from=2))
    assert_same_rows(report_df, adhoc.REPORTS[name](games_df.filter("week = 2")))
