"""Tests for the command-line interface."""

from scorelake import cli
from tests.compare import collect_sorted_rows


def test_passes_options_to_job(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "grid")
    assert (
        cli.main(
            [
                "request_grid",
                odd_dir,
                "--seasons",
                "2030",
                "--weeks",
                "1",
                "18",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    weeks_df = (
        spark.read.parquet(output_path)
        .select("season", "seasontype", "week")
        .distinct()
    )
    assert collect_sorted_rows(weeks_df) == [(2030, 2, 1), (2030, 2, 18)]


def test_data_error_logs_message_and_sets_exit_code(spark, odd_dir, caplog, capsys):
    assert cli.main(["validate_unified", odd_dir]) == 0
    assert "required_column" in capsys.readouterr().out
    assert cli.main(["validate_unified", odd_dir, "--strict"]) == 1
    assert "output_gate: column 'team_score' is null" in caplog.text


def test_report_accepts_filter_options(spark, odd_dir, tmp_path):
    def count_games(*options: str) -> int:
        output_path = str(tmp_path / str(len(options)))
        assert cli.main(["kpi_summary", odd_dir, "--save", output_path, *options]) == 0
        return spark.read.parquet(output_path).first()["games"]

    games_df = spark.read.parquet(f"{odd_dir}/team_games.parquet")
    assert count_games() == games_df.count()
    filtered_df = games_df.filter(
        "season >= 2021 AND seasontype IN (1, 2) AND week IS NOT NULL"
    )
    assert (
        count_games("--season-from", "2021", "--season-types", "1", "2")
        == filtered_df.count()
    )


def test_help_lists_every_job():
    help_text = cli.build_parser(cli.JOB_PACKAGES).format_help()
    assert all(name in help_text for name in cli.find_jobs(cli.JOB_PACKAGES))
