"""Run any dashboard report with an ad hoc filter selection."""

import logging
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from scorelake.datasets import read_games
from scorelake.errors import ScorelakeError
from scorelake.operators import checks
from scorelake.plans.imports import EXPORTS_TABLE, ExportSource
from scorelake.reports import scoring, teams
from scorelake.reports.dashboard import EXPECTED_COLUMNS, add_missing_columns
from scorelake.reports.selection import Selection, select
from scorelake.sources import files
from scorelake.sources.inputs import table_path
from scorelake.sources.lake import Lake
from scorelake.sources.scratch import stage

log = logging.getLogger(__name__)

REPORTS = {
    "headline": scoring.headline,
    "weekly_points": scoring.points_by_week,
    "score_histogram": scoring.points_distribution,
    "offense_vs_defense": teams.offense_and_defense,
    "home_away_scoring": scoring.points_by_side,
    "team_rankings": teams.rank_teams,
    "team_summary": teams.summarize_teams,
}

# All columns read by a filter or a report.
_USED_COLUMNS = ("seasontype", *EXPECTED_COLUMNS)


def adhoc_report(
    spark: SparkSession,
    data_dir: str,
    report: Literal[*REPORTS] = "team_summary",
    selection: Selection = Selection(),
    exports: ExportSource = ExportSource(),
    out_dir: str | None = None,
) -> DataFrame:
    """Run one report on the rows that match ``selection``.

    The input is, in order of precedence, the given CSV exports, the exports table in ``data_dir``,
    or its wide table. Filters on columns missing from the input are skipped.
    """
    if report not in REPORTS:
        raise ScorelakeError(
            f"There is no report {report!r}, only: {', '.join(REPORTS)}"
        )
    lake = Lake.at(spark, out_dir)
    if exports.csv_path or files.exists(spark, table_path(data_dir, EXPORTS_TABLE)):
        exports_df, missing_export_columns = exports.load(lake, data_dir, _USED_COLUMNS)
        games = stage(exports_df.drop(*missing_export_columns), "exports")
    else:
        games = read_games(spark, data_dir)

    if missing_columns := checks.absent_columns(games, _USED_COLUMNS):
        log.warning("The input lacks the columns: %s", ", ".join(missing_columns))
    filtered_df = select(games, selection)
    if is_empty := filtered_df.isEmpty():
        log.warning("No rows match the filter setting.")
    lake.report(
        "adhoc_report",
        report=report,
        absent_columns=missing_columns,
        matches_no_rows=is_empty,
    )
    return REPORTS[report](add_missing_columns(filtered_df, EXPECTED_COLUMNS))


def recent_home_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's home games in weeks 1 to 17 of the regular seasons 2023 to 2025."""
    range_filters = {
        "season_from": 2023,
        "season_to": 2025,
        "week_from": 1,
        "week_to": 17,
    }
    home_selection = Selection(
        **range_filters, season_types=[2], home_filter="Home only"
    )
    return adhoc_report(spark, data_dir, "team_summary", home_selection)
