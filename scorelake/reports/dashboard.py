"""Compute the dashboard's datasets for all saved filter selections at once."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.concurrency import run_concurrently
from scorelake.datasets import read_games
from scorelake.functions import outcomes
from scorelake.operators import checks
from scorelake.operators.batches import union_by_name
from scorelake.operators.dedupe import top_per_key
from scorelake.operators.histogram import histogram
from scorelake.operators.timeline import number_rows
from scorelake.reports import selection
from scorelake.reports.rows import with_outcomes
from scorelake.reports.scoring import HISTOGRAM_BINS, side_label
from scorelake.reports.selection import Selection
from scorelake.schemas import SCORE_COLUMNS, TEAM_GAME_KEY
from scorelake.sources.inputs import read_table
from scorelake.sources.lake import Lake
from scorelake.sources.scratch import stage

log = logging.getLogger(__name__)

PREVIEW_ROWS = 200

# If one of these columns is missing, the dashboard still runs but dependent panels are empty.
EXPECTED_COLUMNS = {
    "season": "bigint",
    "week": "bigint",
    "team_team_name": "string",
    "opponent_score": "bigint",
    "team_score": "bigint",
    "is_home": "bigint",
}

# Grouping dimensions for the selected rows. "score" is used only by the histograms.
PANELS = ("total", "side", "week", "team", "score")

FILTER_OPTION_COLUMNS = {
    "seasontype": "bigint",
    "week": "bigint",
    "team_team_name": "string",
}


def filter_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of the wide table rows that match each saved selection."""
    filtered_df = selection.apply_saved_selections(
        *_read_games_and_selections(spark, data_dir)
    )
    return filtered_df.select("selection_id", "row_no", *TEAM_GAME_KEY)


def get_preview_rows(
    games: DataFrame, resolved_selections: list[Selection], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each selection by row number.

    Sorting full rows would be several times slower, so each preview's cutoff is computed from row
    numbers alone and then added to the filter on the wide table.
    """
    row_numbers = selection.tag_rows(games, resolved_selections).select(
        "selection_id", "row_no"
    )
    top_n_df = top_per_key(row_numbers, ["selection_id"], ["row_no"], count, "place")
    cutoffs = dict(top_n_df.groupBy("selection_id").agg(F.max("row_no")).collect())
    bounded_selections = [
        replace(sel, up_to_row_no=cutoffs[sel.selection_id])
        for sel in resolved_selections
        if sel.selection_id in cutoffs
    ]
    return selection.tag_rows(games, bounded_selections)


def preview_rows(
    spark: SparkSession, data_dir: str, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``count`` rows of each saved selection, in input order, with outcomes."""
    games, selections_df = _read_games_and_selections(spark, data_dir)
    preview_df = selection.map_selection_batches(
        games, selections_df, lambda batch: get_preview_rows(games, batch, count)
    )
    # A global sort samples its input first. Shuffling beforehand avoids a second source scan.
    return (
        with_outcomes(preview_df)
        .repartition("selection_id")
        .orderBy("selection_id", "row_no")
    )


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filter's available options per saved selection, given the preceding filters."""
    games, selections_df = _read_games_and_selections(spark, data_dir)
    calendar = stage(selection.get_distinct_weeks(games), "calendar")

    def build_option_struct(sel: Selection) -> Column:
        return F.struct(
            F.lit(sel.selection_id).cast("bigint").alias("selection_id"),
            F.when(sel.passes("season"), F.col("seasontype")).alias("seasontype"),
            F.when(sel.passes("season", "seasontype"), F.col("week")).alias("week"),
        )

    def build_options(selections: list[Selection]) -> DataFrame:
        return calendar.select(F.inline(F.array(*map(build_option_struct, selections))))

    # Union in the selection ids so that each has a row even if the wide table is empty.
    option_dfs = [
        selection.map_selection_batches(calendar, selections_df, build_options),
        selections_df.select("selection_id"),
    ]
    first_season, last_season = calendar.agg(F.min("season"), F.max("season")).first()
    return (
        union_by_name(option_dfs)
        .groupBy("selection_id")
        .agg(
            F.lit(first_season).cast("bigint").alias("season_min"),
            F.lit(last_season).cast("bigint").alias("season_max"),
            F.sort_array(F.collect_set("seasontype")).alias("offered_types"),
            F.min("week").alias("week_min"),
            F.max("week").alias("week_max"),
        )
    )


def pick_lists(games: DataFrame) -> DataFrame:
    """Return the distinct season types, weeks and team names, numbered in ascending order.

    Team name cardinality grows with the data, so numbering is distributed, not run in one task.
    """
    columns = list(FILTER_OPTION_COLUMNS)
    column_name = F.coalesce(*[F.when(F.isnotnull(name), name) for name in columns])
    distinct_df = (
        add_missing_columns(games, FILTER_OPTION_COLUMNS)
        .groupingSets([[name] for name in columns], *columns)
        .agg(column_name.alias("column_name"))
        .filter(F.isnotnull("column_name"))
    )
    numbered_df = number_rows(
        stage(distinct_df, "pick_lists"), ["column_name"], columns, "sort_pos"
    )
    value = F.coalesce(*[F.col(name).cast("string") for name in columns])
    return numbered_df.select("column_name", value.alias("value"), "sort_pos")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted season types, weeks and team names for the dashboard's filter options."""
    return pick_lists(read_games(spark, data_dir))


def team_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return side-by-side metrics per season for the two teams in each saved comparison."""
    games, selections_df = _read_games_and_selections(spark, data_dir)
    comparisons = selections_df.filter(
        (F.col("team_mode") == selection.COMPARE_TWO_TEAMS)
        & (F.col("team_a") != "")
        & (F.col("team_b") != "")
    )

    def build_team_aggs(team_label: str) -> list[Column]:
        is_team = F.col("team_team_name") == F.col(f"team_{team_label}")
        return [
            F.count_if(is_team).alias(f"{team_label}_games"),
            F.avg(F.when(is_team, F.col("team_score"))).alias(
                f"{team_label}_points_for"
            ),
            F.avg(F.when(is_team, F.col("opponent_score"))).alias(
                f"{team_label}_points_against"
            ),
            F.avg(F.when(is_team, outcomes.is_win())).alias(f"{team_label}_win_rate"),
        ]

    def tag_rows_with_team_names(selections: list[Selection]) -> DataFrame:
        selection_ids = F.lit([sel.selection_id for sel in selections]).cast(
            "array<bigint>"
        )
        teams_by_selection = F.map_from_arrays(
            selection_ids, F.lit([sel.teams for sel in selections])
        )
        team_pair = teams_by_selection[F.col("selection_id")]
        return selection.tag_rows(games, selections).withColumns(
            {"team_a": team_pair[0], "team_b": team_pair[1]}
        )

    is_head_to_head = F.array("team_team_name", "opp_team_name") == F.array(
        "team_a", "team_b"
    )
    return (
        selection.map_selection_batches(games, comparisons, tag_rows_with_team_names)
        .filter(F.isnotnull("season"))
        .groupBy("selection_id", "season")
        .agg(
            *build_team_aggs("a"),
            *build_team_aggs("b"),
            F.count_if(is_head_to_head).alias("meetings"),
        )
    )


def panel_totals(
    games: DataFrame, selections_df: DataFrame, panels: Sequence[str] = PANELS
) -> DataFrame:
    """Aggregate metrics by saved selection, panel and label in one pass over the wide table.

    Rows are pre-aggregated at two grains: by team, and by side, week and score combined. The second
    has low cardinality and is rolled up into every panel except the team panel.
    """
    if missing_columns := checks.absent_columns(games, EXPECTED_COLUMNS):
        log.warning(
            "Some panels stay empty, as the wide table lacks: %s",
            ", ".join(missing_columns),
        )
    labels = {
        "total": F.lit("all"),
        "side": side_label(),
        "week": F.col("week"),
        "team": F.col("team_team_name"),
        "score": F.col("team_score"),
    }
    panel = F.coalesce(*[F.when(F.isnotnull(name), name) for name in panels])
    label = F.coalesce(*[F.col(name).cast("string") for name in panels])
    # A null score counts as a non-win, but the win rate is null if a score column is missing.
    win_rate = F.when(
        F.lit(set(missing_columns).isdisjoint(SCORE_COLUMNS)), F.col("win_rate")
    )
    grains = sorted({*panels} - {"team"}), sorted({*panels} & {"team"})
    return (
        add_missing_columns(
            selection.apply_saved_selections(games, selections_df), EXPECTED_COLUMNS
        )
        .withColumns(labels)
        .groupingSets(
            [["selection_id", *grain] for grain in grains if grain],
            "selection_id",
            *panels,
        )
        .agg(*outcomes.partial_summary_aggs())
        .groupingSets(
            [["selection_id", name] for name in panels], "selection_id", *panels
        )
        .agg(*outcomes.final_summary_aggs(), F.sum("count_for").alias("scored_games"))
        .withColumns({"panel": panel, "label": label, "win_rate": win_rate})
        .filter(F.isnotnull("label"))
        .drop(*panels)
    )


def build_panel_metrics(totals: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Build the 'total', 'side', 'week' and 'team' panels. The first two appear even if empty."""
    keys = ["selection_id", "panel", "label"]
    metric_columns = [
        "avg_points_for",
        "avg_points_against",
        "avg_point_diff",
        "win_rate",
    ]
    required_panels = selections_df.selectExpr(
        "selection_id",
        "stack(3, 'total', 'all', 'side', 'Home', 'side', 'Away') AS (panel, label)",
    )
    metrics_df = totals.filter(F.col("panel") != "score").join(
        required_panels, keys, "full"
    )
    return metrics_df.fillna({"games": 0}).select(*keys, "games", *metric_columns)


def build_histograms(totals: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Build each selection's histogram of points scored, binned over its own score range."""
    scores = selections_df.join(
        totals.filter(F.col("panel") == "score"), "selection_id", "left"
    ).select(
        "selection_id",
        F.col("label").try_cast("bigint"),
        F.col("games").alias("row_count"),
    )
    return histogram(scores, "label", HISTOGRAM_BINS, by=["selection_id"])


def build_rankings(totals: DataFrame) -> DataFrame:
    """Build each selection's team rankings, with the same columns as ``teams.rank_teams``."""
    return totals.filter(F.col("panel") == "team").selectExpr(
        "selection_id",
        "label AS team_team_name",
        "scored_games AS games",
        "avg_points_for AS avg_points",
        "avg_points_against AS avg_allowed",
        "win_rate",
        "avg_points_for - avg_points_against AS point_diff",
    )


def refresh_dashboard(
    lake: Lake, games: DataFrame, selections_df: DataFrame
) -> DataFrame:
    """Write each saved selection's metrics, histogram and rankings, and return the metrics."""
    totals = stage(panel_totals(games, selections_df), "panel_totals")
    is_empty_selection = (F.col("panel") == "total") & (F.col("games") == 0)
    unmatched_ids = F.collect_list(
        F.when(is_empty_selection, F.col("selection_id"))
    ).alias("unmatched")
    metrics_result, _, _ = run_concurrently(
        lake.spark,
        lambda: lake.write_table(
            "dashboard/figures",
            build_panel_metrics(totals, selections_df),
            unmatched_ids,
        ),
        lambda: lake.write_table(
            "dashboard/histograms", build_histograms(totals, selections_df)
        ),
        lambda: lake.write_table("dashboard/rankings", build_rankings(totals)),
    )
    lake.report(
        "dashboard",
        absent_columns=checks.absent_columns(games, EXPECTED_COLUMNS),
        selections_without_rows=sorted(metrics_result.measures["unmatched"]),
    )
    return metrics_result.rows


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the headline, home/away, weekly and team metrics per saved selection."""
    return refresh_dashboard(
        Lake.at(spark, out_dir), *_read_games_and_selections(spark, data_dir)
    )


def dashboard_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of points scored per saved selection, in 15 equal-width bins."""
    games, selections_df = _read_games_and_selections(spark, data_dir)
    return build_histograms(
        stage(panel_totals(games, selections_df, ["score"]), "score_totals"),
        selections_df,
    )


def dashboard_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the teams in each saved selection by mean points scored minus mean points allowed."""
    rankings = build_rankings(
        panel_totals(*_read_games_and_selections(spark, data_dir), ["team"])
    )
    return rankings.orderBy(
        "selection_id", F.desc_nulls_last("point_diff"), "team_team_name"
    )


def _read_games_and_selections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_games(spark, data_dir), read_table(
        spark, data_dir, "dashboard_selections"
    )


def add_missing_columns(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Add the columns in ``schema`` that are missing from ``df`` as typed nulls."""
    missing_columns = checks.absent_columns(df, schema)
    return df.withColumns(
        {name: F.lit(None).cast(schema[name]) for name in missing_columns}
    )
