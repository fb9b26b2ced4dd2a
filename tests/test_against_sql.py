"""Compare every job that can be expressed in SQL with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from scorelake.plans import (
    clean,
    clean_sql,
    fetch,
    fetch_sql,
    gate,
    gate_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    profile,
    profile_sql,
    refresh,
    refresh_sql,
    unify,
    unify_sql,
    updates,
    updates_sql,
)
from scorelake.reports import (
    dashboard,
    dashboard_sql,
    estimates,
    estimates_sql,
    form,
    form_sql,
    rows,
    rows_sql,
    scoring,
    scoring_sql,
    standings,
    standings_sql,
    teams,
    teams_sql,
)
from scorelake.streaming import games, monitoring, scores, streaming_sql
from tests.compare import assert_same_table, run_sql
from tests.large_tables import large_table_paths

SQL_BY_JOB = {
    fetch.request_grid: fetch_sql.REQUEST_GRID,
    fetch.stale_requests: fetch_sql.STALE_REQUESTS,
    fetch.venue_followups: fetch_sql.VENUE_FOLLOWUPS,
    fetch.response_cache_upsert: fetch_sql.RESPONSE_CACHE_UPSERT,
    ingest.ingest_scoreboard: ingest_sql.INGEST_SCOREBOARD,
    ingest.ingest_teams: ingest_sql.INGEST_TEAMS,
    ingest.ingest_venues: ingest_sql.INGEST_VENUES,
    ingest.failed_batches: ingest_sql.FAILED_BATCHES,
    ingest.payload_event_counts: ingest_sql.PAYLOAD_EVENT_COUNTS,
    ingest.resolve_venue_refs: ingest_sql.RESOLVE_VENUE_REFS,
    ingest.timezone_backfill: ingest_sql.TIMEZONE_BACKFILL,
    clean.clean_scoreboard: clean_sql.CLEAN_SCOREBOARD,
    clean.clean_teams: clean_sql.CLEAN_TEAMS,
    clean.clean_venues: clean_sql.CLEAN_VENUES,
    profile.season_row_counts: profile_sql.SEASON_ROW_COUNTS,
    profile.check_non_null: profile_sql.CHECK_NON_NULL,
    profile.coercion_failures: profile_sql.COERCION_FAILURES,
    profile.rejected_rows: profile_sql.REJECTED_ROWS,
    profile.join_coverage: profile_sql.JOIN_COVERAGE,
    unify.build_unified: unify_sql.BUILD_UNIFIED,
    unify.csv_export_unified: unify_sql.CSV_EXPORT_UNIFIED,
    gate.validate_unified: gate_sql.VALIDATE_UNIFIED,
    gate.publish_valid_seasons: gate_sql.PUBLISH_VALID_SEASONS,
    gate.game_pair_check: gate_sql.GAME_PAIR_CHECK,
    refresh.full_refresh: refresh_sql.FULL_REFRESH,
    updates.refresh_one_week: updates_sql.REFRESH_ONE_WEEK,
    updates.scoreboard_upsert: updates_sql.SCOREBOARD_UPSERT,
    updates.refresh_diff: updates_sql.REFRESH_DIFF,
    history.score_corrections: history_sql.SCORE_CORRECTIONS,
    history.team_name_history: history_sql.TEAM_NAME_HISTORY,
    history.team_names_at_kickoff: history_sql.TEAM_NAMES_AT_KICKOFF,
    dashboard.filter_cascade: dashboard_sql.FILTER_CASCADE,
    dashboard.preview_rows: dashboard_sql.PREVIEW_ROWS,
    dashboard.filter_bounds: dashboard_sql.FILTER_BOUNDS,
    dashboard.distinct_values: dashboard_sql.DISTINCT_VALUES,
    dashboard.team_comparison: dashboard_sql.TEAM_COMPARISON,
    dashboard.dashboard_refresh: dashboard_sql.DASHBOARD_REFRESH,
    dashboard.dashboard_histograms: dashboard_sql.DASHBOARD_HISTOGRAMS,
    dashboard.dashboard_rankings: dashboard_sql.DASHBOARD_RANKINGS,
    estimates.frequent_scorelines: estimates_sql.FREQUENT_SCORELINES,
    form.rolling_form: form_sql.ROLLING_FORM,
    form.win_streaks: form_sql.WIN_STREAKS,
    form.rest_and_travel: form_sql.REST_AND_TRAVEL,
    rows.derive_outcomes: rows_sql.DERIVE_OUTCOMES,
    scoring.kpi_summary: scoring_sql.KPI_SUMMARY,
    scoring.weekly_points: scoring_sql.WEEKLY_POINTS,
    scoring.home_away_scoring: scoring_sql.HOME_AWAY_SCORING,
    scoring.score_histogram: scoring_sql.SCORE_HISTOGRAM,
    scoring.scoring_cube: scoring_sql.SCORING_CUBE,
    scoring.local_kickoff_scoring: scoring_sql.LOCAL_KICKOFF_SCORING,
    standings.season_standings: standings_sql.SEASON_STANDINGS,
    standings.head_to_head: standings_sql.HEAD_TO_HEAD,
    standings.strength_of_schedule: standings_sql.STRENGTH_OF_SCHEDULE,
    standings.venue_home_advantage: standings_sql.VENUE_HOME_ADVANTAGE,
    standings.feed_to_leaderboard: standings_sql.FEED_TO_LEADERBOARD,
    teams.offense_vs_defense: teams_sql.OFFENSE_VS_DEFENSE,
    teams.team_rankings: teams_sql.TEAM_RANKINGS,
    teams.team_summary: teams_sql.TEAM_SUMMARY,
    games.stream_unified: streaming_sql.STREAM_UNIFIED,
    games.stream_team_summary: streaming_sql.STREAM_TEAM_SUMMARY,
    games.stream_pair_sides: streaming_sql.STREAM_PAIR_SIDES,
    monitoring.stream_fetch_health: streaming_sql.STREAM_FETCH_HEALTH,
    monitoring.stream_late_responses: streaming_sql.STREAM_LATE_RESPONSES,
    scores.stream_ingest_scoreboard: streaming_sql.STREAM_INGEST_SCOREBOARD,
    scores.stream_latest_scores: streaming_sql.STREAM_LATEST_SCORES,
    scores.stream_live_standings: streaming_sql.STREAM_LIVE_STANDINGS,
}

# These jobs guarantee that their output is sorted by the given column.
SORT_KEY_BY_JOB = {
    profile.season_row_counts: "row_count",
    dashboard.preview_rows: "row_no",
    scoring.weekly_points: "week",
    teams.team_rankings: "point_diff",
    teams.team_summary: "avg_point_diff",
}


def name_of(job) -> str:
    return job.__name__


def run_selected_jobs(request, spark, data_dir: str) -> dict:
    """Return a future per selected job. Jobs run concurrently because each leaves cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in (test.callspec.params["job"] for test in tests)
        }


@pytest.fixture(scope="module")
def generated_results(request, spark, small_dir) -> dict:
    return run_selected_jobs(request, spark, small_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir) -> dict:
    with large_table_paths(spark):
        return run_selected_jobs(request, spark, odd_dir)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=name_of)
def test_matches_sql_on_generated_tables(generated_results, small_dir, job):
    assert_same_table(
        generated_results[job].result(), run_sql(SQL_BY_JOB[job], small_dir)
    )


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=name_of)
def test_matches_sql_on_edge_cases_with_salted_joins(odd_results, odd_dir, job):
    assert_same_table(odd_results[job].result(), run_sql(SQL_BY_JOB[job], odd_dir))


@pytest.mark.parametrize("job", SORT_KEY_BY_JOB, ids=name_of)
def test_row_order(spark, odd_dir, job):
    sort_key = SORT_KEY_BY_JOB[job]
    expected = run_sql(SQL_BY_JOB[job], odd_dir)[sort_key].to_pylist()
    assert [row[sort_key] for row in job(spark, odd_dir).collect()] == pytest.approx(
        expected
    )
