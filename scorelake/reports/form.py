"""Reports on each team's results in chronological order: form, streaks, rest and travel.

The data is skewed (the guest team alone can account for a third of all rows), so these reports
use a ``Timeline``. Its range boundaries are computed from the table before deduplication, to
avoid deduplicating twice.
"""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from scorelake.datasets import read_games
from scorelake.functions import outcomes
from scorelake.functions.places import great_circle_km
from scorelake.operators.timeline import Timeline
from scorelake.reports.rows import results
from scorelake.schemas import SCORE_COLUMNS

PLAYING_ORDER = ("date", "game_id")

_MICROSECONDS_PER_DAY = 24 * 3600 * 10**6


def compute_pregame_form(games: DataFrame, span: int = 5) -> DataFrame:
    """Compute each team's rolling mean scores and win rate over up to ``span`` prior results."""

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-span, -1)
        return {
            "prior_games": F.count("*").over(trailing_window),
            "form_points_for": F.avg("team_score").over(trailing_window),
            "form_points_against": F.avg("opponent_score").over(trailing_window),
            "form_win_rate": outcomes.win_rate().over(trailing_window),
        }

    results_df = results(games).select("team_id", "game_id", "date", *SCORE_COLUMNS)
    return (
        Timeline.of(games, ["team_id"], PLAYING_ORDER)
        .look_back(results_df, span, build_form_columns)
        .drop(*SCORE_COLUMNS)
    )


def compute_win_streaks(games: DataFrame) -> DataFrame:
    """Compute each team's longest win streak (the earliest, if tied) and its current streak.

    Uses gaps and islands: wins in the same streak share the same running count of non-wins.
    """
    results_df = results(games).select(
        "team_id", *PLAYING_ORDER, outcomes.is_win().alias("won")
    )
    win_date = F.when(F.col("won") == 1, F.col("date"))
    streaks = (
        Timeline.of(games, ["team_id"], PLAYING_ORDER)
        .running(results_df, setbacks=(F.sum, 1 - F.col("won")))
        .groupBy("team_id", "setbacks")
        .agg(
            F.sum("won").alias("wins"),
            F.min(win_date).alias("start"),
            F.max(win_date).alias("end"),
        )
    )
    longest = F.max(F.struct("wins", -F.col("setbacks"), "start", "end"))
    return streaks.groupBy("team_id").agg(
        longest["wins"].alias("longest_streak"),
        longest["start"].alias("streak_start"),
        longest["end"].alias("streak_end"),
        F.max_by("wins", "setbacks").alias("current_streak"),
    )


def compute_rest_and_travel(games: DataFrame) -> DataFrame:
    """Compute rest days and kilometres travelled since the team's previous result that season."""
    keys = ["team_id", "season"]
    lag_columns = [*PLAYING_ORDER, "venue_lat", "venue_lon"]
    results_df = results(games).filter(F.isnotnull("season"))
    results_df = results_df.select(
        *keys, *lag_columns, outcomes.margin().alias("point_diff")
    )
    lagged = Timeline.of(games, keys, PLAYING_ORDER).look_back(
        results_df,
        1,
        lambda window: {f"previous_{c}": F.lag(c).over(window) for c in lag_columns},
    )
    rest_days = (
        F.unix_micros("date") - F.unix_micros("previous_date")
    ) / _MICROSECONDS_PER_DAY
    coordinate_columns = [
        "previous_venue_lat",
        "previous_venue_lon",
        "venue_lat",
        "venue_lon",
    ]
    return lagged.select(
        "team_id",
        "game_id",
        "season",
        "previous_game_id",
        rest_days.alias("rest_days"),
        great_circle_km(*map(F.col, coordinate_columns)).alias("travel_km"),
        "point_diff",
    )


def rolling_form(spark: SparkSession, data_dir: str, span: int = 5) -> DataFrame:
    """Report each team's form before every game, from up to ``span`` previous results."""
    return compute_pregame_form(read_games(spark, data_dir), span)


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's longest and current win streaks."""
    return compute_win_streaks(read_games(spark, data_dir))


def rest_and_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rest time and distance travelled since each team's previous game of the season."""
    return compute_rest_and_travel(read_games(spark, data_dir))
