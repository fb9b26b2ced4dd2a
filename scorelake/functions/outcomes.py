"""Game outcome expressions and aggregates for team-game rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def margin() -> Column:
    """Return points scored minus points allowed, or null if either is null."""
    return F.col("team_score") - F.col("opponent_score")


def is_win() -> Column:
    """Return 1 for a win, otherwise 0. Ties and missing scores yield 0 rather than null."""
    return (
        F.when(F.col("team_score") > F.col("opponent_score"), 1)
        .otherwise(0)
        .cast("bigint")
    )


def win_rate() -> Column:
    """Return an aggregate for the fraction of all rows that are wins."""
    return F.avg(is_win())


def record() -> list[Column]:
    """Return aggregates for games, wins, losses, ties, points for and points against."""
    scored = F.col("team_score")
    allowed = F.col("opponent_score")
    return [
        F.count("*").alias("games"),
        F.count_if(scored > allowed).alias("wins"),
        F.count_if(scored < allowed).alias("losses"),
        F.count_if(scored == allowed).alias("ties"),
        F.sum(scored).alias("points_for"),
        F.sum(allowed).alias("points_against"),
    ]


def summary_aggs() -> list[Column]:
    """Return aggregates for games, mean points for and against, win rate and mean margin."""
    return [
        F.count("*").alias("games"),
        F.avg("team_score").alias("avg_points_for"),
        F.avg("opponent_score").alias("avg_points_against"),
        win_rate().alias("win_rate"),
        F.avg(margin()).alias("avg_point_diff"),
    ]


def partial_summary_aggs() -> list[Column]:
    """Return the partial sums and counts that ``final_summary_aggs`` combines."""
    metrics = {
        "for": F.col("team_score"),
        "against": F.col("opponent_score"),
        "diff": margin(),
    }
    return [
        F.count("*").alias("games"),
        F.sum(is_win()).alias("wins"),
        *[
            F.sum(value.cast("double")).alias(f"sum_{name}")
            for name, value in metrics.items()
        ],
        *[F.count(value).alias(f"count_{name}") for name, value in metrics.items()],
    ]


def final_summary_aggs() -> list[Column]:
    """Return aggregates that roll up ``partial_summary_aggs`` rows into ``summary_aggs`` metrics."""

    def mean(name: str) -> Column:
        return F.try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}"))

    return [
        F.sum("games").alias("games"),
        mean("for").alias("avg_points_for"),
        mean("against").alias("avg_points_against"),
        (F.sum("wins") / F.sum("games")).alias("win_rate"),
        mean("diff").alias("avg_point_diff"),
    ]
