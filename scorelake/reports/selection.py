"""Dashboard filters expressed as predicates on the wide table.

A selection applies cascading filters: season, season type, week, side and team. The first three
drop rows that are null in their column. However, the dashboard hides controls with no options, so
each of those filters is skipped if its column is null in all remaining rows.
``resolve_selections`` determines which filters to skip. A resolved selection is a simple predicate
that Spark pushes down to the scan.
"""

from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass, replace
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.datasets import read_games
from scorelake.operators.batches import union_by_name
from scorelake.schemas import WEEK_KEY

SINGLE_TEAM = "Single team"
COMPARE_TWO_TEAMS = "Compare two teams"
SIDES = {"Home only": 1, "Away only": 0}

# With more predicates than this in one scan, the generated code is too large for the JVM to compile.
SELECTIONS_PER_SCAN = 32


@dataclass(frozen=True)
class Selection:
    """A set of dashboard filter values. A bound of None means unbounded.

    The last three fields are internal: ``selection_id`` identifies a saved selection,
    ``resolve_selections`` sets ``skipped_columns``, and previews use ``up_to_row_no`` as an upper
    bound on ``row_no``.
    """

    season_from: int | None = None
    season_to: int | None = None
    season_types: Sequence[int] | None = None
    week_from: int | None = None
    week_to: int | None = None
    home_filter: str | None = None
    team_mode: str | None = None
    team_a: str | None = None
    team_b: str | None = None
    _: KW_ONLY
    selection_id: int = 0
    skipped_columns: frozenset[str] = frozenset()
    up_to_row_no: int | None = None

    @property
    def teams(self) -> list[str]:
        """Team names to filter on. Empty (no filter) if a name the mode requires is missing."""
        names_by_mode = {
            SINGLE_TEAM: [self.team_a],
            COMPARE_TWO_TEAMS: [self.team_a, self.team_b],
        }
        names = names_by_mode.get(self.team_mode, [])
        return names if all(names) else []

    def calendar_tests(self) -> dict[str, str]:
        """Return the season, season type and week SQL predicates by column. All reject nulls."""
        if self.season_types is None:
            type_predicate = "seasontype IS NOT NULL"
        else:
            in_list = ", ".join(
                f"{code:d}" for code in self.season_types if code is not None
            )
            type_predicate = f"seasontype IN ({in_list})" if in_list else "false"
        return {
            "season": _between("season", self.season_from, self.season_to),
            "seasontype": type_predicate,
            "week": _between("week", self.week_from, self.week_to),
        }

    def passes(self, *columns: str) -> Column:
        """Combine the predicates on the given calendar columns, ignoring skipped columns."""
        predicates = self.calendar_tests()
        active = [
            predicates[name] for name in columns if name not in self.skipped_columns
        ]
        return F.expr(" AND ".join(active) or "true")

    def condition(self) -> Column:
        """Combine all active filters into a single predicate."""
        condition = self.passes(*WEEK_KEY)
        if self.home_filter in SIDES and "is_home" not in self.skipped_columns:
            condition &= F.col("is_home") == SIDES[self.home_filter]
        if self.teams and "team_team_name" not in self.skipped_columns:
            condition &= F.col("team_team_name").isin(self.teams)
        if self.up_to_row_no is not None:
            condition &= F.col("row_no") <= self.up_to_row_no
        return condition


def get_distinct_weeks(games: DataFrame) -> DataFrame:
    """Return the distinct (season, seasontype, week) rows, treating missing columns as null."""
    missing = {
        name: F.lit(None).cast("bigint")
        for name in WEEK_KEY
        if name not in games.columns
    }
    # Catalyst would optimize away a plain distinct() below a max() and evaluate it on every row.
    weeks = games.withColumns(missing).groupBy(*WEEK_KEY).count()
    return weeks.filter(F.col("count") > 0).drop("count")


def resolve_selections(
    games: DataFrame, selections: Sequence[Selection]
) -> list[Selection]:
    """Return the selections with ``skipped_columns`` set for this table, using one aggregation.

    Whether a filter is skipped depends on the preceding filters. Each distinct week produces an
    array with one flag per filter, true if the week reaches that filter and is non-null in its
    column. The lexicographic maximum is taken, so a week that is null in a column is chosen only
    if no week with a value reaches that filter.
    """

    def build_has_value_flags(selection: Selection) -> Column:
        prior_predicate, flag_exprs = "true", []
        for name, predicate in selection.calendar_tests().items():
            flag_exprs.append(f"{prior_predicate} AND {name} IS NOT NULL")
            prior_predicate += f" AND ({name} IS NULL OR {predicate})"
        return F.expr(f"max(array({', '.join(flag_exprs)}))")

    missing = {*WEEK_KEY, "is_home", "team_team_name"} - set(games.columns)
    flags_row = (
        get_distinct_weeks(games).agg(*map(build_has_value_flags, selections)).first()
    )
    resolved = []
    for selection, flags in zip(selections, flags_row):
        all_null = {
            name for name, has_value in zip(WEEK_KEY, flags or ()) if not has_value
        }
        resolved.append(
            replace(selection, skipped_columns=frozenset(missing | all_null))
        )
    return resolved


def select(games: DataFrame, selection: Selection) -> DataFrame:
    """Filter ``games`` by one selection. The result is valid input for any report."""
    return games.filter(resolve_selections(games, [selection])[0].condition())


def read_selected(
    spark: SparkSession, data_dir: str, selection: Selection | None
) -> DataFrame:
    """Read the wide table, filtered by ``selection`` if one is given."""
    games = read_games(spark, data_dir)
    return select(games, selection) if selection else games


def tag_rows(games: DataFrame, resolved: Sequence[Selection]) -> DataFrame:
    """Emit each row once per matching selection, tagged with its ``selection_id``.

    All selections are evaluated in a single scan, with no join or shuffle.
    """
    conditions = {
        selection.selection_id: selection.condition() for selection in resolved
    }
    matching_ids = F.array(
        *[F.when(condition, key) for key, condition in conditions.items()]
    )
    return (
        games.filter(reduce(or_, conditions.values(), F.lit(False)))
        .select(
            F.explode(matching_ids.cast("array<bigint>")).alias("selection_id"), "*"
        )
        .filter(F.isnotnull("selection_id"))
    )


def apply_saved_selections(games: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Apply ``tag_rows`` using a table of saved selections."""
    return map_selection_batches(
        games, selections_df, lambda resolved: tag_rows(games, resolved)
    )


def map_selection_batches(
    games: DataFrame,
    selections_df: DataFrame,
    batch_fn: Callable[[list[Selection]], DataFrame],
) -> DataFrame:
    """Resolve saved selections in batches, apply ``batch_fn`` to each, and union the results."""
    selections = (Selection(**row.asDict()) for row in selections_df.toLocalIterator())
    dfs = [
        batch_fn(resolve_selections(games, batch))
        for batch in batched(selections, SELECTIONS_PER_SCAN)
    ]
    return (
        union_by_name(dfs)
        if dfs
        else batch_fn(resolve_selections(games, [Selection()])).limit(0)
    )


def _between(column: str, low: int | None, high: int | None) -> str:
    bounds = {">=": low, "<=": high}
    predicates = [
        f"{column} {op} {bound:d}" for op, bound in bounds.items() if bound is not None
    ]
    return " AND ".join(predicates) or f"{column} IS NOT NULL"
