"""Rule-based table cleaning: coerce types, drop invalid rows and deduplicate by key.

Validation runs before deduplication, so the first valid row is kept even if an invalid row with
the same key precedes it.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from scorelake.errors import RuleViolationError
from scorelake.functions.binding import with_computed_columns
from scorelake.functions.names import exact_column, standard_name
from scorelake.functions.parsing import PARSERS, is_missing
from scorelake.operators.dedupe import keep_first
from scorelake.operators.rules import CleaningRules


def standardize_names(df: DataFrame) -> DataFrame:
    """Standardize column names, raising ``RuleViolationError`` if any of them collide."""
    names = [standard_name(name) for name in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise RuleViolationError(
            f"Several columns have the standard name: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def coerce_types(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Parse each column as its configured type. All missing and invalid values become null."""
    parsed_cols = {
        name: _parse_column(name, rules.type_of(name))
        for name, source_type in df.dtypes
        if _needs_parsing(source_type, rules.type_of(name))
    }
    return with_computed_columns(df, parsed_cols) if parsed_cols else df


def coerce_keys(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Parse only the key columns, so rows can be filtered by key before the rest are parsed."""
    keys = get_existing_columns(df, rules.dedupe_subset)
    parsed_cols = {name: _parse_column(name, rules.type_of(name)) for name in keys}
    return with_computed_columns(df, parsed_cols) if parsed_cols else df


def coerce_mistyped(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Parse only the columns whose stored type differs from their configured non-string type."""
    mistyped = [
        name for name, kind in df.dtypes if rules.type_of(name) not in ("string", kind)
    ]
    return df.withColumns(
        {name: _parse_column(name, rules.type_of(name)) for name in mistyped}
    )


def coerce_types_with_raw(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Coerce column types, preserving the original row in a ``raw`` struct column."""
    return coerce_types(df.withColumn("raw", F.struct("*")), rules)


def is_valid(typed_df: DataFrame, rules: CleaningRules) -> Column:
    """Return a predicate that is true when a typed row has no nulls in non-nullable columns."""
    condition = F.lit(True)
    for name in get_existing_columns(typed_df, rules.non_nullable):
        condition &= F.isnotnull(exact_column(name))
    return condition


def filter_valid_rows(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Coerce types and drop invalid rows, without deduplicating."""
    typed_df = coerce_types(df, rules)
    return typed_df.filter(is_valid(typed_df, rules))


def clean(df: DataFrame, rules: CleaningRules, order_by: Sequence[str]) -> DataFrame:
    """Coerce types, drop invalid rows and keep the first row per key, sorted by ``order_by``."""
    valid_df = filter_valid_rows(df, rules)
    keys = get_existing_columns(df, rules.dedupe_subset)
    return keep_first(valid_df, keys, order_by) if keys else valid_df


def get_existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``. Rules for missing columns do not apply."""
    return [name for name in columns if name in df.columns]


@dataclass(frozen=True)
class CleaningCounts:
    """Counts of input rows, dropped rows and missing values for a cleaning run."""

    raw_rows: int
    invalid_rows: int
    duplicate_rows: int
    missing_on_input: dict[str, int]


class ObservedCleaning:
    """The same output as ``clean``, with metrics collected during the first action on it.

    Metrics observed before a shuffle are double-counted when tasks rerun after executor loss, so
    the counts pass through the shuffle as columns instead. Each deduplicated row stores its group
    size, and invalid rows are aggregated into one row per pattern of missing values.
    """

    def __init__(
        self, raw_df: DataFrame, rules: CleaningRules, order_by: Sequence[str]
    ):
        self._checked = get_existing_columns(raw_df, rules.non_nullable)
        self._observation = Observation()
        missing_flags = [
            is_missing(exact_column(name).cast("string")) for name in self._checked
        ]
        typed_df = coerce_types(
            raw_df.withColumn("_gaps", F.array(*missing_flags)), rules
        )
        valid = is_valid(typed_df, rules)
        missing_mask = F.when(~valid, F.col("_gaps")).alias("gaps")
        row = F.struct(*map(exact_column, raw_df.columns))
        if keys := get_existing_columns(raw_df, rules.dedupe_subset):
            grouped_df = typed_df.groupBy(
                *[F.when(valid, exact_column(key)) for key in keys], missing_mask
            ).agg(
                F.min_by(row, F.struct(*order_by)).alias("row"),
                F.count("*").alias("copies"),
            )
        else:
            grouped_df = typed_df.select(
                missing_mask, row.alias("row"), F.lit(1).alias("copies")
            )

        is_valid_group = F.col("gaps").isNull()
        group_size = F.col("copies")
        observed_df = grouped_df.observe(
            self._observation,
            F.sum(group_size).alias("raw"),
            F.sum(F.when(~is_valid_group, group_size)).alias("invalid"),
            F.sum(F.when(is_valid_group, group_size - 1)).alias("duplicate"),
            *[
                F.sum(F.when(F.col("gaps")[index], group_size)).alias(f"missing {name}")
                for index, name in enumerate(self._checked)
            ],
        )
        self.rows = observed_df.filter(is_valid_group).select("row.*")

    def tally(self) -> CleaningCounts:
        """Return the observed counts, blocking until an action on ``rows`` has completed."""
        counts = {name: count or 0 for name, count in self._observation.get.items()}
        missing_counts = {name: counts[f"missing {name}"] for name in self._checked}
        return CleaningCounts(
            counts["raw"], counts["invalid"], counts["duplicate"], missing_counts
        )


def _needs_parsing(source_type: str, target_type: str) -> bool:
    """Return whether a column needs parsing.

    Even when correctly typed, strings can contain ``N/A`` and doubles can contain NaN. Other
    correctly typed values are already clean.
    """
    if target_type == "string":
        return source_type == "string"
    return target_type == "double" or source_type != target_type


@cache
def _parse_column(name: str, kind: str) -> Column:
    """Build a column's parse expression. Cached because building one takes dozens of JVM calls."""
    return PARSERS[kind](exact_column(name).cast("string"))
