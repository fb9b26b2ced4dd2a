"""Data quality checks. Each check is an aggregate expression, so all of them run in one pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.errors import RuleViolationError
from scorelake.functions.names import exact_column
from scorelake.functions.parsing import is_missing


@dataclass(frozen=True)
class Check:
    """A column-level rule with its violation count expression and failure message."""

    rule: str
    column_name: str
    violations: Column
    problem: str

    @property
    def label(self) -> str:
        """The metric name for this check's violation count."""
        return f"{self.rule} {self.column_name}"


def non_empty() -> Check:
    """Build a check that the table has at least one row."""
    return Check(
        "non_empty", "*", (F.count("*") == 0).cast("bigint"), "the table has no rows"
    )


def required_column(rows: DataFrame, name: str) -> Check:
    """Build a check that the column exists."""
    violations = F.lit(name not in rows.columns).cast("bigint")
    return Check(
        "required_column", name, violations, f"required column '{name}' is absent"
    )


def non_null(rows: DataFrame, name: str) -> Check:
    """Build a check that the column contains no nulls."""
    null_count = F.count_if(_column_or_null(rows, name).isNull())
    return Check("non_null", name, null_count, f"column '{name}' is null")


def not_missing(rows: DataFrame, name: str) -> Check:
    """Build a ``non_null`` check for raw text that treats placeholders like ``N/A`` as null."""
    missing_count = F.count_if(is_missing(_column_or_null(rows, name).cast("string")))
    return Check(
        "non_null", name, missing_count, f"column '{name}' is missing its value"
    )


def in_range(rows: DataFrame, name: str, low: int, high: int) -> Check:
    """Build a check that values are between ``low`` and ``high`` inclusive. Nulls fail it."""
    violations = F.count("*") - F.count_if(
        _column_or_null(rows, name).between(low, high)
    )
    return Check(
        "range", name, violations, f"column '{name}' is not within {low}..{high}"
    )


def report(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: rule, column_name, violations, passed, stops_run and row_count.

    ``stops_run`` flags the first failed check, which is the one ``enforce_checks`` raises for.
    """
    counts = F.array(*[check.violations for check in checks]).alias("violations")
    results = F.arrays_zip(
        F.lit([check.rule for check in checks]).alias("rule"),
        F.lit([check.column_name for check in checks]).alias("column_name"),
        "violations",
    )
    first_failed = (
        F.array_position(F.transform("violations", lambda count: count > 0), True) - 1
    )
    return (
        rows.agg(counts, F.count("*").alias("row_count"))
        .select("row_count", first_failed.alias("first_failed"), F.posexplode(results))
        .select(
            "col.*",
            (F.col("col.violations") == 0).alias("passed"),
            (F.col("pos") == F.col("first_failed")).alias("stops_run"),
            "row_count",
        )
    )


def measures(checks: Sequence[Check]) -> list[Column]:
    """Return the violation count expressions, aliased by label, for ``agg`` or ``observe``."""
    return [check.violations.alias(check.label) for check in checks]


def run_checks(rows: DataFrame, checks: Sequence[Check]) -> dict[str, int]:
    """Run the checks and return their violation counts by label, along with ``row_count``."""
    return rows.agg(F.count("*").alias("row_count"), *measures(checks)).first().asDict()


def describe_first_failure(
    checks: Sequence[Check], counts: Mapping[str, int]
) -> str | None:
    """Return the message for the first failed check, or None if all checks passed."""
    for check in checks:
        if count := counts[check.label]:
            return f"{check.problem} ({count} violation{'s' if count > 1 else ''})"
    return None


def raise_on_violations(
    checks: Sequence[Check], counts: Mapping[str, int], stage: str
) -> None:
    """Raise ``RuleViolationError`` for the first failed check, with ``stage`` in the message."""
    if message := describe_first_failure(checks, counts):
        raise RuleViolationError(f"{stage}: {message}")


def enforce_checks(rows: DataFrame, checks: Sequence[Check], stage: str) -> int:
    """Run the checks and return the row count.

    Raises ``RuleViolationError`` for the first failed check.
    """
    counts = run_checks(rows, checks)
    raise_on_violations(checks, counts, stage)
    return counts["row_count"]


def absent_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that are missing from the schema, without reading any data."""
    return [name for name in columns if name not in rows.columns]


def require_columns(rows: DataFrame, columns: Sequence[str], stage: str) -> None:
    """Raise ``RuleViolationError`` listing any ``columns`` that are missing from the schema."""
    if missing_cols := absent_columns(rows, columns):
        raise RuleViolationError(
            f"{stage}: required columns are absent: {', '.join(missing_cols)}"
        )


def _column_or_null(rows: DataFrame, name: str) -> Column:
    return exact_column(name) if name in rows.columns else F.lit(None)
