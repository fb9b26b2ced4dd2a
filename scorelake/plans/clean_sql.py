"""DuckDB SQL equivalents of the jobs in ``clean``."""

from scorelake import datasets, schemas
from scorelake.feeds.feeds_sql import first
from scorelake.functions import parsing_sql as parse
from scorelake.operators.rules import CleaningRules

RAW_SCHEMAS = {
    "scoreboard": schemas.SCOREBOARD,
    "teams": schemas.TEAMS,
    "venues": schemas.VENUES,
}


def typed_rows(rules: CleaningRules) -> str:
    """Build a subquery that casts a raw table to its schema and adds an ``is_valid`` flag."""
    not_null_predicate = " AND ".join(
        f"{name} IS NOT NULL" for name in rules.non_nullable
    )
    return f"""(
        SELECT *, {not_null_predicate} AS is_valid
        FROM (SELECT line_no, {parse.typed(RAW_SCHEMAS[rules.dataset])} FROM {rules.dataset}_raw))"""


def _clean_rows(rules: CleaningRules) -> str:
    valid_rows_sql = (
        f"(SELECT * EXCLUDE (is_valid) FROM {typed_rows(rules)} WHERE is_valid)"
    )
    return f"SELECT * FROM {first(valid_rows_sql, ', '.join(rules.dedupe_subset), 'line_no')}"


def _counts(rules: CleaningRules) -> str:
    distinct_key_count = (
        f"count(DISTINCT [{', '.join(rules.dedupe_subset)}]) FILTER (is_valid)"
    )
    return f"""
        SELECT '{rules.dataset}' AS dataset, count(*) AS raw_rows,
               {list(RAW_SCHEMAS[rules.dataset])} AS raw_columns,
               count(*) FILTER (NOT is_valid) AS dropped_rows_missing_required_values,
               count(*) FILTER (is_valid) - {distinct_key_count} AS dropped_duplicate_rows,
               {distinct_key_count} AS clean_rows
        FROM {typed_rows(rules)}"""


CLEAN_SCOREBOARD = _clean_rows(datasets.SCOREBOARD)
CLEAN_TEAMS = _clean_rows(datasets.TEAMS)
CLEAN_VENUES = _clean_rows(datasets.VENUES)

# The cleaning metrics, excluding the run timestamp.
CLEANING_COUNTS = " UNION ALL ".join(map(_counts, datasets.ALL))
