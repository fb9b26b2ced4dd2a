"""Jobs that clean the raw layers into the clean layers and write an audit record per run."""

import json
import logging
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake import datasets, schemas
from scorelake.concurrency import run_concurrently
from scorelake.datasets import RAW_ORDER, read_raw
from scorelake.errors import RuleViolationError
from scorelake.feeds import scoreboard, teams, venues
from scorelake.functions.names import exact_column
from scorelake.functions.parsing import to_integer
from scorelake.operators import checks, cleaning
from scorelake.operators.rules import CleaningRules
from scorelake.operators.timeline import number_rows
from scorelake.sources import csv, files
from scorelake.sources.inputs import table_path
from scorelake.sources.lake import Lake
from scorelake.sources.scratch import stage
from scorelake.sources.writes import Stored

log = logging.getLogger(__name__)

AUDIT_SCHEMA = {
    "dataset": "string",
    "run_timestamp": "string",
    "raw_rows": "bigint",
    "raw_columns": "array<string>",
    "dropped_rows_missing_required_values": "bigint",
    "dropped_duplicate_rows": "bigint",
    "clean_rows": "bigint",
    "missing_on_input": "map<string, bigint>",
    "raw_path": "string",
    "rules_path": "string",
    "clean_path": "string",
    "notes": "array<string>",
}


def resolve_input_order(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with its ordering columns as integers, and the names of those columns.

    Input order is defined by line_no if present, otherwise by a feed's ordering columns. Ties are
    broken by row position in the CSV files.
    """
    known_orders = (
        RAW_ORDER,
        scoreboard.FEED_ORDER,
        teams.FEED_ORDER,
        venues.FEED_ORDER,
    )
    position_columns = next(
        (names for names in known_orders if set(names) <= set(df.columns)), ()
    )
    order_columns = [
        *position_columns,
        *cleaning.get_existing_columns(df, [csv.INPUT_ORDER]),
    ]
    if not order_columns:
        raise RuleViolationError(
            "The rows have no line_no, so there is no telling which came first."
        )
    dtypes = dict(df.dtypes)
    casts = {
        name: (
            to_integer(F.col(name))
            if dtypes[name] == "string"
            else F.col(name).cast("bigint")
        )
        for name in position_columns
    }
    return df.withColumns(casts), order_columns


def write_clean_layer(
    lake: Lake,
    raw_df: DataFrame,
    rules: CleaningRules,
    *,
    numbered: bool = False,
    strict: bool = False,
    raw_path: str | None = None,
    started: datetime | None = None,
) -> Stored:
    """Clean ``raw_df``, overwrite ``clean/<dataset>`` and append a record to the audit table.

    Deduplication keeps the first row per key, as ordered by ``resolve_input_order``. ``numbered``
    adds a line_no column if there is none. If a required value is missing on input, a ``strict``
    run fails before writing anything; otherwise the value is counted and its row is dropped. A
    non-strict run reads its input exactly once.
    """
    started = started or datetime.now(UTC)
    renamed_df = cleaning.standardize_names(raw_df)
    non_nullable = cleaning.get_existing_columns(renamed_df, rules.non_nullable)
    checks.require_columns(renamed_df, rules.required_columns, "after_standardize")
    if strict:
        checks.enforce_checks(
            renamed_df,
            [checks.not_missing(renamed_df, c) for c in non_nullable],
            "after_standardize",
        )

    ordered_df, order_columns = resolve_input_order(renamed_df)
    position_columns = {*order_columns, *RAW_ORDER}
    if numbered and "line_no" not in renamed_df.columns:
        ordered_df = _with_line_numbers(ordered_df, order_columns)
        order_columns = list(RAW_ORDER)
    observed = cleaning.ObservedCleaning(ordered_df, rules, order_columns)
    clean_df = observed.rows.drop(csv.INPUT_ORDER)
    checks.require_columns(clean_df, rules.required_columns, "after_cleaning")
    null_checks = [checks.non_null(clean_df, name) for name in non_nullable]
    result = lake.write_layer(
        f"clean/{rules.dataset}", clean_df, *checks.measures(null_checks)
    )
    checks.raise_on_violations(null_checks, result.measures, "after_cleaning")

    counts = observed.tally()
    name_pairs = list(zip(raw_df.columns, renamed_df.columns))
    renames = [f"{old!r} -> {new!r}" for old, new in name_pairs if old != new]
    audit_record = {
        "dataset": rules.dataset,
        "run_timestamp": _format_timestamp(started),
        "raw_rows": counts.raw_rows,
        "raw_columns": [old for old, new in name_pairs if new not in position_columns],
        "dropped_rows_missing_required_values": counts.invalid_rows,
        "dropped_duplicate_rows": counts.duplicate_rows,
        "clean_rows": result.row_count,
        "missing_on_input": counts.missing_on_input,
        "raw_path": raw_path,
        "rules_path": rules.source,
        "clean_path": result.path,
        "notes": [f"Renamed columns: {', '.join(renames) or 'none'}"],
    }
    log.info("cleaned %s", audit_record)
    audit_file = f"audit/{rules.dataset}-{started:%Y%m%dT%H%M%S%f}.json"
    files.write_text(lake.spark, lake.path(audit_file), json.dumps(audit_record) + "\n")
    return result


def clean_csv(
    lake: Lake,
    path: str,
    rules: CleaningRules,
    splittable: bool = False,
    **options: Any,
) -> Stored:
    """Run ``write_clean_layer`` on a CSV file or directory. Each file must have a header row."""
    raw_df = csv.read_raw_csv(lake.spark, path, splittable)
    return write_clean_layer(lake, raw_df, rules, raw_path=path, **options)


def clean_table(
    lake: Lake,
    data_dir: str,
    rules: CleaningRules,
    splittable: bool = False,
    **options: Any,
) -> Stored:
    """Run ``write_clean_layer`` with line numbering on a raw dataset in ``data_dir``.

    Reads the first source that exists: ``<dataset>_raw.parquet``, ``<dataset>_raw.csv``, or the
    ``raw/<dataset>`` layer written by an ingest job.
    """
    spark = lake.spark
    options = {"numbered": True, **options}
    path = table_path(data_dir, f"{rules.dataset}_raw")
    csv_path = files.join(data_dir, f"{rules.dataset}_raw.csv")
    if files.exists(spark, path):
        raw_df = read_raw(spark, data_dir, rules)
    elif files.exists(spark, csv_path):
        return clean_csv(lake, csv_path, rules, splittable, **options)
    else:
        source_lake = Lake(spark, data_dir)
        layer = f"raw/{rules.dataset}"
        raw_df = source_lake.read_layer(layer)
        path = source_lake.path(layer)
    return write_clean_layer(lake, raw_df, rules, raw_path=path, **options)


def audit_table(lake: Lake) -> DataFrame:
    """Read the audit records of all cleaning runs that wrote to this lake."""
    return lake.spark.read.schema(schemas.to_ddl(AUDIT_SCHEMA)).json(lake.path("audit"))


@dataclass(frozen=True)
class CleaningRun:
    """Options for cleaning one of the three datasets.

    ``strict`` fails on a missing required value. ``rule_file`` is a JSON file that overrides the
    packaged rules. Set ``splittable`` only if no field in the CSV input contains a line break.
    """

    strict: bool = False
    rule_file: str | None = None
    splittable: bool = False

    def apply(self, lake: Lake, data_dir: str, rules: CleaningRules) -> DataFrame:
        """Clean the dataset named by ``rules`` and return the written rows."""
        if self.rule_file:
            custom_rules = CleaningRules.from_file(lake.spark, self.rule_file)
            rules = replace(custom_rules, dataset=rules.dataset)
        return clean_table(
            lake, data_dir, rules, self.splittable, strict=self.strict
        ).rows


def clean_scoreboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: CleaningRun = CleaningRun(),
) -> DataFrame:
    """Write and return the clean scoreboard: one valid, typed row for each game and team."""
    return run.apply(Lake.at(spark, out_dir), data_dir, datasets.SCOREBOARD)


def clean_teams(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: CleaningRun = CleaningRun(),
) -> DataFrame:
    """Write and return the clean team table: the first row with a name for each team id."""
    return run.apply(Lake.at(spark, out_dir), data_dir, datasets.TEAMS)


def clean_venues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: CleaningRun = CleaningRun(),
) -> DataFrame:
    """Write and return the clean venue table: the first row with a name for each venue id."""
    return run.apply(Lake.at(spark, out_dir), data_dir, datasets.VENUES)


def clean_with_rule_file(
    spark: SparkSession,
    data_dir: str,
    csv_name: str,
    rule_file: str,
    out_dir: str | None = None,
    strict: bool = False,
    splittable: bool = False,
) -> DataFrame:
    """Clean a CSV file or directory in ``data_dir`` using rules loaded from a JSON file."""
    path = files.join(data_dir, csv_name)
    rules = CleaningRules.from_file(spark, rule_file)
    return clean_csv(
        Lake.at(spark, out_dir), path, rules, splittable, strict=strict
    ).rows


def cleaning_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean all three datasets and return the audited raw, dropped and clean row counts of each."""
    lake = Lake.at(spark, out_dir)
    started = datetime.now(UTC)
    jobs = [
        partial(clean_table, lake, data_dir, rules, started=started)
        for rules in datasets.ALL
    ]
    run_concurrently(spark, *jobs)
    audit_df = audit_table(lake).filter(
        F.col("run_timestamp") == _format_timestamp(started)
    )
    return audit_df.drop(
        "missing_on_input", "raw_path", "rules_path", "clean_path", "notes"
    )


def _with_line_numbers(df: DataFrame, order_columns: list[str]) -> DataFrame:
    """Replace ``order_columns`` with a leading, 1-based line_no column."""
    # CSV row positions are regenerated on every scan, so materialize them to keep them stable.
    stable_df = stage(df, "lines") if csv.INPUT_ORDER in order_columns else df
    numbered_df = number_rows(stable_df, [], order_columns, "line_no")
    return numbered_df.select(
        "line_no", *[exact_column(c) for c in df.columns if c not in order_columns]
    )


def _format_timestamp(timestamp: datetime) -> str:
    return f"{timestamp.astimezone(UTC):%Y-%m-%dT%H:%M:%S.%fZ}"
