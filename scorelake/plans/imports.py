"""Import externally produced CSV exports of the wide table.

Exports vary in column order, naming and count, and any value may be missing or malformed.
Such records are never dropped: values that cannot be parsed become null.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake import datasets, schemas
from scorelake.operators import checks, cleaning
from scorelake.operators.joins import lookup_join
from scorelake.operators.timeline import Timeline, number_rows
from scorelake.plans import deliveries
from scorelake.sources import csv, inputs
from scorelake.sources.lake import Lake
from scorelake.sources.scratch import stage

log = logging.getLogger(__name__)

EXPORTS_TABLE = "unified_exports"


class LoadedExports(NamedTuple):
    """Typed rows with file_id and record_no, and the columns missing from every readable file."""

    rows: DataFrame
    absent_columns: list[str]


@dataclass(frozen=True)
class ExportSource:
    """The location of the exports: the ``unified_exports`` table, or a CSV file or directory.

    By default, a single task holds an entire file in memory while splitting it into records. Set
    ``splittable`` for files too large for that. It assumes that all files share the same header
    and have no multiline fields.
    """

    csv_path: str | None = None
    splittable: bool = False

    def load(self, lake: Lake, data_dir: str, columns: Sequence[str]) -> LoadedExports:
        """Load all records and cast ``columns``. Report unreadable and incomplete files."""
        if self.csv_path and self.splittable:
            raw_df, missing_cols = _read_splittable_csv(lake, self.csv_path)
        else:
            files = self._contents(lake.spark, data_dir)
            missing_cols = _report_headers(lake, files)
            raw_df = deliveries.union_files_by_name(files, columns, spread=True)
        raw_df = raw_df.select("file_id", "record_no", *columns)
        return LoadedExports(
            cleaning.coerce_types(raw_df, datasets.TEAM_GAMES), missing_cols
        )

    def _contents(self, spark: SparkSession, data_dir: str) -> DataFrame:
        if not self.csv_path:
            return inputs.read_table(spark, data_dir, EXPORTS_TABLE)
        files = inputs.load(spark.read.format("binaryFile"), self.csv_path)
        content = F.regexp_replace(F.col("content").cast("string"), "^\ufeff", "")
        return _with_file_ids(files.select("path", content.alias("content")), ["path"])


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Convert the per-file record_no to a global row_no. ``df`` should be materialized."""
    counts = stage(df.groupBy(F.lit(0).alias("all"), "file_id").count(), "file_sizes")
    cumulative = Timeline.of(counts, ["all"], ["file_id"]).running(
        counts, end=(F.sum, F.col("count"))
    )
    offsets = stage(
        cumulative.select("file_id", (F.col("end") - F.col("count")).alias("start")),
        "starts",
    )
    with_offsets = lookup_join(df, offsets, ["file_id"], spread_by=["record_no"])
    row_no = (F.col("start") + F.col("record_no")).alias("row_no")
    return with_offsets.select(row_no, "file_id", *schemas.WIDE)


def import_unified(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exports: ExportSource = ExportSource(),
) -> DataFrame:
    """Load CSV exports as the wide table in ``out_dir``, for use by the quality gate and reports.

    Rows are numbered by file, then by position within the file.
    """
    lake = Lake.at(spark, out_dir)
    typed_df = stage(exports.load(lake, data_dir, list(schemas.WIDE)).rows, "imported")
    return (
        datasets.get_games_table(spark, lake.root)
        .replace(with_row_numbers(typed_df))
        .rows
    )


def _report_headers(lake: Lake, files: DataFrame) -> list[str]:
    """Write a per-file header report and return the columns missing from every readable file."""
    is_readable = F.col("readable")
    missing_cols = F.col("absent_columns")
    missing_expr = F.array_except(F.lit(list(schemas.WIDE)), "names").alias(
        "absent_columns"
    )
    headers = deliveries.with_header(files).select(
        "file_id", "file_name", "readable", missing_expr
    )
    result = lake.write_table(
        "reports/import_files",
        headers,
        F.count_if(~is_readable).alias("unreadable_files"),
        F.count_if(is_readable & (F.size(missing_cols) > 0)).alias("incomplete_files"),
        *[
            F.bool_or(is_readable & ~F.array_contains(missing_cols, c)).alias(c)
            for c in schemas.WIDE
        ],
    )
    counts = {
        name: result.measures[name] for name in ("unreadable_files", "incomplete_files")
    }
    if any(counts.values()):
        message = "%d files are unreadable and %d lack columns; see %s"
        log.warning(message, *counts.values(), result.path)
    lake.report("import_unified", files=result.row_count, **counts)
    return [name for name in schemas.WIDE if not result.measures[name]]


def _read_splittable_csv(lake: Lake, path: str) -> tuple[DataFrame, list[str]]:
    raw_df = cleaning.standardize_names(
        csv.read_raw_csv(lake.spark, path, splittable=True)
    )
    if missing_cols := checks.absent_columns(raw_df, schemas.WIDE):
        log.warning(
            "The files at %s lack the columns: %s", path, ", ".join(missing_cols)
        )
    lake.report("import_unified", absent_columns=missing_cols)
    raw_df = raw_df.withColumns(
        {name: F.lit(None).cast("string") for name in missing_cols}
    )
    position = F.col(csv.INPUT_ORDER)
    lines = stage(
        raw_df.select(position["file_path"].alias("path"), position, *schemas.WIDE),
        "lines",
    )
    numbered = stage(
        number_rows(lines, ["path"], [csv.INPUT_ORDER], "record_no"), "lines"
    )
    records = _with_file_ids(numbered, ["record_no"])
    return records.select("file_id", "record_no", *schemas.WIDE), missing_cols


def _with_file_ids(df: DataFrame, salt_cols: list[str]) -> DataFrame:
    """Rename ``path`` to file_name and add a sequential, 1-based file_id in path order."""
    paths = stage(df.select("path").distinct(), "paths")
    file_ids = stage(number_rows(paths, [], ["path"], "file_id"), "file_ids")
    joined = lookup_join(df, file_ids, ["path"], spread_by=salt_cols)
    return joined.withColumnRenamed("path", "file_name")
