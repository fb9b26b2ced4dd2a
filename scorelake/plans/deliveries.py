"""Jobs for delivered CSV files, stored one file per row in the ``csv_files`` table.

Each file has its own header and each dataset its own rules. Both are treated as data, so a single
plan handles any number of schemas and datasets. A file is *readable* if it has a header whose
standardized column names are unique.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake import schemas
from scorelake.errors import RuleViolationError
from scorelake.functions.binding import with_computed_columns
from scorelake.functions.csv_text import (
    csv_fields,
    csv_header,
    csv_records,
    has_data_records,
)
from scorelake.functions.names import to_standard_name
from scorelake.functions.parsing import (
    is_missing,
    to_integer,
    to_number,
    to_text,
    to_time,
)
from scorelake.functions.places import utc_time
from scorelake.operators import cleaning
from scorelake.operators.joins import lookup_join
from scorelake.operators.rules import CleaningRules
from scorelake.sources.inputs import read_table
from scorelake.sources.lake import Lake
from scorelake.sources.scratch import stage

# Type casting is the slow part of cleaning, so large files are repartitioned in blocks this size.
RECORDS_PER_BLOCK = 2048

_FILE_COLUMNS = ("file_id", "dataset", "file_name")


def with_header(files_df: DataFrame) -> DataFrame:
    """Add each file's ``header`` fields, their standardized ``names`` and a ``readable`` flag."""
    header_df = with_computed_columns(
        files_df, {"header": csv_header(F.col("content"))}
    )
    names_df = with_computed_columns(
        header_df, {"names": F.transform("header", lambda x: to_standard_name(x))}
    )
    column_count = F.size("names")
    return names_df.withColumn(
        "readable",
        (column_count > 0) & (F.size(F.array_distinct("names")) == column_count),
    )


def with_rules(files_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each file to its dataset's rule lists, with nulls removed; empty if it has no rules."""
    joined_df = lookup_join(files_df, rules_df, ["dataset"], spread_by=["file_id"])
    rule_columns = [name for name in rules_df.columns if name != "dataset"]
    return joined_df.withColumns(
        {name: F.coalesce(F.array_compact(name), F.array()) for name in rule_columns}
    )


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file and header field, with its standardized name and a collision flag."""
    files_df = with_header(read_table(spark, data_dir, "csv_files"))
    standard_name = F.col("names")[F.col("column_pos")]
    exploded_header = F.posexplode("header").alias("column_pos", "raw_name")
    return files_df.select("file_id", "names", exploded_header).select(
        "file_id",
        "column_pos",
        "raw_name",
        standard_name.alias("standard_name"),
        (F.size("names") - F.size(F.array_remove("names", standard_name)) > 1).alias(
            "clashes"
        ),
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing required columns and whether it is empty."""
    rules_df = read_table(spark, data_dir, "cleaning_rules").select(
        "dataset", "required_columns"
    )
    files_df = with_header(
        with_rules(read_table(spark, data_dir, "csv_files"), rules_df)
    )
    return files_df.select(
        "file_id",
        "dataset",
        _missing_columns().alias("missing_columns"),
        (~has_data_records(F.col("content"))).alias("is_empty"),
    ).withColumn("passed", (F.size("missing_columns") == 0) & ~F.col("is_empty"))


def union_files_by_name(
    files_df: DataFrame, columns: Sequence[str], spread: bool = False
) -> DataFrame:
    """Union the records of all readable files as string columns, with file_id and record_no.

    ``columns`` are matched by standardized name. A value is null if the file lacks the column, the
    record is too short or the value is missing. There is no shuffle unless ``spread`` is set, which
    repartitions large files across tasks ahead of expensive downstream work.
    """
    indices = F.array(*[F.array_position("names", name) - 1 for name in columns])
    readable_df = with_header(files_df).filter("readable")
    indexed_df = readable_df.select(
        "file_id", "content", indices.cast("array<int>").alias("places")
    )
    records_df = _explode_data_records(indexed_df, "places")
    records_df = _repartition_by_block(records_df) if spread else records_df
    values = [
        F.get("fields", F.col("places")[position]) for position in range(len(columns))
    ]
    return _with_fields(records_df).select(
        "file_id",
        "record_no",
        *[to_text(value).alias(c) for c, value in zip(columns, values)],
    )


def csv_scan_union(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union all scoreboard files by column name and quarantine the unreadable ones."""
    lake = Lake.at(spark, out_dir)
    files_df = read_table(spark, data_dir, "csv_files").filter(
        F.col("dataset") == "scoreboard"
    )
    unreadable_df = (
        with_header(files_df)
        .filter(~F.col("readable"))
        .select(*_FILE_COLUMNS, "header")
    )
    result = lake.write_table("quarantine/unreadable_files", unreadable_df)
    lake.report("scan_files", unreadable_files=result.row_count)
    return union_files_by_name(files_df, list(schemas.SCOREBOARD))


def record_groups(files_df: DataFrame) -> DataFrame:
    """Deduplicate the records of each readable file, keeping the first record per key.

    ``files_df`` must include the header and rule columns. Schemas vary between files, so ``values``
    maps each standardized column name to its typed value as a canonical string. A file's records
    that are not ``valid`` form one additional group. ``copies`` is the group's record count, and
    ``has_gap`` is true if any of its records is missing a non-nullable value on input.
    """

    def get_column_type(name: Column) -> Column:
        return (
            F.when(F.array_contains("date_columns", name), "time")
            .when(F.array_contains("integer_columns", name), "integer")
            .when(F.array_contains("numeric_columns", name), "number")
        )

    schema_columns = {
        "kinds": F.transform("names", lambda name: get_column_type(name)),
        "checked": _places("non_nullable"),
        "keyed": _places("dedupe_subset"),
    }
    readable_df = files_df.filter("readable").withColumns(schema_columns)
    records_df = _repartition_by_block(
        _explode_data_records(readable_df, "dataset", "names", *schema_columns)
    )
    typed_values = F.transform(
        "kinds",
        lambda column_type, i: _to_canonical_text(F.get("fields", i), column_type),
    )
    has_missing_value = F.exists("checked", lambda i: is_missing(F.get("fields", i)))
    dedupe_key = F.struct(
        F.transform("keyed", lambda i: F.get("typed", i)),
        F.when(F.size("keyed") == 0, F.col("record_no")),
    )
    row = F.struct(
        "record_no", F.map_from_arrays("names", "typed").alias("values"), "checked"
    )
    return (
        with_computed_columns(_with_fields(records_df), {"typed": typed_values})
        .withColumn("valid", ~_has_null(F.col("typed")))
        .groupBy("file_id", "dataset", "valid", F.when(F.col("valid"), dedupe_key))
        .agg(
            F.min_by(row, "record_no").alias("first"),
            F.count("*").alias("copies"),
            F.bool_or(has_missing_value).alias("has_gap"),
        )
        .select("file_id", "dataset", "first.*", "copies", "valid", "has_gap")
    )


def validate_files(files_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Compute each file's ``outcome``, renames and counts from its header and ``record_groups``.

    The outcome is the first match among 'unreadable', 'missing_columns', 'null_values' (a
    non-nullable column is missing a value) and 'ok'. Drop counts are set only for 'ok' files.
    """
    totals_df = groups_df.groupBy("file_id").agg(
        F.sum("copies").alias("records"),
        F.sum(F.when(F.col("valid"), F.col("copies"))).alias("valid"),
        F.count_if("valid").alias("kept"),
        F.bool_or("has_gap").alias("has_gap"),
    )
    outcome = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.size(_missing_columns()) > 0, "missing_columns")
        .when(F.col("has_gap"), "null_values")
        .otherwise("ok")
    )
    renames = F.zip_with(
        "header",
        "names",
        lambda old, new: F.when(old != new, F.concat_ws(" -> ", old, new)),
    )
    raw_count, valid_count, clean_count = (
        F.coalesce(name, F.lit(0)) for name in ("records", "valid", "kept")
    )
    return files_df.join(totals_df, "file_id", "left").select(
        *_FILE_COLUMNS,
        outcome.alias("outcome"),
        F.when(F.col("readable"), raw_count).alias("raw_rows"),
        F.array_compact(renames).alias("renamed_columns"),
        F.when(outcome == "ok", raw_count - valid_count).alias("dropped_missing"),
        F.when(outcome == "ok", valid_count - clean_count).alias("dropped_duplicates"),
        F.when(outcome == "ok", clean_count).alias("clean_rows"),
    )


def clean_files(lake: Lake, files_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Clean all files into ``clean/files``, partitioned by dataset; write and return file metrics.

    A file that fails validation contributes no rows. Each file is split into records only once.
    """
    files_df = with_header(with_rules(files_df, rules_df))
    groups_df = stage(record_groups(files_df), "record_groups")
    metrics_df = stage(validate_files(files_df, groups_df), "file_metrics")
    valid_files_df = metrics_df.filter(F.col("outcome") == "ok").select("file_id")
    clean_df = groups_df.filter("valid").drop("valid", "has_gap")
    clean_df = lookup_join(
        clean_df, valid_files_df, ["file_id"], spread_by=["record_no"], how="semi"
    )
    null_row_count = F.count_if(_has_null(F.map_values("values"))).alias("still_null")
    result = lake.write_table(
        "clean/files", clean_df, null_row_count, partition_by=["dataset"]
    )
    if count := result.measures["still_null"]:
        raise RuleViolationError(
            f"after_cleaning: {count} rows are null in a non-nullable column"
        )
    return lake.write_table("reports/file_metrics", metrics_df).rows


def read_clean_files(
    lake: Lake, rules: CleaningRules, columns: Sequence[str]
) -> DataFrame:
    """Read a dataset's ``clean_files`` output as typed columns, null where a file lacks one."""
    schema = (
        "file_id bigint, record_no bigint, values map<string, string>, dataset string"
    )
    clean_df = lake.read_table("clean/files", schema).filter(
        F.col("dataset") == rules.dataset
    )
    values = [F.col("values")[name].alias(name) for name in columns]
    return cleaning.coerce_types(
        clean_df.select("file_id", "record_no", *values), rules
    )


def clean_files_by_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean each file strictly using its dataset's rules; return its outcome and drop counts."""
    files_df, rules_df = (
        read_table(spark, data_dir, name) for name in ("csv_files", "cleaning_rules")
    )
    return clean_files(Lake.at(spark, out_dir), files_df, rules_df).drop(
        "file_name", "renamed_columns"
    )


def _missing_columns() -> Column:
    return F.array_except("required_columns", "names")


def _places(rule_column: str) -> Column:
    """Return the 0-based header indices of the columns in ``rule_column``, skipping absent ones."""
    indices = F.transform(
        rule_column, lambda name: F.array_position("names", name).cast("int") - 1
    )
    return F.array_remove(indices, -1)


def _has_null(values: Column) -> Column:
    return F.exists("checked", lambda i: F.get(values, i).isNull())


def _explode_data_records(files_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode files into one row per non-header record, with file_id, record_no and record."""
    exploded_records = F.posexplode(csv_records(F.col("content"))).alias(
        "record_no", "record"
    )
    records_df = files_df.select("file_id", *passthrough_columns, exploded_records)
    numbered_df = records_df.withColumn("record_no", F.col("record_no").cast("bigint"))
    return numbered_df.filter(F.col("record_no") > 0)


def _repartition_by_block(records_df: DataFrame) -> DataFrame:
    return records_df.repartition(
        "file_id", F.floor(F.col("record_no") / RECORDS_PER_BLOCK)
    )


def _with_fields(records_df: DataFrame) -> DataFrame:
    return with_computed_columns(records_df, {"fields": csv_fields(F.col("record"))})


def _to_canonical_text(text: Column, column_type: Column) -> Column:
    """Parse ``text`` as ``column_type`` and format it as a canonical string.

    Two strings are equal if and only if their typed values are. Adding 0.0 normalizes -0.0.
    """
    iso_timestamp = F.date_format(
        utc_time(to_time(text)), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
    )
    return (
        F.when(column_type == "integer", to_integer(text).cast("string"))
        .when(column_type == "time", iso_timestamp)
        .when(column_type == "number", (to_number(text) + 0.0).cast("string"))
        .otherwise(to_text(text))
    )
