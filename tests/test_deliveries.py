"""Compare CSV delivery jobs with a reference implementation built on Python's csv module."""

import csv
import io
import math
import re
from datetime import UTC, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from scorelake import schemas
from scorelake.functions.csv_text import csv_fields, csv_records
from scorelake.functions.parsing import MISSING_TOKENS
from scorelake.operators.rules import CleaningRules
from scorelake.plans import deliveries
from tests.compare import read_records, read_report, collect_sorted_rows
from tests.made_up import RULE_LISTS, create_df

NUMBER_PATTERN = re.compile(
    r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", re.ASCII | re.IGNORECASE
)
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?", re.ASCII
)


class DeliveredFile:
    """Pure-Python reference parser that processes a delivered CSV file record by record."""

    def __init__(self, row: dict, rules: dict):
        self.file_id = row["file_id"]
        self.dataset = row["dataset"]
        reader = csv.reader(io.StringIO(row["content"] or "", newline=""))
        self.header, *records = [line for line in reader if line] or [[]]
        self.names = [re.sub(r"\s+", "_", name.strip().lower()) for name in self.header]
        self.readable = 0 < len(self.names) == len(set(self.names))
        self.records = [
            {
                name: text
                for name, text in zip(self.names, record)
                if text not in MISSING_TOKENS
            }
            for record in records
        ]
        self.rules = {
            name: rules.get(self.dataset, {}).get(name) or [] for name in RULE_LISTS
        }
        required = dict.fromkeys(self.rules["required_columns"])
        self.missing_columns = [
            name for name in required if name not in [None, *self.names]
        ]

    def listed(self, rule: str) -> list[str]:
        return [name for name in self.rules[rule] if name in self.names]

    def typed(self, record: dict, name: str) -> object:
        text = record.get(name, "")
        if name in self.rules["date_columns"]:
            try:
                timestamp = datetime.fromisoformat(
                    text if TIMESTAMP_PATTERN.fullmatch(text) else ""
                )
            except ValueError:
                return None
            return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
        if name in self.rules["integer_columns"]:
            is_integer = (
                NUMBER_PATTERN.fullmatch(text) and Fraction(text).denominator == 1
            )
            return (
                Fraction(text)
                if is_integer and -(2**63) <= Fraction(text) < 2**63
                else None
            )
        if name in self.rules["numeric_columns"]:
            return (
                float(text)
                if NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
                else None
            )
        return record.get(name)

    def cleaning_outcome(self) -> tuple:
        non_nullable = self.listed("non_nullable")
        keys = self.listed("dedupe_subset")
        row_count = len(self.records)
        if not self.readable:
            return "unreadable", None, None, None, None
        if self.missing_columns:
            return "missing_columns", row_count, None, None, None
        if any(name not in record for record in self.records for name in non_nullable):
            return "null_values", row_count, None, None, None
        valid = [
            r
            for r in self.records
            if None not in [self.typed(r, name) for name in non_nullable]
        ]
        deduped = (
            {tuple(self.typed(r, name) for name in keys) for r in valid}
            if keys
            else valid
        )
        return (
            "ok",
            row_count,
            row_count - len(valid),
            len(valid) - len(deduped),
            len(deduped),
        )


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(data_dir) -> list[DeliveredFile]:
    rules = {row["dataset"]: row for row in read_records(data_dir, "cleaning_rules")}
    rows = sorted(read_records(data_dir, "csv_files"), key=lambda row: row["file_id"])
    return [DeliveredFile(row, rules) for row in rows]


def test_standardize_columns(spark, data_dir, files):
    assert collect_sorted_rows(deliveries.standardize_columns(spark, data_dir)) == [
        (file.file_id, index, file.header[index], name, file.names.count(name) > 1)
        for file in files
        for index, name in enumerate(file.names)
    ]


def test_check_required_columns(spark, data_dir, files):
    def build_expected_row(file: DeliveredFile) -> tuple:
        passed = bool(file.records) and not file.missing_columns
        return (
            file.file_id,
            file.dataset,
            file.missing_columns,
            not file.records,
            passed,
        )

    assert collect_sorted_rows(
        deliveries.check_required_columns(spark, data_dir)
    ) == list(map(build_expected_row, files))


def test_csv_scan_union(spark, data_dir, files, lake):
    scoreboard_files = [file for file in files if file.dataset == "scoreboard"]
    assert collect_sorted_rows(
        deliveries.csv_scan_union(spark, data_dir, lake.root)
    ) == [
        (file.file_id, record_no, *map(record.get, schemas.SCOREBOARD))
        for file in scoreboard_files
        if file.readable
        for record_no, record in enumerate(file.records, start=1)
    ]
    unreadable_count = sum(not file.readable for file in scoreboard_files)
    assert read_report(lake, "scan_files") == {"unreadable_files": unreadable_count}


def test_clean_files_by_rules(spark, data_dir, files, as_on_a_cluster):
    expected = [
        (file.file_id, file.dataset, *file.cleaning_outcome()) for file in files
    ]
    assert len({row[2] for row in expected}) == 4
    assert (
        collect_sorted_rows(deliveries.clean_files_by_rules(spark, data_dir))
        == expected
    )


def test_writes_only_valid_files_and_preserves_columns_without_rules(spark, lake):
    rules = [
        {"dataset": "d", **dict.fromkeys(RULE_LISTS, ["id"]), "date_columns": ["day"]}
    ]
    contents = ["ID,Day,Note\n7.0,2023-09-08, a \n7,,again\nx,,\n", "id\n1\nNA\n"]
    files_df = create_df(
        spark, "csv_files", [{"dataset": "d", "content": text} for text in contents]
    )
    metrics_df = deliveries.clean_files(
        lake, files_df, create_df(spark, "cleaning_rules", rules)
    )
    assert collect_sorted_rows(metrics_df, "outcome", "renamed_columns") == [
        ("null_values", []),
        ("ok", ["ID -> id", "Day -> day", "Note -> note"]),
    ]
    (row,) = spark.read.parquet(lake.path("clean/files/dataset=d")).collect()
    assert row["values"] == {
        "id": "7",
        "day": "2023-09-08T00:00:00.000000Z",
        "note": " a ",
    }
    typed_df = deliveries.read_clean_files(
        lake, CleaningRules(**rules[0]), ["id", "note", "absent"]
    )
    assert collect_sorted_rows(typed_df) == [(1, 1, 7, " a ", None)]


def test_parses_stray_quotes_and_very_long_fields(spark):
    # Synthetic CSV input that is deliberately malformed.
    long_field = 'ab"",\n' * 20_000
    contents = [
        'a"b,c\nd,e"\n',
        '"a"b,c\n',
        'a,"never closed\nb',
        '"",\\",\n""',
        f'"{long_field}",z',
    ]
    parsed_records = F.transform(
        csv_records(F.col("content")), lambda record: csv_fields(record)
    )
    parsed_df = create_df(
        spark, "csv_files", [{"content": text} for text in contents]
    ).withColumn("x", parsed_records)
    expected = [list(csv.reader(io.StringIO(text, newline=""))) for text in contents]
    assert [
        fields for _, fields in collect_sorted_rows(parsed_df, "file_id", "x")
    ] == expected
