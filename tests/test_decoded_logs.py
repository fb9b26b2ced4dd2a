"""Tests for response log decoding and storage optimizations, using synthetic bodies."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scorelake.feeds import responses
from scorelake.functions.documents import leaf_as_string
from scorelake.plans.ingest import decoded_once
from tests.compare import collect_sorted_rows
from tests.made_up import create_df

FIELDS = "id string, sides array<struct<score string>>"

VALUES = (
    *"0 -0 7 -7 007 21.0 21.50 2.1e1 1E2 1e999 -0.0 1. - true false truer null [] {} [5]".split(),
    *r'"7" "" "[]" "{}" "#1" "~" "[" "\n" "a\"[" "1e3" "2024-09-01" {"#":"end"}'.split(),
    "9" * 18,
    "9" * 40,
    '1},{"#":"end"',
)


def create_response_log_df(spark, bodies):
    return create_df(
        spark, "team_responses", [{"status": 200, "body": body} for body in bodies]
    )


def test_rewrites_only_bodies_that_need_markers(spark):
    decoded_df = decoded_once(
        create_response_log_df(spark, ['{"id": 21}', '{"id": 21.50}', '{"id": "[]"}']),
        FIELDS,
    )
    assert collect_sorted_rows(decoded_df, "response_id", "doc.id") == [
        (1, "21"),
        (2, "#21.50"),
        (3, "~[]"),
    ]


def test_skipping_markers_preserves_values_and_failure_reasons(spark):
    templates = [
        '{"id":%s}',
        '{"sides":%s,"id":1}',
        '{"sides":[%s]}',
        '{"sides":[{"score": %s }]}',
    ]
    log_df = create_response_log_df(
        spark,
        [
            template % value
            for template in [*templates, "%s", "{} %s"]
            for value in VALUES
        ],
    )
    scores = F.transform("doc.sides", lambda side: leaf_as_string(side["score"]))
    columns = ("response_id", "failure", leaf_as_string(F.col("doc.id")), scores)
    expected = collect_sorted_rows(responses.decode(log_df, FIELDS), *columns)
    assert collect_sorted_rows(decoded_once(log_df, FIELDS), *columns) == expected


def test_dictionary_encodes_only_low_cardinality_columns(spark, lake):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "string(id % 50) AS few", "md5(string(id % 5000)) AS many"
    )
    (file,) = Path(lake.write_table("names", df).path).glob("*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(index).has_dictionary_page for index in (0, 1)] == [
        True,
        False,
    ]
