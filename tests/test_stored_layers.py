"""Tests for how often individual jobs scan their upstream layers. All rows are synthetic."""

from pathlib import Path

from pyspark.sql import functions as F

from scorelake.operators import joins
from scorelake.plans import clean, unify
from scorelake.sources import csv
from tests.compare import collect_sorted_rows
from tests.work_done import work_done

RAW_TEAMS_SCHEMA = "response_id bigint, entry_pos int, team_id string, team_name string"


def test_assigns_line_numbers_without_copying_raw_layer(spark, lake):
    raw_df = spark.range(5000).selectExpr(
        "if(id < 1000, 0, id DIV 10) AS response_id",
        "int(id) AS entry_pos",
        "string(id) AS team_id",
        "'Owls' AS team_name",
    )
    lake.write_layer(
        "raw/teams", raw_df.repartition(3).sortWithinPartitions(F.hash("team_id"))
    )
    with work_done(spark) as metrics:
        cleaned_df = clean.clean_teams(spark, lake.root, lake.root)
    assert 5000 <= metrics["rows_read"] <= 3 * 5000
    assert collect_sorted_rows(cleaned_df, "line_no", "team_id") == [
        (n + 1, n) for n in range(5000)
    ]


def test_line_numbering_counts_null_duplicate_and_invalid_rows(spark, lake):
    rows = [
        (10, 0, "7", "Later"),
        (2, 1, "7.0", ' "Owls",\r\n'),
        (2, 1, "7.0", ' "Owls",\r\n'),
        (2, 0, "7", ""),
        (None, None, None, None),
        (None, 3, "8", "No response"),
        (10, None, "9", "No position"),
    ]
    cleaned_rows = [
        (2, 8, "No response"),
        (4, 7, ' "Owls",\r\n'),
        (6, 9, "No position"),
    ]
    for raw_rows, expected in ((rows, cleaned_rows), ([], [])):
        lake.write_layer("raw/teams", spark.createDataFrame(raw_rows, RAW_TEAMS_SCHEMA))
        assert lake.recorded_rows("raw/teams") == len(raw_rows)
        assert (
            collect_sorted_rows(clean.clean_teams(spark, lake.root, lake.root))
            == expected
        )


def test_join_counts_games_only_when_row_count_is_missing(
    spark, lake, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    games_df = spark.range(2000).selectExpr(
        "id game_id", "id % 50 team_id", "id % 49 opponent_id"
    )
    lake.write_layer("clean/scoreboard", games_df)
    lake.write_layer(
        "clean/teams", spark.range(50).selectExpr("id team_id", "hex(id) team_name")
    )
    lake.write_layer("clean/venues", spark.range(1).selectExpr("id venue_id"))
    with work_done(spark) as recorded_metrics:
        recorded_df = unify.unify_layers(lake)
    Path(lake.path("clean/scoreboard/_row_count")).unlink()
    with work_done(spark) as fallback_metrics:
        fallback_df = unify.unify_layers(lake)
    assert (recorded_metrics["rows_read"], fallback_metrics["rows_read"]) == (
        2000,
        4000,
    )
    assert (
        recorded_df.rdd.getNumPartitions() == fallback_df.rdd.getNumPartitions() >= 20
    )


def test_compression_propagates_to_downstream_layers(spark, lake, monkeypatch):
    monkeypatch.setattr(csv, "MAX_PLAIN_SOURCE_BYTES", 10_000)
    df = spark.range(0, 5000, 1, 1).selectExpr("'Owls' AS team_name")
    suffixes = []
    for name in ("raw", "clean", "unified"):
        df = lake.write_layer(name, df).rows
        suffixes += [
            part_file.suffix for part_file in Path(lake.path(name)).glob("part-*")
        ]
    assert suffixes == [".csv", ".gz", ".gz"]
