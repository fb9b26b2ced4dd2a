"""Tests for the shuffle behavior of the streaming wide table, using synthetic rows."""

import re

import pytest
from pyspark.sql import functions as F

from scorelake.operators.dedupe import keep_first
from scorelake.operators.joins import lookup_join
from scorelake.sources.tables import RarelyUpdatedTable
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.large_tables import large_table_paths


def test_read_merges_only_rows_with_updated_keys(spark, tmp_path):
    merge_inputs = []

    def record_and_deduplicate(df):
        merge_inputs.append(df)
        return keep_first(df, ["key"], ["line"])

    table = RarelyUpdatedTable(spark, str(tmp_path), ["key"], record_and_deduplicate)
    for batch in ([(1, 5), (2, 6), (None, 7)], [(2, 1), (3, 8), (None, 9)]):
        table.add_merged(spark.createDataFrame(batch, "key int, line int"))
    expected = [(None, 7), (1, 5), (2, 1), (3, 8)]
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(merge_inputs[-1]) == [
        (None, 7),
        (None, 9),
        (2, 1),
        (2, 6),
    ]
    assert collect_sorted_rows(table.read(up_to=0)) == [(None, 7), (1, 5), (2, 6)]
    with large_table_paths(spark):
        assert collect_sorted_rows(table.read()) == expected


@pytest.mark.parametrize(
    ("team", "shuffles"), [("id % 101", 2), ("if(id % 2 = 0, 0, id % 7)", 3)]
)
def test_deduplication_reuses_join_shuffle(
    spark, as_on_a_cluster, capsys, team, shuffles
):
    games_df = spark.range(2000).selectExpr(
        f"nullif({team}, 3) AS team", "id % 5 AS game", "-id line"
    )
    teams_df = spark.range(50).select(
        F.col("id").alias("team"), F.hex("id").alias("name")
    )
    joined_df = lookup_join(
        games_df, teams_df, ["team"], spread_by=["game"], tasks=4, first_by=["line"]
    )
    joined_df.explain()
    assert (
        len(re.findall("Exchange hashpartitioning", capsys.readouterr().out))
        == shuffles
    )
    deduped_df = keep_first(games_df, ["team", "game"], ["line"])
    assert_same_rows(joined_df, deduped_df.join(teams_df, "team", "left"))
