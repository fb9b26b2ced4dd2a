"""Test the generic operators against equivalents that do not handle data skew."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scorelake.errors import ConvergenceError
from scorelake.operators.batches import (
    build_key_range_filter,
    split_by_arrival,
    union_by_name,
)
from scorelake.operators.components import connected_components
from scorelake.operators.fixed_point import solve
from scorelake.operators.histogram import histogram
from scorelake.operators.joins import find_hot_keys, lookup_join
from scorelake.operators.timeline import Timeline, number_rows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.large_tables import settings


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third with key 0 and a sixth with a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(30_000).selectExpr(
        key_expr, "id", "pmod(hash(id), 100) AS value"
    )


@pytest.fixture
def largest_task_share(spark):
    """Yield a function that measures the fraction of rows in a DataFrame's largest partition."""

    def measure(df) -> float:
        partition_ids = (
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        )
        return max(Counter(partition_ids).values()) / len(partition_ids)

    spark.conf.set("spark.sql.adaptive.enabled", False)
    spark.conf.set("spark.sql.shuffle.partitions", 32)
    yield measure
    spark.conf.set("spark.sql.adaptive.enabled", True)
    spark.conf.set("spark.sql.shuffle.partitions", 8)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_on_a_cluster, how):
    lookup_df = spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS label")
    salted_df = lookup_join(skewed, lookup_df, ["key"], spread_by=["id"], how=how)
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


def test_salted_join_balances_partitions(
    spark, skewed, as_on_a_cluster, largest_task_share
):
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS label")
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 0.33
    assert (
        largest_task_share(lookup_join(skewed, lookup_df, ["key"], spread_by=["id"]))
        < 0.1
    )


def test_timeline_balances_partitions(skewed, largest_task_share):
    assert largest_task_share(number_rows(skewed, ["key"], ["id"], "nth")) < 0.1


def test_row_numbers_are_global_without_partition_keys(skewed):
    assert number_rows(skewed, [], ["id"], "nth").filter("nth <> id + 1").isEmpty()


@pytest.mark.parametrize(
    "kept", [1.0, 0.01], ids=["full segments", "short and empty segments"]
)
def test_timeline_matches_standard_window(skewed, kept):
    def build_lookback_columns(window):
        return {
            "mean": F.avg("value").over(window.rowsBetween(-4, -1)),
            "lag": F.lag("id", 4).over(window),
        }

    timeline = Timeline.of(skewed, ["key"], ["id"], segments=200)
    assert len(timeline.cuts) > 50
    df = skewed.filter(F.col("value") < 100 * kept)
    key_window = Window.partitionBy("key").orderBy("id")
    assert_same_rows(
        timeline.look_back(df, 4, build_lookback_columns),
        df.withColumns(build_lookback_columns(key_window)),
    )

    sparse_id = F.when(F.col("id") % 701 == 0, F.col("id"))
    running_df = timeline.running(
        df, total=(F.sum, F.col("id")), latest=(F.max, sparse_id)
    )
    expected_columns = {
        "total": F.sum("id").over(key_window),
        "latest": F.max(sparse_id).over(key_window),
    }
    assert_same_rows(running_df, df.withColumns(expected_columns))


def test_histogram_edges(spark):
    groups = {
        "spread": [24, 10, 17, 17, 30, 0, 3, 6],
        "constant": [7, 7],
        "unknown": [None],
        "extreme": [-(2**63), 0, 2**63 - 1],
    }
    rows = [
        (name, *pair)
        for name, values in groups.items()
        for pair in Counter(values).items()
    ]
    counts_df = spark.createDataFrame(
        rows, "name string, score bigint, row_count bigint"
    )
    bins = {name: [] for name in groups}
    for name, *bin_fields in collect_sorted_rows(
        histogram(counts_df, "score", 15, by=["name"])
    ):
        bins[name].append(bin_fields)

    def get_nonempty_bins(name: str) -> dict[int, int]:
        return {bin_index: count for bin_index, _, _, count in bins[name] if count}

    assert {
        name: len(group_bins) for name, group_bins in bins.items()
    } == dict.fromkeys(groups, 15)
    assert get_nonempty_bins("spread") == {0: 1, 1: 1, 3: 1, 5: 1, 8: 2, 12: 1, 14: 1}
    assert (
        get_nonempty_bins("constant"),
        bins["constant"][0][1],
        bins["constant"][14][2],
    ) == ({7: 2}, 6.5, 7.5)
    assert (
        get_nonempty_bins("unknown"),
        bins["unknown"][0][1],
        bins["unknown"][14][2],
    ) == ({}, 0, 1)
    assert get_nonempty_bins("extreme") == {0: 1, 7: 1, 14: 1}


def test_connected_components_of_long_chain_star_and_self_loop(spark, as_on_a_cluster):
    chain = Random(0).sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, 1050) for leaf in range(1000, 1100)],
        (2**40, 2**40),
    ]
    edges_df = spark.createDataFrame(edges * 2, "a bigint, b bigint")
    assert collect_sorted_rows(connected_components(edges_df, "a", "b")) == [
        *[(node, -200, 400) for node in range(-200, 200)],
        *[(node, 1000, 100) for node in range(1000, 1100)],
        (2**40, 2**40, 1),
    ]


def test_fixed_point_iteration_matches_direct_solution(spark):
    size = 12
    ring = [(node, (node + 1) % size, 0.7) for node in range(size)]
    base = [float(node == 0) for node in range(size)]
    nodes_df = spark.createDataFrame(enumerate(base), "node bigint, base double")
    nodes_df = nodes_df.withColumn("scale", F.lit(1.0))
    edges_df = spark.createDataFrame(
        [*ring, (77, 0, 0.1)], "source bigint, target bigint, weight double"
    )

    divergent_edges_df = spark.createDataFrame([(0, 0, 1.0)], edges_df.schema)
    with pytest.raises(ConvergenceError):
        solve(nodes_df, divergent_edges_df, F.lit(1e-4), patience=1)
    solution = solve(nodes_df, edges_df, F.lit(1e-4))
    exact = np.linalg.solve(np.eye(size) - 0.7 * np.roll(np.eye(size), 1, axis=0), base)
    assert [
        value for _, value in collect_sorted_rows(solution.values)
    ] == pytest.approx(exact, abs=1e-4 / 0.3)


def test_batches_contain_every_row_once_in_order(spark):
    ids = [-(2**63), -1, -1, 5, 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in ids], "id bigint")
    batches = [
        collect_sorted_rows(batch_df) for batch_df in split_by_arrival(df, "id", 3)
    ]
    assert batches == [[(ids[0],)], [(-1,), (-1,), (5,)], [(ids[-1],)]]


def test_batches_are_unioned_by_column_name(spark):
    first_df = spark.createDataFrame([(1, "a")], "id int, name string")
    second_df = spark.createDataFrame([(True, 1)], "flag boolean, id int")
    union_df = union_by_name([first_df, first_df.limit(0), second_df, first_df])
    assert collect_sorted_rows(union_df) == [
        (1, None, True),
        (1, "a", None),
        (1, "a", None),
    ]
    with pytest.raises(ValueError):
        union_by_name([])


def test_finds_all_hot_keys_above_average_partition_size(spark):
    df = spark.range(4000).selectExpr("if(id < 3000, id % 300, id) AS key")
    assert find_hot_keys(df, ["key"]) == []
    with settings(spark, {"spark.sql.shuffle.partitions": 500}):
        assert len(find_hot_keys(df, ["key"])) == 300


def test_key_range_filter_covers_batch_keys_and_skips_large_gaps(spark):
    keys = [-(2**63), *range(0, 900, 3), 2**62, None]
    batch_df = spark.createDataFrame([(key,) for key in keys], "id bigint")
    assert (
        batch_df.filter(build_key_range_filter(batch_df, "id")).count() == len(keys) - 1
    )
    narrow_range_df = batch_df.filter("id BETWEEN 0 AND 900").union(
        spark.range(90_000, 90_001)
    )
    assert (
        301
        <= spark.range(100_000)
        .filter(build_key_range_filter(narrow_range_df, "id"))
        .count()
        < 900
    )
    assert batch_df.filter(build_key_range_filter(batch_df.limit(0), "id")).isEmpty()
