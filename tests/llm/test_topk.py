"""Tests for exact top-k search against a brute-force reference implementation."""

import random
from operator import mul

import pytest
from pyspark.sql import functions as F

from scorelake.llm.topk import TopKSearch, quantise
from tests.compare import collect_sorted_rows


def create_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(
        list(rows), "vec_id bigint, vector array<bigint>"
    )
    return vectors_df.selectExpr(
        "*", "'extra' AS score", "'extra' AS query_id", "'extra' AS list"
    )


def brute_force_top_k(queries: list, rows: list, search: TopKSearch) -> list[tuple]:
    result = []
    for query_id, query in queries:
        scored = [(-sum(map(mul, query, vector)), vec_id) for vec_id, vector in rows]
        candidates = sorted(
            pair for pair in scored if not (search.skip_own and pair[1] == query_id)
        )
        ranked = enumerate(candidates[: search.k], start=1)
        result += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in ranked
        ]
    return result


@pytest.mark.parametrize(
    "search, spread",
    [
        (TopKSearch(5), 100),
        (TopKSearch(4, lists=3, queries_per_block=20, rows_per_block=70), 1),
        (TopKSearch(2, skip_own=False, rows_per_block=200), 500_000_000),
    ],
    ids=["plain", "ties", "beyond_doubles"],
)
def test_matches_brute_force(spark, search, spread):
    rng = random.Random(spread)
    vectors = [[rng.randint(-spread, spread) for _ in range(7)] for _ in range(400)]
    vectors += [vectors[0]] * 200 + [[0] * 7, [], [spread, -spread]] * 5
    rng.shuffle(vectors)
    rows = list(enumerate(vectors))
    queries = [row for row in rows if row[0] % 7 == 0 or not any(row[1])]
    ignored_rows = [(700, None), (701, [1, None]), (None, [spread] * 7), rows[7]]
    result_df = search.search(
        create_vectors_df(spark, queries + ignored_rows),
        create_vectors_df(spark, rows + ignored_rows),
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, rows, search)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_rows(spark, count):
    rows = [(n, [n - 1, 2]) for n in range(count)]
    result_df = TopKSearch(5).search(
        create_vectors_df(spark, rows), create_vectors_df(spark, rows)
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        rows, rows, TopKSearch(5)
    )


def test_int64_score_overflow_raises_except_for_self_match(spark):
    rows = [(1, [1 << 40, 1]), (2, [3, 1]), (3, [-2, 1])]
    search = TopKSearch(2)
    queries_df = create_vectors_df(spark, rows[:1])
    assert collect_sorted_rows(
        search.search(queries_df, create_vectors_df(spark, rows))
    ) == brute_force_top_k(rows[:1], rows, search)
    with pytest.raises(Exception, match="does not fit 64 bits"):
        search.search(
            queries_df, create_vectors_df(spark, [*rows, (4, [1 << 30, 0])])
        ).collect()


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.0039],
        [float("nan")],
        [1.0, float("-inf")],
        [None],
        None,
    ]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<float>"
    )
    actual = [
        row[0] for row in vectors_df.select(quantise(F.col("vector"), 256)).collect()
    ]
    assert actual == [[128, -1, 0], None, None, None, None]
