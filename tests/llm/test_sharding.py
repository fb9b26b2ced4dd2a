"""Tests for Hilbert curve indexing and sharding."""

import random
import zlib
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from scorelake.llm.hilbert import hilbert_index
from scorelake.llm.sharding import HilbertSharding
from tests.compare import assert_same_rows, collect_sorted_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, size string, shard string"
)


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    texts = ["é" * rng.randrange(200) for _ in range(400)] + ["copy"] * 200 + [None, ""]
    langs = ["en", "en", "de", None]
    sources = ["hot"] * 9 + [*"abcdefgh", None]
    rows = [
        (doc_id, text, rng.choice(langs), rng.choice(sources))
        for doc_id, text in enumerate(texts)
    ]
    return [
        (*row, "extra", "extra") for row in [*rows, rows[0], (None,) * 4, (None,) * 4]
    ]


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    grid_df = spark.createDataFrame(list(product(range(1 << bits), repeat=dimensions)))
    indexed_cells = collect_sorted_rows(
        grid_df.select(hilbert_index(list(map(F.col, grid_df.columns)), bits), "*")
    )
    assert [index for index, *_ in indexed_cells] == list(range(1 << bits * dimensions))
    for (_, *cell), (_, *next_cell) in pairwise(indexed_cells):
        assert sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1


@pytest.mark.parametrize("law", ["rows", "bytes"])
def test_shards_are_balanced_contiguous_curve_ranges(spark, law):
    rows = make_edge_case_rows()
    assignments = HilbertSharding(7, law=law).assign(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    )
    assignments = assignments.orderBy("shard", "slot").collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    assert Counter(tuple(row)[:3] for row in assignments) == Counter(
        (doc_id, len(content) + 8, zlib.crc32(content))
        for doc_id, content in encoded_docs
    )
    assert all(
        row["curve_index"] <= next_row["curve_index"]
        for row, next_row in pairwise(assignments)
    )
    shards = [
        [row for row in assignments if row["shard"] == shard] for shard in range(7)
    ]
    assert all(
        [row["slot"] for row in shard] == list(range(len(shard))) for shard in shards
    )
    if law == "rows":
        assert sorted(map(len, shards)) == [86] * 4 + [87] * 3
    else:
        sizes = [sum(row["size"] for row in shard) for shard in shards]
        assert all(abs(size - sum(sizes) / 7) <= 406 for size in sizes)


def test_writes_every_row_exactly_once(spark, tmp_path):
    docs_df = spark.createDataFrame(
        [*make_edge_case_rows(), (900, "long " * 500_000, *"abcd")], DOCUMENT_SCHEMA
    )
    manifest_df = HilbertSharding(5).write(docs_df, str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.drop("shard", "slot"), docs_df.drop("shard"))
    assert manifest_df.agg(F.sum("rows")).first()[0] == docs_df.count()


def test_min_max_stats_allow_file_skipping_on_either_dimension(spark, tmp_path):
    docs_df = spark.range(4096).selectExpr(
        "id AS doc_id", "'' AS text", "id % 64 AS x", "id DIV 64 y"
    )
    manifest_df = HilbertSharding(16, ["x", "y"], bits=6).write(docs_df, str(tmp_path))
    assert manifest_df.count() == 16
    assert manifest_df.filter("20 BETWEEN min_x AND max_x").count() == 4
    assert manifest_df.filter("50 BETWEEN min_y AND max_y").count() == 4


def test_handles_empty_input(spark):
    assert (
        HilbertSharding(3).assign(spark.createDataFrame([], DOCUMENT_SCHEMA)).isEmpty()
    )
