"""Tests for CSV I/O, stored tables and scratch space. All edge-case strings are synthetic."""

import csv as python_csv
from datetime import timedelta
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from scorelake.errors import MissingTableError, RuleViolationError
from scorelake.sources import csv, files, scratch
from scorelake.sources.inputs import read_table
from scorelake.sources.tables import BatchTable, MergedTable, SnapshotTable
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.large_tables import settings
from tests.made_up import START


def create_failing_df(spark):
    return spark.range(4).filter(
        F.assert_true(F.col("id") < 3, "made-up crash").isNull()
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = Random(0)
    tokens = [
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "é",
        "0",
        "NA",
        "𝔸",
    ]
    tokens += ["\uffff", 'a\uffff"b']
    texts = [
        None,
        *["".join(rng.choices(tokens, k=n % 5)) for n in range(600)],
        "x" * 300_000,
    ]
    rows = [
        (
            n,
            text,
            START + timedelta(microseconds=n),
            n / 7,
            n % 2 == 0,
            rng.choice(texts),
        )
        for n, text in enumerate(texts)
    ]
    schema = (
        "id bigint, text string, at timestamp, share double, even boolean, last string"
    )
    df = spark.createDataFrame([*rows, (-1, None, None, None, None, None)], schema)
    path = tmp_path / "out"
    csv.write_csv(df.limit(1), str(path))
    csv.write_csv(df, str(path))
    assert_same_rows(csv.read_csv(spark, str(path), schema), df)

    python_csv.field_size_limit(1 << 20)
    stdlib_texts = {}
    for part_file in path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            stdlib_texts |= {
                int(row["id"]): row["text"] for row in python_csv.DictReader(csv_file)
            }
    assert stdlib_texts == {-1: "", **{n: text or "" for n, text in enumerate(texts)}}


def test_read_raw_csv_preserves_file_and_line_order(spark, tmp_path):
    (tmp_path / "b.csv").write_bytes(b'Id,Zip\r\n3,"a\nb"\r\n\r\n4\r\n')
    (tmp_path / "a.csv").write_bytes(b"Id,Zip\n2,00460\n1, x \n")
    df = (
        csv.read_raw_csv(spark, str(tmp_path))
        .orderBy(csv.INPUT_ORDER)
        .select("Id", "Zip")
    )
    expected = [("2", "00460"), ("1", " x "), ("3", "a\nb"), ("4", None)]
    assert list(map(tuple, df.collect())) == expected


def test_splittable_csv_preserves_order_across_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n" + "".join(f'"{n}"\n' for n in range(20_000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        df = csv.read_raw_csv(spark, str(tmp_path), splittable=True)
        rows = (
            df.withColumn("task", F.spark_partition_id())
            .orderBy(csv.INPUT_ORDER)
            .collect()
        )
    assert len({row["task"] for row in rows}) >= 4
    assert [int(row["id"]) for row in rows] == list(range(20_000))


def test_splittable_csv_rejects_quoted_newlines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,name\r\n1,5" nail\r\n2,"a,""b"""\r\n3,""\r\n')
    df = csv.read_raw_csv(spark, str(tmp_path), splittable=True)
    assert collect_sorted_rows(df, "id", "name") == [
        ("1", '5" nail'),
        ("2", 'a,"b"'),
        ("3", None),
    ]
    (tmp_path / "b.csv").write_bytes(b'id,name\n"4,","upper ""\nlower"\n')
    with pytest.raises(RuleViolationError, match="b.csv is not splittable"):
        csv.read_raw_csv(spark, str(tmp_path), splittable=True)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(MissingTableError, match="team_games.parquet"):
        read_table(spark, str(tmp_path), "team_games")
    with pytest.raises(MissingTableError):
        SnapshotTable(spark, str(tmp_path)).read()


def test_snapshot_table_reads_only_published_data(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    first_snapshot = table.replace(spark.range(1))
    with pytest.raises(Exception, match="made-up crash"):
        table.replace(create_failing_df(spark))
    table.write_draft(spark.range(5))
    assert collect_sorted_rows(table.read()) == [(0,)]
    table.replace(table.read().union(spark.range(7, 8)))
    assert collect_sorted_rows(table.read()) == [(0,), (7,)]
    assert table.superseded() == [first_snapshot.path]


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.add(spark.range(1), 0)
    table.add(spark.range(9), 0)
    with pytest.raises(Exception, match="made-up crash"):
        table.add(create_failing_df(spark), 1)
    assert collect_sorted_rows(table.read()) == [(0,)]
    table.add(spark.range(5, 6), 1)
    assert collect_sorted_rows(table.read()) == [(0,), (5,)]


def test_compaction_preserves_query_results(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergedTable(spark, str(tmp_path), sum_by_id, compact_every=2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.add(spark.range(batch_id + 1).withColumn("n", F.lit(1)), batch_id)
    for last_id in range(5):
        assert collect_sorted_rows(table.read(up_to=last_id)) == [
            (key, last_id + 1 - key) for key in range(last_id + 1)
        ]
    assert table.read_unmerged().count() == 4 + 5
    all_paths = {str(path) for path in tmp_path.glob("*/0*")}
    active_paths = {
        str(tmp_path / "folded2/00000003"),
        str(tmp_path / "batches/00000004"),
    }
    assert set(table.superseded()) == all_paths - active_paths


def test_stage_writes_to_session_scratch_dir(spark):
    scratch_dir = scratch.shared_folder(spark).removeprefix("file:")
    assert all(
        scratch_dir in path
        for path in scratch.stage(spark.range(3), "ids").inputFiles()
    )


def test_staging_scope_deletes_only_its_own_files(spark):
    def input_files_exist(df) -> bool:
        return all(files.exists(spark, path) for path in df.inputFiles())

    unscoped_df = scratch.stage(spark.range(1), "before")
    with scratch.staging_scope(spark):
        scoped_df = scratch.stage(spark.range(1), "inside")
        assert input_files_exist(scoped_df)
    assert input_files_exist(unscoped_df) and not input_files_exist(scoped_df)


def test_local_scratch_dir_is_ignored_on_cluster(monkeypatch):
    def get_scratch_dir(master: str) -> str:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        conf = {"spark.sql.warehouse.dir": "hdfs:/warehouse"}
        return scratch.shared_folder(SimpleNamespace(sparkContext=context, conf=conf))

    monkeypatch.setenv(scratch.LOCAL_FOLDER_VARIABLE, "/local")
    assert (get_scratch_dir("yarn"), get_scratch_dir("local[2]")) == (
        "hdfs:/warehouse/scratch",
        "/local",
    )
