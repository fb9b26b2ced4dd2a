"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

Each column is split into equal-frequency buckets. A row's bucket IDs identify its grid cell, and
rows are sorted by the cell's Hilbert index. Each shard is a contiguous range of that sort order and
covers a compact region of the grid, so its min/max bounds are tight in every column.

Uses only DataFrame operations, and shuffles the text only when the shards are written.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.concurrency import run_concurrently
from scorelake.functions.names import exact_column
from scorelake.llm.hilbert import hilbert_index
from scorelake.operators.timeline import Timeline
from scorelake.sources import files
from scorelake.sources.scratch import stage

SIZE = "size"
ROW_OVERHEAD_BYTES = 8

# Global sort order. The checksum keeps identical texts adjacent within a cell.
_SORT_COLUMNS = ("curve_index", "text_crc32", "doc_id", "row_hash")


@dataclass(frozen=True)
class HilbertSharding:
    """Assigns each row to one of ``shards`` ranges of the Hilbert curve over ``dimensions``.

    A dimension is a column of any orderable type, or ``size``: the text's UTF-8 byte length plus 8.
    Each is split into ``2 ** bits`` buckets. ``law`` sets the balancing strategy: with "rows", shard
    row counts differ by at most one; with "bytes", shard sizes are within one document of the mean.

    Nulls sort first in each dimension, and null text is treated as empty. A cell or a group of
    identical texts stays together unless it spans a shard boundary, so hot values do not cause skew.
    Ties are broken by doc_id, duplicate rows each get a slot, and empty input produces no rows.
    """

    shards: int
    dimensions: Sequence[str] = ("lang", "source", SIZE)
    law: Literal["rows", "bytes"] = "rows"
    bits: int = 8

    def __post_init__(self) -> None:
        if self.shards < 1 or self.law not in ("rows", "bytes"):
            raise ValueError(
                "It takes at least one shard, and the law 'rows' or 'bytes'."
            )

    def assign(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id, size, text_crc32, curve_index, shard and 0-based shard slot."""
        return self._places(docs).select(
            "doc_id", SIZE, "text_crc32", "curve_index", "shard", "slot"
        )

    def write(self, docs: DataFrame, output_dir: str) -> DataFrame:
        """Write rows, sorted by slot, to new ``<output_dir>/shards/shard=<n>`` directories.

        Existing ``shard`` and ``slot`` columns are replaced. Also writes and returns a manifest
        with each file's path, shard, row count and min/max bounds for every dimension.
        """
        docs = docs.drop("shard", "slot")
        key_columns = ["doc_id", "row_hash"]
        # Duplicate rows are interchangeable, so any numbering of them gives a one-to-one join.
        copy_number = F.row_number().over(
            Window.partitionBy(*key_columns).orderBy("row_hash")
        )
        assignments = self._places(docs).select(
            *key_columns, copy_number.alias("copy"), "shard", "slot"
        )
        row_struct = F.struct(*map(exact_column, docs.columns)).alias("row")
        keyed_df = docs.select("doc_id", self._row_hash(), row_struct).withColumn(
            "copy", copy_number
        )
        join_condition = [
            keyed_df[name].eqNullSafe(assignments[name])
            for name in (*key_columns, "copy")
        ]
        sharded_df = keyed_df.join(assignments, join_condition).select(
            "row.*", "shard", "slot"
        )

        path = files.join(output_dir, "shards")
        sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        )
        sorted_df.write.partitionBy("shard").parquet(path)
        written_df = docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
        bounds = [
            agg_func(value).alias(f"{prefix}_{name}")
            for name, value in zip(self.dimensions, self._values())
            for prefix, agg_func in (("min", F.min), ("max", F.max))
        ]
        manifest = written_df.groupBy(F.input_file_name().alias("path"), "shard")
        manifest = manifest.agg(F.count("*").alias("rows"), *bounds)
        manifest.write.parquet(files.join(output_dir, "manifest"))
        return docs.sparkSession.read.parquet(files.join(output_dir, "manifest"))

    def _values(self) -> list[Column]:
        return [
            _row_size_bytes() if name == SIZE else exact_column(name)
            for name in self.dimensions
        ]

    def _row_hash(self) -> Column:
        return F.xxhash64("text", F.to_json(F.struct(*self._values()))).alias(
            "row_hash"
        )

    def _places(self, docs: DataFrame) -> DataFrame:
        axes = [f"axis_{i}" for i in range(len(self.dimensions))]
        checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias(
            "text_crc32"
        )
        values = [value.alias(axis) for value, axis in zip(self._values(), axes)]
        df = docs.select(
            "doc_id", _row_size_bytes().alias(SIZE), checksum, self._row_hash(), *values
        )
        df = stage(df, "metadata")

        coordinates = run_concurrently(
            df.sparkSession, *[partial(self._quantised, df, axis) for axis in axes]
        )
        df = df.withColumns(dict(zip(axes, coordinates)))
        curve_index = hilbert_index([F.col(axis) for axis in axes], self.bits)
        df = stage(df.withColumn("curve_index", curve_index).drop(*axes), "curve")

        weight = F.col(SIZE) if self.law == "bytes" else F.lit(1).cast("bigint")
        partitioned_df = stage(
            _partition_by_weight(df, _SORT_COLUMNS, weight, self.shards), "runs"
        )
        # One row per shard, so this is small enough to broadcast.
        shard_starts = F.broadcast(
            partitioned_df.groupBy("part").agg(F.min("number").alias("first_number"))
        )
        slot = F.col("number") - F.col("first_number")
        return partitioned_df.join(shard_starts, "part").withColumns(
            {"shard": F.col("part"), "slot": slot}
        )

    def _quantised(self, df: DataFrame, axis: str) -> Column:
        """Return the equal-frequency bucket ID for ``axis``, based on exact value counts."""
        value_counts = stage(df.groupBy(axis).count(), "values")
        bucketed_df = _partition_by_weight(
            value_counts, [axis], F.col("count"), 1 << self.bits
        )
        lower_bounds_df = (
            bucketed_df.groupBy("part").agg(F.min(axis).alias(axis)).dropna()
        )
        buckets = sorted(lower_bounds_df.collect())
        if not buckets:
            return F.lit(0)
        bucket_ids, lower_bounds = (F.lit(list(column)) for column in zip(*buckets))

        def binary_search_step(position: Column, stride: Column) -> Column:
            candidate = position + stride
            return F.when(
                F.get(lower_bounds, candidate - 1) <= F.col(axis), candidate
            ).otherwise(position)

        strides = F.lit([1 << bit for bit in reversed(range(self.bits + 1))])
        return F.coalesce(
            F.get(bucket_ids, F.aggregate(strides, F.lit(0), binary_search_step) - 1),
            F.lit(0),
        )


def _row_size_bytes() -> Column:
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
    )


def _partition_by_weight(
    df: DataFrame, order_by: Sequence[str], weight: Column, num_parts: int
) -> DataFrame:
    """Add a row ``number`` in sort order, and a ``part`` based on the cumulative weight midpoint."""
    (total_weight,) = df.agg(F.sum(weight)).first()
    df = df.withColumns({"all": F.lit(0), "weight": weight})
    running_totals = {
        "reach": (F.sum, F.col("weight")),
        "number": (F.sum, F.lit(1).cast("bigint")),
    }
    df = Timeline.of(df, ["all"], order_by).running(df, **running_totals)
    doubled_midpoint = (2 * F.col("reach") - F.col("weight")).cast("decimal(20, 0)")
    part = F.call_function(
        "div", doubled_midpoint * num_parts, F.lit(2 * (total_weight or 1))
    )
    return df.withColumn("part", part.cast("int")).drop("all", "weight", "reach")
