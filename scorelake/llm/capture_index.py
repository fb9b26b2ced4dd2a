"""A capture index for WARC archives, globally sorted by URL key and then by timestamp.

The index is built with a distributed external merge sort. Each task writes the captures it reads
as sorted runs. Range bounds come from evenly spaced samples of all runs, the runs are split at
those bounds, and each range's segments are merged with a loser tree. A bound may fall within one
URL's captures, so frequently captured URLs are spread across ranges and do not cause skew.
"""

import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from itertools import batched, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm import arrays
from scorelake.llm.loser_tree import merge_runs
from scorelake.llm.tasks import Batches, Columns, map_partitions
from scorelake.llm.warc import CAPTURE_SCHEMA, read_captures, repartition_archives
from scorelake.llm.warc_format import url_key
from scorelake.schemas import to_ddl
from scorelake.session import shuffle_partitions
from scorelake.sources.scratch import stage

# Number of captures a task holds in memory while sorting or merging.
MAX_CAPTURES_IN_MEMORY = 50_000
# Capped because the bounds are broadcast. Ranges keep the size above for up to 50 billion captures.
MAX_RANGES = 1 << 20
_SAMPLES_PER_RANGE = 32

_ENTRY_SCHEMA = {
    "sort_key": "string",
    "url_key": "string",
    "timestamp": "string",
    **CAPTURE_SCHEMA,
}


def build_capture_index(
    archives_df: DataFrame, captures_in_memory: int = MAX_CAPTURES_IN_MEMORY
) -> DataFrame:
    """Build an index with one row per response or revisit record in the archives.

    The output has the ``warc.CAPTURE_SCHEMA`` columns plus ``url_key``, a 14-digit ``timestamp``, a
    0-based global ``position`` and a 1-based ``capture_no`` within each URL key. Ties on URL key and
    timestamp are broken by ``page_id``, then ``record_id``. Empty input produces no rows.
    """
    runs_df = stage(_build_sorted_runs(archives_df, captures_in_memory), "runs")
    segments_df = _split_runs_by_range(
        runs_df, _compute_range_bounds(runs_df, captures_in_memory)
    )
    schema = (
        f"{to_ddl(_ENTRY_SCHEMA)}, range bigint, position bigint, capture_no bigint"
    )
    merged_df = segments_df.groupBy("range").applyInArrow(_merge_range, schema)
    return _add_range_offsets(stage(merged_df.drop("sort_key"), "index"))


def _build_sorted_runs(archives_df: DataFrame, run_length: int) -> DataFrame:
    def sort_runs(paths: Batches) -> Iterator[Columns]:
        for entries in batched(
            map(_capture_to_entry, read_captures(paths)), run_length
        ):
            entries = sorted(entries, key=itemgetter(0))
            run_columns = {
                "run": [uuid.uuid4().hex] * len(entries),
                "place": np.arange(len(entries)),
            }
            yield {**run_columns, **dict(zip(_ENTRY_SCHEMA, zip(*entries)))}

    schema = f"run string, place bigint, {to_ddl(_ENTRY_SCHEMA)}"
    return map_partitions(repartition_archives(archives_df), sort_runs, schema)


def _capture_to_entry(capture: dict) -> tuple:
    key = url_key(capture["url"])
    timestamp = re.sub(r"\D", "", capture["date"])[:14]
    page_id = (
        "" if capture["page_id"] is None else f"{capture['page_id'] + (1 << 63):016x}"
    )
    # Every character in a URL key sorts after the space, so this sorts like a tuple of its parts.
    sort_key = f"{key} {timestamp} {page_id} {capture['record_id']}"
    return sort_key, key, timestamp, *map(capture.get, CAPTURE_SCHEMA)


def _compute_range_bounds(runs_df: DataFrame, range_size: int) -> list[str]:
    """Return the minimum sort key of every range except the first."""
    row_count = runs_df.count()
    target_ranges = max(
        shuffle_partitions(runs_df.sparkSession), -(-row_count // range_size)
    )
    num_ranges = min(target_ranges, MAX_RANGES)
    stride = max(1, row_count // (num_ranges * _SAMPLES_PER_RANGE))
    is_sample = F.pmod(F.col("place") + F.hash("run"), F.lit(stride)) == 0
    samples_df = (
        runs_df.filter(is_sample)
        .select("sort_key")
        .repartitionByRange(num_ranges, "sort_key")
    )
    bounds_df = samples_df.groupBy(F.spark_partition_id()).agg(
        F.min("sort_key").alias("bound")
    )
    return sorted(row["bound"] for row in bounds_df.collect())[1:]


def _split_runs_by_range(runs_df: DataFrame, bounds: list[str]) -> DataFrame:
    """Split runs at range bounds, packing each segment into one row so a shuffle keeps its order."""
    broadcast_bounds = runs_df.sparkSession.sparkContext.broadcast(bounds)

    def split_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            keys = batch["sort_key"].to_pylist()
            range_ids = np.array(
                [bisect_right(broadcast_bounds.value, key) for key in keys]
            )
            run_ids = batch["run"].dictionary_encode().indices
            run_positions = batch["place"].to_numpy()
            offsets = arrays.run_offsets(
                range_ids, run_ids.to_numpy(), run_positions - np.arange(len(batch))
            )
            segment_starts = offsets[:-1]
            entries = arrays.to_list_array(
                batch.select(list(_ENTRY_SCHEMA)).to_struct_array(), offsets
            )
            yield {"range": range_ids[segment_starts], "entries": entries}

    fields = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in _ENTRY_SCHEMA.items()
    )
    return map_partitions(
        runs_df, split_batches, f"range bigint, entries array<struct<{fields}>>"
    )


def _merge_range(pieces: pa.Table) -> pa.Table:
    """Merge one range's sorted segments and assign range-local positions and capture numbers."""
    segments = pieces["entries"].combine_chunks()
    entries = pa.Table.from_struct_array(segments.flatten())
    keys = entries["sort_key"].to_pylist()
    offsets = arrays.lengths_to_offsets(segments.value_lengths().to_numpy()).tolist()
    runs = [zip(keys[start:end], range(start, end)) for start, end in pairwise(offsets)]
    merged = entries.take([row_index for _, row_index in merge_runs(runs)])
    captures_per_url = np.diff(arrays.run_offsets(merged["url_key"].to_numpy()))
    return (
        merged.append_column("range", pa.repeat(pieces["range"][0], len(merged)))
        .append_column("position", pa.array(np.arange(len(merged))))
        .append_column(
            "capture_no", pa.array(arrays.concat_ranges(1, captures_per_url))
        )
    )


def _add_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Make positions and capture numbers global by adding the counts from preceding ranges."""
    range_stats_df = merged_df.groupBy("range").agg(
        F.count("*").alias("captures"),
        F.max_by(F.struct("url_key", "capture_no"), "position").alias("last"),
    )
    # A single-partition window is safe: there is one row per range and at most MAX_RANGES ranges.
    range_window = Window.orderBy("range")
    last_url_window = Window.partitionBy("last.url_key").orderBy("range")
    range_stats_df = range_stats_df.withColumn(
        "history", F.sum("last.capture_no").over(last_url_window)
    )
    offsets_df = range_stats_df.select(
        "range",
        (F.sum("captures").over(range_window) - F.col("captures")).alias("earlier"),
        F.lag("last.url_key").over(range_window).alias("open_key"),
        F.lag("history").over(range_window).alias("open_history"),
    )
    capture_no_offset = F.when(
        F.col("url_key") == F.col("open_key"), F.col("open_history")
    ).otherwise(0)
    adjusted_columns = {
        "position": F.col("position") + F.col("earlier"),
        "capture_no": F.col("capture_no") + capture_no_offset,
    }
    return (
        merged_df.join(offsets_df, "range")
        .withColumns(adjusted_columns)
        .drop(*offsets_df.columns)
    )
