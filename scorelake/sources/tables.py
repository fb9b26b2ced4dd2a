"""Parquet tables with atomic commits, so that readers always see a consistent snapshot.

Each write goes to its own numbered subdirectory and becomes visible only once an empty commit
marker with that number exists. A job that fails midway therefore leaves the previous state
readable, and numbered writes are idempotent. A table supports one writer at a time. This module
never deletes data: ``superseded`` lists the subdirectories that a retention job may remove.
"""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.errors import MissingTableError
from scorelake.operators.sizing import fits_broadcast
from scorelake.sources import files
from scorelake.sources.scratch import stage
from scorelake.sources.writes import Stored, read_parquet, write_parquet


class _NumberedParts:
    """Parts at ``<base_dir>/<part_id>``, with commit markers at ``<base_dir>/_committed/<part_id>``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir

    def path(self, part_id: int) -> str:
        return files.join(self._folder, f"{part_id:08d}")

    def committed(self) -> list[int]:
        names = files.list_names(self._spark, files.join(self._folder, "_committed"))
        return sorted(int(name) for name in names if name.isdigit())

    def write(self, df: DataFrame, part_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(part_id))

    def commit(self, part_id: int) -> None:
        files.write_text(
            self._spark, files.join(self._folder, "_committed", str(part_id)), ""
        )


def _require_paths(table_path: str, paths: list[str]) -> list[str]:
    if not paths:
        raise MissingTableError(
            f"Nothing has been committed to the table at {table_path}."
        )
    return paths


class SnapshotTable:
    """A versioned table that each write fully replaces. Readers see the latest published version."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self._partition_by = partition_by
        self._versions = _NumberedParts(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._versions.committed())

    def read(self) -> DataFrame:
        """Read the latest published version."""
        version_paths = [
            self._versions.path(version) for version in self._versions.committed()
        ]
        return read_parquet(self.spark, _require_paths(self.path, version_paths)[-1])

    def write_draft(self, df: DataFrame, *metric_exprs: Column) -> Stored:
        """Write the next version without making it visible to readers."""
        path = self._versions.path(max(self._versions.committed(), default=0) + 1)
        return write_parquet(df, path, *metric_exprs, partition_by=self._partition_by)

    def publish(self, draft_path: str) -> None:
        """Commit a draft, making it visible to readers without moving any data."""
        self._versions.commit(int(draft_path.rsplit("/", 1)[-1]))

    def replace(self, df: DataFrame, *metric_exprs: Column) -> Stored:
        """Write and publish ``df``, which may be derived from the table itself."""
        draft = self.write_draft(df, *metric_exprs)
        self.publish(draft.path)
        return draft

    def superseded(self) -> list[str]:
        """Return the paths of all published versions except the latest."""
        return [
            self._versions.path(version) for version in self._versions.committed()[:-1]
        ]


class BatchTable:
    """An append-only table that commits each batch ID exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.all_batches_pattern = files.join(path, "batches", "[0-9]*")
        self._batches = _NumberedParts(spark, files.join(path, "batches"))

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._batches.committed()

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch unless its ID is already committed. ``batch_id`` defaults to the next ID."""
        committed_ids = self.batch_ids()
        if batch_id is None:
            batch_id = max(committed_ids, default=-1) + 1
        if batch_id not in committed_ids:
            self._batches.write(df, batch_id)
            self._batches.commit(batch_id)

    def read(self, up_to: float = math.inf) -> DataFrame:
        """Read the current table, or its state as of batch ``up_to`` (inclusive)."""
        return self.spark.read.parquet(*_require_paths(self.path, self._paths(up_to)))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self.spark.read.parquet(self._batches.path(batch_id))

    def _paths(self, up_to: float) -> list[str]:
        return [
            self._batches.path(batch_id)
            for batch_id in self.batch_ids()
            if batch_id <= up_to
        ]


class MergedTable(BatchTable):
    """A keyed merge-on-read table that upserts batches in ascending batch ID order.

    ``merge`` reduces rows to one per key, e.g. by keeping the latest or by summing. It must give
    the same result regardless of how the rows are batched. Each batch writes only its own merged
    rows, and ``read`` merges across batches. To keep reads cheap, every ``compact_every`` parts in
    a level are compacted into one part in the next level, which takes the last part's ID. Each row
    is therefore rewritten only once per level, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ):
        super().__init__(spark, path)
        self._merge = merge
        self._compact_every = compact_every
        compacted_levels = [
            _NumberedParts(spark, files.join(path, f"folded{n}")) for n in (1, 2, 3)
        ]
        self._levels = [self._batches, *compacted_levels]

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch, inserting new keys and updating existing ones."""
        self.add_merged(self._merge(df), batch_id)

    def add_merged(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch that already has one row per key, avoiding the shuffle in ``add``."""
        super().add(df, batch_id)
        for level, next_level in pairwise(self._levels):
            part_ids = self._live_parts(math.inf)[level]
            if len(part_ids) < self._compact_every:
                break
            parts_df = self.spark.read.parquet(*map(level.path, part_ids))
            next_level.write(self._merge(parts_df), part_ids[-1])
            next_level.commit(part_ids[-1])

    def read(self, up_to: float = math.inf) -> DataFrame:
        """Read the table, merged to one row per key."""
        return self._merge(self.read_unmerged(up_to))

    def read_unmerged(self, up_to: float = math.inf) -> DataFrame:
        """Read the stored rows without merging, for callers that need only a subset of keys."""
        return super().read(up_to)

    def superseded(self) -> list[str]:
        """Return the paths no longer needed by readers or by a retry of the latest batch."""
        latest_id = max(self.batch_ids(), default=0)
        required_paths = {*self._paths(latest_id), *self._paths(latest_id - 1)}
        all_paths = [
            level.path(part_id)
            for level in self._levels
            for part_id in level.committed()
        ]
        return [path for path in all_paths if path not in required_paths]

    def _paths(self, up_to: float) -> list[str]:
        live_parts = self._live_parts(up_to)
        return [
            level.path(part_id)
            for level, part_ids in live_parts.items()
            for part_id in part_ids
        ]

    def _live_parts(self, up_to: float) -> dict[_NumberedParts, list[int]]:
        """Return each level's part IDs not yet compacted into a higher level as of batch ``up_to``."""
        live_parts, max_id = {}, -1
        for level in reversed(self._levels):
            live_parts[level] = [
                part_id for part_id in level.committed() if max_id < part_id <= up_to
            ]
            max_id = max(live_parts[level], default=max_id)
        return live_parts


class RarelyUpdatedTable(MergedTable):
    """A ``MergedTable`` for wide rows, whose reads shuffle only the rows with updated ``keys``.

    Updated keys are found by scanning just the key columns. If there are too many to broadcast,
    the read falls back to a full merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, merge)
        self._keys = keys

    def read(self, up_to: float = math.inf) -> DataFrame:
        """Read the table, merged to one row per key."""
        df = self.read_unmerged(up_to)
        # Hash collisions only cause a redundant merge, which leaves those rows unchanged.
        key_hash = F.xxhash64(*self._keys)
        counts_df = df.groupBy(key_hash.alias("_updated")).count()
        updated_keys_df = stage(
            counts_df.filter(F.col("count") > 1).select("_updated"), "updated_keys"
        )
        if not fits_broadcast(updated_keys_df):
            return self._merge(df)
        is_updated = key_hash == F.col("_updated")
        merged_df = self._merge(df.join(updated_keys_df, is_updated, "semi"))
        return df.join(updated_keys_df, is_updated, "anti").unionByName(merged_df)
