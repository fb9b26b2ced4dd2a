"""Many-to-one joins that handle skewed join keys.

Broadcasts are never forced: the lookup tables grow with the data, so Spark broadcasts one only if
it is within the auto-broadcast threshold. Otherwise both sides are shuffled and hot keys are
salted. Adaptive query execution (AQE) alone is not enough, since it cannot split a skewed
partition when the lookup side comes directly from an aggregation on the join key, as most of
ours do.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.names import exact_column, quoted
from scorelake.operators.dedupe import keep_first
from scorelake.operators.sizing import fits_broadcast
from scorelake.session import shuffle_partitions

MAX_SALTS = 4096

# Each task sorts its rows for the join and again for a partitioned write, at ~1 KB per wide row.
ROWS_PER_TASK = 150_000

_SALT = "_salt"


def estimate_join_tasks(
    rows: DataFrame, *lookups: DataFrame, row_count: int | None = None
) -> int | None:
    """Return the number of tasks needed for at most ``ROWS_PER_TASK`` rows per task.

    The result is rounded up to a multiple of the core count. Returns None without counting rows
    if Spark will broadcast all ``lookups``. Passing ``row_count`` also skips the count.
    """
    if all(map(fits_broadcast, lookups)):
        return None
    if row_count is None:
        row_count = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / (ROWS_PER_TASK * cores)), 1)


def count_rows_and_max_duplicates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[int, int]:
    """Return the total row count and an upper bound on the number of rows per key.

    Keys are counted in a fixed number of hash buckets to keep the shuffle small.
    """
    bucket_counts = rows.groupBy(F.pmod(F.hash(*keys), F.lit(MAX_SALTS))).count()
    total, max_count = bucket_counts.agg(F.sum("count"), F.max("count")).first()
    return total or 0, max_count or 0


def find_hot_keys(
    rows: DataFrame,
    *key_sets: Sequence[str],
    weight: str | Column | None = None,
    lookups: Sequence[DataFrame] = (),
    tasks: int | None = None,
) -> list[int]:
    """Return the hashes of keys, including null, with more rows than an average partition.

    There are fewer hot keys than partitions, and one pre-aggregated count finds them all.

    Each entry in ``key_sets`` lists the columns of one join key. The result can be reused for
    joins on any of them, since salting a key that is not hot is harmless. If ``rows`` is already
    aggregated by key, pass its count column as ``weight``. Counting is skipped if Spark will
    broadcast all ``lookups``. ``tasks`` overrides the session's shuffle partition count.
    """
    if lookups and all(map(fits_broadcast, lookups)):
        return []
    num_partitions = tasks or shuffle_partitions(rows.sparkSession)
    # Also count every row under a null hash to get the total.
    hashes = F.explode(
        F.array(F.lit(None), *[F.xxhash64(*columns) for columns in key_sets])
    )
    count_expr = F.count("*") if weight is None else F.sum(weight)
    key_counts = (
        rows.withColumn("_hash", hashes).groupBy("_hash").agg(count_expr.alias("rows"))
    )
    top_counts = dict(
        key_counts.orderBy(F.desc("rows")).take(1 + len(key_sets) * num_partitions)
    )
    rows_per_partition = math.ceil(top_counts.pop(None, 0) / num_partitions)
    return [
        key_hash for key_hash, count in top_counts.items() if count > rows_per_partition
    ]


def is_hot(keys: Sequence[str], hot: Sequence[int]) -> Column:
    """Return a predicate that is true when a row's key hash is in ``hot``."""
    if not hot:
        return F.lit(False)
    return F.expr(
        f"xxhash64({', '.join(map(quoted, keys))}) IN ({', '.join(map(str, hot))})"
    )


@dataclass(frozen=True)
class Salting:
    """Salt expressions that spread hot keys across partitions. All other keys get salt 0."""

    hot: Sequence[int]
    salts: int

    @classmethod
    def of(
        cls, spark: SparkSession, hot: Sequence[int], tasks: int | None = None
    ) -> Self:
        """Create a ``Salting`` with enough salts to spread a hot key across all shuffle tasks."""
        return cls(hot, min(4 * (tasks or shuffle_partitions(spark)), MAX_SALTS))

    def one(self, keys: Sequence[str], spread_by: Sequence[str]) -> Column:
        """Return a row's salt. Hashing keeps partitioning deterministic across task retries."""
        salt = F.pmod(F.hash(*spread_by), F.lit(self.salts))
        return F.when(is_hot(keys, self.hot), salt).otherwise(0)

    def all(self, keys: Sequence[str]) -> Column:
        """Return an ``explode`` expression that replicates a row for each salt of its key."""
        max_salt = F.when(is_hot(keys, self.hot), self.salts - 1).otherwise(0)
        return F.explode(F.sequence(F.lit(0), max_salt))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    hot: Sequence[int] | None = None,
    how: str = "left",
    tasks: int | None = None,
    first_by: Sequence[str] = (),
    few_copies: bool = False,
) -> DataFrame:
    """Perform a skew-aware ``rows.join(lookup, keys, how)`` (inner, left, semi or anti).

    Rows with a hot key are salted by their ``spread_by`` columns, and the matching lookup row is
    replicated for each salt. If ``hot`` is omitted and the lookup is too large to broadcast,
    detecting hot keys costs an extra pass over ``rows``. Join keys must have the same types on
    both sides. Column order is preserved. If given, ``tasks`` sets the partition count for a
    shuffle join.

    With ``first_by``, rows are deduplicated on ``keys`` and ``spread_by`` before the join, keeping
    the first in that order. If ``tasks`` is also set, deduplication and the join share one
    shuffle. Hot keys then cost a second pass over ``rows``, unless ``few_copies`` indicates that
    no group of duplicates is larger than an average partition.
    """
    if hot is None:
        hot = find_hot_keys(rows, keys, lookups=[lookup], tasks=tasks)
    left, right, join_keys = rows, lookup, list(keys)
    extra_keys = [name for name in spread_by if name not in keys]
    should_repartition = tasks and not fits_broadcast(lookup)
    if hot and first_by and should_repartition and not few_copies:
        # Duplicates share a salt, so deduplicate hot keys first to avoid overloading one task.
        is_hot_key = is_hot(keys, hot)
        deduped_hot_rows = keep_first(
            rows.filter(is_hot_key), [*keys, *extra_keys], first_by
        )
        left = rows.filter(~is_hot_key).union(deduped_hot_rows)
    if hot:
        salting = Salting.of(rows.sparkSession, hot, tasks)
        left = left.withColumn(_SALT, salting.one(keys, spread_by))
        right = lookup.withColumn(_SALT, salting.all(keys))
        join_keys.append(_SALT)
    if should_repartition:
        left, right = left.repartition(tasks, *join_keys), right.repartition(
            tasks, *join_keys
        )
    if first_by:
        left = keep_first(left, [*join_keys, *extra_keys], first_by)
    joined_df = left.join(right, join_keys, how)
    lookup_cols = [name for name in joined_df.columns if name not in left.columns]
    return joined_df.select(*map(exact_column, [*rows.columns, *lookup_cols]))
