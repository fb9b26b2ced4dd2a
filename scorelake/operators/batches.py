"""Split DataFrames into batches, union batches, and build key range filters for data skipping."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target bucket count for a batch's keys, and the range limit that keeps a scan filter cheap.
_KEY_BUCKETS = 1 << 14
_KEY_RANGES = 64


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive, equal-width ranges of a non-null integer column.

    A table stored in arrival order is scanned only once overall, as each batch skips other ranges.
    """
    first, last = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if first is None:
        return [df] * num_batches
    bounds = [
        first + (last + 1 - first) * i // num_batches for i in range(num_batches + 1)
    ]
    return [
        df.filter(F.col(arrival_col).between(low, high - 1))
        for low, high in pairwise(bounds)
    ]


def union_by_name(batches: Sequence[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    if not batches:
        raise ValueError("There is no batch to append.")
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate matching every value of an integer column in ``batch``, and few others.

    The predicate is a small set of ranges that exclude the widest gaps between values. Scans of
    files sorted by the column can skip the row groups and pages in those gaps.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.shiftright(key, ((max_key - min_key) // _KEY_BUCKETS).bit_length())
    bucket_stats = (
        batch.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    gaps = [(left[2], right[1]) for left, right in pairwise(sorted(bucket_stats))]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _KEY_RANGES - 1]
    bounds = sorted([min_key, max_key, *chain.from_iterable(widest_gaps)])
    predicates = [
        f"({key} >= {low} AND {key} <= {high})" for low, high in batched(bounds, 2)
    ]
    return F.expr(" OR ".join(predicates))
