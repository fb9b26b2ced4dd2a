"""Deduplication and top-N selection per key, using an explicit sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_NUMBER_COLUMN = "_place"


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    For a ``limit`` up to 1,000, Spark plans a window group limit on both sides of the shuffle.
    Each map task then emits at most ``limit`` rows per key, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the entire first row per key. Unlike ``dropDuplicates``, this is deterministic."""
    return top_per_key(df, keys, order_by, 1, _ROW_NUMBER_COLUMN).drop(
        _ROW_NUMBER_COLUMN
    )
