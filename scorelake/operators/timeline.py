"""Skew-aware window functions that split hot keys across tasks.

``Window.partitionBy(key).orderBy(time)`` sorts all rows of a key in one task. A ``Timeline``
range-partitions hot keys into segments of roughly equal size and evaluates the window within each
segment, adding the few context rows it needs from earlier segments. Segment boundaries are
sampled, but they only affect load balancing: results are exact for any boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scorelake.operators.dedupe import top_per_key
from scorelake.operators.joins import is_hot
from scorelake.session import shuffle_partitions

MAX_SEGMENTS = 1 << 16

_SAMPLES_PER_SEGMENT = 16
_SEGMENT = "_segment"
_IS_OWN = "_is_own"

# A running aggregate as (aggregate function, input expression). The function must be able to
# merge its own partial results (F.sum, F.min or F.max).
AggregateSpec = tuple[Callable[[str], Column], Column]


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` in ascending ``order``, with hot keys split into segments.

    ``cuts`` holds the segment start boundaries as JSON, and ``hot`` holds the hashes of the keys
    they belong to. Each has at most ``MAX_SEGMENTS`` entries.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[str] = ()
    hot: Sequence[int] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        segments: int | None = None,
    ) -> Self:
        """Build a timeline that splits keys with more than roughly ``1 / segments`` of ``rows``.

        ``rows`` only needs a distribution similar to the data the timeline is applied to, so a
        cheap scan of the source is enough. ``order_by`` should be unique within each key.
        """
        segments = min(
            segments or 4 * shuffle_partitions(rows.sparkSession), MAX_SEGMENTS
        )
        sort_cols = [*keys, *order_by]
        # Taking one sort key per hash bucket gives a uniform sample of predictable size.
        sample_hash = F.xxhash64(*sort_cols)
        sample_df = rows.groupBy(
            F.pmod(sample_hash, F.lit(segments * _SAMPLES_PER_SEGMENT))
        ).agg(*[F.min_by(name, sample_hash).alias(name) for name in sort_cols])
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        bounds = (
            sample_df.withColumn("_is_cut", row_number % _SAMPLES_PER_SEGMENT == 0)
            .filter("_is_cut")
            .select(F.to_json(F.struct(*sort_cols)), F.xxhash64(*keys))
            .collect()
        )
        return cls(
            keys,
            order_by,
            [bound for bound, _ in bounds],
            sorted({key_hash for _, key_hash in bounds}),
        )

    def look_back(
        self,
        rows: DataFrame,
        depth: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add window columns that depend on at most ``depth`` preceding rows of the same key.

        ``build_columns`` takes the ordered window spec and returns the new columns by name.
        """
        rows = self._with_segment(rows)
        context_df = self._rows_before_segments(rows, depth) if self.cuts else None
        return self._over_segments(rows, context_df, build_columns)

    def running(self, rows: DataFrame, **aggregates: AggregateSpec) -> DataFrame:
        """Add running aggregates per key, up to and including the current row."""
        input_cols = {name: value for name, (_, value) in aggregates.items()}
        rows = self._with_segment(rows).withColumns(input_cols)

        def accumulate(window: WindowSpec) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return {
                name: agg_func(name).over(frame)
                for name, (agg_func, _) in aggregates.items()
            }

        if not self.cuts:
            return self._over_segments(rows, None, accumulate)
        segment_window = Window.partitionBy(*self.keys).orderBy(_SEGMENT)
        prefix_totals_df = (
            rows.filter(is_hot(self.keys, self.hot))
            .groupBy(*self.keys, _SEGMENT)
            .agg(
                *[
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in aggregates.items()
                ]
            )
            .withColumns(
                {
                    **accumulate(segment_window),
                    _SEGMENT: F.lead(_SEGMENT).over(segment_window),
                }
            )
        )
        return self._over_segments(rows, prefix_totals_df, accumulate)

    def _with_segment(self, rows: DataFrame) -> DataFrame:
        """Add a segment ID column.

        For hot keys, the ID is the number of boundaries at or before the row, found by binary
        search. All other keys use segment 0.
        """
        if not self.cuts:
            return rows.withColumn(_SEGMENT, F.lit(0))
        sort_key = F.struct(*self.keys, *self.order)
        bounds_type = rows.select(F.array(sort_key)).schema[0].dataType
        bounds = F.sort_array(
            F.from_json(F.lit(f"[{','.join(self.cuts)}]"), bounds_type)
        )
        strides = F.lit(
            [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]
        )

        def advance_search(index: Column, stride: Column) -> Column:
            probe = index + stride
            return F.when(F.try_element_at(bounds, probe) <= sort_key, probe).otherwise(
                index
            )

        segment = F.aggregate(strides, F.lit(0), advance_search)
        return rows.withColumn(
            _SEGMENT, F.when(is_hot(self.keys, self.hot), segment).otherwise(0)
        )

    def _rows_before_segments(self, rows: DataFrame, depth: int) -> DataFrame:
        """Copy the ``depth`` rows preceding each segment, even if they span several segments."""
        desc_order = [F.desc(name) for name in self.order]
        hot_rows = rows.filter(is_hot(self.keys, self.hot))
        tail_rows = top_per_key(
            hot_rows, [*self.keys, _SEGMENT], desc_order, depth, "_from_end"
        )
        lookahead_window = (
            Window.partitionBy(*self.keys).orderBy(*self.order).rowsBetween(0, depth)
        )
        return (
            tail_rows.withColumn("_reach", F.max(_SEGMENT).over(lookahead_window))
            .filter(F.col("_reach") > F.col(_SEGMENT))
            .withColumn(_SEGMENT, F.explode(F.sequence(F.col(_SEGMENT) + 1, "_reach")))
            .select(*rows.columns)
        )

    def _over_segments(
        self,
        rows: DataFrame,
        context_df: DataFrame | None,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Prepend context rows to each segment, evaluate the window, then drop the context rows."""
        rows = rows.withColumn(_IS_OWN, F.lit(True))
        if context_df is not None:
            context_df = context_df.withColumn(_IS_OWN, F.lit(False))
            rows = rows.unionByName(context_df, allowMissingColumns=True)
        window = Window.partitionBy(*self.keys, _SEGMENT).orderBy(_IS_OWN, *self.order)
        return (
            rows.withColumns(dict(build_columns(window)))
            .filter(_IS_OWN)
            .drop(_SEGMENT, _IS_OWN)
        )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a skew-aware bigint ``row_number`` per key, or globally if ``keys`` is empty.

    ``rows`` is scanned three times, so it should be materialized first.
    """
    if not keys:
        return number_rows(
            rows.withColumn("_all", F.lit(0)), ["_all"], order_by, output_col
        ).drop("_all")
    increment = F.lit(1).cast("bigint")
    return Timeline.of(rows, keys, order_by).running(
        rows, **{output_col: (F.sum, increment)}
    )
