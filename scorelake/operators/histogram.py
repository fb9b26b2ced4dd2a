"""Equal-width histograms of integer values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(
    counts_df: DataFrame, value_col: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``bins`` rows per ``by`` group: bin, bin_low, bin_high and row_count.

    ``counts_df`` has one row per group and ``value_col`` value, with its ``row_count``; it is
    scanned more than once. The bins cover the group's value range, a unit interval centered on
    its only distinct value, or 0 to 1 if all values are null. Each bin includes its lower bound,
    and the last also includes its upper bound. Binning uses integer arithmetic to avoid
    floating-point errors at bin edges.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin, not {bins}.")
    decimal_value = F.col(value_col).cast("decimal(20,0)")
    ranges_df = counts_df.groupBy(*by).agg(
        F.struct(
            F.min(decimal_value).alias("low"), F.max(decimal_value).alias("high")
        ).alias("span")
    )
    joined_df = (
        counts_df.join(ranges_df, list(by))
        if by
        else counts_df.withColumn("span", ranges_df.scalar())
    )

    low = F.col("span.low")
    width = F.col("span.high") - F.col("span.low")
    bin_index = F.when(width == 0, bins // 2).otherwise(
        F.least(
            F.call_function("div", (decimal_value - low) * bins, width), F.lit(bins - 1)
        )
    )
    binned_df = joined_df.filter(decimal_value.isNotNull()).select(
        *by, "span", bin_index.cast("int").alias("bin"), "row_count"
    )
    all_bins = F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    empty_bins_df = ranges_df.select(*by, "span", all_bins, F.lit(0).alias("row_count"))

    start = F.when(width > 0, low).when(width == 0, low - 0.5).otherwise(0.0)
    length = F.when(width > 0, width.cast("double")).otherwise(1.0)
    return (
        binned_df.unionByName(empty_bins_df)
        .groupBy(*by, "span", "bin")
        .agg(F.sum("row_count").alias("row_count"))
        .select(
            *by,
            "bin",
            (start + length * F.col("bin") / bins).alias("bin_low"),
            (start + length * (F.col("bin") + 1) / bins).alias("bin_high"),
            "row_count",
        )
    )
