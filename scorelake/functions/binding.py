"""Bind expensive expressions so that Spark evaluates them only once per row.

Catalyst inlines a column's expression into every filter and branch that references it. That is
harmless for arithmetic, but it multiplies the cost of parsing a document.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.names import exact_column


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_computed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but downstream filters reuse the results without recomputing them."""
    extended_df = df.withColumns(dict(columns))
    passthrough_cols = [
        exact_column(name) for name in df.columns if name not in columns
    ]
    # A generator blocks predicate pushdown on its output, even if it yields only one row.
    computed_cols = F.inline(F.array(F.struct(*map(exact_column, columns))))
    return extended_df.select(*passthrough_cols, computed_cols).select(
        *map(exact_column, extended_df.columns)
    )
