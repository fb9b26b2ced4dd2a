"""Column name standardization: trim, lowercase and replace inner whitespace runs with ``_``."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def standard_name(name: str) -> str:
    """Standardize a DataFrame column name."""
    return "_".join(name.lower().split())


def to_standard_name(name: Column) -> Column:
    """Standardize names stored as column values, such as the fields of a file header."""
    words = F.regexp_extract_all(F.lower(name), F.lit(r"(?U)\S+"), 0)
    return F.array_join(words, "_")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


@cache
def exact_column(name: str) -> Column:
    """Return the column with exactly this name, treating dots and backticks literally."""
    return F.col(quoted(name))
