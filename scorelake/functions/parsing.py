"""Lenient parsers for raw text. Missing or malformed values become null.

Spark's built-in casts are both too permissive (``1d`` and ``0x1p3`` are doubles, ``2024`` is a
timestamp) and too strict (``21.0`` is not a bigint, ``2023-09-08T00:20Z`` is not a timestamp).
They are also slow on invalid input because each failure constructs an exception. Every cast here
is therefore guarded by a regex that defines the accepted format.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelake.functions.binding import let

# Null markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_PLAIN_INTEGER = r"^ *+[+-]?[0-9]{1,18}+(?:\.0*+)?+ *+\z"
_NUMBER = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
_CLOCK = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?)?"
_TIME = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:[T ]{_CLOCK}{_ZONE}?)?\z"


@cache
def _missing_literals() -> list[Column]:
    return [F.lit(token) for token in MISSING_TOKENS]


def is_missing(text: Column) -> Column:
    """Check whether the text is null or exactly matches one of ``MISSING_TOKENS``."""
    return text.isNull() | text.isin(_missing_literals())


def to_text(text: Column) -> Column:
    """Return the text unchanged, or null if it is missing."""
    return F.when(~text.isin(_missing_literals()), text)


def to_number(text: Column) -> Column:
    """Parse a finite double from ASCII digits with optional sign, point, exponent and spaces."""
    number = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer from any whole-number notation: `` 7 ``, ``21.0``, ``2.1e1``."""
    # Wrapping the rare case in let keeps it interpreted. Codegen for ten columns at once would
    # produce a method too large for the JVM to compile, making the common case twice as slow.
    fast_path = F.when(
        text.rlike(_PLAIN_INTEGER), F.substring_index(text, ".", 1).try_cast("bigint")
    )
    return fast_path.when(text.rlike(_NUMBER), let(text, _parse_whole_number))


def _parse_whole_number(number: Column) -> Column:
    """Parse a numeric string as a bigint, or return null if it is not a whole number.

    Casts via decimal because a double would lose precision on long ids. That cast rounds off any
    fraction, so the result is accepted only if its significant digits match the input.
    """
    significant_digits = F.btrim(
        F.regexp_replace(number, r"[eE].*|[^0-9]", ""), F.lit("0")
    )
    rounded = F.when(
        F.abs(number.try_cast("double")).between(1, 1e19),
        number.try_cast("decimal(20,0)").try_cast("bigint"),
    )
    is_whole = significant_digits == F.btrim(rounded.cast("string"), F.lit("-0"))
    return F.when(significant_digits == "", 0).when(is_whole, rounded)


def to_time(text: Column) -> Column:
    """Parse a timestamp from ``yyyy-MM-dd[(T| )HH:mm[:ss[.fraction]][Z|±HH:mm]]``.

    Values without an offset are treated as UTC, regardless of the session time zone.
    """
    up_to_minutes = F.rpad(text, 16, " 00:00")
    suffix = F.substr(text, F.lit(17))
    normalized = F.concat(
        up_to_minutes,
        F.when(suffix.startswith(":"), "").otherwise(":00"),
        suffix,
        F.when(suffix.rlike(_ZONE), "").otherwise("Z"),
    )
    return F.when(text.rlike(_TIME), normalized.try_cast("timestamp"))


def to_flag(text: Column) -> Column:
    """Parse a boolean from exactly ``true`` or ``false``, ignoring case."""
    return F.when(text.rlike(r"(?i)^(?:true|false)\z"), text.try_cast("boolean"))


# The parser for each Spark type supported in cleaned columns.
PARSERS = {
    "string": to_text,
    "double": to_number,
    "bigint": to_integer,
    "timestamp": to_time,
    "boolean": to_flag,
}
