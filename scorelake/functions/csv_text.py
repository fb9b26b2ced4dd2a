"""Parse CSV content stored in a string column, where each row may have its own header.

Spark's CSV reader requires a single schema for all files, so it cannot read this data.

A quote opens a quoted field only at the start of the field. Within quotes, commas and line breaks
are literal and ``""`` is an escaped quote. Lines end in LF or CRLF, and empty lines are skipped.
All regex repetitions are possessive, so matching takes linear time with no backtracking stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelake.functions.binding import let

_EMPTY_LINES = r"(?:\r?\n)*+"
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED_START = rf'(?:"{_INSIDE_QUOTES}"?)?+'
_FIELD_IN_FILE = rf"{_QUOTED_START}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)(?:\r?\n|\z)"
_FIELD_AND_COMMA = rf"({_QUOTED_START}[^,]*+),"
_QUOTED_FIELD = rf'^"({_INSIDE_QUOTES})"?'


def csv_records(content: Column) -> Column:
    """Split CSV content into raw records, header first. Null content returns an empty array."""
    records = F.regexp_extract_all(F.coalesce(content, F.lit("")), F.lit(_RECORD), 1)
    return F.array_remove(records, "")


def csv_header(content: Column) -> Column:
    """Return the fields of the first record, or an empty array if there are no records."""
    header = F.regexp_extract(content, rf"^{_EMPTY_LINES}{_RECORD}", 1)
    return let(
        header,
        lambda record: F.when(record != "", csv_fields(record)).otherwise(F.array()),
    )


def has_data_records(content: Column) -> Column:
    """Return whether any record follows the header."""
    return F.coalesce(
        ~content.rlike(rf"^{_EMPTY_LINES}{_RECORD}{_EMPTY_LINES}\z"), F.lit(False)
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a record's first line ends inside a quoted field, making it multiline."""
    return line.contains('"') & line.rlike(
        rf'^(?:{_FIELD_AND_COMMA})*+"{_INSIDE_QUOTES}\z'
    )


def csv_fields(record: Column) -> Column:
    """Split a record into fields, removing CSV quoting but otherwise leaving values unchanged."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, _QUOTED_FIELD, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
