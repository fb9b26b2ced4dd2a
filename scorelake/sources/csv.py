"""Lossless reading and writing of UTF-8 CSV files with a header row."""

import uuid
from itertools import accumulate
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorelake.errors import RuleViolationError
from scorelake.functions.csv_text import ends_inside_quotes
from scorelake.sources import files, inputs

INPUT_ORDER = "_input_order"

# Multiline CSV files are not splittable, so cap the number of rows per file.
ROWS_PER_FILE = 1_000_000

# CSV is many times larger than its sources. Above this size it is too big to inspect by hand anyway.
MAX_PLAIN_SOURCE_BYTES = 64 << 20

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "maxRecordsPerFile": ROWS_PER_FILE,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# If unset, charToEscapeQuoteEscaping defaults to NUL, which drops NUL characters next to a quote.
_READ_OPTIONS = {**_DIALECT, "enforceSchema": "false", "charToEscapeQuoteEscaping": '"'}


def write_csv(rows: DataFrame, path: str) -> None:
    """Create or overwrite a directory of CSV files with headers, escaping quotes by doubling them.

    The output is gzipped if the source files total more than ``MAX_PLAIN_SOURCE_BYTES``, or if they
    include ``.csv.gz`` part files, whose compressed size understates the data volume.
    """
    compression = _GZIP_OPTIONS if _has_large_sources(rows) else {}
    rows.write.mode("overwrite").options(**_WRITE_OPTIONS, **compression).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output, failing on any header or value that does not match ``schema``."""
    # Nulls are written as unquoted empty fields, but Spark also reads "" as null unless nullValue
    # is overridden. A random sentinel generated after the write cannot appear in the data.
    options = {"nullValue": uuid.uuid4().hex, "mode": "FAILFAST", "lineSep": "\n"}
    reader = (
        spark.read.format("csv")
        .schema(schema)
        .options(**_READ_OPTIONS, **options, multiLine=True)
    )
    return inputs.load(reader, path)


def read_raw_csv(spark: SparkSession, path: str, splittable: bool = False) -> DataFrame:
    """Read CSV files with a common header, with all columns as strings and empty fields as null.

    The added ``INPUT_ORDER`` column sorts rows by file name and then by position in the file.
    Set ``splittable`` only if no field contains a line break; it lets Spark split a file across
    tasks. A parallel pre-scan validates this and raises ``RuleViolationError`` on a multiline
    record, which would otherwise be parsed as two corrupt records.
    """
    if splittable:
        _require_one_line_records(spark, path)
    df = inputs.load(
        spark.read.format("csv").options(**_READ_OPTIONS, multiLine=not splittable),
        path,
    )
    row_id = F.monotonically_increasing_id().alias("row")
    position = F.struct("_metadata.file_path", "_metadata.file_block_start", row_id)
    return df.withColumn(INPUT_ORDER, position)


def _has_large_sources(rows: DataFrame) -> bool:
    input_files = rows.inputFiles()
    if any(PurePosixPath(uri).match("part-*.csv.gz") for uri in input_files):
        return True
    sizes = (files.size(rows.sparkSession, unquote(uri)) for uri in input_files)
    return any(total > MAX_PLAIN_SOURCE_BYTES for total in accumulate(sizes))


def _require_one_line_records(spark: SparkSession, path: str) -> None:
    lines_df = inputs.load(spark.read.format("text"), path)
    unclosed_quotes_df = lines_df.filter(ends_inside_quotes(F.col("value")))
    (file,) = unclosed_quotes_df.agg(F.min("_metadata.file_path")).first()
    if file:
        raise RuleViolationError(
            f"{file} is not splittable: a line ends inside a quoted field."
        )
