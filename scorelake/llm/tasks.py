"""Helpers for running NumPy code in Spark tasks, slicing Arrow batches to bound memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import scorelake
from scorelake.llm.arrays import lengths_to_offsets, run_offsets
from scorelake.sources import files, scratch

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SLICE_BYTES = 1 << 20
# Minimum size counted for each row, which also caps the number of rows per slice.
_MIN_ROW_BYTES = 128

Batches = Iterable[pa.RecordBatch]
# Output for one slice: maps each column name to a NumPy array, Arrow array or list.
Columns = Mapping[str, object]


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting each column mapping to a record batch."""
    prepare(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)
    column_names = df.columns

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch.rename_columns(column_names) for batch in batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    # Use positional column names because Spark would parse a dot in a name as nested field access.
    return df.toDF(*[f"column_{i}" for i in range(len(column_names))]).mapInArrow(
        process_partition, schema
    )


def map_texts(
    docs: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each batch slice of a DataFrame with a ``text`` column."""
    return map_partitions(
        docs, lambda batches: map(func, slice_batches(batches)), schema
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose ``text`` satisfies ``predicate``, preserving all columns."""

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        return dict(
            zip(batch.column_names, batch.filter(predicate(batch["text"])).columns)
        )

    return map_texts(docs, filter_batch, docs.schema)


def add_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    source: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` derives from ``source``, replacing any with the same name."""
    added_schema = StructType.fromDDL(schema)
    retained_fields = [
        field for field in df.schema if field.name.lower() not in added_schema.names
    ]

    def append_columns(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, source, slice_bytes):
            yield {
                **{field.name: batch[field.name] for field in retained_fields},
                **func(batch[source]),
            }

    return map_partitions(
        df, append_columns, StructType([*retained_fields, *added_schema])
    )


def slice_batches(
    batches: Batches, column: str = "text", slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that ``column`` lengths sum to about ``slice_bytes``."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        lengths = np.maximum(
            length_func(values).fill_null(0).to_numpy(), _MIN_ROW_BYTES
        )
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(lengths)[:-1] // slice_bytes)
        ):
            yield batch.slice(start, end - start)


@cache
def prepare(spark: SparkSession) -> None:
    """Configure the Arrow batch size and ship the package to executors, once per session.

    Spark holds several off-heap copies of each batch, and a batch of texts is tens of megabytes by
    default. The batch size is therefore reduced unless the session sets it explicitly.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors so it does not have to be installed on them."""
    package_dir = Path(scorelake.__file__).parent
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in [*package_dir.rglob("*.py"), *package_dir.rglob("*.json")]:
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = scratch.new_folder(spark, "code") + ".zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
