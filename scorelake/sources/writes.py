"""Writers that collect metrics during the write, so that counts and checks need no second pass."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorelake.errors import MissingTableError
from scorelake.functions.names import exact_column
from scorelake.sources import files

# Sidecar file for types and column order, which CSV files and partition directories don't preserve.
SCHEMA_FILE = "_layout.json"

# Dictionary encoding looks up every written value, which is slow once the dictionary exceeds the CPU
# cache. A small limit makes high-cardinality columns fall back early to page compression alone.
PARQUET_OPTIONS = {"parquet.dictionary.page.size": 16 << 10}


@dataclass(frozen=True)
class Stored:
    """The output path of a write, a DataFrame that reads it back and the observed metrics."""

    path: str
    rows: DataFrame
    measures: dict[str, Any]

    @property
    def row_count(self) -> int:
        """The number of rows written."""
        return self.measures["row_count"]


def write_with_metrics(
    df: DataFrame, write: Callable[[DataFrame], object], *metric_exprs: Column
) -> dict[str, Any]:
    """Call ``write`` and return ``row_count`` and the named aggregates of the written rows.

    Metrics are observed in the write's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    write(df.observe(observation, F.count("*").alias("row_count"), *metric_exprs))
    return observation.get


def write_parquet(
    df: DataFrame, path: str, *metric_exprs: Column, partition_by: Sequence[str] = ()
) -> Stored:
    """Create or overwrite a Parquet table, replacing all existing partitions."""

    def write(observed_df: DataFrame) -> None:
        writer = observed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)

    metrics = write_with_metrics(df, write, *metric_exprs)
    write_schema(df, path)
    return Stored(path, read_parquet(df.sparkSession, path, df.schema), metrics)


def read_parquet(
    spark: SparkSession, path: str, layout: StructType | None = None
) -> DataFrame:
    """Read ``write_parquet`` output, restoring partition columns to their original positions."""
    layout = layout or read_schema(spark, path)
    df = spark.read.schema(layout).parquet(path)
    return (
        df
        if df.columns == layout.names
        else df.select(*map(exact_column, layout.names))
    )


def write_schema(df: DataFrame, path: str) -> None:
    """Save the schema next to the data. Written last, the file also serves as a success marker."""
    files.write_text(df.sparkSession, files.join(path, SCHEMA_FILE), df.schema.json())


def read_schema(spark: SparkSession, path: str) -> StructType:
    """Read the schema saved by ``write_schema``."""
    if not files.exists(spark, files.join(path, SCHEMA_FILE)):
        raise MissingTableError(f"No complete table at {path}.")
    return StructType.fromJson(
        json.loads(files.read_text(spark, files.join(path, SCHEMA_FILE)))
    )
