"""Intermediate results, materialized on shared storage so that they survive executor loss.

Data is written under the cluster's ``spark.checkpoint.dir``, in one subdirectory per application.
The returned DataFrames read from that directory, so it must outlive them.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scorelake.session import is_local_mode
from scorelake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "SCORELAKE_LOCAL_SCRATCH"

# Directories created by ``stage`` in this process.
_staged_paths: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, fall back to ``$SCORELAKE_LOCAL_SCRATCH`` (local mode only) and then to
    a subdirectory of the warehouse, which is also shared by all executors.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    local_dir = os.environ.get(LOCAL_FOLDER_VARIABLE) if is_local_mode(spark) else None
    return (
        checkpoint_dir
        or local_dir
        or files.join(spark.conf.get("spark.sql.warehouse.dir"), "scratch")
    )


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path on shared storage."""
    app_dir = f"scorelake-{spark.sparkContext.applicationId}"
    return files.join(shared_folder(spark), app_dir, f"{label}-{uuid.uuid4().hex}")


def stage(
    rows: DataFrame, label: str, partition_by: Sequence[str] = (), **options: str | int
) -> DataFrame:
    """Materialize ``rows`` as a Parquet table and return a DataFrame that reads it.

    Use this for results with multiple consumers. It enables column pruning and lets Spark choose a
    join strategy from the actual size instead of an estimate. ``options`` go to the Parquet writer.
    """
    spark = rows.sparkSession
    path = new_folder(spark, label)
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    _staged_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged within the block on exit. Consume any results inside the block."""
    initial_count = len(_staged_paths)
    try:
        yield
    finally:
        while len(_staged_paths) > initial_count:
            fs, hadoop_path = files.get_fs_and_path(spark, _staged_paths.pop())
            fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of an iteration's state with a reliable checkpoint."""
    spark = rows.sparkSession
    checkpoint_dir = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()
