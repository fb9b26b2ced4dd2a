"""Readers for input tables at ``<data_dir>/<name>.parquet``, each a single file or a directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from scorelake import schemas
from scorelake.errors import MissingTableError
from scorelake.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table.

    Response logs use a fixed schema. For all other tables the schema is inferred from the files,
    so that validation can detect missing columns.
    """
    reader = spark.read.format("parquet")
    if name in schemas.RESPONSE_LOGS:
        reader = reader.schema(schemas.to_ddl(schemas.RESPONSE_LOGS[name]))
    return load(reader, table_path(data_dir, name))


def load(reader: DataFrameReader, path: str) -> DataFrame:
    """Call ``reader.load(path)``, raising ``MissingTableError`` if the path is missing or empty."""
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingTableError(f"No table at {path}.") from error
        raise
