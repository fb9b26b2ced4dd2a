"""Declarative cleaning rules."""

import json
from dataclasses import dataclass
from pathlib import PurePosixPath
from typing import Self

from pyspark.sql import SparkSession

from scorelake.errors import ScorelakeError
from scorelake.sources import files

COLUMN_LISTS = (
    "required_columns",
    "non_nullable",
    "numeric_columns",
    "integer_columns",
    "date_columns",
    "boolean_columns",
    "dedupe_subset",
)


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for one dataset. All lists use standardized column names and may be empty.

    Only ``required_columns`` must exist; other listed columns are ignored if missing, and
    unlisted columns pass through as strings. A row with a null in a ``non_nullable`` column is
    invalid. Valid rows are deduplicated on ``dedupe_subset``, keeping the first row per key.
    ``source`` identifies where the rules are defined, for the audit record.
    """

    dataset: str
    required_columns: tuple[str, ...] = ()
    non_nullable: tuple[str, ...] = ()
    numeric_columns: tuple[str, ...] = ()
    integer_columns: tuple[str, ...] = ()
    date_columns: tuple[str, ...] = ()
    boolean_columns: tuple[str, ...] = ()
    dedupe_subset: tuple[str, ...] = ()
    source: str = "given by the caller"

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Self:
        """Load rules from a JSON file on any file system."""
        if not files.exists(spark, path):
            raise ScorelakeError(f"No rule file at {path}.")
        return cls.from_json(files.read_text(spark, path), str(path))

    @classmethod
    def from_json(cls, text: str, source: str) -> Self:
        """Parse rules from a JSON object in which every key is optional.

        The dataset name comes from ``dataset``, falling back to the stem of ``output_filename``.
        """
        config = json.loads(text)
        file_stem = PurePosixPath(config.get("output_filename", "clean.csv")).stem
        column_lists = {key: tuple(config.get(key) or ()) for key in COLUMN_LISTS}
        return cls(config.get("dataset", file_stem), source=source, **column_lists)

    def type_of(self, column: str) -> str:
        """Return the target Spark type for a column."""
        if column in self.date_columns:
            return "timestamp"
        if column in self.integer_columns:
            return "bigint"
        if column in self.numeric_columns:
            return "double"
        return "boolean" if column in self.boolean_columns else "string"
