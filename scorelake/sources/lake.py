"""Access to the layers, tables and reports in the jobs' output directory."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorelake.sources import csv, files, inputs, scratch, writes
from scorelake.sources.writes import Stored, write_with_metrics, write_parquet

log = logging.getLogger(__name__)

LayerFormat = Literal["csv", "parquet"]

_CSV_MARKER = "_CSV"

# Parquet stores row counts in its metadata. Without this file, counting CSV rows needs a full scan.
_ROW_COUNT_FILE = "_row_count"


@dataclass(frozen=True)
class Lake:
    """An output directory containing ``raw/``, ``clean/``, ``quarantine/``, ``reports/``, etc.

    Layers (raw, clean and unified) are consumed by downstream tools, so ``layer_format`` defaults
    to CSV with a header. All other tables are Parquet, and reports are JSON.
    """

    spark: SparkSession
    root: str
    layer_format: LayerFormat = "csv"

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, layer_format: LayerFormat = "csv"
    ) -> Self:
        """Return the lake at ``root``, or a new lake in scratch space if no root is given."""
        if not root:
            root = scratch.new_folder(spark, "lake")
            log.info("No output folder was given; writing to %s", root)
        return cls(spark, str(root), layer_format)

    def path(self, name: str) -> str:
        """Return the full path of a layer, table or report from its relative name."""
        return files.join(self.root, name)

    def write_layer(
        self,
        name: str,
        df: DataFrame,
        *metric_exprs: Column,
        partition_by: Sequence[str] = (),
    ) -> Stored:
        """Overwrite a layer, computing the ``metric_exprs`` aggregates in the same pass.

        Only Parquet layers are partitioned, since every CSV file must contain all columns.
        """
        if self.layer_format == "parquet":
            return self.write_table(name, df, *metric_exprs, partition_by=partition_by)
        path = self.path(name)
        metrics = write_with_metrics(
            df, lambda observed_df: csv.write_csv(observed_df, path), *metric_exprs
        )
        files.write_text(self.spark, files.join(path, _CSV_MARKER), "")
        files.write_text(
            self.spark, files.join(path, _ROW_COUNT_FILE), str(metrics["row_count"])
        )
        writes.write_schema(df, path)
        return Stored(path, csv.read_csv(self.spark, path, df.schema), metrics)

    def has(self, name: str) -> bool:
        """Return whether any output exists under this name, even from an incomplete write."""
        return files.exists(self.spark, self.path(name))

    def read_layer(self, name: str) -> DataFrame:
        """Read a layer using the format and schema it was written with."""
        path = self.path(name)
        schema = writes.read_schema(self.spark, path)
        is_csv = files.exists(self.spark, files.join(path, _CSV_MARKER))
        return (csv.read_csv if is_csv else writes.read_parquet)(
            self.spark, path, schema
        )

    def recorded_rows(self, name: str) -> int | None:
        """Return the row count recorded when a CSV layer was written, or None if there is none."""
        path = files.join(self.path(name), _ROW_COUNT_FILE)
        return (
            int(files.read_text(self.spark, path))
            if files.exists(self.spark, path)
            else None
        )

    def write_table(
        self,
        name: str,
        df: DataFrame,
        *metric_exprs: Column,
        partition_by: Sequence[str] = (),
    ) -> Stored:
        """Overwrite a Parquet table, computing the ``metric_exprs`` aggregates in the same pass."""
        return write_parquet(
            df, self.path(name), *metric_exprs, partition_by=partition_by
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> int:
        """Overwrite only the partitions in ``df``, once all are written, and return the row count."""

        def write(observed_df: DataFrame) -> None:
            writer = observed_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(*partition_by).parquet(self.path(name))

        return write_with_metrics(df, write)["row_count"]

    def read_table(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet table. Its partition columns come last."""
        return inputs.load(
            self.spark.read.format("parquet").schema(schema), self.path(name)
        )

    def report(self, name: str, **metrics: Any) -> None:
        """Log run metrics and save them to ``reports/<name>.json``."""
        line = json.dumps(metrics, ensure_ascii=False)
        log.info("%s: %s", name, line)
        files.write_text(self.spark, self.path(f"reports/{name}.json"), line + "\n")
