"""Helpers for running streaming jobs on incoming files or backfilling them from stored tables.

Every job resumes from its checkpoint in the lake, and table writes are idempotent per batch id,
so a job can stop at any point without losing or duplicating rows.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scorelake.concurrency import run_concurrently
from scorelake.operators.batches import build_key_range_filter, split_by_arrival
from scorelake.operators.joins import lookup_join
from scorelake.sources.lake import Lake
from scorelake.sources.scratch import stage
from scorelake.sources.tables import BatchTable, MergedTable

# A foreachBatch callback that writes a micro-batch. It must be idempotent for a given batch id.
Sink = Callable[[DataFrame, int], None]

MAX_BYTES_PER_BATCH = 256 << 30

# Rows can arrive arbitrarily late, so state never expires. Keep it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.parquet(folder)


def start(
    lake: Lake,
    name: str,
    stream: DataFrame,
    sink: Sink,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream`` to ``sink``.

    If ``every`` is a trigger interval such as "1 minute", the query keeps running. Otherwise it
    processes all available data and stops.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", lake.path(f"checkpoints/{name}"))
        .foreachBatch(sink)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, _query_settings(stream.sparkSession):
        return writer.start()


def make_table_sink(table: BatchTable) -> Sink:
    """Return a sink that appends each micro-batch to ``table``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table.batch_ids():
            # The batch is already written, but Spark only rebuilds its state if the batch is run.
            batch.write.format("noop").mode("overwrite").save()
        table.add(batch, batch_id)

    return sink


def cached(store: Sink, eager: bool = True) -> Sink:
    """Wrap ``store`` in a sink that caches each micro-batch so it is computed only once.

    If ``eager`` is false, the first action in ``store`` materializes the cache and should not run
    concurrently with other actions.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        try:
            batch.persist()
            if eager:
                batch.count()
            store(batch, batch_id)
        finally:
            batch.unpersist()

    return sink


def history(lake: Lake, name: str, key: str) -> MergedTable:
    """Return a job's table of processed rows, sorted by ``key`` for data skipping in ``earlier``."""
    return MergedTable(
        lake.spark, lake.path(name), lambda rows: rows.sortWithinPartitions(key)
    )


def earlier(table: MergedTable, batch: DataFrame, batch_id: int, key: str) -> DataFrame:
    """Read the rows written by previous batches, filtered to this batch's key ranges."""
    if not batch_id:
        return batch.limit(0)
    return table.read_unmerged(up_to=batch_id - 1).filter(
        build_key_range_filter(batch, key)
    )


def replay(
    lake: Lake,
    job: Callable[..., StreamingQuery],
    *tables: DataFrame,
    name: str,
    deliveries: int = 3,
) -> None:
    """Replay the unprocessed rows of stored tables through a streaming job.

    The first column of each table is its id, and rows with the same id are duplicates. All ids not
    yet landed are delivered in ascending order, even those lower than previously landed ids.
    ``job`` is called with the lake and one stream per table, whose files land under ``name``. It is
    restarted after each delivery to mimic scheduled runs.
    """
    spark = lake.spark
    landing_tables = [
        BatchTable(spark, lake.path(f"landing/{name}/{n}")) for n in range(len(tables))
    ]
    split_tasks = [
        partial(_get_pending_batches, *pair, deliveries)
        for pair in zip(landing_tables, tables)
    ]
    for batches in zip(*run_concurrently(spark, *split_tasks)):
        run_concurrently(
            spark,
            *[
                partial(landing.add, batch)
                for landing, batch in zip(landing_tables, batches)
            ],
        )
        streams = [
            read_parquet_stream(spark, landing.all_batches_pattern, rows.schema)
            for landing, rows in zip(landing_tables, tables)
        ]
        job(lake, *streams).awaitTermination()


def _get_pending_batches(
    landing: BatchTable, rows: DataFrame, deliveries: int
) -> list[DataFrame]:
    id_col = rows.columns[0]
    if landing.batch_ids():
        landed_ids = landing.read().select(id_col)
        # Duplicates differ only in their position in the files, so salt the join by position.
        indexed = rows.withColumn("_place", F.monotonically_increasing_id())
        pending = lookup_join(
            indexed, landed_ids.distinct(), [id_col], spread_by=["_place"], how="anti"
        )
        rows = stage(pending.drop("_place"), "pending")
    return split_by_arrival(rows, id_col, deliveries)


@contextmanager
def _query_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_SETTINGS`` unset in the session so a new query inherits them."""
    defaults = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)
