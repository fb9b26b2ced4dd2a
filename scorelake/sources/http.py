"""Bulk HTTP fetching for a DataFrame of requests."""

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Protocol, runtime_checkable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scorelake import schemas
from scorelake.session import shuffle_partitions

# Takes a URL and a timeout in seconds. Returns (status, body), or raises if there is no response.
Transport = Callable[[str, float], tuple[int, str]]

TIMEOUT_SECONDS = 30


@runtime_checkable
class BulkTransport(Protocol):
    """A transport that serves all requests at once, e.g. from a mirror or recorded responses."""

    def answer_all(self, requests_df: DataFrame) -> DataFrame:
        """Return the requests with status, body, error and fetched_at columns added."""


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send one GET request (the default transport). HTTP error statuses are returned, not raised."""
    # URLs come from remote documents, so they must not be able to reference local files.
    if not url.startswith(("http://", "https://")):
        raise ValueError(f"Not an HTTP url: {url}")
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def fetch(
    requests_df: DataFrame,
    transport: Transport | BulkTransport = http_get,
    *,
    timeout: float = TIMEOUT_SECONDS,
    num_partitions: int | None = None,
    threads_per_task: int = 8,
) -> DataFrame:
    """Call ``transport`` once for each row's ``url`` and add status, body, error and fetched_at.

    Failed requests are recorded in ``error``; they are not retried and do not fail the job.
    Concurrency is capped at ``num_partitions * threads_per_task`` to limit load on the service.
    Every action on the result resends the requests, so materialize it before use.
    """
    if isinstance(transport, BulkTransport):
        return transport.answer_all(requests_df)
    response_type = pa.struct(
        [
            ("status", pa.int32()),
            ("body", pa.string()),
            ("error", pa.string()),
            ("fetched_at", pa.timestamp("us", "UTC")),
        ]
    )
    max_buffered_responses = 64 * threads_per_task

    def fetch_url(url: str) -> tuple:
        fetched_at = datetime.now(UTC)
        try:
            status, body = transport(url, timeout)
        except Exception as error:
            return None, None, f"{type(error).__name__}: {error}", fetched_at
        return status, body, None, fetched_at

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads_per_task) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, max_buffered_responses):
                    chunk = batch.slice(start, max_buffered_responses)
                    responses = pa.array(
                        list(pool.map(fetch_url, chunk["url"].to_pylist())),
                        response_type,
                    )
                    yield pa.RecordBatch.from_arrays(
                        [*chunk.columns, *responses.flatten()],
                        [*chunk.schema.names, *response_type.names],
                    )

    response_fields = StructType.fromDDL(schemas.to_ddl(schemas.RESPONSE_FIELDS)).fields
    df = requests_df.repartition(
        num_partitions or shuffle_partitions(requests_df.sparkSession), "url"
    )
    return df.mapInArrow(
        fetch_partition, StructType([*requests_df.schema.fields, *response_fields])
    )
