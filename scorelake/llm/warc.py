"""Write web pages to WARC archives and read them back.

Tasks stream the archives through ``pyarrow.fs``, so they must be on storage accessible to all
executors. A set of archives is represented as a DataFrame with a ``path`` column.
"""

import hashlib
import re
import time
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    map_partitions,
    slice_batches,
)
from scorelake.llm.warc_format import Record, read_records, target_uri
from scorelake.operators.dedupe import keep_first
from scorelake.operators.joins import lookup_join
from scorelake.session import shuffle_partitions
from scorelake.sources import files
from scorelake.sources.scratch import stage

ARCHIVE_BYTES = 1 << 30
# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_ID = re.compile(r"<urn:scorelake:\w+:(-?\d+)>")
# Approximate memory overhead per capture, excluding the payload.
_CAPTURE_BYTES = 1024

CAPTURE_SCHEMA = {
    "record_id": "string",
    "page_id": "bigint",
    "url": "string",
    "date": "string",
    "record_type": "string",
    "refers_to": "bigint",
    "payload_digest": "string",
    "payload_bytes": "bigint",
    "path": "string",
    "offset": "bigint",
    "length": "bigint",
}


def write_archives(
    pages: DataFrame, directory: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write one WARC record per page (page_id, url, html, optional ``fetched_at`` timestamp).

    The payload is the UTF-8 encoded html, with no size limit, or empty if html is null. Payloads
    of at least 100 bytes are deduplicated: the lowest page_id is written as a response and the
    rest as revisits of it. Rows that repeat the lowest id or have a null id are also responses.
    A null url defaults to ``about:blank`` and a missing timestamp to the epoch. Other columns are
    ignored.

    Returns the archive manifest (path, records, bytes), which is also saved as ``manifest`` in
    ``directory`` and must not already exist. It lists only the output of completed tasks, so
    archives orphaned by a lost executor are never read. Empty input produces no archives.
    """
    spark = pages.sparkSession
    directory, crawl_id = files.qualify_path(spark, directory), uuid.uuid4().hex
    has_timestamp = dict(pages.dtypes).get("fetched_at") == "timestamp"
    epoch_seconds = F.unix_seconds("fetched_at") if has_timestamp else F.lit(None)
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        F.coalesce(epoch_seconds, F.lit(0)).cast("bigint").alias("seconds"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))

    def write_partition(batches: Batches) -> Iterator[Columns]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        members = (_page_to_record(row, crawl_id).compressed() for row in rows)
        for first_member in members:
            yield _write_archive(
                directory, chain([first_member], members), archive_bytes
            )

    pages = pages.join(_find_revisits(pages), ["page_id", "digest"], "left")
    manifest = map_partitions(
        pages, write_partition, "path string, records bigint, bytes bigint"
    )
    manifest.write.parquet(files.join(directory, "manifest"))
    return spark.read.schema(manifest.schema).parquet(files.join(directory, "manifest"))


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """List archive paths from the manifest, falling back to a recursive ``*.warc.gz`` search."""
    if files.exists(spark, files.join(directory, "manifest")):
        return spark.read.parquet(files.join(directory, "manifest")).select("path")
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    return (
        spark.read.format("binaryFile")
        .options(**options)
        .load(directory)
        .select("path")
    )


def read_pages(archives: DataFrame) -> DataFrame:
    """Read captures with their full ``payload``, which is null if a revisit cannot be resolved."""

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batch_by_size(read_captures(batches), BATCH_BYTES):
            yield {
                name: [row[name] for row in batch]
                for name in [*CAPTURE_SCHEMA, "payload"]
            }

    schema = ", ".join([*map(" ".join, CAPTURE_SCHEMA.items()), "payload binary"])
    captures = stage(
        map_partitions(repartition_archives(archives), read_partition, schema),
        "captures",
    )
    responses = captures.filter(F.col("record_type") == "response")
    revisits = captures.filter(F.col("record_type") == "revisit").drop("payload")
    originals = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest"
    )
    payloads = keep_first(originals, ["payload_digest"], ["record_id"])
    payloads = payloads.select("payload_digest", "payload")
    resolved_revisits = lookup_join(
        revisits, payloads, ["payload_digest"], spread_by=["record_id"]
    )
    return responses.unionByName(resolved_revisits)


def repartition_archives(archives: DataFrame) -> DataFrame:
    """Repartition paths for parallelism, as Spark underestimates the work in such a small table."""
    return archives.select("path").repartition(
        shuffle_partitions(archives.sparkSession), "path"
    )


def read_captures(path_batches: Batches) -> Iterator[dict]:
    """Yield a task's responses and revisits as ``CAPTURE_SCHEMA`` fields plus the stored payload.

    Response digests are computed from the payload. A mismatch with the header raises ValueError.
    """
    for path in chain.from_iterable(
        batch["path"].to_pylist() for batch in path_batches
    ):
        file_system, location = _resolve_path(path)
        with file_system.open_input_stream(
            location, None, buffer_size=1 << 20
        ) as stream:
            for offset, length, record in read_records(stream):
                if record.fields.get("warc-type") in ("response", "revisit"):
                    yield {
                        **_record_to_capture(record),
                        "path": path,
                        "offset": offset,
                        "length": length,
                    }


def batch_by_size(captures: Iterable[dict], batch_bytes: int) -> Iterator[list[dict]]:
    """Group captures into batches, flushing each once it reaches or exceeds ``batch_bytes``."""
    batch, size = [], 0
    for capture in captures:
        batch.append(capture)
        size += _CAPTURE_BYTES + len(capture["payload"] or b"")
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return the page_id, digest and ``original`` of each page with a duplicate payload."""
    eligible = pages.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= MIN_REVISIT_BYTES)
    )
    eligible = stage(eligible.drop("payload"), "digests")
    originals = eligible.groupBy("digest").agg(
        F.min(F.struct("page_id", "url", "seconds")).alias("original"),
        F.max("page_id").alias("last_id"),
    )
    originals = originals.filter(F.col("original.page_id") < F.col("last_id"))
    originals = stage(originals.drop("last_id"), "originals")
    matches = eligible.select("page_id", "digest")
    matches = lookup_join(
        matches, originals, ["digest"], spread_by=["page_id"], how="inner"
    )
    return stage(
        matches.filter(F.col("page_id") > F.col("original.page_id")).distinct(),
        "revisits",
    )


def _page_to_record(page: dict, crawl_id: str) -> Record:
    original = page["original"]
    payload = page["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(crawl_id, page["page_id"]),
        "WARC-Date": _format_warc_date(page["seconds"]),
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(crawl_id, original["page_id"])
        fields["WARC-Refers-To-Target-URI"] = target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = _format_warc_date(original["seconds"])
    return Record(fields, _HTTP_HEAD % len(payload) + (b"" if original else payload))


def _record_to_capture(record: Record) -> dict:
    fields, (http_headers, payload) = record.fields, record.http_message()
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "response":
        size = len(payload)
        if algorithm in ("", "sha256") and len(digest) in (0, 64):
            declared_digest = digest
            digest = hashlib.sha256(payload).hexdigest()
            if declared_digest not in ("", digest):
                raise ValueError(
                    f"The payload of {fields['warc-record-id']} has changed."
                )
    else:
        declared_size = http_headers.get("content-length", "")
        size = int(declared_size) if declared_size.isdecimal() else None
        payload = None
    return {
        "record_id": fields["warc-record-id"],
        "page_id": _parse_page_id(fields["warc-record-id"]),
        "url": fields["warc-target-uri"],
        "date": fields["warc-date"],
        "record_type": fields["warc-type"],
        "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def _write_archive(
    directory: str, members: Iterator[bytes], archive_bytes: int
) -> Columns:
    """Write gzip members until ``archive_bytes`` is reached. The filename is unique per attempt."""
    name = f"{uuid.uuid4().hex}.warc.gz"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": _format_warc_date(int(time.time())),
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    warcinfo = Record(
        fields, b"software: scorelake\r\nformat: WARC File Format 1.1\r\n"
    )
    file_system, location = _resolve_path(directory)
    file_system.create_dir(location)
    with file_system.open_output_stream(
        f"{location}/{name}", None, buffer_size=1 << 20
    ) as stream:
        size, record_count = stream.write(warcinfo.compressed()), 0
        for member in members:
            size, record_count = size + stream.write(member), record_count + 1
            if size >= archive_bytes:
                break
    return {
        "path": [files.join(directory, name)],
        "records": [record_count],
        "bytes": [size],
    }


def _resolve_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, rest = path.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(rest, '/:@')}")


def _make_record_id(crawl_id: str, page_id: int | None) -> str:
    return (
        f"<{uuid.uuid4().urn}>"
        if page_id is None
        else f"<urn:scorelake:{crawl_id}:{page_id}>"
    )


def _parse_page_id(record_id: str) -> int | None:
    match = _PAGE_ID.fullmatch(record_id)
    return int(match[1]) if match else None


def _format_warc_date(epoch_seconds: int) -> str:
    return datetime.fromtimestamp(epoch_seconds, UTC).isoformat().replace("+00:00", "Z")
