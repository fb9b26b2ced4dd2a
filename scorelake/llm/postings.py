"""Find keys shared by multiple documents in a single skew-resistant shuffle.

A posting is a row with a 64-bit ``key``, a ``doc_id`` and an optional ``check`` that extends the
key to 128 bits. Each task first compares its own postings map-side. A posting whose key occurs in
an earlier document there is a known duplicate, so it is salted to avoid a hot key. For each batch
of about a million postings, only one document per key reaches that key's unsalted partition.

A posting with a nonzero ``echo`` repeats a key within its own document. It is also salted and
always passes the filters, since the caller can resolve it from the first occurrence's result.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scorelake.llm.arrays import first_occurrence_indices
from scorelake.llm.tasks import Batches, Columns, map_partitions, slice_batches

_LOCAL_COMPARISON_BATCH_SIZE = 1 << 20

# Values of the ``standing`` column: a posting's status after the map-side comparison.
_ALONE, _FIRST, _LATER = 0, 1, 2


def make_postings(
    docs: DataFrame, extract_postings: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Build postings for ``filter_seen_in_earlier_docs`` or ``filter_seen_in_other_docs``.

    ``docs`` must be sorted within partitions, so that a retried task salts the same postings.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for postings in _coalesce_slices(map(extract_postings, slice_batches(batches))):
            yield {**postings, "standing": _classify_occurrences(postings)}

    return map_partitions(docs, process_partition, f"{schema}, standing tinyint")


def filter_seen_in_earlier_docs(postings: DataFrame) -> DataFrame:
    """Return the postings whose key also occurs in a document with a smaller ``doc_id``."""
    min_doc_id = F.min("doc_id").over(_same_key(postings))
    is_duplicate = (F.col("standing") == _LATER) | (min_doc_id < F.col("doc_id"))
    return (
        postings.withColumn("is_held", is_duplicate)
        .filter("is_held")
        .drop("is_held", "standing")
    )


def filter_seen_in_other_docs(postings: DataFrame) -> DataFrame:
    """Return the postings whose key also occurs in any other document."""
    key_window = _same_key(postings)
    min_doc_id = F.min("doc_id").over(key_window)
    max_doc_id = F.max("doc_id").over(key_window)
    is_duplicate = (F.col("standing") != _ALONE) | (min_doc_id < max_doc_id)
    return (
        postings.withColumn("is_held", is_duplicate)
        .filter("is_held")
        .drop("is_held", "standing")
    )


def _same_key(postings: DataFrame) -> WindowSpec:
    key_cols = [name for name in ("key", "check") if name in postings.columns]
    return Window.partitionBy(
        *key_cols, F.when(F.col("standing") == _LATER, F.col("doc_id"))
    )


def _coalesce_slices(slices: Iterable[Columns]) -> Iterator[Columns]:
    def concat_chunks(chunks: list[Columns]) -> Columns:
        return {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in chunks[0]
        }

    chunks, row_count = [], 0
    for chunk in slices:
        chunks.append(chunk)
        row_count += len(chunk["key"])
        if row_count >= _LOCAL_COMPARISON_BATCH_SIZE:
            batch, chunks, row_count = concat_chunks(chunks), [], 0
            yield batch
    if row_count:
        yield concat_chunks(chunks)


def _classify_occurrences(postings: Columns) -> np.ndarray:
    group_ids = first_occurrence_indices(
        *[postings[name] for name in ("key", "check") if name in postings]
    )
    min_doc_ids = postings["doc_id"].copy()
    np.minimum.at(min_doc_ids, group_ids, postings["doc_id"])
    is_later = postings["doc_id"] > min_doc_ids[group_ids]
    first_doc_status = np.full(len(group_ids), _ALONE, np.int8)
    first_doc_status[group_ids[is_later]] = _FIRST
    return np.where(
        is_later | (postings.get("echo", 0) != 0),
        np.int8(_LATER),
        first_doc_status[group_ids],
    )
