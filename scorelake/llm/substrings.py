"""Substring deduplication: remove passages that already appear in an earlier document.

Shuffling a hash of every window would move more bytes than the corpus itself. Instead, texts are
parsed by recompression, and three shuffles compare symbols across the corpus, from coarse to fine:

1. High-level symbols of about 30 words each identify long duplicate passages in bulk.
2. Low-level anchors, about one per five windows, identify candidates among the remaining windows.
3. Only those candidate windows are compared, using 128-bit fingerprints.

The texts themselves are shuffled once, and every step reuses that exchange.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm import arrays
from scorelake.llm.postings import (
    filter_seen_in_earlier_docs,
    filter_seen_in_other_docs,
    make_postings,
)
from scorelake.llm.recompression import ParseLevel, window_anchors
from scorelake.llm.tasks import Columns, map_texts
from scorelake.llm.words import SECOND_BASE, Words

WINDOW_WORDS = 13
TOP_LEVEL = 12

# A run of windows in one text, starting at word indices in ``[start, start + count)``. If the key
# occurs earlier in the same text, ``echo`` is the distance in words back to its first occurrence.
_WINDOW_SCHEMA = "doc_id bigint, version int, start int, count int, echo int"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, text string"
)


def deduplicate_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller doc_id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, so a removed passage still counts for later documents. Repeats within
    a document are kept. Returns one row per input row: doc_id, n_words, n_removed, ``removed`` (word
    index ranges, end exclusive) and ``text``, with whitespace around the remaining words preserved.

    Null text is treated as empty, and texts shorter than a window are unchanged. Rows with the same
    doc_id do not affect each other, and rows with a null doc_id pass through without being matched.
    Other columns are ignored, and empty input produces no rows.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    # Distinguish different texts that share a doc_id.
    version = F.dense_rank().over(Window.partitionBy("doc_id").orderBy("text"))
    texts = docs.filter(F.col("doc_id").isNotNull()).repartition("doc_id")
    texts = texts.withColumn("version", version)

    def build_postings(
        df: DataFrame, func: Callable[..., Columns], key_schema: str
    ) -> DataFrame:
        return make_postings(
            df, partial(func, width=window_words), f"{key_schema}, {_WINDOW_SCHEMA}"
        )

    symbol_matches = filter_seen_in_earlier_docs(
        build_postings(texts, _top_symbol_postings, "key bigint, check bigint")
    )
    candidates = filter_seen_in_other_docs(
        build_postings(
            _with_marks(texts, symbol_matches), _unmarked_anchor_postings, "key bigint"
        )
    )
    window_matches = filter_seen_in_earlier_docs(
        build_postings(
            _with_marks(texts, candidates),
            _marked_window_postings,
            "key bigint, check bigint",
        )
    )
    marked_df = _with_marks(
        texts, symbol_matches.unionByName(window_matches)
    ).unionByName(
        docs.filter(F.col("doc_id").isNull()).withColumn("version", F.lit(0)),
        allowMissingColumns=True,
    )
    return map_texts(
        marked_df, partial(_remove_marked_words, width=window_words), _RESULT_SCHEMA
    )


def _with_marks(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Left-join each document's ``windows`` onto ``texts`` as a ``marks`` array column."""
    marks = F.collect_list(F.struct("version", "start", "count", "echo")).alias("marks")
    return texts.join(windows.groupBy("doc_id").agg(marks), "doc_id", "left")


def _get_marked_ranges(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges of marked window start positions, as indices into ``words``."""
    text_indices = arrays.parent_indices(
        batch["marks"].value_lengths().fill_null(0).to_numpy()
    )
    fields = batch["marks"].flatten().flatten()
    version, start, count, repeat_distance = (field.to_numpy() for field in fields)
    same_version = version == batch["version"].to_numpy()[text_indices]
    starts = words.offsets[text_indices[same_version]] + start[same_version]
    repeat_distance = repeat_distance[same_version]
    ends = starts + count[same_version]
    is_first_marked = arrays.coverage_mask(
        len(words), starts[repeat_distance == 0], ends[repeat_distance == 0]
    )[starts - repeat_distance]
    return starts[is_first_marked], ends[is_first_marked]


def _build_window_postings(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    counts: np.ndarray,
    **keys: np.ndarray,
) -> Columns:
    text_indices = words.text_of[starts]
    return {
        **{name: key.view(np.int64) for name, key in keys.items()},
        "doc_id": batch["doc_id"].to_numpy()[text_indices],
        "version": batch["version"].to_numpy()[text_indices],
        "start": (starts - words.offsets[text_indices]).astype(np.int32),
        "count": counts.astype(np.int32),
        "echo": (
            starts
            - starts[arrays.first_occurrence_indices(*keys.values(), text_indices)]
        ).astype(np.int32),
    }


def _build_run_postings(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, **keys: np.ndarray
) -> Columns:
    """Build one posting per run of consecutive windows with the same keys."""
    cumulative_gaps = starts - np.arange(len(starts))
    run_offsets = arrays.run_offsets(
        cumulative_gaps, words.text_of[starts], *keys.values()
    )
    run_keys = {name: key[run_offsets[:-1]] for name, key in keys.items()}
    return _build_window_postings(
        batch, words, starts[run_offsets[:-1]], np.diff(run_offsets), **run_keys
    )


def _top_symbol_postings(batch: pa.RecordBatch, width: int) -> Columns:
    """Build high-level symbol postings, each with a fingerprint of all windows starting in it."""
    words = Words.split(batch["text"])
    parse = ParseLevel.of(words, TOP_LEVEL)
    starts = parse.cuts[:-1]
    ends = np.minimum(
        parse.cuts[1:] + width - 1, words.offsets[words.text_of[starts] + 1]
    )
    has_full_window = ends - starts >= width
    starts = starts[has_full_window]
    ends = ends[has_full_window]
    checksum = words.fingerprints(starts, ends)
    counts = ends - starts - width + 1
    postings = _build_window_postings(
        batch, words, starts, counts, key=parse.names[has_full_window], check=checksum
    )
    # An ``echo`` back-reference verifies only its first window, so defer repeats to later steps.
    return {name: column[postings["echo"] == 0] for name, column in postings.items()}


def _unmarked_anchor_postings(batch: pa.RecordBatch, width: int) -> Columns:
    """Build anchor postings for windows not yet marked as duplicates.

    Marked windows can be skipped because their first occurrence represents them.
    """
    words = Words.split(batch["text"])
    starts = words.window_starts(width)
    starts = starts[
        ~arrays.coverage_mask(len(words), *_get_marked_ranges(batch, words))[starts]
    ]
    return _build_run_postings(
        batch, words, starts, key=window_anchors(words, starts, width)
    )


def _marked_window_postings(batch: pa.RecordBatch, width: int) -> Columns:
    batch = batch.filter(batch["marks"].is_valid())
    words = Words.split(batch["text"])
    starts = np.flatnonzero(
        arrays.coverage_mask(len(words), *_get_marked_ranges(batch, words))
    )
    key = words.fingerprints(starts, starts + width)
    checksum = words.fingerprints(starts, starts + width, SECOND_BASE)
    return _build_run_postings(batch, words, starts, key=key, check=checksum)


def _remove_marked_words(batch: pa.RecordBatch, width: int) -> Columns:
    words = Words.split(batch["text"])
    mark_starts, mark_ends = _get_marked_ranges(batch, words)
    removed_indices = np.flatnonzero(
        arrays.coverage_mask(len(words), mark_starts, mark_ends + width - 1)
    )
    run_offsets = arrays.run_offsets(
        removed_indices - np.arange(len(removed_indices)),
        words.text_of[removed_indices],
    )
    first_word = removed_indices[run_offsets[:-1]]
    last_word = removed_indices[run_offsets[1:] - 1]
    text_offsets = words.offsets[words.text_of[first_word]]
    spans = pa.StructArray.from_arrays(
        [first_word - text_offsets, last_word + 1 - text_offsets], ["start", "end"]
    )
    span_offsets = np.searchsorted(first_word, words.offsets)

    span_bytes = words.ends[last_word] - words.starts[first_word]
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[arrays.concat_ranges(words.starts[first_word], span_bytes)] = False
    keep_mask[words.text_starts[1:] - 1] = False
    output_lengths = (
        np.diff(words.text_starts) - 1 - arrays.segment_sums(span_bytes, span_offsets)
    )
    buffers = (
        arrays.lengths_to_offsets(output_lengths),
        np.frombuffer(words.data, np.uint8)[keep_mask],
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": np.diff(np.searchsorted(removed_indices, words.offsets)),
        "removed": arrays.to_list_array(spans, span_offsets),
        "text": pa.LargeStringArray.from_buffers(
            len(batch), *map(pa.py_buffer, buffers)
        ),
    }
