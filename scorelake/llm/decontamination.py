"""Benchmark decontamination: detect benchmark items in training documents.

Benchmark items are split into chunks of a few dozen words and indexed with BM25. Every passage of
every document is a query. Passages overlap, so each copied chunk is fully contained in one of them.
Candidates scoring above the threshold are then verified by n-gram overlap with the item's question
and answer. The index is broadcast, so the corpus is only scanned, never shuffled.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm import arrays
from scorelake.llm.bm25 import Bm25Index
from scorelake.llm.tasks import Columns, filter_texts, map_texts
from scorelake.llm.words import ALPHANUMERIC, Words
from scorelake.sources.scratch import stage

_LEAK_SCHEMA = {
    "item_id": "bigint",
    "leak": "string",
    "score": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
}

# Patterns that mark the end of the question in a single-text item, in order of preference.
_QUESTION_END_PATTERNS = (
    re.compile(r"(?i)\s(?=(?:answer|solution|a) ?:)"),
    re.compile(r"\?(?=\W{0,8}\w)"),
)


def split_item(text: str | None) -> tuple[str, str]:
    """Split text into question and answer at an answer label, a question mark or two thirds in."""
    text = text or ""
    for pattern in _QUESTION_END_PATTERNS:
        if ends := [match.end() for match in pattern.finditer(text)]:
            return text[: ends[-1]], text[ends[-1] :]
    words = text.split()
    split_idx = len(words) - len(words) // 3
    return " ".join(words[:split_idx]), " ".join(words[split_idx:])


def _tokenize(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase alphanumeric words."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        texts = pa.array([raw.decode(errors="replace") for raw in raw_texts])
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return Words.split(normalised, ALPHANUMERIC)


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A benchmark shard and its BM25 index. Each item stores question words, then answer words."""

    ids: list[int | None]
    hashes: np.ndarray
    offsets: np.ndarray
    item_of_piece: np.ndarray
    index: Bm25Index

    @classmethod
    def of(cls, table: pa.Table, chunk_size: int) -> Self | None:
        """Build the index from a table of items, or return None if they contain no words."""
        if "text" in table.column_names:
            qa_pairs = map(split_item, table["text"].to_pylist())
        else:
            qa_pairs = zip(table["question"].to_pylist(), table["answer"].to_pylist())
        words = _tokenize(
            pa.array([part for pair in qa_pairs for part in pair], pa.string())
        )
        if not len(words):
            return None
        lengths = np.diff(words.offsets[::2])
        n_chunks = -(-lengths // chunk_size)
        item_idx = arrays.parent_indices(n_chunks)
        chunk_lens = (
            lengths[item_idx] + arrays.concat_ranges(0, n_chunks)
        ) // n_chunks[item_idx]
        index = Bm25Index.of(words.hashes, chunk_lens)
        return cls(
            table["item_id"].to_pylist(), words.hashes, words.offsets, item_idx, index
        )


@dataclass(frozen=True)
class Decontaminator:
    """Detects benchmark items in documents, ignoring case and punctuation.

    Items have an item_id and either ``question`` and ``answer``, or a single ``text`` that is split
    by ``split_item``. An item is a candidate for a passage if the passage reaches ``min_score``
    times the BM25 self-score of one of the item's chunks. An item's word counts as overlapping if
    it is part of an n-gram of ``gram_words`` words that also occurs near the passage. The item has
    leaked if both question and answer reach ``min_overlap``, or if just one of them does, with at
    least ``min_words_alone`` overlapping words.

    About ``index_bytes`` of items are collected and broadcast at a time. A larger benchmark is
    sharded into several indexes, and each shard is queried with all passages.

    Null and empty texts and items without words never match, and an empty table on either side
    produces no leaks. Texts are never truncated. Items are deduplicated, and each document row is
    checked independently, even if its doc_id is null.
    """

    min_score: float = 0.6
    min_overlap: float = 0.5
    min_words_alone: int = 13
    gram_words: int = 3
    piece_words: int = 32
    index_bytes: int = 8 << 20

    def leaks(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return one row per document and leaked item. Extra input columns are ignored.

        The columns are doc_id, item_id, ``leak`` (``both``, ``question`` or ``answer``), the best
        passage's ``score``, ``question_overlap`` and ``answer_overlap``.
        """
        docs = docs.select(F.col("doc_id").cast("bigint"), "text")
        schema = ", ".join(["doc_id bigint", *map(" ".join, _LEAK_SCHEMA.items())])

        def make_search_fn(shard: Broadcast) -> Callable[[pa.RecordBatch], Columns]:
            def search_batch(batch: pa.RecordBatch) -> Columns:
                matches = list(self._leaks_in(batch["text"], shard.value))
                row_idx, *columns = (
                    zip(*matches) if matches else [()] * (1 + len(_LEAK_SCHEMA))
                )
                doc_ids = batch["doc_id"].take(pa.array(row_idx, pa.int64()))
                return {"doc_id": doc_ids, **dict(zip(_LEAK_SCHEMA, columns))}

            return search_batch

        results = [
            map_texts(docs, make_search_fn(shard), schema)
            for shard in self._indexes(items)
        ]
        return reduce(DataFrame.union, results)

    def clean(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that contain no benchmark item, preserving all columns."""

        def drop_contaminated(df: DataFrame, shard: Broadcast) -> DataFrame:
            def is_clean(texts: pa.Array) -> np.ndarray:
                contaminated_idx = [
                    row_idx for row_idx, *_ in self._leaks_in(texts, shard.value)
                ]
                return np.isin(np.arange(len(texts)), contaminated_idx, invert=True)

            return filter_texts(df, is_clean)

        first_shard, *remaining_shards = self._indexes(items)
        clean_docs = drop_contaminated(docs, first_shard)
        for shard in remaining_shards:
            # Materialize between shards so that a task never holds several indexes at once.
            clean_docs = drop_contaminated(stage(clean_docs, "clean"), shard)
        return clean_docs

    def _indexes(self, items: DataFrame) -> list[Broadcast]:
        cols = (
            ["question", "answer"]
            if {"question", "answer"} <= {*items.columns}
            else ["text"]
        )
        items = items.select(F.col("item_id").cast("bigint"), *cols).distinct()
        (total_bytes,) = items.agg(
            F.sum(F.octet_length(F.concat_ws("", *cols)) + 8)
        ).first()
        n_shards = 1 + (total_bytes or 0) // self.index_bytes
        shard_id = F.pmod(F.xxhash64(*items.columns), F.lit(n_shards))
        shards = (items.filter(shard_id == i).toArrow() for i in range(n_shards))
        broadcast = items.sparkSession.sparkContext.broadcast
        return [
            broadcast(_BenchmarkIndex.of(shard, self.piece_words)) for shard in shards
        ]

    def _leaks_in(
        self, texts: pa.Array, shard: _BenchmarkIndex | None
    ) -> Iterator[tuple]:
        """Yield the text's row index followed by the ``_LEAK_SCHEMA`` values for each leak."""
        if shard is None:
            return
        words = _tokenize(texts)
        for (row_idx, item_idx), passages in self._retrieve(words, shard).items():
            start, answer_start, end = shard.offsets[2 * item_idx : 2 * item_idx + 3]
            hashes = words.hashes[words.offsets[row_idx] : words.offsets[row_idx + 1]]
            starts, scores = map(np.array, zip(*passages))
            windows = _extract_context_windows(
                hashes, starts, end - start + 2 * self.piece_words
            )
            mask = self._shared_words(shard.hashes[start:end], windows)
            question_mask = mask[: answer_start - start]
            answer_mask = mask[answer_start - start :]
            if leak_type := self._verdict(question_mask, answer_mask):
                yield row_idx, shard.ids[
                    item_idx
                ], leak_type, scores.max(), _overlap_ratio(
                    question_mask
                ), _overlap_ratio(
                    answer_mask
                )

    def _retrieve(
        self, words: Words, shard: _BenchmarkIndex
    ) -> dict[tuple[int, int], list[tuple]]:
        """Map each candidate (text, item) pair to the word offsets and scores of its passages.

        Passages are sliding windows of two chunk lengths, with a stride of one chunk length.
        """
        n_passages = np.maximum(-(-words.counts // self.piece_words) - 1, 1)
        passage_offsets = arrays.lengths_to_offsets(n_passages)
        terms = shard.index.terms.get_indexer(words.hashes)
        in_vocab_idx = np.flatnonzero(terms >= 0)
        terms = terms[in_vocab_idx]
        row_idx = words.text_of[in_vocab_idx]
        chunk = (in_vocab_idx - words.offsets[row_idx]) // self.piece_words
        passage_idx = np.concatenate(
            [np.maximum(chunk - 1, 0), np.minimum(chunk, n_passages[row_idx] - 1)]
        )
        queries = np.tile(passage_offsets[row_idx], 2) + passage_idx
        hits = shard.index.search(queries, np.tile(terms, 2), self.min_score)

        row_idx = np.searchsorted(passage_offsets, hits.queries, side="right") - 1
        starts = (hits.queries - passage_offsets[row_idx]) * self.piece_words
        candidates = {}
        pairs = zip(row_idx.tolist(), shard.item_of_piece[hits.entries].tolist())
        for pair, passage in zip(pairs, zip(starts, hits.scores)):
            candidates.setdefault(pair, []).append(passage)
        return candidates

    def _shared_words(
        self, item_hashes: np.ndarray, windows: list[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the item's words covered by an n-gram found in any context window."""
        width = min(self.gram_words, len(item_hashes))
        context_ngrams = np.concatenate(
            [_hash_ngrams(window, width) for window in windows]
        )
        matches = np.flatnonzero(
            np.isin(_hash_ngrams(item_hashes, width), context_ngrams)
        )
        return arrays.coverage_mask(len(item_hashes), matches, matches + width)

    def _verdict(
        self, question_mask: np.ndarray, answer_mask: np.ndarray
    ) -> str | None:
        masks = {"question": question_mask, "answer": answer_mask}
        masks = {name: mask for name, mask in masks.items() if len(mask)}
        overlapping = [
            name for name, mask in masks.items() if mask.mean() >= self.min_overlap
        ]
        if len(overlapping) == 2:
            return "both"
        for name in overlapping:
            if masks[name].sum() >= min(
                self.min_words_alone, len(question_mask) + len(answer_mask)
            ):
                return name
        return None


def _extract_context_windows(
    text: np.ndarray, starts: np.ndarray, radius: int
) -> list[np.ndarray]:
    """Return the windows within ``radius`` words of each start position, merging overlaps."""
    starts = np.sort(starts)
    clusters = np.split(starts, 1 + np.flatnonzero(np.diff(starts) > 2 * radius))
    return [
        text[max(cluster[0] - radius, 0) : cluster[-1] + radius] for cluster in clusters
    ]


def _hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    ngrams = hashes
    for shift in range(1, width):
        ngrams = arrays.mix64(ngrams[:-1]) + hashes[shift:]
    return ngrams


def _overlap_ratio(mask: np.ndarray) -> float | None:
    return float(mask.mean()) if len(mask) else None
