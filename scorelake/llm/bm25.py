"""A BM25 inverted index with block-max WAND search, vectorized across queries.

WAND keeps a cursor in each query term's posting list and skips documents whose score upper bound
is below the threshold. Block maxima tighten that bound using the maximum weight in each posting
block (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011).
The cursors for thousands of queries are stored in one array and processed together at each step.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from scorelake.llm import arrays

K1, B = 1.2, 0.75
BLOCK_POSTINGS = 8

# Weights are multiples of 1 / _FIXED_POINT_SCALE, so sums and bounds are exact in any order.
_FIXED_POINT_SCALE = 1 << 24
# Bit width of the low value when two values are packed into one sortable integer.
_PACK_BITS = 32
_LOW_MASK = (1 << _PACK_BITS) - 1


class Hits(NamedTuple):
    """The (query, document) pairs whose scores meet the threshold."""

    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class Bm25Index:
    """Posting lists split into blocks. Each document's weights sum to 1, its score against itself.

    ``postings`` holds packed (term, document) pairs in ascending order, and ``block_ends`` holds
    the largest pair each block can contain. Every posting list ends with an empty sentinel block.
    """

    terms: pd.Index
    # Maps internal document ids to their original input indices.
    entries: np.ndarray
    list_starts: np.ndarray
    block_ends: np.ndarray
    block_maxima: np.ndarray
    postings: np.ndarray
    # Per posting: its weight, the maximum weight from there to the end of its list, and its block.
    weights: np.ndarray
    bounds: np.ndarray
    blocks: np.ndarray
    # Posting indices sorted by document, and each posting's rank in that order.
    by_entry: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, word_hashes: np.ndarray, doc_lengths: np.ndarray) -> Self:
        """Build an index from flattened word hashes and the length of each document."""
        term_codes, terms = pd.factorize(word_hashes)
        pairs, term_freqs = np.unique(
            term_codes << _PACK_BITS | arrays.parent_indices(doc_lengths),
            return_counts=True,
        )
        term_ids = pairs >> _PACK_BITS
        doc_ids = pairs & _LOW_MASK
        doc_freqs = np.bincount(term_ids)
        idf = np.log1p((len(doc_lengths) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * doc_lengths / doc_lengths.mean())
        scores = (
            idf[term_ids] * term_freqs * (K1 + 1) / (term_freqs + length_norm[doc_ids])
        )
        weights = np.ceil(
            _FIXED_POINT_SCALE * scores / np.bincount(doc_ids, scores)[doc_ids]
        ).astype(np.int64)

        # Order documents by descending maximum term weight so that upper bounds drop quickly.
        max_weights = np.zeros(len(doc_lengths), np.int64)
        np.maximum.at(max_weights, doc_ids, weights)
        doc_order = np.argsort(-max_weights, kind="stable")
        pairs = term_ids << _PACK_BITS | np.argsort(doc_order)[doc_ids]
        pairs, weights = np.sort(pairs), weights[np.argsort(pairs)]

        list_ends = np.cumsum(doc_freqs)
        postings = np.insert(
            pairs, list_ends, np.arange(len(terms)) << _PACK_BITS | _LOW_MASK
        )
        weights = np.insert(weights, list_ends, 0)
        block_ids = np.insert(
            arrays.concat_ranges(0, doc_freqs) // BLOCK_POSTINGS, list_ends, -1
        )
        block_offsets = arrays.run_offsets(block_ids)
        posting_order = np.argsort(postings & _LOW_MASK, kind="stable")
        # Bias each list above the next so one reverse cumulative max resets at list boundaries.
        list_bias = -(postings >> _PACK_BITS) << _PACK_BITS
        return cls(
            terms=pd.Index(terms),
            entries=doc_order,
            list_starts=arrays.lengths_to_offsets(doc_freqs + 1)[:-1],
            block_ends=postings[block_offsets[1:] - 1],
            block_maxima=np.maximum.reduceat(weights, block_offsets[:-1]),
            postings=postings,
            weights=weights,
            bounds=np.maximum.accumulate((list_bias + weights)[::-1])[::-1] - list_bias,
            blocks=arrays.parent_indices(np.diff(block_offsets)),
            by_entry=posting_order,
            places=np.argsort(posting_order),
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Hits:
        """Find all documents scoring at least ``threshold`` for queries given as (query, term) pairs.

        Term ids are indices into ``self.terms``. Duplicate terms within a query count once.
        """
        min_score = max(1, int(np.ceil(threshold * _FIXED_POINT_SCALE)))
        # A cursor packs its query id with the rank of its current posting in document order.
        cursors = np.sort(
            query_ids << _PACK_BITS | self.places[self.list_starts[term_ids]]
        )
        cursors = cursors[arrays.changes(cursors)]
        hit_batches = [Hits(cursors[:0], cursors[:0], np.zeros(0))]
        while len(cursors):
            cursors, hits = self._step(cursors, min_score)
            hit_batches.append(hits)
        return Hits(*map(np.concatenate, zip(*hit_batches)))

    def _step(self, cursors: np.ndarray, min_score: int) -> tuple[np.ndarray, Hits]:
        """Evaluate one pivot document per query; return the sorted remaining cursors and the hits."""
        posting_indices = self.by_entry[cursors & _LOW_MASK]
        query_ids = cursors >> _PACK_BITS
        doc_ids = self.postings[posting_indices] & _LOW_MASK
        offsets = arrays.run_offsets(query_ids)

        # The pivot is the first cursor at which the cumulative upper bound reaches the threshold.
        cumulative_bounds = arrays.lengths_to_offsets(self.bounds[posting_indices])
        pivots = (
            np.searchsorted(
                cumulative_bounds, cumulative_bounds[offsets[:-1]] + min_score
            )
            - 1
        )
        has_pivot = pivots < offsets[1:]
        starts = offsets[:-1][has_pivot]
        pivots = pivots[has_pivot]
        ends = offsets[1:][has_pivot]
        cursor_keys = query_ids << _PACK_BITS | doc_ids
        pivot_ends = np.searchsorted(cursor_keys, cursor_keys[pivots], side="right")
        query_ids = query_ids[pivots]
        pivot_docs = doc_ids[pivots]
        counts = pivot_ends - starts
        posting_indices = posting_indices[arrays.concat_ranges(starts, counts)]
        group_starts = arrays.lengths_to_offsets(counts)[:-1]
        term_prefixes = self.postings[posting_indices] & ~_LOW_MASK
        pivot_postings = term_prefixes | np.repeat(pivot_docs, counts)

        # If the block maxima sum below the threshold, skip to the next block boundary or cursor.
        blocks = _advance_cursors(
            self.block_ends, self.blocks[posting_indices], pivot_postings
        )
        is_candidate = (
            np.add.reduceat(self.block_maxima[blocks], group_starts) >= min_score
        )
        min_block_ends = np.minimum.reduceat(
            self.block_ends[blocks] & _LOW_MASK, group_starts
        )
        next_docs = np.where(
            pivot_ends < ends, doc_ids.take(pivot_ends, mode="clip"), _LOW_MASK
        )
        targets = np.where(
            is_candidate, pivot_docs, np.minimum(min_block_ends + 1, next_docs)
        )
        posting_indices = _advance_cursors(
            self.postings, posting_indices, term_prefixes | np.repeat(targets, counts)
        )

        on_pivot = self.postings[posting_indices] == pivot_postings
        scores = np.add.reduceat(self.weights[posting_indices] * on_pivot, group_starts)
        is_hit = scores >= min_score
        matched_docs = self.entries[pivot_docs[is_hit]]
        hits = Hits(
            query_ids[is_hit],
            matched_docs,
            np.minimum(scores[is_hit] / _FIXED_POINT_SCALE, 1),
        )

        posting_indices += on_pivot
        advanced_cursors = (
            np.repeat(query_ids << _PACK_BITS, counts) | self.places[posting_indices]
        )[self.bounds[posting_indices] > 0]
        unchanged_cursors = cursors[arrays.concat_ranges(pivot_ends, ends - pivot_ends)]
        return (
            np.sort(
                np.concatenate([np.sort(advanced_cursors), unchanged_cursors]),
                kind="stable",
            ),
            hits,
        )


def _advance_cursors(
    keys: np.ndarray, indices: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Advance each index to the first key at or above its target. Most need only one step."""
    indices = indices + (keys[indices] < targets)
    unresolved = np.flatnonzero(keys[indices] < targets)
    indices[unresolved] = np.searchsorted(keys, targets[unresolved])
    return indices
