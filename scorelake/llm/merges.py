"""Vectorized byte-pair encoding (BPE) merges, applied in rounds to a flat array of symbols."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from scorelake.llm import arrays

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of sorted, bit-packed symbol pairs, their ranks, and each rank's merged symbol.

    ``reach`` is the maximum number of initial symbols that any merged symbol spans.
    """

    pair_keys: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    reach: int

    @classmethod
    def of(cls, merges: Sequence[tuple[int, int, int]]) -> Self:
        """Build the table from (left, right, product) merges in the order they were learned."""
        left, right, products = np.array(merges, np.int64).reshape(-1, 3).T
        last_rank_by_product = {
            product: rank for rank, (_, _, product) in enumerate(merges)
        }
        widths = {}
        for rank, (*pair, product) in enumerate(merges):
            # Merging several pairs of a word at once requires merges to be in dependency order.
            if any(last_rank_by_product.get(symbol, -1) >= rank for symbol in pair):
                raise ValueError(
                    f"Merge {rank} uses a symbol that a later merge makes."
                )
            width = sum(widths.get(symbol, 1) for symbol in pair)
            widths[product] = max(width, widths.get(product, 0))
        keys = left << 32 | right
        order = np.argsort(keys)
        pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        ranks = np.append(order, _NO_MERGE).astype(np.int32)
        return cls(pair_keys, ranks, products, max(widths.values(), default=1))

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to concatenated non-empty words and return the new symbols and lengths.

        Each round merges every word's lowest-rank pair and removes finished words. Long words also
        merge each pair with no lower rank within ``reach``, since no earlier merge could affect its
        symbols. As a result, they need hardly more rounds than short words.
        """
        symbols = symbols.astype(np.int64)
        active_words = np.arange(len(lengths))
        out_offsets = arrays.lengths_to_offsets(lengths)
        merged = np.empty(len(symbols), np.int32)
        merged_lengths = np.empty_like(lengths)
        # ranks[n] is the rank of the pair (symbols[n], symbols[n + 1]).
        ranks = np.empty(len(symbols), np.int32)
        stale_idx = np.arange(len(symbols))
        while len(active_words):
            offsets = arrays.lengths_to_offsets(lengths)
            ranks[stale_idx] = self._ranks_at(symbols, stale_idx)
            ranks[offsets[1:] - 1] = _NO_MERGE

            done = np.minimum.reduceat(ranks, offsets[:-1]) == _NO_MERGE
            keep_mask = np.repeat(~done, lengths)
            merged[
                arrays.concat_ranges(out_offsets[active_words[done]], lengths[done])
            ] = symbols[~keep_mask]
            merged_lengths[active_words[done]] = lengths[done]

            is_local_min = (ranks == self._lowest_nearby(ranks, offsets)) & (
                ranks != _NO_MERGE
            )
            merge_idx = _select_non_overlapping(np.flatnonzero(is_local_min), ranks)
            symbols[merge_idx] = self.products[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            ranks[merge_idx] = -1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            lengths = (lengths - np.diff(np.searchsorted(merge_idx, offsets)))[~done]
            active_words = active_words[~done]
            new_symbol_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.concatenate([new_symbol_idx, new_symbol_idx - 1])
        return (
            merged[arrays.concat_ranges(out_offsets[:-1], merged_lengths)],
            merged_lengths,
        )

    def _lowest_nearby(self, ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the minimum rank in each position's own and adjacent ``reach`` blocks per word."""
        n_blocks = -(-np.diff(offsets) // self.reach)
        block_idx = arrays.concat_ranges(0, n_blocks)
        starts = np.repeat(offsets[:-1], n_blocks) + self.reach * block_idx
        block_min = np.minimum.reduceat(ranks, starts)
        local_min = block_min.copy()
        non_first = np.flatnonzero(block_idx)
        local_min[non_first] = np.minimum(
            block_min[non_first], block_min[non_first - 1]
        )
        local_min[non_first - 1] = np.minimum(
            local_min[non_first - 1], block_min[non_first]
        )
        return np.repeat(local_min, np.diff(starts, append=len(ranks)))

    def _ranks_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        keys = symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        key_idx = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[key_idx] == keys, self.ranks[key_idx], _NO_MERGE)


def _select_non_overlapping(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Select every other pair, from the left, in each run of overlapping pairs such as ``aaaa``.

    A run whose first pair is not in ``positions`` is deferred, as another merge may still consume
    one of its symbols.
    """
    run_lengths = np.diff(arrays.run_offsets(positions - np.arange(len(positions))))
    run_pos = arrays.concat_ranges(0, run_lengths)
    return positions[
        (run_pos & 1 == 0) & (ranks[positions - run_pos - 1] != ranks[positions])
    ]
