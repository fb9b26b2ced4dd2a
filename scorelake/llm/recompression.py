"""Recompression: parse word sequences so that identical passages get identical interior symbols.

Each level replaces every run of one symbol, and then every pair of a "left" and a "right" symbol,
with a new symbol (Jeż, "Recompression: a simple and powerful technique for word equations", 2016).
A symbol's id is a hash of its children, and one bit of that id marks it as left or right. Ids are
therefore consistent across tasks without a shared dictionary.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from scorelake.llm.arrays import mix64
from scorelake.llm.words import BASE, Words

_NO_ANCHOR = np.iinfo(np.uint64).max
# The high bits of an anchor hold its symbol's inverted length, so that longer symbols sort first.
_LENGTH_BITS = 6


@dataclass(frozen=True)
class ParseLevel:
    """One level of the parse for a batch of texts.

    Symbol ``n`` has the id ``names[n]`` and spans the words from ``cuts[n]`` up to
    ``cuts[n + 1]``. ``is_border`` flags the word boundaries that are also text boundaries.
    """

    level: int
    names: np.ndarray
    cuts: np.ndarray
    is_border: np.ndarray

    @classmethod
    def of(cls, words: Words, level: int = 0) -> Self:
        """Parse ``words`` up to ``level``.

        Level 0 has one symbol per word; each further level has about 3/4 as many symbols.
        """
        is_border = np.zeros(len(words) + 1, bool)
        is_border[words.offsets] = True
        parse = cls(0, words.hashes, np.arange(len(words) + 1), is_border)
        while parse.level < level:
            parse = parse.with_runs_named().with_pairs_named()
        return parse

    def with_runs_named(self) -> Self:
        """Compress each run of a repeated symbol into a new symbol (first step of a level)."""
        cut_indices = self._cuts_left(self.names[1:] == self.names[:-1])
        symbols = self.names[cut_indices[:-1]]
        run_lengths = np.diff(cut_indices)
        runs = np.flatnonzero(run_lengths > 1)
        symbols[runs] = mix64(mix64(symbols[runs]) + run_lengths[runs].view(np.uint64))
        return ParseLevel(self.level, symbols, self.cuts[cut_indices], self.is_border)

    def with_pairs_named(self) -> Self:
        """Compress each left-right pair into a new symbol (second step of a level)."""
        is_left = (self.names & np.uint64(1 << self.level % 64)) != 0
        cut_indices = self._cuts_left(is_left[:-1] & ~is_left[1:])
        symbols = self.names[cut_indices[:-1]]
        pairs = np.flatnonzero(np.diff(cut_indices) > 1)
        symbols[pairs] = mix64(
            symbols[pairs] * BASE + self.names[cut_indices[pairs] + 1]
        )
        return ParseLevel(
            self.level + 1, symbols, self.cuts[cut_indices], self.is_border
        )

    def _cuts_left(self, merges_with_next: np.ndarray) -> np.ndarray:
        keep_mask = self.is_border[self.cuts]
        keep_mask[1:-1] |= ~merges_with_next
        return np.flatnonzero(keep_mask)


def window_anchors(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a content-defined anchor key for each window, usually shared with adjacent windows.

    A symbol's context is the range of words that determine it. If the context lies inside a
    window, the symbol is formed wherever the window occurs. The anchor identifies the longest such
    symbol together with its context. Contexts are limited to half a window, so that many windows
    share an anchor. A window with no such symbol falls back to its own fingerprint.
    """
    context_starts, context_ends, lengths = _symbols_in_context(words, (width + 1) // 2)
    max_length = (1 << _LENGTH_BITS) - 1
    keys = words.fingerprints(context_starts, context_ends) >> _LENGTH_BITS
    keys |= (max_length - np.minimum(lengths, max_length)).view(np.uint64) << (
        64 - _LENGTH_BITS
    )

    # After each iteration, min_keys[n] is the smallest key whose context lies in [n, n + size).
    min_keys = np.full(len(words) + width, _NO_ANCHOR, np.uint64)
    context_sizes = context_ends - context_starts
    for size in range(1, width + 1):
        min_keys = np.minimum(min_keys[:-1], min_keys[1:])
        indices = np.flatnonzero(context_sizes == size)
        np.minimum.at(min_keys, context_starts[indices], keys[indices])

    anchors = min_keys[starts]
    unanchored = np.flatnonzero(anchors == _NO_ANCHOR)
    anchors[unanchored] = words.fingerprints(
        starts[unanchored], starts[unanchored] + width
    )
    return anchors


def _symbols_in_context(words: Words, max_context: int) -> list[np.ndarray]:
    """Return the context starts, context ends and lengths of symbols above level 0.

    Only symbols with a context of at most ``max_context`` words are included.
    """
    parse = ParseLevel.of(words)
    # For each word boundary, the range of words that determined whether it is still a cut.
    context_starts = parse.cuts.copy()
    context_ends = parse.cuts.copy()
    level_results = []
    while not level_results or len(level_results[-1][0]):
        for step in (ParseLevel.with_runs_named, ParseLevel.with_pairs_named):
            cuts = parse.cuts
            context_starts[cuts[1:]], context_ends[cuts[:-1]] = (
                context_starts[cuts[:-1]],
                context_ends[cuts[1:]],
            )
            context_starts[0], context_ends[-1] = -max_context, len(words) + max_context
            parse = step(parse)
        starts = context_starts[parse.cuts[:-1]]
        ends = context_ends[parse.cuts[1:]]
        eligible = np.flatnonzero(ends - starts <= max_context)
        level_results.append(
            (starts[eligible], ends[eligible], np.diff(parse.cuts)[eligible])
        )
    return [np.concatenate(column) for column in zip(*level_results)]
