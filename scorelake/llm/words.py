"""Vectorized word tokenization and n-gram hashing for a batch of texts."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorelake.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
    to_utf8_buffer,
)

# Lookup tables marking which byte values are part of a word.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

# Odd multipliers of two independent polynomial hashes.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD6E8FEB86659FD93

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Word ``n`` is ``data[starts[n]:ends[n]]``. Text ``t`` starts at byte ``text_starts[t]``, has one
    space appended, and spans words ``offsets[t]`` to ``offsets[t + 1]`` (exclusive).
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Self:
        """Tokenize texts into maximal runs of ``word_bytes``. Null texts produce no words."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        data, text_starts = to_utf8_buffer(padded)
        in_word = np.frombuffer(b"\0" + data.translate(word_bytes), bool)
        starts, ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

        def hash_blocks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            block = blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(block * BASE + remaining_bytes.view(np.uint64) * SECOND_BASE)

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) >> 3
        tail_pos = np.repeat(self.starts[long_idx], tail_counts) + 8 * concat_ranges(
            1, tail_counts
        )
        tail_hashes = hash_blocks(
            tail_pos, np.repeat(self.ends[long_idx], tail_counts) - tail_pos
        )
        hashes[long_idx] += segment_sums(tail_hashes, lengths_to_offsets(tail_counts))
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def fingerprints(
        self, starts: np.ndarray, ends: np.ndarray, base: int = BASE
    ) -> np.ndarray:
        """Compute a position-independent 64-bit rolling hash of each word range."""
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * self._powers(base), out=prefix_sums[1:])
        inverse_powers = self._powers(pow(base, -1, 1 << 64))
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self), base, np.uint64))
