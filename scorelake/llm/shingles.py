"""Word shingle sets and the signatures used to find candidate pairs in a set similarity join."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorelake.llm import arrays
from scorelake.llm.words import Words

_MIN_GROUPS = 16
# Maximum fraction of a set's groups used as signatures, which excludes the smallest groups.
_SIGNATURE_FRACTION = Fraction(4, 5)


@dataclass(frozen=True)
class ShingleSets:
    """Distinct shingles for a batch of texts, as 64-bit hashes sorted ascending within each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> Self:
        """Build shingle sets from ASCII-lowercased texts.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it is empty.
        """
        words = Words.split(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        hashes = words.fingerprints(starts, starts + np.repeat(widths, counts))
        offsets = arrays.lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = arrays.changes(hashes)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        distinct_indices = np.flatnonzero(is_first_occurrence)
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def split(self) -> list[np.ndarray]:
        """Return one array of shingle hashes per set."""
        return np.split(self.hashes, self.offsets[1:-1])

    def fingerprints(self) -> pa.Array:
        """Return a 16-byte fingerprint per set. Equal sets have equal fingerprints."""
        hash_sums = [
            arrays.segment_sums(h, self.offsets)
            for h in (self.hashes, arrays.mix64(self.hashes))
        ]
        return pa.array(
            [pair.tobytes() for pair in np.column_stack(hash_sums)], pa.binary()
        )

    def signatures(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of set indices and signatures.

        Two sets with a Jaccard similarity of at least ``threshold`` always share a signature.

        Shingles are hash-partitioned into groups, and a signature is the hash of one group. Sets
        that differ in at most d shingles differ in at most d groups, so their largest matching
        group is among the d + 1 largest of both. The group count depends on the size of the smaller
        set, so each set emits signatures for every group count that a smaller match could use.
        """
        sizes = self.sizes
        required_counts = _max_difference(sizes, threshold) + 1
        min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
        num_groups = _group_counts(required_counts)
        min_groups = _group_counts(_max_difference(min_match_sizes, threshold) + 1)
        active_sets, results = np.flatnonzero(sizes), []
        while not results or len(active_sets):
            results.append(
                self._fullest_groups(
                    active_sets, num_groups[active_sets], required_counts[active_sets]
                )
            )
            num_groups = num_groups // 2
            active_sets = active_sets[
                num_groups[active_sets] >= min_groups[active_sets]
            ]
        set_indices, signatures = map(np.concatenate, zip(*results))
        return set_indices, signatures

    def _fullest_groups(
        self,
        set_indices: np.ndarray,
        num_groups: np.ndarray,
        required_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[set_indices]
        group_offsets = arrays.lengths_to_offsets(num_groups)
        hashes = self.hashes[arrays.concat_ranges(self.offsets[set_indices], sizes)]
        group_ids = hashes.view(np.int64) & np.repeat(num_groups - 1, sizes)
        group_ids += np.repeat(group_offsets[:-1], sizes)
        # Seed each group's hash from its index so that even empty groups have distinct hashes.
        group_hashes = arrays.mix64(
            arrays.concat_ranges(num_groups, num_groups).view(np.uint64)
        )
        np.add.at(group_hashes, group_ids, hashes)

        size_sort_key = 255 - np.minimum(
            np.bincount(group_ids, minlength=len(group_hashes)), 255
        )
        largest_first = np.argsort(
            arrays.parent_indices(num_groups) << 8 | size_sort_key, kind="stable"
        )
        signature_counts = np.minimum(
            required_counts,
            num_groups
            * _SIGNATURE_FRACTION.numerator
            // _SIGNATURE_FRACTION.denominator,
        )
        selected_groups = largest_first[
            arrays.concat_ranges(group_offsets[:-1], signature_counts)
        ]
        return np.repeat(set_indices, signature_counts), group_hashes[selected_groups]


def _max_difference(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return, for each set size, the largest symmetric difference allowed by ``threshold``."""
    return sizes * (threshold.denominator - threshold.numerator) // threshold.numerator


def _group_counts(required_counts: np.ndarray) -> np.ndarray:
    """Return the smallest power-of-two group counts that allow ``required_counts`` signatures."""
    lower_bounds = -(
        -required_counts
        * _SIGNATURE_FRACTION.denominator
        // _SIGNATURE_FRACTION.numerator
    )
    powers = _MIN_GROUPS << np.arange(48)
    return powers[np.searchsorted(powers, lower_bounds)]
