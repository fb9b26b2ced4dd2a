"""An R-tree over count vectors that generates candidates for set similarity search.

A set's count vector holds the number of its elements in each hash bucket. For two sets, the sum of
the element-wise minima is an upper bound on the intersection size, and the sum of the maxima is a
lower bound on the union size. The same bounds hold against the corners of a bounding box, so one
test can prune a whole subtree (Zhang et al., "A Transformation-Based Framework for KNN Set
Similarity Search", 2020).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np

LEAF_POINTS = 16
# Rounds of median splits per internal node, giving up to eight children.
_SPLITS_PER_NODE = 3


def count_vectors(sets: Sequence[np.ndarray], dimensions: int) -> np.ndarray:
    """Return one row of bucket counts for each set of 64-bit hashes."""
    rows = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    buckets = (np.concatenate(sets) >> 32).view(np.int64) * dimensions >> 32
    counts = np.bincount(rows * dimensions + buckets, minlength=len(sets) * dimensions)
    return counts.reshape(len(sets), dimensions).astype(np.int32)


@dataclass(frozen=True)
class RTree:
    """An R-tree node. Entry ``n`` has the bounding box from ``lows[n]`` to ``highs[n]``.

    The entries of an internal node are its ``children``, and those of a leaf are its ``members``.
    """

    lows: np.ndarray
    highs: np.ndarray
    members: np.ndarray
    children: Sequence[Self] = ()

    @classmethod
    def of(cls, points: np.ndarray, members: np.ndarray) -> Self:
        """Bulk-load the points indexed by ``members``, splitting along the widest dimensions."""
        if len(members) <= LEAF_POINTS:
            return cls(points[members], points[members], members)
        groups = [members]
        for _ in range(_SPLITS_PER_NODE):
            groups = [
                half for group in groups for half in _split_at_median(points, group)
            ]
        children = [cls.of(points, group) for group in groups]
        lows = np.array([child.lows.min(axis=0) for child in children])
        highs = np.array([child.highs.max(axis=0) for child in children])
        return cls(lows, highs, members, children)

    def search(
        self, points: np.ndarray, queries: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's (query, member) pairs with a Jaccard upper bound >= ``threshold``."""
        query_points = points[queries, np.newaxis]
        max_overlap = np.minimum(query_points, self.highs).sum(axis=2)
        min_union = np.maximum(query_points, self.lows).sum(axis=2)
        is_candidate = (
            max_overlap * threshold.denominator >= min_union * threshold.numerator
        )
        if not self.children:
            query_indices, member_indices = np.nonzero(is_candidate)
            yield queries[query_indices], self.members[member_indices]
        for child, query_mask in zip(self.children, is_candidate.T):
            if query_mask.any():
                yield from child.search(points, queries[query_mask], threshold)


def _split_at_median(points: np.ndarray, members: np.ndarray) -> list[np.ndarray]:
    if len(members) <= LEAF_POINTS:
        return [members]
    member_points = points[members]
    split_dim = np.ptp(member_points, axis=0).argmax()
    return np.array_split(
        members[np.argsort(member_points[:, split_dim], kind="stable")], 2
    )
