"""Tests for the Jaccard similarity join, its signatures and its R-tree index."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from scorelake.llm.jaccard import JaccardJoin
from scorelake.llm.rtree import RTree, count_vectors
from scorelake.llm.shingles import ShingleSets
from tests.compare import collect_sorted_rows
from tests.llm.made_up import WORDS, documents, generate_words, split_words


def get_shingles(text: str | None, width: int) -> set:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(
    texts: list, width: int, threshold: float
) -> set[tuple[int, int]]:
    shingle_sets = [get_shingles(text, width) for text in texts]
    return {
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left
        and 100 * len(left & right) >= round(100 * threshold) * len(left | right)
    }


def find_connected_components(num_nodes: int, edges: set) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicates(
    seed: int, lengths: list[int], cluster_size: int
) -> list[str]:
    """Generate a base text per length, plus variants that are one or two edits from an earlier text."""
    rng, texts = random.Random(seed), []
    for length in lengths:
        cluster = [generate_words(rng.randrange(10**6), length)]
        while len(cluster) < cluster_size:
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(1, 2)):
                pos = rng.randint(0, len(words))
                words[pos : pos + rng.randint(0, 1 + length // 15)] = [
                    rng.choice(WORDS)
                ]
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, threshold", [(1, 0.3), (3, 0.9), (5, 0.8), (2, 1.0)])
def test_similar_sets_always_share_a_signature(width, threshold):
    texts = generate_near_duplicates(1, [2, 9, 20, 45, 50, 100, 105, 110, 205, 230], 25)
    row_ids, keys = ShingleSets.of(pa.array(texts), width).signatures(
        Fraction(str(threshold))
    )
    similar_pairs = find_similar_pairs(texts, width, threshold)
    assert all(
        set(keys[row_ids == i]) & set(keys[row_ids == j]) for i, j in similar_pairs
    )


def test_rtree_finds_all_similar_pairs_and_prunes_most_others():
    texts = generate_near_duplicates(2, [150] * 30, 10)
    points = count_vectors(ShingleSets.of(pa.array(texts), 3).split(), 64)
    all_ids = np.arange(300)
    leaves = RTree.of(points, all_ids).search(points, all_ids, Fraction(9, 10))
    candidates = {(i, j) for pairs in leaves for i, j in zip(*pairs) if i < j}
    assert find_similar_pairs(texts, 3, 0.9) <= candidates
    assert len(candidates) <= 30 * 45


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(3, 0.9, cell_shingles=1024)], ids=str
)
def test_groups_match_brute_force(spark, join):
    long_text = " ".join(generate_words(3, 100_000))
    texts = generate_near_duplicates(
        3, [4, 30, 110, 400], 20
    ) + generate_near_duplicates(4, [60], 150)
    texts += [
        None,
        "",
        " \n",
        None,
        "Ab",
        "aB",
        "É",
        "é",
        "x y",
        " x\ty",
        long_text,
        f"{long_text} end",
    ]
    texts += [texts[0]] * 120
    docs = documents(spark, enumerate(texts), "component", "hub", "key", "n_shingles")
    components = find_connected_components(
        len(texts), find_similar_pairs(texts, join.shingle_words, join.threshold)
    )
    shingle_counts = [len(get_shingles(text, join.shingle_words)) for text in texts]
    assert collect_sorted_rows(join.groups(docs)) == list(
        zip(range(len(texts)), shingle_counts, components)
    )


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    boilerplate = generate_words(0, 100)
    cell_row_counts = []
    texts = [" ".join(boilerplate + generate_words(n, 18)) for n in range(1, 500)]
    texts += [f"{text} more" for text in texts[::25]]
    original_links = JaccardJoin._links

    def spy_links(self, cells, *args, **kwargs):
        cell_row_counts.append(cells.count())
        return original_links(self, cells, *args, **kwargs)

    monkeypatch.setattr(JaccardJoin, "_links", spy_links)
    groups = JaccardJoin(cell_shingles=256).groups(documents(spark, enumerate(texts)))
    expected = find_connected_components(len(texts), find_similar_pairs(texts, 5, 0.8))
    assert collect_sorted_rows(groups, "doc_id", "component_id") == list(
        enumerate(expected)
    )
    assert sum(cell_row_counts) < 25 * len(texts)


def test_pairs_returns_all_edges_between_distinct_sets(spark, as_on_a_cluster):
    texts = generate_near_duplicates(5, [40, 90], 40) * 2
    edges, membership = JaccardJoin(3, 0.8, 2048).pairs(
        documents(spark, enumerate(texts))
    )
    canonical_ids = dict(collect_sorted_rows(membership))
    shingle_sets = [get_shingles(text, 3) for text in texts]
    assert canonical_ids == {
        doc_id: shingle_sets.index(shingles)
        for doc_id, shingles in enumerate(shingle_sets)
    }
    expected = [
        pair
        for pair in find_similar_pairs(texts, 3, 0.8)
        if set(pair) <= set(canonical_ids.values())
    ]
    assert collect_sorted_rows(edges) == sorted(expected)


def test_deduplicate_keeps_one_row_per_group_with_inclusive_threshold(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "a b c"),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, [*rows, (None, "a b c d")], "row", "component_id", "a.b")
    deduplicated = JaccardJoin(1, 0.8).deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "row") == [
        (n, "extra") for n in (None, 1, 3, 4, 5)
    ]


def test_handles_empty_input(spark):
    assert JaccardJoin().groups(documents(spark, [])).isEmpty()
