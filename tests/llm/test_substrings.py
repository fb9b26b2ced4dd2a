"""Tests for substring deduplication and the underlying recompression algorithm."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scorelake.llm import postings
from scorelake.llm.recompression import ParseLevel, window_anchors
from scorelake.llm.substrings import deduplicate_substrings
from scorelake.llm.words import Words
from tests.compare import collect_sorted_rows
from tests.llm.made_up import documents, generate_words, split_words


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    def get_windows(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_doc_id_by_window = {}
    for doc_id, text in rows:
        for window in get_windows(split_words(text)) if doc_id is not None else []:
            min_doc_id_by_window[window] = min(
                doc_id, min_doc_id_by_window.get(window, doc_id)
            )
    result = []
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, window in enumerate(get_windows(words)):
            if doc_id is not None and min_doc_id_by_window[window] < doc_id:
                removed_positions.update(range(start, start + width))
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        result.append((doc_id, len(words), len(removed_positions), retained_words))
    return result


def generate_overlapping_texts(seed: int, count: int) -> list[str]:
    """Generate texts that mix shared passages, random words and one- or two-word vocabularies."""
    rng = random.Random(seed)
    texts = [generate_words(seed, 400)]
    while len(texts) < count:
        words = []
        for _ in range(rng.randint(1, 5)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            words += rng.choice(
                [
                    source[start : start + rng.choice([5, 12, 13, 14, 60, 300])],
                    generate_words(rng.randrange(10**6), rng.randint(1, 40)),
                    ["x"] * rng.randint(1, 30),
                    ["x", "y"] * rng.randint(1, 12),
                    rng.choices("xy", k=25),
                ]
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_shared_passage_parses_to_same_interior_symbols():
    passage = generate_words(0, 2000)
    texts = [
        " ".join(generate_words(n, 7 * n) + passage + generate_words(-n, 9))
        for n in (1, 2)
    ]
    symbols_a, symbols_b = (
        set(ParseLevel.of(Words.split(pa.array([text])), 12).names) for text in texts
    )
    assert 30 < len(symbols_a) < 130
    assert len(symbols_a - symbols_b) <= 10


@pytest.mark.parametrize("width", [1, 5, 13, 40])
def test_equal_windows_have_equal_anchors_regardless_of_position(width):
    anchor_by_window = {}
    texts = generate_overlapping_texts(width, 150)
    for batch in (texts, *([text] for text in texts[:40])):
        words = Words.split(pa.array(batch))
        tokens = " ".join(batch).split()
        starts = words.window_starts(width)
        for start, anchor in zip(starts, window_anchors(words, starts, width)):
            assert (
                anchor_by_window.setdefault(
                    tuple(tokens[start : start + width]), anchor
                )
                == anchor
            )


def test_multiple_windows_share_an_anchor():
    words = Words.split(pa.array([" ".join(generate_words(0, 20_000))]))
    assert len(np.unique(window_anchors(words, words.window_starts(13), 13))) < 5_000


@pytest.mark.parametrize("width", [3, 13, 50])
def test_matches_brute_force(spark, as_on_a_cluster, width):
    texts = generate_overlapping_texts(width, 200)
    long_text = " ".join(generate_words(1, 200_000))
    rows = [
        *enumerate(texts),
        (500, long_text),
        (501, f"new {long_text}"),
        (-4, texts[9]),
    ]
    rows += [(None, texts[0]), (None, None), (502, None), (503, ""), (504, " \n\t")]
    rows += [(7, texts[7]), (7, texts[3]), (7, texts[150])]
    docs_df = documents(spark, rows, "version", "marks", "key", "count")
    actual = deduplicate_substrings(docs_df, width).drop("removed").collect()
    actual = [(*id_and_counts, split_words(text)) for *id_and_counts, text in actual]
    assert sorted(actual, key=str) == sorted(brute_force(rows, width), key=str)


def test_window_partition_size_is_bounded_by_per_document_phrase_count(
    spark, monkeypatch
):
    original_same_key = postings._same_key
    max_partition_sizes = []

    def same_key_spy(df):
        sizes_df = df.select(F.count("*").over(original_same_key(df)).alias("size"))
        max_partition_sizes.append(sizes_df.agg(F.max("size")).first()[0])
        return original_same_key(df)

    monkeypatch.setattr(postings, "_same_key", same_key_spy)
    rows = [
        (n, " ".join(generate_words(n, 20) + ["x", "y"] * (100 + n)))
        for n in range(300)
    ]
    actual = collect_sorted_rows(
        deduplicate_substrings(documents(spark, rows)), "doc_id", "n_words", "n_removed"
    )
    assert actual == [row[:3] for row in brute_force(rows, 13)]
    assert len(max_partition_sizes) == 3 and max(max_partition_sizes) <= rows[-1][
        1
    ].count("x y")


def test_reports_removed_spans_and_preserves_surrounding_whitespace(spark):
    rows = [(1, "a b c a b c"), (2, "né\nw a  b\tc\nx y"), (3, "A b c"), (4, "c x y z")]
    assert collect_sorted_rows(deduplicate_substrings(documents(spark, rows), 3)) == [
        (1, 6, 0, [], "a b c a b c"),
        (2, 7, 3, [(2, 5)], "né\nw \nx y"),
        (3, 3, 0, [], "A b c"),
        (4, 4, 3, [(0, 3)], " z"),
    ]


def test_handles_empty_input(spark):
    assert deduplicate_substrings(documents(spark, [])).isEmpty()
