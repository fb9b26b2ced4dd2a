"""Tests for block-max WAND against exhaustive BM25, and for leak detection in synthetic documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from scorelake.llm.bm25 import K1, B, Bm25Index
from scorelake.llm.decontamination import Decontaminator, split_item
from tests.compare import collect_sorted_rows
from tests.llm.made_up import documents, generate_prose, generate_words


def brute_force_scores(entries: list[list[int]], queries: list[list[int]]) -> dict:
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    scores = {}
    for entry_id, entry in enumerate(entries):
        length_norm = K1 * (1 - B + B * len(entry) / mean_length)
        weights = {
            term: math.log1p(
                (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (term_freq * (K1 + 1) / (term_freq + length_norm))
            for term, term_freq in Counter(entry).items()
        }
        for query_id, query in enumerate(queries):
            raw_score = sum(weights.get(term, 0) for term in set(query))
            scores[query_id, entry_id] = raw_score / sum(weights.values())
    return scores


@pytest.mark.parametrize("vocabulary", [8, 60, 400])
@pytest.mark.parametrize("threshold", [0.1234, 0.6123, 0.9876])
def test_search_returns_exactly_the_entries_meeting_threshold(vocabulary, threshold):
    rng = random.Random(vocabulary)
    weights = [1 / (1 + rank) for rank in range(vocabulary)]
    entries, queries = (
        [
            rng.choices(range(vocabulary), weights, k=rng.randint(1, max_length))
            for _ in range(200)
        ]
        for max_length in (12, 60)
    )
    index = Bm25Index.of(
        np.concatenate(entries), np.array([len(entry) for entry in entries])
    )
    term_ids = index.terms.get_indexer(np.concatenate(queries))
    query_ids = np.repeat(np.arange(len(queries)), [len(query) for query in queries])
    hits = index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold)
    scores = brute_force_scores(entries, queries)
    expected = {pair: score for pair, score in scores.items() if score >= threshold}
    assert len(hits.scores) == len(expected) > 0
    assert dict(zip(zip(hits.queries, hits.entries), hits.scores)) == pytest.approx(
        expected, 1e-5
    )


def test_splits_item_text_into_question_and_answer():
    assert split_item("Why? How so? Answer: thus") == ("Why? How so? ", "Answer: thus")
    assert split_item("Why? How so? Thus.") == ("Why? How so?", " Thus.")
    assert split_item("a b c d e f?") == ("a b c d", "e f?")
    assert split_item(None) == ("", "")


@pytest.mark.parametrize("index_bytes", [1 << 20, 6000])
def test_detects_injected_items_at_any_offset_without_false_positives(
    spark, index_bytes
):
    items = [
        (n, generate_prose(n, length))
        for n, length in enumerate([9, 15, 33, 64, 300] * 4)
    ]
    contaminated = [
        (
            n,
            f"{generate_prose(100 + n, n)} {items[n % 20][1]} {generate_prose(-n, n % 7)}",
        )
        for n in range(100)
    ]
    edited = items[3][1].upper().replace(".", " — ").split()
    edited[10::15] = ["other"] * len(edited[10::15])
    contaminated += [
        (100, "\n".join(edited)),
        (101, f"{generate_prose(500, 200_000)} {items[1][1]}"),
    ]
    contaminated += [(None, items[2][1]), contaminated[5]]
    clean = [(200, None), (201, ""), (202, " ".join(sorted(items[3][1].split())))]
    clean += [(n, generate_prose(n, 400)) for n in range(203, 230)]

    docs = documents(spark, contaminated + clean, "item_id", "score")
    edge_case_items = [items[0], (50, None), (51, ""), (52, "?!")]
    items = spark.createDataFrame(
        items + edge_case_items, "item_id bigint, text string"
    )
    decontaminator = Decontaminator(index_bytes=index_bytes)
    expected = [(n, n % 20) for n in range(100)] + [(5, 5), (100, 3), (101, 1)]
    assert collect_sorted_rows(
        decontaminator.leaks(docs, items), "doc_id", "item_id"
    ) == [(None, 2), *sorted(expected)]
    assert collect_sorted_rows(decontaminator.clean(docs, items)) == [
        (*row, "extra", "extra") for row in clean
    ]


def test_question_and_answer_are_verified_separately(spark):
    question = " ".join(generate_words(1, 32))
    answer = " ".join(generate_words(2, 32))
    items = [
        (1, question, answer),
        (2, "Which made-up river is the longest?", "Kelimo"),
    ]
    items = spark.createDataFrame(
        items, "item_id bigint, question string, answer string"
    )
    texts = [
        f"Q: {question}\nA: {answer}",
        question,
        answer,
        "Which made-up river is the longest?",
    ]
    docs = documents(spark, enumerate([*texts, f"{texts[3]} Kelimo!"]))
    columns = "doc_id", "leak", "question_overlap", "answer_overlap"
    assert collect_sorted_rows(Decontaminator().leaks(docs, items), *columns) == [
        (0, "both", 1.0, 1.0),
        (1, "question", 1.0, 0.0),
        (2, "answer", 0.0, 1.0),
        (4, "both", 1.0, 1.0),
    ]


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, "some made-up words")])
    empty_df = documents(spark, [])
    assert Decontaminator().leaks(empty_df, docs.toDF("item_id", "text")).isEmpty()
    assert Decontaminator().clean(docs, empty_df.toDF("item_id", "text")).count() == 1
