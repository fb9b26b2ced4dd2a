"""Tests for the BPE tokenizer, using the ``tokenizers`` library as the reference."""

import json
import os
import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorelake.llm.bpe import BpeTokenizer
from scorelake.llm.merges import MergeTable
from tests.llm.made_up import documents, generate_prose

# Synthetic inputs that cover tokenizer edge cases.
EDGE_CASE_TEXTS = [
    "",
    " \t\r\n ",
    "It's we'll I'D  'tis  \n  x",
    "ΟΔΟΣ İstanbul STRAẞE e\u0301 \u0301 ﬁ K",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w> <|endof",
    "a\x00b\x1c \x1fc\x85d\xa0 e\u180ef\u200bg\u2028 h\u3000 \ufeff",
    "日本語 한국어 ١٢٣ ½ 👩\u200d👩\u200d👧 12345 \u088f\u0898\U000323b0",
    "a" * 5001 + " " + "!" * 300 + " " + "ab" * 999,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request) -> tuple[BpeTokenizer, Tokenizer]:
    definition = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return BpeTokenizer.from_json(definition), Tokenizer.from_str(definition)


def reference_round_trip(
    reference: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def assert_tokenizers_agree(pair: tuple, texts: list) -> None:
    ids = pair[0].encode_texts(pa.array(texts, pa.string()))
    actual = list(zip(ids.to_pylist(), pair[0].decode_ids(ids)))
    assert actual == [reference_round_trip(pair[1], text) for text in texts]


def test_merges_lowest_rank_first_and_left_to_right():
    table = MergeTable.of([(1, 2, 10), (0, 1, 11), (0, 0, 12), (0, 10, 13)])
    symbols, lengths = table.apply(
        np.array([0, 1, 2, 0, 0, 0, 1, 2]), np.array([3, 3, 1, 1])
    )
    assert (symbols.tolist(), lengths.tolist()) == ([13, 12, 0, 1, 2], [1, 2, 1, 1])


def apply_merges_sequentially(word: list[int], merges: list[tuple]) -> list[int]:
    for left, right, merged_id in merges:
        merged = []
        for symbol in word:
            if symbol == right and merged[-1:] == [left]:
                merged[-1] = merged_id
            else:
                merged.append(symbol)
        word = merged
    return word


def test_vectorized_merges_match_sequential_merges():
    rng = random.Random(0)
    for _ in range(300):
        merged_ids = {}
        for _ in range(rng.randint(1, 12)):
            next_id = 3 + len(merged_ids)
            merged_ids.setdefault(
                (rng.randrange(next_id), rng.randrange(next_id)), next_id
            )
        merges = [
            (*symbol_pair, merged_id) for symbol_pair, merged_id in merged_ids.items()
        ]
        runs = [
            [rng.randrange(3)] * rng.choice([1, 1, 1, 2, 9, 20]) for _ in range(120)
        ]
        words = [sum(runs[:1], []), sum(runs[1:90], []), sum(runs[90:], [])]
        symbols, lengths = MergeTable.of(merges).apply(
            np.concatenate(words), np.array([len(word) for word in words])
        )
        actual = [part.tolist() for part in np.split(symbols, np.cumsum(lengths)[:-1])]
        assert actual == [apply_merges_sequentially(word, merges) for word in words]


def test_merge_passes_are_bounded_for_very_long_word(pair, monkeypatch):
    original_ranks_at = MergeTable._ranks_at
    passes = []

    def spy_ranks_at(table, symbols, positions):
        passes.append(len(symbols))
        return original_ranks_at(table, symbols, positions)

    monkeypatch.setattr(MergeTable, "_ranks_at", spy_ranks_at)
    assert_tokenizers_agree(
        pair, ["".join(random.Random(0).choices(string.ascii_lowercase, k=100_000))]
    )
    assert len(passes) < 8 * pair[0].merges.reach


def test_rejects_unsupported_definitions():
    with pytest.raises(ValueError, match="later merge"):
        MergeTable.of([(10, 2, 11), (0, 1, 10)])
    definition = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
    )
    with pytest.raises(ValueError, match="Strip"):
        BpeTokenizer.from_json(
            json.dumps({**definition, "normalizer": {"type": "Strip"}})
        )


def test_matches_reference_on_edge_cases_and_common_characters(pair):
    rng = random.Random(0)
    codepoint_texts = [f"a{chr(code)}b {chr(code)}\u0323 " for code in range(0x2100)]
    random_texts = ["".join(rng.choices(" \n\xa0'sA1.,éΣ", k=30)) for _ in range(500)]
    assert_tokenizers_agree(
        pair, [*EDGE_CASE_TEXTS, None, *codepoint_texts, *random_texts]
    )
    assert_tokenizers_agree(pair, [None, ""])


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(), max_size=4))
def test_matches_reference_on_arbitrary_text(pair, texts):
    assert_tokenizers_agree(pair, texts)


def test_encodes_and_decodes_dataframes(spark, pair):
    tokenizer, reference = pair
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, None, generate_prose(1, 100_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded = tokenizer.encode(documents(spark, rows, "IDS", "other"))
    assert encoded.columns == ["doc_id", "text", "other", "ids"]
    actual = tokenizer.decode(encoded).drop("other").collect()
    assert list(map(tuple, actual)) == [
        (*row, *reference_round_trip(reference, row[1])) for row in rows
    ]
    assert tokenizer.encode(documents(spark, [])).isEmpty()


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(pair):
    ids = pa.array([[127, 999_999, None, -1, 300], None], pa.list_(pa.int32()))
    assert pair[0].decode_ids(ids) == [pair[1].decode([127, 999_999, 300]), ""]
