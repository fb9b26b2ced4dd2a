"""Byte-level BPE encoding and decoding for vocabularies in the ``tokenizers`` JSON format.

Each task splits its texts into short chunks, deduplicates them and splits them into words.
``MergeTable`` applies BPE merges to the distinct words in a batch, and the token ids are
reassembled into one list per text. No shuffle is required.
"""

import json
import re
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from scorelake.llm import arrays
from scorelake.llm.merges import MergeTable
from scorelake.llm.tasks import Columns, add_columns

# Larger slices have a higher share of duplicate chunks.
_SLICE_BYTES = 4 << 20

# Supported pre-tokenization patterns: the byte-level default, and one that drops whitespace.
# With either, no word crosses a boundary produced by ``_split_into_chunks``.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Matches a single-word chunk: a space followed by Latin-1 letters.
_SINGLE_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Per-byte bitmasks of the boundary types allowed after and before that byte.
_SPLIT_AFTER = bytes(
    (0x20 < value < 0x7F) | bytes([value]).isalpha() << 1 for value in range(256)
)
_SPLIT_BEFORE = bytes(
    (value in b" \n") | (value in b",.;:!?") << 1 for value in range(256)
)

# Vocabularies map printable bytes to themselves and the rest to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = [
    chr(256 + _UNPRINTABLE.index(value) if value in _UNPRINTABLE else value)
    for value in range(256)
]

# Any Unicode whitespace run except a single space. Python's \s has four extra control characters.
_IRREGULAR_WHITESPACE = re.compile(r"[^\S\x1c-\x1f]{2,}|[^\S\x1c-\x20]")

# Unicode versions agree on Latin, Greek, Cyrillic and punctuation, but not on all other characters.
_VERSION_DEPENDENT = re.compile("[^\u0000-\u052f\u2000-\u206f]")


@dataclass(frozen=True)
class _PreTokenizer:
    """Handles special tokens, normalization and word splitting before BPE merges are applied."""

    special_ids: Mapping[str, int]
    normalizers: list[Callable[[str], str]]
    word_pattern: regex.Pattern
    # The same steps using the ``tokenizers`` library's Unicode tables and an empty vocabulary.
    library_steps: tokenizers.Tokenizer

    @classmethod
    def of(cls, definition: dict) -> Self:
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        for token in definition["added_tokens"]:
            is_single_chunk = (
                len(_split_into_chunks(pa.array([token["content"]]))[0]) == 1
            )
            _require_supported(
                is_single_chunk and not any(map(token.get, unsupported_options)), token
            )
        model = {"type": "BPE", "vocab": {}, "merges": []}
        return cls(
            {token["content"]: token["id"] for token in definition["added_tokens"]},
            [
                _build_normalizer(step)
                for step in _flatten_steps(definition["normalizer"], "normalizers")
            ],
            _build_word_pattern(
                *_flatten_steps(definition["pre_tokenizer"], "pretokenizers")
            ),
            tokenizers.Tokenizer.from_str(
                json.dumps({**definition, "model": model, "added_tokens": []})
            ),
        )

    def split(self, chunk: str) -> list[str | int]:
        """Split a chunk into words, replacing special tokens with their ids."""
        if not self._special_pattern.search(chunk):
            return self.words(chunk)
        parts = enumerate(self._special_pattern.split(chunk))
        pieces = (
            [self.special_ids[part]] if i % 2 else self.words(part) for i, part in parts
        )
        return list(chain.from_iterable(pieces))

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def words(self, text: str) -> list[str]:
        """Normalize text that contains no special tokens and split it into words."""
        if text.isascii() or not _VERSION_DEPENDENT.search(text):
            for normalize in self.normalizers:
                text = normalize(text)
            return self.word_pattern.findall(text)
        if self.normalizers:
            text = self.library_steps.normalizer.normalize_str(text)
        spans = self.library_steps.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in spans]


@dataclass(frozen=True)
class BpeTokenizer:
    """A BPE tokenizer whose output matches the ``tokenizers`` library for the same definition.

    Special tokens in the input are encoded as their ids and preserved on decoding. No special
    tokens are added, and there is no padding or truncation. Null text encodes to an empty list, and
    a null id list decodes to an empty string. Null or unknown ids are skipped. Rows are processed
    independently, so duplicates and empty DataFrames need no special handling. Output columns
    overwrite existing columns of the same name.
    """

    splitter: _PreTokenizer
    merges: MergeTable
    # The symbol id for each byte within a word and at the end of a word.
    inner_symbols: np.ndarray
    final_symbols: np.ndarray
    # The decoded bytes for each token id, and the separator inserted between tokens.
    spellings: pa.Array
    separator: bytes

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Load a JSON tokenizer definition, raising ``ValueError`` on unsupported steps."""
        definition = json.loads(text)
        model = definition["model"]
        decoder = definition["decoder"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        _require_supported(
            model["type"] == "BPE" and not any(map(model.get, unsupported_options)),
            "model options",
        )
        _require_supported(decoder is None or decoder["type"] == "ByteLevel", decoder)
        splitter = _PreTokenizer.of(definition)
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        suffix = model.get("end_of_word_suffix") or ""

        unicode_to_byte = {char: value for value, char in enumerate(_BYTE_TO_UNICODE)}
        token_to_bytes = (
            (lambda token: bytes(map(unicode_to_byte.get, token)))
            if decoder
            else str.encode
        )
        id_to_bytes = {
            token_id: token_to_bytes(token) for token, token_id in vocab.items()
        }
        id_to_bytes.update(
            {
                token_id: token.encode()
                for token, token_id in splitter.special_ids.items()
            }
        )
        return cls(
            splitter,
            MergeTable.of(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ]
            ),
            np.array([vocab[char] for char in _BYTE_TO_UNICODE]),
            np.array([vocab[char + suffix] for char in _BYTE_TO_UNICODE]),
            pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()),
            b"" if decoder else b" ",
        )

    def encode(self, df: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Encode ``text`` into an ``ids`` column, optionally decoding it back into ``decoded``."""
        broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(self)

        def encode_slice(texts: pa.Array) -> Columns:
            ids = broadcast_tokenizer.value.encode_texts(texts)
            return {
                "ids": ids,
                "decoded": (
                    broadcast_tokenizer.value.decode_ids(ids) if with_decoded else None
                ),
            }

        schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
        return add_columns(df, encode_slice, schema, slice_bytes=_SLICE_BYTES)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` text column."""
        broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(self)

        def decode_slice(ids: pa.Array) -> Columns:
            return {"decoded": broadcast_tokenizer.value.decode_ids(ids)}

        return add_columns(df, decode_slice, "decoded string", source="ids")

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode a slice of texts into lists of token ids."""
        chunks, text_offsets = _split_into_chunks(texts)
        chunks = chunks.dictionary_encode()
        distinct_chunks = chunks.dictionary
        is_word = pc.match_substring_regex(
            distinct_chunks.view(pa.large_string()), _SINGLE_WORD_PATTERN
        )
        # Single-word chunks can be concatenated, then normalized and split in one call.
        word_bytes, _ = arrays.to_utf8_buffer(distinct_chunks.filter(is_word))
        single_word_ids = self._encode_words(
            pa.array(self.splitter.words(word_bytes.decode()), pa.string())
        )
        other_ids = self._encode_chunks(
            distinct_chunks.filter(pc.invert(is_word)).to_pylist()
        )
        encoded_indices = pc.subtract(
            pc.rank(is_word, "descending", tiebreaker="first"), 1
        )
        ids = pa.concat_arrays([single_word_ids, other_ids]).take(
            encoded_indices.take(chunks.indices)
        )
        return _concat_lists(ids, text_offsets)

    def decode_ids(self, ids: pa.ListArray) -> list[str]:
        """Decode a slice of token id lists into texts."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.spellings))
        )
        tokens = self.spellings.take(pc.if_else(in_range, flat_ids, None))
        offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = arrays.lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        texts = pc.binary_join(
            arrays.to_list_array(tokens.drop_null(), offsets), self.separator
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _encode_chunks(self, chunks: list[bytes]) -> pa.ListArray:
        special_ids = list(self.splitter.special_ids.values())
        piece_to_index = {piece: index for index, piece in enumerate(special_ids)}
        piece_indices, offsets = [], [0]
        for chunk in chunks:
            for piece in self.splitter.split(chunk.decode(errors="replace")):
                piece_indices.append(
                    piece_to_index.setdefault(piece, len(piece_to_index))
                )
            offsets.append(len(piece_indices))

        encoded_specials = pa.array(
            [[token_id] for token_id in special_ids], pa.list_(pa.int32())
        )
        encoded_words = self._encode_words(
            pa.array(list(piece_to_index)[len(special_ids) :], pa.string())
        )
        ids = pa.concat_arrays([encoded_specials, encoded_words]).take(
            pa.array(piece_indices, pa.int32())
        )
        return _concat_lists(ids, np.array(offsets))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = arrays.to_utf8_buffer(words)
        data = np.frombuffer(data, np.uint8)
        last_byte_indices = offsets[1:] - 1
        symbols = self.inner_symbols[data]
        symbols[last_byte_indices] = self.final_symbols[data[last_byte_indices]]
        ids, lengths = self.merges.apply(symbols, np.diff(offsets))
        return arrays.to_list_array(ids, arrays.lengths_to_offsets(lengths))


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts between visible ASCII and whitespace, and between a letter and punctuation."""
    data, text_offsets = arrays.to_utf8_buffer(texts)
    split_after = np.frombuffer(data.translate(_SPLIT_AFTER), np.uint8)
    split_before = np.frombuffer(data.translate(_SPLIT_BEFORE), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_after[:-1] & split_before[1:]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_binary(), len(chunk_offsets) - 1, buffers)
    return chunks, np.searchsorted(chunk_offsets, text_offsets)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return arrays.to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def _flatten_steps(step: dict | None, children_key: str) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for child in step[children_key]:
            yield from _flatten_steps(child, children_key)
    elif step:
        yield step


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        return _lower_each_character
    _require_supported(
        step == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, step
    )
    return partial(_IRREGULAR_WHITESPACE.sub, " ")


def _lower_each_character(text: str) -> str:
    """Lowercase text without the word-final sigma rule that ``str.lower`` applies."""
    return text.replace("Σ", "σ").lower()


def _build_word_pattern(*steps: dict) -> regex.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(_BYTE_LEVEL_WORD_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _BARE_WORD_PATTERN
        ):
            return regex.compile(pattern)
    raise ValueError(f"Not supported in a tokenizer definition: {steps}")


def _require_supported(condition: bool, component: object) -> None:
    if not condition:
        raise ValueError(f"Not supported in a tokenizer definition: {component}")
