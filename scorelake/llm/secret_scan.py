"""Detect secrets using fixed patterns and a compressibility test on likely credential values.

Names, paths and placeholders share substrings with the surrounding text or with common
identifiers, so a compressor primed with those needs few extra bytes to encode them. A random key
costs about one byte per character. This marginal cost, measured with zstandard, is its novelty.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.names import exact_column
from scorelake.llm.tasks import Columns, add_columns, filter_texts

# Maps each kind to (pattern, minimum secret length). The pattern's last group is the secret.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 32),
}
NOVEL = "novel"
KINDS = (*PATTERNS, NOVEL)

# Keywords that indicate a credential, and prefixes of well-known token formats.
_CREDENTIAL_KEYWORDS = "passw|pwd|passphrase|secret|token|key|credential|auth|bearer|signature|cookie|session"
_TOKEN_PREFIXES = (
    "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|eyJ|hf_|npm_"
)
_VALUE = r"[A-Za-z0-9+/_-]{16,}(?:\.[A-Za-z0-9_-]{8,})*={0,2}"

# Contexts likely to contain a secret. The last capture group is the candidate.
_CANDIDATE_PATTERNS = (
    re.compile(
        r"BEGIN [A-Z ]{0,16}PRIVATE KEY-----\s+((?:[A-Za-z0-9+/=]+\r?\n)*[A-Za-z0-9+/=]+)"
    ),
    re.compile(rf"(?<![\w-])((?:{_TOKEN_PREFIXES}){_VALUE})"),
    re.compile(
        rf"""(?ai:{_CREDENTIAL_KEYWORDS})[\w-]{{0,24}}(?: is|: Basic)?[ \t"'`:=>(,\]]{{1,8}}({_VALUE})"""
    ),
    re.compile(r"://[^\s:/@]{1,64}:([^\s/@]{8,})@"),
)
# Random hex has four bits of entropy per character, versus six for other keys, so long hex
# strings compress proportionally better.
_LONG_HEX = re.compile(r"(?:0x)?[0-9A-Fa-f-]{32,}")
_HEX_WEIGHT = 4 / 6
# Texts that fail this prefilter have no detectable secret and are not converted to Python strings.
_PREFILTER_PATTERN = (
    f"(?i:{_CREDENTIAL_KEYWORDS})|{_TOKEN_PREFIXES}|AKIA|[0-9a-f]{{32}}|://[^\\s:/@]+:"
)

# Common components of identifiers and placeholders in code and configuration.
COMMON_IDENTIFIERS = tuple("""
    access account address admin api application authentication authorization bearer bucket builder
    cache callback certificate change changeme client configuration connection content context
    controller create credentials current customer data database default delete development dummy
    enabled encryption endpoint environment example exception expiration factory field file format
    from function generate get handler header here identifier index input insert instance interface
    internal invalid key length local location login manager master message method missing name
    number object options output parameter password path placeholder policy primary private
    production profile property provider public redacted refresh replace repository request required
    resource response sample secret security server service session settings signing storage store
    string system test timeout token update username validation value variable version with your
    access_key_id access_token client_secret insert_token_here replace_with_your secret_access_key
    your_api_key_here
    """.split())

_SPANS_SCHEMA = "secrets array<struct<kind: string, start: int, end: int, novelty: double, match_start: int>>"


class Secret(NamedTuple):
    """A zero-based, end-exclusive span of code points. Only ``novel`` secrets have a ``novelty``.

    ``match_start`` is the start of the full pattern match. For an assignment it points to the
    keyword, while ``start`` points to the value to mask. For every other kind the two are equal.
    """

    kind: str
    start: int
    end: int
    novelty: float | None
    match_start: int


@dataclass(frozen=True)
class SecretScanner:
    """Finds all matches of ``PATTERNS``, plus additional secrets based on their novelty score.

    A candidate is reported if it adds at least ``min_novelty`` compressed bytes per character to
    its context (``context_chars`` on each side), using ``identifiers`` as the compression
    dictionary. Each digit of a long hex string counts as two thirds of a character. Repeats of the
    candidate are excluded from its context, and candidates inside a pattern match are skipped.

    Texts are scanned in full regardless of length; null or empty texts have no secrets. Results
    depend only on the text, so ids may be null or duplicated. Empty input returns no rows.
    """

    identifiers: Sequence[str] = COMMON_IDENTIFIERS
    min_novelty: float = 0.7
    context_chars: int = 256

    def adapted_to(
        self, docs: DataFrame, max_words: int = 2048, min_docs: int = 3
    ) -> Self:
        """Return a copy whose dictionary adds the top words from lines that mention credentials."""
        lines = F.regexp_extract_all(
            "text", F.lit(f"(?im)^.*?(?:{_CREDENTIAL_KEYWORDS}).*"), 0
        )
        words = F.regexp_extract_all(
            F.array_join(lines, " "), F.lit("[A-Z]?[a-z]{4,15}"), 0
        )
        distinct_words = F.array_distinct(
            F.transform(words, lambda word: F.lower(word))
        )
        matching_docs = filter_texts(docs.select("text"), _mentions_credentials)
        doc_counts = (
            matching_docs.select(F.explode(distinct_words).alias("word"))
            .groupBy("word")
            .count()
        )
        frequent_words = doc_counts.filter(F.col("count") >= min_docs).orderBy(
            F.desc("count"), "word"
        )
        top_words = [row["word"] for row in frequent_words.take(max_words)]
        # Put frequent words later: matches near the end of a dictionary are the cheapest to encode.
        return replace(self, identifiers=(*reversed(top_words), *self.identifiers))

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``secrets``: ``Secret`` spans sorted by start, then ``KINDS`` order."""

        def scan_batch(texts: pa.Array) -> Columns:
            secrets_by_row = [[]] * len(texts)
            for row, _, secrets in self._findings(texts):
                secrets_by_row[row] = secrets
            return {"secrets": secrets_by_row}

        return add_columns(docs, scan_batch, _SPANS_SCHEMA)

    def redact(self, docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Replace each secret in ``text`` with ``mask``, merging overlaps and preserving nulls."""

        def redact_batch(texts: pa.Array) -> Columns:
            masked = {
                row: _mask_secrets(text, secrets, mask)
                for row, text, secrets in self._findings(texts)
            }
            is_masked = pa.array([row in masked for row in range(len(texts))])
            replacements = pa.array(masked.values(), texts.type)
            return {"text": pc.replace_with_mask(texts, is_masked, replacements)}

        return add_columns(docs, redact_batch, "text string").select(
            *map(exact_column, docs.columns)
        )

    def _findings(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Secret]]]:
        compress = _build_compressor(tuple(self.identifiers)).compress
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
            matches = _find_pattern_matches(text)
            if secrets := [*matches, *self._novel(text, matches, compress)]:
                yield row, text, sorted(
                    secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind))
                )

    def _novel(
        self, text: str, known_secrets: list[Secret], compress: Callable[[bytes], bytes]
    ) -> list[Secret]:
        novel_secrets = []
        for pattern in _CANDIDATE_PATTERNS:
            is_covered = _build_containment_check([*known_secrets, *novel_secrets])
            for match in pattern.finditer(text):
                start, end = match.span(pattern.groups)
                if is_covered(start, end):
                    continue
                candidate = text[start:end]
                left_context = text[max(start - self.context_chars, 0) : start]
                context = (text[end : end + self.context_chars] + left_context).replace(
                    candidate, ""
                )
                baseline_bytes = len(compress(context.encode()))
                added_bytes = (
                    len(compress((context + candidate).encode())) - baseline_bytes
                )
                weight = _HEX_WEIGHT if _LONG_HEX.fullmatch(candidate) else 1
                if (
                    novelty := added_bytes / (weight * len(candidate))
                ) >= self.min_novelty:
                    novel_secrets.append(Secret(NOVEL, start, end, novelty, start))
        return novel_secrets


def _mentions_credentials(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _CREDENTIAL_KEYWORDS, ignore_case=True)


@lru_cache(maxsize=1)
def _build_compressor(identifiers: tuple[str, ...]) -> zstandard.ZstdCompressor:
    """Build a compressor primed with the identifiers in upper, camel and snake case."""
    snake_case = "_".join(identifiers)
    case_variants = (
        snake_case.upper() + "".join(map(str.capitalize, identifiers)) + snake_case
    )
    dictionary = zstandard.ZstdCompressionDict(
        case_variants.encode(), zstandard.DICT_TYPE_RAWCONTENT
    )
    # Higher levels re-parse the context when text is appended, making the size difference noisy.
    return zstandard.ZstdCompressor(
        level=6, dict_data=dictionary, write_content_size=False
    )


def _find_pattern_matches(text: str) -> list[Secret]:
    return [
        Secret(kind, *match.span(pattern.groups), None, match.start())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]


def _build_containment_check(secrets: list[Secret]) -> Callable[[int, int], bool]:
    """Return a predicate that checks whether any one secret fully contains a given range."""
    spans = sorted((secret.start, secret.end) for secret in secrets)
    running_max_end = list(accumulate((end for _, end in spans), max, initial=-1))
    return lambda start, end: running_max_end[bisect_left(spans, (start + 1,))] >= end


def _mask_secrets(text: str, secrets: list[Secret], mask: str) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            parts += [text[cursor : secret.start], mask]
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])
