"""Rule-based license detection using only column expressions.

Each text is split into normalised sentences, each sentence is mapped to the IDs of the sentence
patterns it matches, and the sequence of IDs is matched against ordered rules
(German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification of
Source Code Files", 2010). The scan is a single projection, with no shuffle or Python UDFs.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.binding import let
from scorelake.llm import license_rules
from scorelake.llm.license_rules import CATEGORIES, DENIAL, OTHER, UNKNOWN, LicenseRule

# Split at terminal punctuation before whitespace (except in abbreviations) or at a blank line.
_SENTENCE_END = r"[.!?](?<!\bv\.|\binc\.|\bltd\.)(?=\s)|\n[\s*#/;-]{0,8}\n"
# Allow headings, clause numbers and asides between the sentences of a rule.
_GAP = f"(?:<{OTHER}>|<{UNKNOWN}>){{0,2}}"

_OUTPUT_COLUMNS = ("licenses", "license_category", "license_sentences")


def with_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = license_rules.SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = license_rules.RULES,
    keywords: Sequence[str] = license_rules.KEYWORDS,
) -> DataFrame:
    """Scan each full ``text`` and add license columns, replacing any with the same names.

    ``licenses`` lists the detected licenses in order of first occurrence, and
    ``license_sentences`` the sentence IDs they were detected from. ``license_category`` is the
    most restrictive of their categories. If no license matches, it is ``unknown`` when the text
    mentions licensing and ``none`` otherwise, including for null or empty text. Results depend
    only on each row's text, so IDs may be null or duplicated. Empty input produces no rows.
    """

    def extract_sentence_ids(text: Column) -> Column:
        sentences = _split_sentences(text)
        ids = F.flatten(
            F.transform(sentences, lambda s: _match_sentence_ids(s, patterns, keywords))
        )
        return F.when(_contains_any(text, keywords), ids).otherwise(
            F.array().cast("array<string>")
        )

    # License sentences are ASCII, and Spark uses a much slower library to lowercase non-ASCII text.
    ascii_text = F.regexp_replace("text", r"[^\x00-\x7F]+", " ")
    sentence_ids = let(F.lower(ascii_text), extract_sentence_ids)
    findings = let(sentence_ids, lambda ids: _findings(ids, rules))
    return docs.drop(*_OUTPUT_COLUMNS).select("*", F.inline(F.array(findings)))


def _split_sentences(lowercase_text: Column) -> Column:
    def normalise(sentence: Column) -> Column:
        words = F.trim(F.regexp_replace(sentence, "[^a-z0-9]+", " "))
        return F.replace(words, F.lit("licenc"), F.lit("licens"))

    return F.array_remove(
        F.transform(F.split(lowercase_text, _SENTENCE_END), normalise), ""
    )


def _match_sentence_ids(
    sentence: Column, patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """Return matching sentence IDs in order. Several can match, as headers often lack periods."""

    def add_word_boundaries(pattern: str) -> str:
        return rf"\b(?:{pattern})\b"

    positions = [
        F.struct(
            F.regexp_instr(sentence, F.lit(add_word_boundaries(pattern))).alias(
                "place"
            ),
            F.lit(name).alias("name"),
        )
        for name, pattern in patterns.items()
    ]
    matched_ids = F.sort_array(
        F.filter(F.array(*positions), lambda pos: pos["place"] > 0)
    )["name"]
    mentions_licensing = sentence.rlike(
        add_word_boundaries(license_rules.UNKNOWN_PATTERN)
    )
    fallback = F.array(F.when(mentions_licensing, UNKNOWN).otherwise(OTHER))
    return (
        F.when(~_contains_any(sentence, keywords), F.array(F.lit(OTHER)))
        .when(sentence.rlike(license_rules.DENIAL_PATTERN), F.array(F.lit(DENIAL)))
        .otherwise(
            let(
                matched_ids,
                lambda ids: F.when(F.size(ids) > 0, ids).otherwise(fallback),
            )
        )
    )


def _contains_any(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(or_, [text.contains(keyword) for keyword in keywords])


def _findings(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    for rule in rules:
        sequence = F.regexp_replace(sequence, _rule_pattern(rule), f"[{rule.license}]")
    matched = F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[(.+?)\]"), 1))
    relevant_ids = F.array_remove(sentence_ids, OTHER)
    levels = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    level_by_license = F.map_from_arrays(
        F.lit(list(levels)), F.lit(list(levels.values()))
    )

    def build_result(licenses: Column) -> Column:
        max_level = F.array_max(
            F.transform(licenses, lambda name: level_by_license[name])
        )
        fallback = F.when(F.size(relevant_ids) > 0, "unknown").otherwise("none")
        category = F.coalesce(F.get(F.lit(list(CATEGORIES)), max_level), fallback)
        values = licenses, category, relevant_ids
        return F.struct(
            *[value.alias(name) for value, name in zip(values, _OUTPUT_COLUMNS)]
        )

    return let(
        F.when(F.size(relevant_ids) > 0, matched).otherwise(relevant_ids), build_result
    )


def _rule_pattern(rule: LicenseRule) -> str:
    """Convert a rule to a regular expression over sentence IDs in angle brackets."""
    pattern, seen_required = "", False
    for name in rule.sentences.split():
        token = re.escape(f"<{name.removesuffix('?')}>")
        token = _GAP + token if seen_required else token
        pattern += f"(?:{token})?" if name.endswith("?") else token
        seen_required = seen_required or not name.endswith("?")
    return pattern
