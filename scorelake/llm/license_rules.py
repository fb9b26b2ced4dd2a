"""Sentence patterns for license detection, and rules that map sequences of them to licenses.

Sentence patterns are regular expressions over normalised text: lowercased, with "licence" spelled
"license" and all punctuation replaced by single spaces, so "2.0" becomes "2 0".
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# Prefilter: every known sentence contains a keyword, so texts and sentences with none are skipped.
KEYWORDS = (
    "domain",
    "governed",
    "later",
    "licen",
    "permission",
    "redistribut",
    "rights",
    "software",
    "terms",
    "under",
    "versions",
)

# Sentence IDs for a negated license grant, an unrecognised sentence about licensing, and any
# other sentence.
DENIAL = "denial"
UNKNOWN = "unknown"
OTHER = "other"
DENIAL_PATTERN = (
    r"(?:not|never|no longer|n t) (?:be |been )?(?:licensed|released|available) under"
)
UNKNOWN_PATTERN = r"license[ds]?|redistribut\w+|public domain"


class LicenseRule(NamedTuple):
    """Maps ``sentences`` (space-separated IDs, optional if suffixed with ``?``) to a license."""

    license: str
    category: str
    sentences: str


def _version_pattern(version: str) -> str:
    major, _, minor = version.partition(".")
    return rf" ?(?:version |v ?)?{major}" + ("(?: 0)?" if minor == "0" else f" {minor}")


def _gnu_pattern(name: str, acronym: str, version: str) -> str:
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    title = f"(?:{name} public license(?: {acronym})?|{acronym})"
    return rf"{title}{publisher}{_version_pattern(version)}(?! [1-9]\b)"


def _creative_commons_pattern(*terms: str) -> str:
    long_forms = {"nc": "non ?commercial", "nd": "no ?deriv\\w*", "sa": "share ?alike"}
    required_terms = "".join(f" (?:{term}|{long_forms[term]})" for term in terms)
    any_term = "|".join([*long_forms, *long_forms.values()])
    return (
        rf"(?:cc by|creative commons attribution){required_terms}(?! (?:{any_term})\b)"
    )


# Licenses that a single sentence can grant by name, mapped to (category, name pattern).
_NAMED_LICENSES = {
    "CC0-1.0": ("public_domain", "cc0|creative commons zero"),
    "Unlicense": ("public_domain", "unlicense"),
    "MIT": (
        "permissive",
        "mit license|(?<=identifier |licensed under |license | or )mit",
    ),
    "ISC": ("permissive", "isc license|(?<=identifier )isc"),
    "Zlib": ("permissive", "zlib license|(?<=identifier )zlib"),
    "BSL-1.0": ("permissive", "boost software license|bsl 1 0"),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD-3-Clause": (
        "permissive",
        "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    ),
    "Apache-2.0": (
        "permissive",
        f"apache(?: software)?(?: license)?{_version_pattern('2.0')}",
    ),
    "CC-BY": ("permissive", _creative_commons_pattern()),
    "MPL-2.0": (
        "weak_copyleft",
        f"(?:mozilla public license|mpl){_version_pattern('2.0')}",
    ),
    "EPL-1.0": (
        "weak_copyleft",
        f"(?:eclipse public license|epl){_version_pattern('1.0')}",
    ),
    "EPL-2.0": (
        "weak_copyleft",
        f"(?:eclipse public license|epl){_version_pattern('2.0')}",
    ),
    "LGPL-2.1": ("weak_copyleft", _gnu_pattern("lesser general", "lgpl", "2.1")),
    "LGPL-3.0": ("weak_copyleft", _gnu_pattern("lesser general", "lgpl", "3.0")),
    "GPL-2.0": (
        "copyleft",
        _gnu_pattern("(?<!lesser |library |affero )general", "gpl", "2.0"),
    ),
    "GPL-3.0": (
        "copyleft",
        _gnu_pattern("(?<!lesser |library |affero )general", "gpl", "3.0"),
    ),
    "AGPL-3.0": ("copyleft", _gnu_pattern("affero general", "agpl", "3.0")),
    "CC-BY-SA": ("copyleft", _creative_commons_pattern("sa")),
    "CC-BY-ND": ("no_derivatives", _creative_commons_pattern("nd")),
    "CC-BY-NC": ("non_commercial", _creative_commons_pattern("nc")),
    "CC-BY-NC-SA": ("non_commercial", _creative_commons_pattern("nc", "sa")),
    "CC-BY-NC-ND": ("non_commercial", _creative_commons_pattern("nc", "nd")),
}

# A license name must follow a grant phrase, so that mere mentions do not match.
_GRANT_PATTERN = (
    r"(?:(?:licensed|released|distributed|available|published|provided|modify it|modify) under"
    r"|under the terms of|subject to the terms of|governed by|license identifier|^license)"
)

SENTENCE_PATTERNS = {
    **{
        f"grants-{name}": rf"{_GRANT_PATTERN} (?:\w+ ){{0,12}}?(?:{name_pattern})"
        for name, (_, name_pattern) in _NAMED_LICENSES.items()
    },
    "rights-reserved": "all rights reserved",
    "public-domain": r"(?:released into|dedicated to|placed in(?:to)?) the public domain",
    "later-version": "at your option any later version|[al]?gpl \\d \\d or later",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "this permission notice shall be included in all copies or substantial portions",
    "isc-permission": (
        "permission to use copy modify and(?: or)? distribute this software for any purpose "
        "with or without fee is hereby granted"
    ),
    "as-is": "software is provided(?: by(?: \\w+){1,12}?)? as is",
    "bsd-permission": (
        "redistribution and use in source and binary forms with or without modification "
        "are permitted"
    ),
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-permission": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "zlib-altered": "altered source versions must be plainly marked as such",
    "unencumbered": "this is free and unencumbered software",
}

_BSD = "rights-reserved? bsd-permission bsd-source bsd-binary"

# The first matching rule consumes its sentences, so longer rules precede the ones they contain. The
# customary "all rights reserved" directly before a grant is treated as part of that grant.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD} bsd-advertising bsd-endorsement as-is?"
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD} bsd-endorsement as-is?"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD} as-is?"),
    LicenseRule(
        "MIT", "permissive", "rights-reserved? mit-permission mit-notice as-is?"
    ),
    LicenseRule("MIT-0", "permissive", "rights-reserved? mit-permission as-is"),
    LicenseRule("ISC", "permissive", "rights-reserved? isc-permission as-is?"),
    LicenseRule("Zlib", "permissive", "zlib-permission zlib-origin zlib-altered"),
    LicenseRule("Unlicense", "public_domain", "unencumbered public-domain"),
    *(
        LicenseRule(
            f"{name}-or-later",
            category,
            f"rights-reserved? grants-{name} later-version",
        )
        for name, (category, _) in _NAMED_LICENSES.items()
        if "GPL" in name
    ),
    *(
        LicenseRule(name, category, f"rights-reserved? grants-{name}")
        for name, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("Public-Domain", "public_domain", "public-domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights-reserved"),
)
