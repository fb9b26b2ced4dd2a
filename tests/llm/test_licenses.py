"""Tests for license detection, using notices with fictional copyright holders."""

from scorelake.llm.licenses import with_licenses
from tests.llm.made_up import documents, generate_prose

BSD_PREAMBLE = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NO_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be
 *    used to endorse or promote products derived from this software.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this.

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS".
"""
GNU_HEADER_TEMPLATE = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {} Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
"""

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "a | b |\nLicensed under the Apache License, Version 2.0.\nÉ",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "It is licenced under the GNU General Public Licence, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC"], "non_commercial"),
    (
        "Available under Creative Commons Attribution-ShareAlike.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("Licensed under CC BY 4.0", ["CC-BY"], "permissive"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "// SPDX-License-Identifier: Apache-2.0 OR MIT",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_PREAMBLE
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_NO_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, [], "unknown"),
    (MIT, ["MIT"], "permissive"),
    (GNU_HEADER_TEMPLATE.format("General", "3"), ["GPL-3.0-or-later"], "copyleft"),
    (
        GNU_HEADER_TEMPLATE.format("Lesser General", "2.1"),
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    (
        "ALL RIGHTS RESERVED. All rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("All rights reserved. Licensed under the MIT license.", ["MIT"], "permissive"),
    (
        f"Released under the MIT License. {generate_prose(1, 100_000)} All rights reserved.",
        ["MIT", "All-Rights-Reserved"],
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("We compared the MIT License with others.", [], "unknown"),
    ("Die Maus mit dem Hut, under a tree.", [], "none"),
    ("", [], "none"),
    (None, [], "none"),
    (None, [], "none"),
]


def test_detects_licenses_and_categories(spark):
    docs_df = documents(
        spark, [(None, text) for text, _, _ in CASES], "licenses", "place"
    )
    result_df = with_licenses(docs_df)
    assert result_df.columns[:4] == ["doc_id", "text", "place", "licenses"]
    actual = [(row["licenses"], row["license_category"]) for row in result_df.collect()]
    assert actual == [(licenses, category) for _, licenses, category in CASES]


def test_lists_matched_sentences_in_order(spark):
    (row,) = with_licenses(documents(spark, [(1, MIT)])).collect()
    assert row["license_sentences"] == ["mit-permission", "mit-notice", "as-is"]


def test_handles_empty_input(spark):
    assert with_licenses(documents(spark, [])).isEmpty()
