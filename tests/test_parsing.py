"""Test lenient parsing of raw text. The malformed values are synthetic."""

import re
from datetime import UTC, datetime
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from scorelake.functions import parsing
from scorelake.functions.names import standard_name, to_standard_name


def parse_all(spark, parser, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    table = df.select("text", parser(F.col("text")).alias("value")).toArrow()
    return dict(zip(table["text"].to_pylist(), table["value"].to_pylist()))


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


NEVER_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "+",
    "1d",
    "1f",
    "0x1p3",
    "1,000",
    "inf",
    "NaN",
    "7\n",
    "١٢",
    "1e",
]

CASES = {
    parsing.to_integer: {
        **dict.fromkeys(["7", "007", " 7 ", "+7", "7.", "7.0", "0.7e1", "700E-2"], 7),
        **dict.fromkeys(["0", "-0", ".0", "0e999999999"], 0),
        "-2.1e1": -21,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["21.5", "0.1", "9.5", "7.00000000000000000000000001", "1e-999999999"]
        ),
        **dict.fromkeys(["9223372036854775808", "1e19", "1e999999999", *NEVER_NUMBERS]),
    },
    parsing.to_number: {
        "21.5": 21.5,
        " -.5e1 ": -5.0,
        "1e-999": 0.0,
        **dict.fromkeys(["1e999", "40.5N", *NEVER_NUMBERS]),
    },
    parsing.to_time: {
        "2023-09-08": utc(2023, 9, 8),
        "2023-09-08T00:20Z": utc(2023, 9, 8, 0, 20),
        "2023-09-08 00:20": utc(2023, 9, 8, 0, 20),
        "2023-09-08T05:50+05:30": utc(2023, 9, 8, 0, 20),
        "2023-09-07 20:20:01-04:00": utc(2023, 9, 8, 0, 20, 1),
        "2024-02-29T00:20:01.1234567": utc(2024, 2, 29, 0, 20, 1, 123456),
        **dict.fromkeys(
            [None, "", "2024", "10/09/2023", "2023-02-29", "2023-9-8", " 2023-09-08"]
        ),
        **dict.fromkeys(
            ["2023-09-08T24:00", "2023-09-08T00", "2023-09-08Z", "2023-09-08T00:20 UTC"]
        ),
    },
    parsing.to_flag: {
        "true": True,
        "FALSE": False,
        **dict.fromkeys([None, "1", "yes", " true"]),
    },
    parsing.to_text: {
        **{text: text for text in [" ", "Null", "na", " NA", "007"]},
        **dict.fromkeys([None, *parsing.MISSING_TOKENS]),
    },
}


@pytest.mark.parametrize("parser", CASES, ids=lambda parser: parser.__name__)
def test_parser_returns_expected_values(spark, parser):
    assert parse_all(spark, parser, CASES[parser]) == CASES[parser]


def test_integer_parsing_matches_exact_arithmetic(spark):
    rng = Random(0)

    def generate_digits(max_length: int) -> str:
        return "".join(rng.choices("00019", k=rng.randint(0, max_length)))

    def parse_exact(text: str) -> int | None:
        value = Fraction(text) if re.search(r"^\W*\d", text) else Fraction(1, 2)
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    texts = [
        rng.choice(["", "-", " +"])
        + generate_digits(20)
        + rng.choice(["", "." + generate_digits(6), "." + generate_digits(30)])
        + rng.choice(["", f"e{rng.randint(-22, 22)}"])
        for _ in range(5000)
    ]
    assert parse_all(spark, parsing.to_integer, texts) == {
        text: parse_exact(text) for text in texts
    }


def test_column_names_and_values_are_standardized_consistently(spark):
    expected = {
        " Game \t ID\n": "game_id",
        "game_id": "game_id",
        "ÉTÉ B": "été_b",
        " ": "",
    }
    assert {name: standard_name(name) for name in expected} == expected
    assert parse_all(spark, to_standard_name, expected) == expected
