"""Small test corpora generated from a synthetic vocabulary."""

import random
import re
from itertools import product

from pyspark.sql import DataFrame, SparkSession

WORDS = [
    "".join(parts)
    for parts in product(*[["ba", "ke", "li", "mo", "nu", "ré", "so"]] * 4)
]
SHORT_WORDS = ["a", "of", "to", "in", "the", "and"]


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, count: int) -> list[str]:
    """Generate words deterministically from ``seed``. Different seeds rarely share a trigram."""
    return random.Random(seed).choices(WORDS, k=count)


def generate_prose(seed: int, count: int) -> str:
    """Generate about ``count`` words as sentences with capitalization, stop words and punctuation."""
    rng, sentences = random.Random(seed), []
    while count > 0:
        length = min(count, rng.randint(4, 16))
        words = [
            rng.choice(rng.choice([WORDS, WORDS, SHORT_WORDS])) for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        count -= length
    return "".join(sentences).strip()


def documents(spark: SparkSession, rows, *extra_cols: str) -> DataFrame:
    """Create a (doc_id, text) DataFrame, adding constant ``extra_cols`` to test name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    return docs.selectExpr("*", *[f"'extra' AS `{name}`" for name in extra_cols])
