"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import random
import string

from scorelake.llm.secret_scan import SecretScanner
from tests.compare import collect_sorted_rows
from tests.llm.made_up import documents, generate_prose

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HEX = "0123456789abcdef" * 2


def random_key(seed: int, length: int = 32) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def find_secret_spans(
    spark, texts: list, scanner: SecretScanner = SecretScanner()
) -> list[list[tuple]]:
    scanned_df = scanner.scan(documents(spark, enumerate(texts), "secrets")).orderBy(
        "doc_id"
    )
    return [
        [tuple(secret)[:3] for secret in row["secrets"]] for row in scanned_df.collect()
    ]


def test_patterns_match_expected_spans(spark):
    cases = {
        "é😀 PassWord = 'hunter2x'": [("assign", 15, 23)],
        "password=hunter2": [],
        f'"api_key": "{HEX}"': [("assign", 12, 44), ("hex", 12, 44)],
        f"apikey:{ACCESS_KEY}": [("assign", 7, 27), ("access", 7, 27)],
        "token=secret: abcdefghij": [],
        "to\u212aen=abcdefghij token\t=abcdefghij": [],
        f"{ACCESS_KEY[:15]} x{ACCESS_KEY[:16]}x": [("access", 17, 33)],
        f"{HEX[1:]} {HEX.upper()} g{HEX}ff": [("hex", 66, 100)],
        "x " * 1_000_000 + HEX: [("hex", 2_000_000, 2_000_032)],
        "": [],
        None: [],
    }
    assert find_secret_spans(spark, list(cases)) == list(cases.values())


def test_flags_random_strings_as_novel_only_in_sensitive_contexts(spark):
    contexts = [
        ("Authorization: Bearer ", "", "\n"),
        ("signing_key => '", "", "'"),
        ("db://admin:", "", "@host/name"),
        ("use ", "ghp_", " here"),
        ("-----BEGIN PRIVATE KEY-----\n", "", "\n-----END PRIVATE KEY-----"),
    ]
    texts, expected = [], []
    for seed in range(100):
        before, prefix, after = contexts[seed % len(contexts)]
        before = f"{generate_prose(seed, seed)} {before}"
        key = prefix + random_key(seed)
        repeat = "" if prefix else f"and again {key}"
        texts.append(f"{before}{key}{after} {repeat} {generate_prose(-seed, 50)}")
        expected.append([("novel", len(before), len(before) + len(key))])
    assert find_secret_spans(spark, [*texts, f"checksum {random_key(0)}"]) == [
        *expected,
        [],
    ]


def test_flags_random_hex_keys_of_any_length_and_ignores_repetitive_keys(spark):
    lengths = [32, 64, 128, 512, 2048] * 10
    rng = random.Random(0)
    keys = ["".join(rng.choices("0123456789ABCDEF", k=length)) for length in lengths]
    repetitive_keys = ["DEADBEEF" * 8, "F" * 64, "00000000-0000-0000-0000-000000000000"]
    texts = [
        f"key = {key}\n{generate_prose(seed, 60)}"
        for seed, key in enumerate(keys + repetitive_keys)
    ]
    expected = [[("novel", 6, 6 + length)] for length in lengths]
    assert find_secret_spans(spark, texts) == expected + [[]] * len(repetitive_keys)


def test_ignores_identifiers_and_placeholders(spark):
    texts = [
        "access_key = YOUR_ACCESS_KEY_HERE",
        "auth = getDefaultAuthenticationProvider()",
        "Bearer xxxxxxxxxxxxxxxxxxxxxxxx",
        "def zorblax_quuxify_wibble(): pass\nkey = zorblax_quuxify_wibble_2",
    ]
    assert find_secret_spans(spark, texts) == [[]] * len(texts)


def test_adapted_scanner_ignores_corpus_vocabulary(spark):
    text = "key = Zwischenpuffer_Quellverzeichnis"
    corpus_df = documents(
        spark, enumerate(["the key of quellverzeichnis, zwischenpuffer"] * 3)
    )
    assert find_secret_spans(spark, [text]) == [[("novel", 6, 37)]]
    assert find_secret_spans(spark, [text], SecretScanner().adapted_to(corpus_df)) == [
        []
    ]


def test_redaction_masks_secrets_and_preserves_other_content(spark):
    rows = [
        (1, f"é token='{HEX}', {ACCESS_KEY}."),
        (2, None),
        (3, "no key"),
        (None, HEX),
    ] * 2
    docs_df = documents(spark, rows, "secrets", "a.b")
    redacted_df = SecretScanner().adapted_to(docs_df).redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text")[::2] == [
        (None, "[SECRET]"),
        (1, "é token='[SECRET]', [SECRET]."),
        (2, None),
        (3, "no key"),
    ]


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert SecretScanner().adapted_to(empty_df).scan(empty_df).isEmpty()
