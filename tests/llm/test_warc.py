"""Tests for WARC archives and the merged capture index, using synthetic pages."""

import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import chain
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelake.llm import warc
from scorelake.llm.capture_index import build_capture_index
from scorelake.llm.loser_tree import merge_runs
from scorelake.llm.warc_format import Record, read_records, url_key
from tests.compare import collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(0, 20)), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs([sorted(run) for run in runs])) == sorted(chain(*runs))


def test_merge_breaks_ties_by_run_order():
    assert list(map(type, merge_runs([[1.0], [True], [0, 1]]))) == [
        int,
        float,
        bool,
        int,
    ]


def test_url_key_canonicalizes_urls():
    assert (
        url_key("HTTPS://me@WWW.Example.org:443/A/?b=2&a=1#top")
        == "org,example)/a?a=1&b=2"
    )
    assert url_key("http://blog.example.org:8080") == "org,example,blog:8080)/"
    assert url_key("no url\n") == "no%20url%0a)/"


def test_truncated_archive_raises():
    member = Record({"WARC-Type": "resource"}, b"content").compressed()
    assert [offset for offset, _, _ in read_records(io.BytesIO(member * 2))] == [
        0,
        len(member),
    ]
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(member + member[:-3])))


def test_pages_round_trip_and_large_duplicates_become_revisits(
    spark, as_on_a_cluster, tmp_path
):
    large_html = "é" * 50
    small_html = "x" * 99
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
    pages = [(n, f"http://example.org/{n}", large_html) for n in range(30, 2, -1)]
    pages += [
        (40, None, small_html),
        (41, "", small_html),
        (42, "a b\r\nWARC-Type: x", warc_like_html),
    ]
    pages += [
        (43, "u", None),
        (44, "u", ""),
        (45, "u", "long " * 600_000),
        (None, "u", large_html),
    ]
    pages += [pages[0], (3, "again", large_html)]
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA).selectExpr(
        "*", "1 AS digest", "'x' AS fetched_at"
    )
    warc.write_archives(pages_df, str(tmp_path / "a b"), archive_bytes=1500)

    captures_df = warc.read_pages(warc.list_archives(spark, str(tmp_path / "a b")))
    columns = (
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 3)
            if html == large_html and (page_id or 0) > 3
            else ("response", None)
        )
        digest = hashlib.sha256(payload).hexdigest()
        expected.append((page_id, payload, len(payload), digest, *type_and_reference))
    assert Counter(collect_sorted_rows(captures_df, *columns)) == Counter(expected)


def test_index_sorts_captures_and_stores_record_locations(spark, tmp_path):
    rng = random.Random(0)
    start = datetime(2024, 1, 1, tzinfo=UTC)
    urls = [f"https://{host}.example.org/{n}" for host in "abc" for n in range(40)]
    urls += ["http://www.hot.example.org/"] * 80
    pages = [
        (n, rng.choice(urls), f"<p>{n}</p>", start + timedelta(hours=rng.randrange(50)))
        for n in range(-5, 600)
    ]
    pages_df = spark.createDataFrame(pages, f"{PAGE_SCHEMA}, fetched_at timestamp")
    archives = warc.write_archives(pages_df, str(tmp_path), archive_bytes=10_000)
    index_rows = (
        build_capture_index(archives, captures_in_memory=20)
        .orderBy("position")
        .collect()
    )

    capture_counts, expected = Counter(), []
    for key, fetched_at, page_id in sorted(
        (url_key(url), fetched_at, n) for n, url, _, fetched_at in pages
    ):
        capture_counts[key] += 1
        expected.append(
            (
                len(expected),
                key,
                f"{fetched_at:%Y%m%d%H%M%S}",
                page_id,
                capture_counts[key],
            )
        )
    columns = "position", "url_key", "timestamp", "page_id", "capture_no"
    assert [tuple(row[name] for name in columns) for row in index_rows] == expected
    for row in index_rows[::50]:
        archive = Path(row["path"].removeprefix("file:")).read_bytes()
        record = gzip.decompress(archive[row["offset"] :][: row["length"]])
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(b"\r\n\r\n<p>%d</p>\r\n\r\n" % row["page_id"])


def test_handles_empty_input(spark, tmp_path):
    archives = warc.write_archives(
        spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path)
    )
    assert build_capture_index(archives).isEmpty()


def test_large_payloads_produce_smaller_batches():
    captures = [
        {"payload": payload} for payload in [bytes(1 << 20)] * 5 + [None, b""] * 3000
    ]
    batches = list(warc.batch_by_size(captures, 2 << 20))
    assert list(chain.from_iterable(batches)) == captures
    assert [len(batch) for batch in batches] == [2, 2, 1024, 2048, 2048, 881]
