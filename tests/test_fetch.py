"""Tests for request planning, fetching and caching against a fake service (no network access)."""

import io
import json
from datetime import UTC, datetime, timedelta
from urllib.error import HTTPError

import pytest

from scorelake.feeds import requests
from scorelake.feeds.requests import Calendar, Service
from scorelake.plans import fetch, fetch_sql
from scorelake.plans.crawl import crawl
from scorelake.plans.ingest import ingest_venues
from scorelake.plans.refresh import full_refresh
from scorelake.sources import http
from scorelake.sources.inputs import read_table
from scorelake.sources.lake import Lake
from tests.compare import assert_matches_sql, read_report, collect_sorted_rows
from tests.made_up import START, event, create_df, response, make_team_list_body

SERVICE = Service("feed:", "zones:")


def leagues(spark, *ids: int):
    return spark.createDataFrame(
        [(league_id,) for league_id in ids], "league_id bigint"
    )


def test_scoreboard_requests_use_custom_calendar(spark):
    calendar = Calendar(seasons=[2031, 2030], seasontype=3, weeks=[18])
    assert collect_sorted_rows(
        requests.scoreboard_requests(leagues(spark, 7, 7), calendar, SERVICE)
    ) == [
        (
            7,
            2030,
            3,
            18,
            1,
            "feed:/leagues/7/scoreboard?dates=2030&seasontype=3&week=18",
        ),
        (
            7,
            2031,
            3,
            18,
            2,
            "feed:/leagues/7/scoreboard?dates=2031&seasontype=3&week=18",
        ),
    ]


def test_cached_response_expires_after_exactly_one_hour(spark):
    rows = [
        response("old", {}),
        response("young", {}, 0.001),
        response("failed", "", 1),
    ]
    log_df = create_df(spark, "team_responses", rows)
    uncached_df = requests.filter_uncached_requests(
        log_df.select("url"), log_df, ["url"], START + timedelta(hours=1)
    )
    assert collect_sorted_rows(uncached_df, "url", "reason") == [
        ("failed", "never"),
        ("old", "expired"),
    ]


def test_sends_each_request_once_and_continues_after_failures(spark, lake, tmp_path):
    call_log_path = tmp_path / "calls"

    def fake_transport(url: str, timeout: float) -> tuple[int, str]:
        with call_log_path.open("a") as log_file:
            log_file.write(f"{url} {timeout}\n")
        if url == "slow":
            raise TimeoutError("no answer")
        return int(url), "text"

    requests_df = spark.createDataFrame([("200",), ("503",), ("slow",)], "url string")
    responses_df = fetch.fetch_and_store(lake, requests_df, fake_transport)
    assert collect_sorted_rows(
        responses_df, "url", "status", "body", "error", "failed"
    ) == [
        ("200", 200, "text", None, False),
        ("503", 503, "text", None, True),
        ("slow", None, None, "TimeoutError: no answer", True),
    ]
    for fetched_at in responses_df.toArrow()["fetched_at"].to_pylist():
        assert abs(datetime.now(UTC) - fetched_at) < timedelta(minutes=10)
    assert sorted(call_log_path.read_text().splitlines()) == [
        "200 30",
        "503 30",
        "slow 30",
    ]
    assert read_report(lake, "fetch") == {"requests": 3, "failed": 2}


def test_default_transport_returns_http_error_as_response(monkeypatch):
    def raise_http_error(url: str, timeout: float):
        raise HTTPError(url, 503, "Service Unavailable", None, io.BytesIO(b"busy"))

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert http.http_get("https://feed.example/teams", 30) == (503, "busy")


def test_default_transport_rejects_file_urls():
    with pytest.raises(ValueError, match="Not an HTTP url"):
        http.http_get(f"file://{__file__}", 1)


def test_crawl_follows_links_retries_only_failures_and_feeds_full_refresh(
    spark, tmp_path
):
    stub_bodies = {
        "/teams": make_team_list_body({"id": 1, "displayName": "Owls"}),
        "/venues?limit=500": {"items": [{"$ref": "feed:/park"}]},
        "/park": {"id": 1, "name": "Park", "geo": {"latitude": 0, "longitude": "1.5"}},
        "zones:?latitude=0.0&longitude=1.5&": {"timezone": "Etc/GMT"},
        "leagues/1/scoreboard?dates=2023&seasontype=2&week=1": {
            "events": [event(5, 1, 2)]
        },
    }

    def fake_transport(url: str, timeout: float) -> tuple[int, str]:
        matches = [
            json.dumps(body)
            for url_part, body in stub_bodies.items()
            if url_part in url
        ]
        return (200, matches[0]) if matches else (404, "")

    def crawl_after(minutes: int) -> list[tuple]:
        schedule_args = START + timedelta(minutes=minutes), Calendar([2023], 2, [1])
        calls_df = crawl(
            leagues(spark, 1, 2), str(tmp_path), fake_transport, *schedule_args, SERVICE
        )
        return collect_sorted_rows(calls_df, "kind", "latitude", "status")

    assert crawl_after(0) == [
        ("detail", None, 200),
        *[("list", None, 200)] * 2,
        ("scoreboard", None, 200),
        ("scoreboard", None, 404),
        *[("teams", None, 200)] * 2,
        ("timezone", 0, 200),
    ]
    assert read_report(Lake(spark, str(tmp_path)), "crawl")["scoreboard"] == {
        "calls": 2,
        "failed": 1,
    }
    assert crawl_after(59) == [("scoreboard", None, 404)]
    log_df = read_table(spark, str(tmp_path), "scoreboard_responses")
    assert collect_sorted_rows(log_df, "response_id", "status") == [
        (1, 200),
        (2, 404),
        (3, 404),
    ]
    assert collect_sorted_rows(
        full_refresh(spark, str(tmp_path)), "team_id", "team_team_name", "timezone"
    ) == [
        (1, "Owls", "Etc/GMT"),
        (2, None, "Etc/GMT"),
    ]


def test_fetches_all_venue_pages_regardless_of_pagination_metadata(spark, tmp_path):
    def fake_transport(url: str, timeout: float) -> tuple[int, str]:
        league = int(url.split("/")[2])
        page = int(url.partition("&page=")[2] or 1)
        items = [{"id": n} for n in range(1200)][500 * (page - 1) :][:500]
        return 200, json.dumps(
            {"items": items, **[{}, {"count": 1200}, {"pageCount": 3}][league]}
        )

    options = {"calendar": Calendar([], 2, []), "service": SERVICE, "time_zones": False}
    calls_df = crawl(leagues(spark, 0, 1, 2), str(tmp_path), fake_transport, **options)
    assert calls_df.filter("kind = 'list'").count() == 9
    venues_df = ingest_venues(spark, str(tmp_path), time_zones=False)
    assert (
        venues_df.count()
        == venues_df.select("league_id", "venue_id").distinct().count()
        == 3600
    )


def test_cache_upsert_is_idempotent_and_order_independent(spark, odd_dir, lake):
    log_df = read_table(spark, odd_dir, "scoreboard_responses")
    cache = fetch.response_cache(lake)
    for remainder in (2, 0, 1, 2):
        fetch.cache_responses(cache, log_df.filter(f"response_id % 3 = {remainder}"))
    assert_matches_sql(cache.read(), fetch_sql.RESPONSE_CACHE_UPSERT, odd_dir)
