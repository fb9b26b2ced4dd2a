"""Build the request URLs for a run and filter out those that are still cached."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.feeds import responses
from scorelake.functions.documents import leaf_as_string
from scorelake.functions.parsing import to_integer

VENUES_PER_PAGE = 500


@dataclass(frozen=True)
class Service:
    """Base URLs of the sports feed and the time zone lookup API."""

    feed_url: str = "https://feed.scores.example/v2"
    timezone_url: str = "https://zones.scores.example/v1/lookup"

    def league_url(self, *parts: str | Column) -> Column:
        """Build a URL by appending ``parts`` to the endpoint for the row's ``league_id``."""
        url_parts = [f"{self.feed_url}/leagues/", F.col("league_id"), "/", *parts]
        return F.concat(*[F.lit(part).cast("string") for part in url_parts])


@dataclass(frozen=True)
class Calendar:
    """The seasons and weeks to fetch. Defaults to the 2020 to 2025 regular seasons."""

    seasons: Sequence[int] = range(2020, 2026)
    seasontype: int = 2
    weeks: Sequence[int] = range(1, 18)


def scoreboard_requests(
    leagues: DataFrame, calendar: Calendar = Calendar(), service: Service = Service()
) -> DataFrame:
    """Build one scoreboard request per distinct league_id, season and week.

    ``request_seq`` numbers each league's requests from 1, ordered by season and week.
    """
    seasons = sorted(set(calendar.seasons))
    weeks = sorted(set(calendar.weeks))
    query = F.format_string(
        "dates=%s&seasontype=%s&week=%s", "season", "seasontype", "week"
    )
    request_seq = F.col("season_pos") * len(weeks) + F.col("week_pos") + 1
    return (
        _distinct_leagues(leagues)
        .select("*", _posexplode_literals(seasons).alias("season_pos", "season"))
        .select("*", _posexplode_literals(weeks).alias("week_pos", "week"))
        .select(
            "league_id",
            "season",
            F.lit(calendar.seasontype).cast("bigint").alias("seasontype"),
            "week",
            request_seq.cast("bigint").alias("request_seq"),
        )
        .withColumn("url", service.league_url("scoreboard?", query))
    )


def team_requests(leagues: DataFrame, service: Service = Service()) -> DataFrame:
    """Build one team list request per league."""
    return _distinct_leagues(leagues).withColumn("url", service.league_url("teams"))


def venue_list_requests(leagues: DataFrame, service: Service = Service()) -> DataFrame:
    """Build a request for the first page of each league's venue list."""
    first_page = {
        "page": F.lit(1).cast("bigint"),
        "items_before": F.lit(None).cast("bigint"),
    }
    return _page_requests(_distinct_leagues(leagues).withColumns(first_page), service)


def next_page_requests(pages: DataFrame, service: Service = Service()) -> DataFrame:
    """Build the next pagination requests from the last fetched page of each list.

    If a page reports ``pageCount``, or is full and reports ``count``, request all remaining pages
    at once. For any other full page, request the next one unless its items duplicate those of the
    previous page.
    """
    page = F.col("page")
    item_count = F.size("doc.items")
    items_hash = F.xxhash64("doc.items")
    remaining = (
        to_integer(leaf_as_string(F.col("doc.count")))
        - (page - 1) * VENUES_PER_PAGE
        - item_count
    )
    is_new = ~items_hash.eqNullSafe(F.col("items_before"))
    last_page = F.coalesce(
        to_integer(leaf_as_string(F.col("doc.pageCount"))),
        F.when(
            item_count >= VENUES_PER_PAGE, page + F.ceil(remaining / VENUES_PER_PAGE)
        ),
        F.when((item_count == VENUES_PER_PAGE) & is_new, page + 1),
    )
    next_pages = F.explode(
        F.when(last_page > page, F.sequence(page + 1, last_page))
    ).alias("page")
    pages = pages.select("league_id", next_pages, items_hash.alias("items_before"))
    return _page_requests(pages, service)


def venue_detail_requests(items: DataFrame) -> DataFrame:
    """Build one detail request per linked URL, deduplicated across venue lists."""
    items_by_url = items.filter(F.isnotnull("url")).groupBy("url")
    return items_by_url.agg(F.min("league_id").alias("league_id")).withColumn(
        "kind", F.lit("detail")
    )


def timezone_requests(venues: DataFrame, service: Service = Service()) -> DataFrame:
    """Build one time zone request per distinct coordinate pair. Zero is a valid coordinate."""
    coordinates = venues.select("venue_lat", "venue_lon").toDF("latitude", "longitude")
    query = F.format_string(
        "?latitude=%s&longitude=%s&timezone=auto&current=temperature_2m",
        "latitude",
        "longitude",
    )
    url = F.concat(F.lit(service.timezone_url), query)
    return coordinates.dropna().distinct().withColumn("url", url)


def filter_uncached_requests(
    planned_requests: DataFrame,
    log: DataFrame,
    request_keys: Sequence[str],
    now: datetime | Column,
) -> DataFrame:
    """Return the planned requests that have no accepted response within the cache TTL.

    Responses are joined to requests on ``request_keys``. Adds ``last_accepted_at`` and ``reason``
    ('never' or 'expired'). Failed responses neither refresh nor invalidate the cache.
    """
    last_accepted = F.col("last_accepted_at")
    max_fetched_at = F.max("fetched_at").alias("last_accepted_at")
    latest_fetches = responses.accepted(log).groupBy(*request_keys).agg(max_fetched_at)
    return (
        planned_requests.join(latest_fetches, list(request_keys), "left")
        .filter(
            last_accepted.isNull()
            | (last_accepted <= F.lit(now) - responses.cache_lifetime())
        )
        .withColumn(
            "reason", F.when(last_accepted.isNull(), "never").otherwise("expired")
        )
    )


def _page_requests(pages: DataFrame, service: Service) -> DataFrame:
    suffix = F.when(F.col("page") > 1, F.format_string("&page=%s", "page")).otherwise(
        ""
    )
    url = service.league_url(f"venues?limit={VENUES_PER_PAGE}", suffix)
    return pages.withColumns({"kind": F.lit("list"), "url": url})


def _distinct_leagues(leagues: DataFrame) -> DataFrame:
    return leagues.select("league_id").distinct()


def _posexplode_literals(values: list[int]) -> Column:
    return F.posexplode(F.lit(values).cast("array<bigint>"))
