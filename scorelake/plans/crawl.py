"""Incremental crawler that updates the four response logs, by request kind."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake import schemas
from scorelake.concurrency import run_concurrently
from scorelake.feeds import requests, responses, venues
from scorelake.feeds.requests import Calendar, Service
from scorelake.operators.batches import union_by_name
from scorelake.operators.dedupe import keep_first
from scorelake.operators.timeline import number_rows
from scorelake.sources import files, http
from scorelake.sources.inputs import read_table, table_path
from scorelake.sources.lake import Lake
from scorelake.sources.scratch import stage
from scorelake.sources.writes import write_with_metrics

# Maps each request kind to its response log and request key columns.
REQUEST_KINDS = {
    "scoreboard": ("scoreboard_responses", ("url",)),
    "teams": ("team_responses", ("url",)),
    "list": ("venue_responses", ("kind", "url")),
    "detail": ("venue_responses", ("kind", "url")),
    "timezone": ("timezone_responses", ("latitude", "longitude")),
}


def crawl(
    leagues: DataFrame,
    log_dir: str,
    transport: http.Transport | http.BulkTransport = http.http_get,
    now: datetime | None = None,
    calendar: Calendar = Calendar(),
    service: Service = Service(),
    time_zones: bool = True,
) -> DataFrame:
    """Fetch the leagues' missing or stale responses into ``log_dir``; return one row per call.

    Fetches every venue list page, then the venue details, then their time zones. A request is
    skipped if it has an accepted response from the hour before ``now``, so a second crawl only
    retries the failures. Responses are appended with ``now`` as fetched_at, or the current time
    if it is omitted. Call and failure counts per kind are written to ``reports/crawl.json``.

    Each row has the ``kind``, either the url or the coordinates, and status, body and error.
    """
    crawler = _Crawl(leagues.sparkSession, log_dir, transport, now)
    leagues = stage(leagues.select("league_id").distinct(), "leagues")

    def crawl_venues() -> None:
        pages_df = _fetch_all_pages(crawler, leagues, service)
        crawler.update(
            "detail", requests.venue_detail_requests(venues.list_items(pages_df))
        )
        if time_zones:
            details_df = crawler.decoded_venues("detail")
            venues_df = venues.resolve_items(pages_df.unionByName(details_df)).select(
                "detail.*"
            )
            crawler.update("timezone", requests.timezone_requests(venues_df, service))

    run_concurrently(
        crawler.spark,
        crawl_venues,
        lambda: crawler.update("teams", requests.team_requests(leagues, service)),
        lambda: crawler.update(
            "scoreboard", requests.scoreboard_requests(leagues, calendar, service)
        ),
    )
    Lake(crawler.spark, log_dir).report("crawl", **crawler.counts)
    return union_by_name(crawler.calls)


def crawl_leagues(
    spark: SparkSession,
    data_dir: str,
    league_ids: Sequence[int],
    calendar: Calendar = Calendar(),
    service: Service = Service(),
    time_zones: bool = True,
) -> DataFrame:
    """Run ``crawl`` over HTTP for the given league ids and return one row per call."""
    leagues_df = spark.createDataFrame(
        [(league_id,) for league_id in league_ids], "league_id bigint"
    )
    return crawl(
        leagues_df, data_dir, calendar=calendar, service=service, time_zones=time_zones
    )


class _Crawl:
    """Runs the requests of a single crawl and tracks their results and counts."""

    def __init__(
        self,
        spark: SparkSession,
        log_dir: str,
        transport: http.Transport | http.BulkTransport,
        now: datetime | None,
    ):
        self.spark = spark
        self.calls: list[DataFrame] = []
        self.counts = {kind: {"calls": 0, "failed": 0} for kind in REQUEST_KINDS}
        self._log_dir = log_dir
        self._transport = transport
        self._now = now

    def decoded_venues(self, kind: str) -> DataFrame:
        """Read the current venue log and decode its list or detail responses."""
        log_df = read_table(self.spark, self._log_dir, "venue_responses")
        return venues.decode_log(log_df.filter(F.col("kind") == kind))

    def update(self, kind: str, requests_df: DataFrame) -> None:
        """Fetch the requests that have no fresh response and append the results to their log."""
        log_name, key_columns = REQUEST_KINDS[kind]
        responses_df = http.fetch(
            self._due(log_name, requests_df, key_columns), self._transport
        )
        if self._now:
            responses_df = responses_df.withColumn("fetched_at", F.lit(self._now))
        responses_df = stage(
            responses_df.select(*schemas.RESPONSE_LOGS[log_name]), "answers"
        )

        def append_to_log(df: DataFrame) -> None:
            df.drop("failure").write.mode("append").parquet(
                table_path(self._log_dir, log_name)
            )

        failed_count = F.count("failure").alias("failed")
        metrics = write_with_metrics(
            responses.decode(responses_df).drop("doc"), append_to_log, failed_count
        )
        self.counts[kind]["calls"] += metrics["row_count"]
        self.counts[kind]["failed"] += metrics["failed"]
        request_schema = {"url": "string", "latitude": "double", "longitude": "double"}
        null_columns = {
            c: F.lit(None).cast(dtype)
            for c, dtype in request_schema.items()
            if c not in key_columns
        }
        calls_df = responses_df.withColumns({**null_columns, "kind": F.lit(kind)})
        self.calls.append(
            calls_df.select("kind", *request_schema, "status", "body", "error")
        )

    def _due(
        self, log_name: str, requests_df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return the requests with no fresh response, with new ids in ``key_columns`` order."""
        last_id = 0
        if files.exists(self.spark, table_path(self._log_dir, log_name)):
            log_df = read_table(self.spark, self._log_dir, log_name)
            last_id = log_df.agg(F.max("response_id")).first()[0] or 0
            requests_df = requests.filter_uncached_requests(
                requests_df, log_df, key_columns, self._now or datetime.now(UTC)
            )
        numbered_df = number_rows(
            stage(requests_df, "due"), [], key_columns, "response_id"
        )
        return numbered_df.withColumn("response_id", F.col("response_id") + last_id)


def _fetch_all_pages(
    crawler: _Crawl, leagues: DataFrame, service: Service
) -> DataFrame:
    """Paginate through the leagues' venue lists and return the current response for each page."""
    requests_df = requests.venue_list_requests(leagues, service)
    page_dfs = []
    while not page_dfs or not requests_df.isEmpty():
        crawler.update("list", requests_df)
        latest_df = responses.newest(crawler.decoded_venues("list"))
        pages_df = stage(
            latest_df.drop("league_id", "kind").join(requests_df, "url"), "pages"
        )
        page_dfs.append(pages_df.select(*latest_df.columns))
        last_pages_df = keep_first(pages_df, ["league_id"], [F.desc("page")])
        next_requests_df = requests.next_page_requests(last_pages_df, service)
        # Do not retry a failed page, even though the previous page still points to it.
        requests_df = stage(
            next_requests_df.join(requests_df, "url", "anti"), "planned"
        )
    return union_by_name(page_dfs)
