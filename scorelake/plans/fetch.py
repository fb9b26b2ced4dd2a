"""Jobs that plan requests, fetch the uncached ones and log the responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake import schemas
from scorelake.feeds import requests, responses, venues
from scorelake.feeds.requests import Calendar
from scorelake.operators.batches import split_by_arrival, union_by_name
from scorelake.operators.dedupe import keep_first
from scorelake.sources import http
from scorelake.sources.inputs import read_table
from scorelake.sources.lake import Lake
from scorelake.sources.scratch import stage
from scorelake.sources.tables import MergedTable


def request_grid(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return the scoreboard requests of a full run for every league in the team response log."""
    return requests.scoreboard_requests(
        read_table(spark, data_dir, "team_responses"), calendar
    )


def stale_requests(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = Calendar(),
    now: datetime | None = None,
) -> DataFrame:
    """Return the planned scoreboard requests with no accepted response less than an hour old.

    ``now`` defaults to the latest fetched_at in the log.
    """
    log_df = read_table(spark, data_dir, "scoreboard_responses")
    key_columns = ["league_id", *schemas.WEEK_KEY]
    requests_df = requests.scoreboard_requests(log_df, calendar).select(*key_columns)
    return requests.filter_uncached_requests(
        requests_df,
        log_df,
        key_columns,
        now or log_df.agg(F.max("fetched_at")).scalar(),
    )


def venue_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail and time zone requests still unresolved for the current venue lists.

    These requests would complete the venue layer. ``waiting_items`` is the number of list items
    that depend on each request.
    """
    decoded_df = venues.decode_log(read_table(spark, data_dir, "venue_responses"))
    items_df = stage(venues.resolve_items(decoded_df), "items")
    timezone_log_df = read_table(spark, data_dir, "timezone_responses")
    timezones_df = venues.current_timezones(
        responses.decode(timezone_log_df, venues.TIMEZONE_FIELDS)
    )
    item_count = F.count("*").alias("waiting_items")
    detail_requests_df = (
        venues.find_dead_links(items_df)
        .groupBy(F.lit("detail").alias("kind"), "url")
        .agg(item_count)
    )
    locations_df = (
        items_df.select("detail.*")
        .dropna(subset=venues.COORDINATES)
        .groupBy(F.lit("timezone").alias("kind"), *venues.COORDINATES)
        .agg(item_count)
        .join(
            timezones_df.withColumn("answered", F.lit(True)),
            list(venues.COORDINATES),
            "left",
        )
    )
    requests_df = union_by_name(
        [detail_requests_df, locations_df.filter(F.isnull("answered"))]
    )
    return requests_df.select("kind", "url", *venues.COORDINATES, "waiting_items")


def fetch_and_store(
    lake: Lake, requests_df: DataFrame, transport: http.Transport
) -> DataFrame:
    """Fetch each requested url once and write the responses with a ``failed`` flag."""
    responses_df = http.fetch(requests_df, transport).withColumn(
        "failed", ~responses.call_succeeded()
    )
    result = lake.write_table(
        "responses", responses_df, F.count_if("failed").alias("failed")
    )
    lake.report("fetch", requests=result.row_count, failed=result.measures["failed"])
    return result.rows


def response_cache(lake: Lake) -> MergedTable:
    """Return the cache table that holds the latest accepted response for each url."""
    return MergedTable(
        lake.spark,
        lake.path("response_cache"),
        merge=lambda df: keep_first(df, ["url"], responses.newest_first()),
    )


def cache_responses(cache: MergedTable, batch_df: DataFrame) -> None:
    """Upsert a batch into the cache, ignoring failed, older and duplicate responses."""
    expires_at = (F.col("fetched_at") + responses.cache_lifetime()).alias("expires_at")
    accepted_df = responses.accepted(batch_df)
    cache.add(
        accepted_df.select(
            "url", "response_id", "league_id", "fetched_at", expires_at, "body"
        )
    )


def response_cache_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the scoreboard log into the response cache in batches and return the cached rows."""
    cache = response_cache(Lake.at(spark, out_dir))
    log_df = read_table(spark, data_dir, "scoreboard_responses")
    for batch_df in split_by_arrival(log_df, "response_id", batches):
        cache_responses(cache, batch_df)
    return cache.read()
