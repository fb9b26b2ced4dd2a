"""Ingest logged responses into the raw layers and report on unusable input.

Raw layers keep each row's response ID and position, so the original feed order can be restored.
Each log is decoded once into a staged table that omits the bodies of successful responses. Output
rows, quarantined records and counts are all derived from that table.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake import schemas
from scorelake.concurrency import run_concurrently
from scorelake.errors import FeedError
from scorelake.feeds import responses, scoreboard, teams, venues
from scorelake.functions.binding import with_computed_columns
from scorelake.functions.parsing import to_number, to_text
from scorelake.operators.joins import lookup_join
from scorelake.sources.inputs import read_table
from scorelake.sources.lake import Lake
from scorelake.sources.scratch import stage
from scorelake.sources.writes import PARQUET_OPTIONS, Stored


class ResolvedVenues(NamedTuple):
    """The decoded venue log and the resolved items of its current lists, both materialized."""

    decoded: DataFrame
    items: DataFrame


def decoded_once(log: DataFrame, fields: str = "", **derived: Column) -> DataFrame:
    """Decode and stage the log, adding ``doc`` and ``failure`` and dropping successful bodies.

    Leaf values in ``doc`` are kept as strings; their JSON types are not preserved.
    """
    decoded = responses.decode(log, fields, text_only=True).withColumns(derived)
    return stage(
        responses.drop_successful_bodies(decoded), "decoded", **PARQUET_OPTIONS
    )


def decode_scoreboards(log: DataFrame) -> DataFrame:
    """Decode and stage the scoreboard log, with each response's flattened row count in ``rows``."""
    return decoded_once(log, scoreboard.FIELDS, rows=scoreboard.flat_row_count())


def resolve_venues(log: DataFrame) -> ResolvedVenues:
    """Decode the venue log and resolve the links in its lists."""
    decoded = venues.decode_log(log)
    return ResolvedVenues(decoded, stage(venues.resolve_items(decoded), "venue_items"))


def write_raw_scoreboard(
    lake: Lake, decoded: DataFrame, current_only: bool = False
) -> Stored:
    """Overwrite ``raw/scoreboard`` from all accepted responses, or only from the current ones.

    A failed response costs its week and nothing else. It is kept in the quarantine.
    """
    deduplicate = responses.newest if current_only else responses.once_each
    deduped = deduplicate(decoded.filter(F.isnull("failure")))
    season_counts = (
        deduped.groupBy("season")
        .agg(F.sum("rows").alias("row_count"))
        .filter("row_count > 0")
    )
    result, failed_count, _ = run_concurrently(
        lake.spark,
        lambda: lake.write_layer("raw/scoreboard", scoreboard.flatten_games(deduped)),
        lambda: _quarantine_failures(lake, "scoreboard", decoded.drop("rows")),
        lambda: lake.write_table("reports/raw_rows_per_season", season_counts),
    )
    lake.report(
        "ingest_scoreboard", rows=result.row_count, failed_responses=failed_count
    )
    return result


def write_raw_teams(lake: Lake, decoded: DataFrame, strict: bool = False) -> Stored:
    """Overwrite ``raw/teams`` from each league's current list.

    Failed responses are reported. A ``strict`` run raises if a list has no successful response.
    """
    if strict:
        _quarantine_lists(lake, "team", decoded, strict)
    teams_df = teams.flatten_teams(responses.newest(decoded), "league_id")
    result, failed_count, unanswered_count = run_concurrently(
        lake.spark,
        lambda: lake.write_layer("raw/teams", teams_df),
        lambda: _quarantine_failures(lake, "team", decoded),
        lambda: _quarantine_lists(lake, "team", decoded),
    )
    lake.report(
        "ingest_teams",
        rows=result.row_count,
        failed_responses=failed_count,
        unanswered_lists=unanswered_count,
    )
    return result


def write_raw_venues(
    lake: Lake,
    resolved: ResolvedVenues,
    tz_lookups: DataFrame | None,
    strict: bool = False,
) -> Stored:
    """Overwrite ``raw/venues`` from each league's current list. Time zones require ``tz_lookups``.

    Lists with a dead link or no successful response produce no rows and are reported; a ``strict``
    run raises on them. A failed time zone lookup is also reported, but only leaves the zone null.
    """
    decoded, items = resolved
    list_responses = decoded.filter(F.col("kind") == "list")
    if strict:
        _quarantine_lists(lake, "venue", list_responses, strict)
        _quarantine_links(lake, items, strict)
    timezones = None if tz_lookups is None else venues.current_timezones(tz_lookups)
    result, dead_link_count, unanswered_count, failed_count, failed_lookup_count = (
        run_concurrently(
            lake.spark,
            lambda: lake.write_layer(
                "raw/venues", venues.flatten_venues(items, timezones)
            ),
            lambda: _quarantine_links(lake, items),
            lambda: _quarantine_lists(lake, "venue", list_responses),
            lambda: _quarantine_failures(lake, "venue", decoded.drop("is_empty")),
            lambda: (
                None
                if tz_lookups is None
                else _quarantine_failures(lake, "timezone", tz_lookups)
            ),
        )
    )
    lake.report(
        "ingest_venues",
        rows=result.row_count,
        dead_links=dead_link_count,
        unanswered_lists=unanswered_count,
        failed_responses=failed_count,
        failed_zone_lookups=failed_lookup_count,
    )
    return result


def _quarantine_failures(lake: Lake, feed: str, decoded: DataFrame) -> int:
    """Quarantine a log's deduplicated failed responses and return their count."""
    return lake.write_table(
        f"quarantine/{feed}_responses", responses.failed(decoded)
    ).row_count


def _quarantine_links(lake: Lake, items: DataFrame, strict: bool = False) -> int:
    """Quarantine the dead links in the venue lists and return their count."""
    result = lake.write_table("quarantine/venue_links", venues.find_dead_links(items))
    if strict and result.row_count:
        raise FeedError(f"{result.row_count} links are dead; see {result.path}")
    return result.row_count


def _quarantine_lists(
    lake: Lake, feed: str, decoded: DataFrame, strict: bool = False
) -> int:
    """Quarantine list URLs that failed at least once and return how many never succeeded."""
    metric = F.count_if("unanswered").alias("unanswered")
    result = lake.write_table(
        f"quarantine/{feed}_lists", responses.summarize_failed_urls(decoded), metric
    )
    unanswered_count = result.measures["unanswered"]
    if strict and unanswered_count:
        raise FeedError(
            f"{unanswered_count} {feed} lists have no answer; see {result.path}"
        )
    return unanswered_count


def ingest_scoreboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    current_only: bool = False,
) -> DataFrame:
    """Write and return the raw scoreboard layer: two rows per game per accepted response."""
    decoded = decode_scoreboards(read_table(spark, data_dir, "scoreboard_responses"))
    result = write_raw_scoreboard(Lake.at(spark, out_dir), decoded, current_only)
    return result.rows.drop("side_pos")


def ingest_teams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write and return the raw team layer: one row per entry in each league's latest list."""
    decoded = decoded_once(read_table(spark, data_dir, "team_responses"), teams.FIELDS)
    return write_raw_teams(Lake.at(spark, out_dir), decoded, strict).rows


def ingest_venues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    time_zones: bool = True,
) -> DataFrame:
    """Write and return the raw venue layer: one row per venue in each league's latest list."""
    read_log = partial(read_table, spark, data_dir)
    resolved, tz_lookups = run_concurrently(
        spark,
        lambda: resolve_venues(read_log("venue_responses")),
        lambda: (
            decoded_once(read_log("timezone_responses"), venues.TIMEZONE_FIELDS)
            if time_zones
            else None
        ),
    )
    return write_raw_venues(Lake.at(spark, out_dir), resolved, tz_lookups, strict).rows


def failed_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine failed scoreboard responses with the reason and whether a later fetch succeeded."""
    decoded = decoded_once(read_table(spark, data_dir, "scoreboard_responses"))
    last_success = F.max("fetched_at").alias("last_good")
    successes = decoded.filter(F.isnull("failure")).groupBy("url").agg(last_success)
    failures = responses.failed(decoded)
    flagged = lookup_join(
        failures, successes, ["url"], spread_by=["response_id"]
    ).withColumn(
        "recovered", F.coalesce(F.col("last_good") > F.col("fetched_at"), F.lit(False))
    )
    lake = Lake.at(spark, out_dir)
    result = lake.write_table("quarantine/failed_weeks", flagged.drop("last_good"))
    return result.rows.select(
        "response_id", "league_id", *schemas.WEEK_KEY, "status", "reason", "recovered"
    )


def payload_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events kept, skipped or given inferred sides, per accepted scoreboard response."""
    log = read_table(spark, data_dir, "scoreboard_responses")
    counts = scoreboard.event_counts(responses.accepted(log, scoreboard.FIELDS))
    return responses.once_each(counts)


def resolve_venue_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item in the current venue lists with its kind and link resolution outcome."""
    items = venues.resolve_items(
        venues.decode_log(read_table(spark, data_dir, "venue_responses"))
    )
    return items.select(
        *venues.FEED_ORDER, "item_kind", "url", "outcome", "detail.venue_id"
    )


def fill_time_zones(raw_venues: DataFrame, tz_log: DataFrame) -> DataFrame:
    """Return each raw venue's time zone, with ``source`` giving its origin or why it is null."""
    locations = with_computed_columns(
        raw_venues.select("line_no", "venue_id", "timezone", *venues.COORDINATES),
        {name: to_number(F.col(name)) for name in venues.COORDINATES},
    )
    timezones = venues.current_timezones(
        responses.decode(tz_log, venues.TIMEZONE_FIELDS)
    )
    timezones = timezones.withColumnRenamed("timezone", "looked_up")
    existing_tz = to_text(F.col("timezone"))
    lookup_tz = to_text(F.col("looked_up"))
    source = (
        F.when(existing_tz.isNotNull(), "given")
        .when(F.isnull("venue_lat") | F.isnull("venue_lon"), "no_coordinates")
        .when(lookup_tz.isNotNull(), "lookup")
        .otherwise("not_found")
    )
    return lookup_join(
        locations, timezones, venues.COORDINATES, spread_by=["line_no"]
    ).select(
        "line_no",
        "venue_id",
        F.coalesce(existing_tz, lookup_tz).alias("timezone"),
        source.alias("source"),
    )


def timezone_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing time zones in raw venues from the logged coordinate lookups."""
    tz_log = read_table(spark, data_dir, "timezone_responses")
    return fill_time_zones(read_table(spark, data_dir, "venues_raw"), tz_log)
