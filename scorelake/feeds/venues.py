"""Flatten venue lists and enrich them with linked venue details and time zones.

Links and coordinates are resolved by joining to the logged responses instead of calling the API
per venue. Both join keys can be skewed because many leagues list the same neutral venue.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorelake import schemas
from scorelake.feeds import responses
from scorelake.functions import documents
from scorelake.functions.binding import with_computed_columns
from scorelake.functions.documents import (
    is_empty_object,
    leaf_as_boolean,
    leaf_as_string,
)
from scorelake.functions.parsing import to_number
from scorelake.operators.joins import find_hot_keys, lookup_join
from scorelake.sources.scratch import stage

# Each item is a URL, an object with a $ref, an inline venue detail, or an invalid value.
LIST_FIELDS = "items array<string>, count string, pageCount string"

DETAIL_FIELDS = """
    id string,
    fullName string,
    name string,
    capacity string,
    grass string,
    address struct<city string, state string, zipCode string>,
    geo struct<latitude string, longitude string>
"""

TIMEZONE_FIELDS = "timezone string"

FEED_ORDER = ("response_id", "item_pos")

COORDINATES = ("venue_lat", "venue_lon")


def display_name(venue: Column) -> Column:
    """Return the venue's full name, falling back to its short name if null or empty."""
    full_name = leaf_as_string(venue["fullName"])
    return F.when(full_name != "", full_name).otherwise(leaf_as_string(venue["name"]))


def decode_log(log: DataFrame) -> DataFrame:
    """Decode and materialize the venue log, flagging ``{}`` bodies with ``is_empty``."""
    decoded = responses.decode(log, f"{LIST_FIELDS}, {DETAIL_FIELDS}")
    decoded = decoded.withColumn("is_empty", is_empty_object(F.col("body")))
    return stage(responses.drop_successful_bodies(decoded), "venue_log")


def list_items(decoded: DataFrame) -> DataFrame:
    """Explode the current lists into one row per item, with ``item_kind``, ``url`` and ``inline``.

    ``item_kind`` is 'url' for a string, 'ref' for an object with a $ref (its other fields are
    ignored), 'inline' for any other object, and 'other' for anything else.
    """
    venue_lists = responses.newest(decoded.filter(F.col("kind") == "list"))
    item, doc = F.col("item"), F.col("doc")
    exploded_items = F.posexplode("doc.items").alias("item_pos", "item")
    items = with_computed_columns(
        venue_lists.select("league_id", "response_id", exploded_items),
        {"doc": _decode_item()},
    )
    is_url = documents.is_string_fragment(item)
    ref = leaf_as_string(doc["$ref"])
    item_kind = (
        F.when(is_url, "url")
        .when(ref.isNotNull(), "ref")
        .when(doc.isNotNull(), "inline")
        .otherwise("other")
    )
    return items.select(
        "league_id",
        *FEED_ORDER,
        item_kind.alias("item_kind"),
        F.when(is_url, leaf_as_string(item)).otherwise(ref).alias("url"),
        F.when(
            item_kind == "inline", _extract_venue_detail(doc, is_empty_object(item))
        ).alias("inline"),
    )


def resolve_items(decoded: DataFrame) -> DataFrame:
    """Join ``list_items`` to their linked details (one hop), adding ``outcome`` and ``detail``.

    ``outcome`` is 'skipped' for an invalid item, 'dead' for a URL with no current detail response,
    'empty' if the detail is ``{}``, and 'resolved' otherwise.
    """
    items = stage(list_items(decoded), "list_items")
    details = responses.newest(decoded.filter(F.col("kind") == "detail"))
    detail_lookup = details.select(
        "url", _extract_venue_detail(F.col("doc"), F.col("is_empty")).alias("linked")
    )
    outcome = (
        F.when(F.col("item_kind") == "other", "skipped")
        .when(F.col("detail").isNull(), "dead")
        .when(F.col("detail.is_empty"), "empty")
        .otherwise("resolved")
    )
    return (
        lookup_join(items, detail_lookup, ["url"], spread_by=FEED_ORDER)
        .withColumn("detail", F.coalesce("inline", "linked"))
        .select(
            "league_id",
            *FEED_ORDER,
            "item_kind",
            "url",
            outcome.alias("outcome"),
            "detail",
        )
    )


def find_dead_links(items: DataFrame) -> DataFrame:
    """Return the items with dead links. A single dead link invalidates its entire list."""
    return items.filter(F.col("outcome") == "dead").select(
        "league_id", *FEED_ORDER, "url"
    )


def current_timezones(decoded: DataFrame) -> DataFrame:
    """Return the ``timezone`` from the current response for each pair of ``COORDINATES``."""
    return responses.newest(decoded, ["latitude", "longitude"]).select(
        F.col("latitude").alias("venue_lat"),
        F.col("longitude").alias("venue_lon"),
        leaf_as_string(F.col("doc.timezone")).alias("timezone"),
    )


def flatten_venues(items: DataFrame, timezones: DataFrame | None) -> DataFrame:
    """Return one venue row per resolved item, with league_id and the ``FEED_ORDER`` columns.

    Lists containing a dead link are dropped entirely. The time zone is null if ``timezones`` is
    None or has no match for the coordinates. ``items`` is read three times, so materialize it first.
    """
    resolved_items = items.filter(F.col("outcome") == "resolved")
    venues = resolved_items.select("league_id", *FEED_ORDER, "detail.*")
    failed_lists = find_dead_links(items).select("response_id").distinct()
    lookups = [failed_lists] if timezones is None else [failed_lists, timezones]
    hot_keys = find_hot_keys(venues, ["response_id"], COORDINATES, lookups=lookups)
    venues = lookup_join(
        venues,
        failed_lists,
        ["response_id"],
        spread_by=FEED_ORDER,
        hot=hot_keys,
        how="anti",
    )
    if timezones is None:
        venues = venues.withColumn("timezone", F.lit(None).cast("string"))
    else:
        venues = lookup_join(
            venues, timezones, COORDINATES, spread_by=FEED_ORDER, hot=hot_keys
        )
    return venues.select("league_id", *FEED_ORDER, *schemas.VENUES)


@cache
def _decode_item() -> Column:
    return documents.decode_fragment(
        F.col("item"), StructType.fromDDL(f"{DETAIL_FIELDS}, `$ref` string")
    )


def _extract_venue_detail(doc: Column, is_empty: Column) -> Column:
    """Build a venue struct from a decoded detail. ``is_empty`` flags raw JSON that was ``{}``."""
    address, geo = doc["address"], doc["geo"]
    return F.struct(
        is_empty.alias("is_empty"),
        leaf_as_string(doc["id"]).alias("venue_id"),
        display_name(doc).alias("venue_name"),
        leaf_as_string(address["city"]).alias("venue_city"),
        leaf_as_string(address["state"]).alias("venue_state"),
        leaf_as_string(address["zipCode"]).alias("venue_zip"),
        leaf_as_string(doc["capacity"]).alias("venue_capacity"),
        leaf_as_boolean(doc["grass"]).alias("venue_grass"),
        to_number(leaf_as_string(geo["latitude"])).alias("venue_lat"),
        to_number(leaf_as_string(geo["longitude"])).alias("venue_lon"),
    )
