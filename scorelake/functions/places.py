"""Distances between venues and conversion to venue local time."""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.names import exact_column, quoted

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance for coordinates in degrees; null if any is null or non-finite."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    is_valid = haversine.isNotNull() & ~F.isnan(haversine)
    return F.when(is_valid, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped)))


def utc_time(timestamp: Column) -> Column:
    """Convert a timestamp to UTC wall-clock time, regardless of the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def local_time(timestamp: Column, zone_column: str) -> Column:
    """Return wall-clock time in each row's time zone, or null if it is not an exact IANA name.

    Names are validated first because an unknown time zone would fail the whole Spark job.
    """
    is_valid_zone = F.expr(f"{quoted(zone_column)} IN {_zone_names()}")
    zone = F.when(is_valid_zone, exact_column(zone_column))
    return F.convert_timezone(F.lit("UTC"), zone, utc_time(timestamp))


@cache
def _zone_names() -> tuple[str, ...]:
    """Return the IANA zone names Spark supports, including fixed offsets that Java's list omits."""
    zone_id = SparkSession.active()._jvm.java.time.ZoneId
    available_zones = zone_id.getAvailableZoneIds().toString().strip("[]").split(", ")
    names = [name for name in available_zones if not name.startswith("SystemV/")]
    return (*sorted(names), "EST", "GMT+0", "GMT-0", "HST", "MST")
