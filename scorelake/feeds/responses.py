"""Shared helpers for decoding, filtering and deduplicating response logs.

A log has one row per delivered response and may contain repeated fetches, failed or late-arriving
responses, and duplicate rows. A response is *accepted* if the call succeeded and its body is a
single well-formed JSON object. A request's *current* response is its latest accepted one.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.binding import with_computed_columns
from scorelake.functions.documents import decode_object
from scorelake.operators.dedupe import keep_first

# How long an accepted response may be reused before its request has to be fetched again.
CACHE_LIFETIME_SECONDS = 3600

FIRST_ERROR_STATUS = 400


def cache_lifetime() -> Column:
    """Return ``CACHE_LIFETIME_SECONDS`` as an interval."""
    return F.expr(f"INTERVAL {CACHE_LIFETIME_SECONDS} SECONDS")


def call_succeeded() -> Column:
    """Return whether the call completed without a transport or HTTP error, ignoring the body."""
    status = F.col("status")
    return F.col("error").isNull() & status.isNotNull() & (status < FIRST_ERROR_STATUS)


def once_each(log: DataFrame) -> DataFrame:
    """Deduplicate the log by ``response_id``."""
    return keep_first(log, ["response_id"], ["response_id"])


def decode(log: DataFrame, fields: str = "", text_only: bool = False) -> DataFrame:
    """Parse the body's ``fields`` into a ``doc`` column and add a ``failure`` column.

    Exactly one of the two is null. ``failure`` is 'transport', 'http' or 'malformed', checked in
    that order. See ``decode_object`` for ``text_only``.
    """
    doc = F.when(call_succeeded(), _decode_body(fields, text_only))
    failure = (
        F.when(F.col("error").isNotNull() | F.col("status").isNull(), "transport")
        .when(F.col("status") >= FIRST_ERROR_STATUS, "http")
        .when(F.col("doc").isNull(), "malformed")
    )
    return with_computed_columns(log, {"doc": doc}).withColumn("failure", failure)


def accepted(log: DataFrame, fields: str = "") -> DataFrame:
    """Return the accepted responses, with the body's ``fields`` parsed into ``doc``."""
    doc = _decode_body(fields)
    return with_computed_columns(log.filter(call_succeeded()), {"doc": doc}).filter(
        F.isnotnull("doc")
    )


def drop_successful_bodies(decoded: DataFrame) -> DataFrame:
    """Set ``body`` to null for accepted responses. Failed responses keep it for quarantine."""
    return decoded.withColumn("body", F.when(F.isnotnull("failure"), F.col("body")))


def failed(decoded: DataFrame) -> DataFrame:
    """Return the deduplicated failed responses with their failure ``reason``."""
    classified_df = decoded.withColumnRenamed("failure", "reason").drop("doc")
    return once_each(classified_df.filter(F.isnotnull("reason")))


def newest_first() -> list[Column]:
    """Return the sort expressions that order responses from latest to earliest."""
    return [F.desc("fetched_at"), F.desc("response_id")]


def current(
    log: DataFrame, fields: str = "", request: Sequence[str] = ("url",)
) -> DataFrame:
    """Return the latest accepted response per request, parsing bodies once before the shuffle."""
    return keep_first(accepted(log, fields), request, newest_first())


def newest(decoded: DataFrame, request: Sequence[str] = ("url",)) -> DataFrame:
    """Return the latest accepted response per request from the output of ``decode``."""
    return keep_first(decoded.filter(F.isnull("failure")), request, newest_first())


def get_earliest_responses(log: DataFrame, fields: str = "") -> DataFrame:
    """Return the earliest accepted response per URL, as an initial load would have seen it."""
    return keep_first(accepted(log, fields), ["url"], ["fetched_at", "response_id"])


def summarize_failed_urls(decoded: DataFrame) -> DataFrame:
    """Return each URL that has failed, its last failure time and whether every attempt failed."""
    has_failed = F.isnotnull("failure")
    return (
        decoded.groupBy("url")
        .agg(
            F.max(F.when(has_failed, F.col("fetched_at"))).alias("last_failed_at"),
            F.bool_and(has_failed).alias("unanswered"),
        )
        .filter(F.isnotnull("last_failed_at"))
    )


@cache
def _decode_body(fields: str, text_only: bool = False) -> Column:
    return decode_object(F.col("body"), fields, text_only)
