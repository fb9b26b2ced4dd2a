"""Feed monitoring: hourly request failure counts and late response detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorelake import schemas
from scorelake.concurrency import run_concurrently
from scorelake.feeds import responses
from scorelake.operators.batches import union_by_name
from scorelake.operators.timeline import Timeline
from scorelake.sources.inputs import read_table
from scorelake.sources.lake import Lake
from scorelake.sources.tables import BatchTable, MergedTable
from scorelake.streaming import runtime

# Maps each reported source name to its response log table.
SOURCES = {
    "scoreboard": "scoreboard_responses",
    "teams": "team_responses",
    "venues": "venue_responses",
    "timezones": "timezone_responses",
}

_HOURLY_KEY = ("source", "hour_start")
_ARRIVAL_COLUMNS = ("response_id", "league_id", "fetched_at")


def fetch_health(lake: Lake) -> MergedTable:
    """Return the table of hourly counts per source. Batch increments are summed on merge."""

    def sum_increments(increments: DataFrame) -> DataFrame:
        counts = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in _HOURLY_KEY
        ]
        return increments.groupBy(*_HOURLY_KEY).agg(*counts)

    return MergedTable(lake.spark, lake.path("live/fetch_health"), merge=sum_increments)


def hourly_counts(outcomes: DataFrame) -> DataFrame:
    """Count responses per source and UTC hour, in total and by outcome."""
    epoch = F.unix_seconds("fetched_at")
    failure = F.col("failure")
    hour_start = F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(3600))).alias(
        "hour_start"
    )
    return outcomes.groupBy("source", hour_start).agg(
        F.count("*").alias("responses"),
        F.count_if(failure.isNull()).alias("accepted"),
        F.count_if(failure == "transport").alias("transport_failures"),
        F.count_if(failure == "http").alias("http_failures"),
        F.count_if(failure == "malformed").alias("malformed"),
    )


def start_fetch_health(
    lake: Lake, *arrivals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``fetch_health`` from one stream per source, in ``SOURCES`` order.

    No watermark is used: a response is counted in its event-time hour, however late it arrives.
    Responses are deduplicated within the batch, then against a sorted table of ids already counted.
    """
    id_history = runtime.history(lake, "live/counted_responses", "response_id")
    dedup_keys = ["source", "response_id"]

    @runtime.cached
    def write_new_outcomes(outcomes: DataFrame, batch_id: int) -> None:
        run_concurrently(
            lake.spark,
            lambda: fetch_health(lake).add_merged(hourly_counts(outcomes), batch_id),
            lambda: id_history.add(outcomes.select(*dedup_keys), batch_id),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        outcomes = (
            responses.decode(batch)
            .select(*dedup_keys, "fetched_at", "failure")
            .distinct()
        )
        seen_ids = runtime.earlier(
            id_history, batch.select(*dedup_keys), batch_id, "response_id"
        )
        write_new_outcomes(outcomes.join(seen_ids, dedup_keys, "anti"), batch_id)

    source_streams = [
        stream.select(
            F.lit(source).alias("source"), "response_id", *schemas.RESPONSE_FIELDS
        )
        for source, stream in zip(SOURCES, arrivals, strict=True)
    ]
    return runtime.start(
        lake, "fetch_health", union_by_name(source_streams), process_batch, every
    )


def late_responses(lake: Lake) -> BatchTable:
    """Return the table of responses that arrived more than the cache TTL behind their league's latest."""
    return BatchTable(lake.spark, lake.path("live/late_responses"))


def find_late_responses(batch: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Return the late responses in a micro-batch.

    ``high_water_marks`` holds each league's maximum response_id and fetched_at before this batch.
    First deliveries arrive in id order, so an id at or below the mark is a duplicate. The mark
    sorts first in its league's ``Timeline``, which avoids skewing a busy league into a single task.
    """
    events = union_by_name(
        [
            high_water_marks.withColumn("is_new", F.lit(False)),
            batch.withColumn("is_new", F.lit(True)),
        ]
    )
    is_new = F.col("is_new")
    response_id = F.col("response_id")
    fetched_at = F.col("fetched_at")
    with_running_max = Timeline.of(
        events, ["league_id"], ["is_new", "response_id"]
    ).running(
        events.distinct(),
        newest_seen=(F.max, fetched_at),
        marked_id=(F.max, F.when(~is_new, response_id)),
    )
    is_first_delivery = is_new & (
        F.isnull("marked_id") | (response_id > F.col("marked_id"))
    )
    is_late = fetched_at + responses.cache_lifetime() < F.col("newest_seen")
    seconds_late = F.expr(
        "(unix_micros(newest_seen) - unix_micros(fetched_at)) DIV 1000000"
    )
    return with_running_max.filter(is_first_delivery & is_late).select(
        "response_id",
        "league_id",
        "fetched_at",
        "newest_seen",
        seconds_late.alias("seconds_late"),
    )


def start_late_responses(
    lake: Lake, arrivals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends to ``late_responses``, keeping one row of state per league."""
    high_water_marks = MergedTable(
        lake.spark,
        lake.path("live/league_marks"),
        merge=lambda df: df.groupBy("league_id").agg(
            F.max("response_id").alias("response_id"),
            F.max("fetched_at").alias("fetched_at"),
        ),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_marks = (
            high_water_marks.read(up_to=batch_id - 1) if batch_id else batch.limit(0)
        )
        run_concurrently(
            lake.spark,
            lambda: late_responses(lake).add(
                find_late_responses(batch, previous_marks), batch_id
            ),
            lambda: high_water_marks.add(batch, batch_id),
        )

    return runtime.start(
        lake, "late_responses", arrivals.select(*_ARRIVAL_COLUMNS), process_batch, every
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the four response logs and return hourly counts of accepted and failed responses."""
    lake = Lake.at(spark, out_dir)
    logs = [read_table(spark, data_dir, name) for name in SOURCES.values()]
    runtime.replay(lake, start_fetch_health, *logs, name="fetch_health")
    return fetch_health(lake).read()


def stream_late_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the scoreboard log and return the responses that were stale when they arrived."""
    lake = Lake.at(spark, out_dir)
    arrivals = read_table(spark, data_dir, "scoreboard_responses").select(
        *_ARRIVAL_COLUMNS
    )
    runtime.replay(lake, start_late_responses, arrivals, name="late_responses")
    return late_responses(lake).read()
