"""Live tables built from the stream of scoreboard responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorelake import datasets, schemas
from scorelake.concurrency import run_concurrently
from scorelake.feeds import responses, scoreboard
from scorelake.operators import cleaning
from scorelake.operators.dedupe import keep_first
from scorelake.schemas import SCORE_COLUMNS, TEAM_GAME_KEY
from scorelake.sources.inputs import read_table
from scorelake.sources.lake import Lake
from scorelake.sources.tables import BatchTable, MergedTable
from scorelake.streaming import runtime

_SEASON_TEAM_KEY = ("season", "team_id")
_LIVE_COLUMNS = ("response_id", "fetched_at", "event_pos", *schemas.SCOREBOARD)


def scoreboard_rows(lake: Lake) -> BatchTable:
    """Return the table of valid rows from all accepted responses."""
    return BatchTable(lake.spark, lake.path("live/scoreboard_rows"))


def start_ingest(
    lake: Lake, arrivals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each response's valid rows exactly once; quarantine failed responses and invalid rows.

    Bodies are decoded map-side, so successful ones are never shuffled. Processed ids are kept in a
    sorted table, from which each batch reads only its own id ranges. Each batch is flattened and
    cast once, and all tables are written from the result.
    """
    id_history = runtime.history(lake, "live/response_ids", "response_id")
    failures = BatchTable(lake.spark, lake.path("quarantine/live_responses"))
    rejects = BatchTable(lake.spark, lake.path("quarantine/live_rows"))

    def write_outputs(rows: DataFrame, batch_id: int) -> None:
        scoreboard_rows(lake).add(
            rows.filter("is_valid").select(*_LIVE_COLUMNS), batch_id
        )
        run_concurrently(
            lake.spark,
            lambda: rejects.add(
                rows.filter(F.isnotnull("rejected")).select("rejected.*"), batch_id
            ),
            lambda: failures.add(
                rows.filter(F.isnotnull("failed")).select("failed.*"), batch_id
            ),
            lambda: id_history.add(rows.select("response_id").distinct(), batch_id),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = responses.drop_successful_bodies(
            responses.decode(batch, scoreboard.FIELDS)
        )
        response_ids = batch.select("response_id")
        try:
            seen_ids = runtime.earlier(
                id_history, response_ids.persist(), batch_id, "response_id"
            )
        finally:
            response_ids.unpersist()
        new_responses = responses.once_each(decoded).join(
            seen_ids, "response_id", "anti"
        )
        runtime.cached(write_outputs, eager=False)(
            _flatten_and_validate(new_responses), batch_id
        )

    return runtime.start(lake, "ingest_scoreboard", arrivals, process_batch, every)


def latest_scores(lake: Lake, name: str = "live/latest_scores") -> MergedTable:
    """Return the table holding the latest valid row for each game and team."""
    return MergedTable(
        lake.spark,
        lake.path(name),
        merge=lambda rows: keep_first(rows, TEAM_GAME_KEY, [_recency_key().desc()]),
    )


def start_latest_scores(
    lake: Lake, arrivals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts into ``latest_scores``.

    The table's merge keeps the latest row per key, so the stream is stateless and stale or
    duplicate responses have no effect.
    """
    rows = _valid_rows(arrivals)
    return runtime.start(
        lake, "latest_scores", rows, runtime.make_table_sink(latest_scores(lake)), every
    )


def live_standings(lake: Lake) -> MergedTable:
    """Return the table of standings per season and team. Batch deltas are summed on merge."""

    def sum_deltas(deltas: DataFrame) -> DataFrame:
        metric_cols = [name for name in deltas.columns if name not in _SEASON_TEAM_KEY]
        totals = deltas.groupBy(*_SEASON_TEAM_KEY).agg(
            *[F.sum(c).alias(c) for c in metric_cols]
        )
        return totals.filter(F.greatest(*map(F.abs, metric_cols)) > 0)

    return MergedTable(lake.spark, lake.path("live/standings"), merge=sum_deltas)


def compute_standings_deltas(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return standings deltas that add the incoming rows and retract the rows they supersede.

    Only existing rows whose game and team appear in ``incoming`` are reprocessed.
    """
    matched = existing.join(
        incoming.select(*TEAM_GAME_KEY), list(TEAM_GAME_KEY), "semi"
    )
    rows = incoming.unionByName(
        matched.withColumn("is_old", F.lit(True)), allowMissingColumns=True
    )
    game_result = F.struct("season", *SCORE_COLUMNS)
    sign = F.col("sign")
    scored = F.col("row.team_score")
    allowed = F.col("row.opponent_score")
    return (
        rows.groupBy(*TEAM_GAME_KEY)
        .agg(
            F.max_by(game_result, _recency_key()).alias("new"),
            F.max_by(game_result, F.when(F.col("is_old"), _recency_key())).alias("old"),
        )
        .selectExpr("team_id", "stack(2, 1L, new, -1L, old) AS (sign, row)")
        .filter(F.isnotnull("row"))
        .select(
            "row.season",
            "team_id",
            sign.alias("games"),
            F.when(scored > allowed, sign).otherwise(0).alias("wins"),
            F.when(scored < allowed, sign).otherwise(0).alias("losses"),
            F.when(scored == allowed, sign).otherwise(0).alias("ties"),
            (sign * scored).alias("points_for"),
            (sign * allowed).alias("points_against"),
        )
    )


def start_standings(
    lake: Lake, arrivals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``live_standings`` as in-progress and corrected scores supersede earlier ones.

    Rows already counted are stored sorted by game, so each batch reads only its own game id
    ranges.
    """
    counted_scores = latest_scores(lake, "live/counted_scores")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counted_scores.add(batch, batch_id)
        incoming = counted_scores.read_batch(batch_id)
        existing = runtime.earlier(counted_scores, incoming, batch_id, "game_id")
        live_standings(lake).add(compute_standings_deltas(incoming, existing), batch_id)

    return runtime.start(lake, "standings", _valid_rows(arrivals), process_batch, every)


def stream_ingest_scoreboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the scoreboard log into an append-only table of typed rows and return its contents."""
    lake = Lake.at(spark, out_dir)
    log = read_table(spark, data_dir, "scoreboard_responses")
    runtime.replay(lake, start_ingest, log, name="ingest_scoreboard")
    return scoreboard_rows(lake).read()


def stream_latest_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the scoreboard log into the latest scores table and return its contents."""
    lake = Lake.at(spark, out_dir)
    log = read_table(spark, data_dir, "scoreboard_responses")
    runtime.replay(lake, start_latest_scores, log, name="latest_scores")
    return (
        latest_scores(lake)
        .read()
        .select("response_id", "fetched_at", *schemas.SCOREBOARD)
    )


def stream_live_standings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the scoreboard log into the live standings table and return its contents."""
    lake = Lake.at(spark, out_dir)
    log = read_table(spark, data_dir, "scoreboard_responses")
    runtime.replay(lake, start_standings, log, name="standings")
    return live_standings(lake).read()


def _flatten_and_validate(decoded: DataFrame) -> DataFrame:
    """Flatten each response into one or more typed rows with an ``is_valid`` flag.

    Two quarantine columns are included: ``rejected`` holds the raw values of an invalid row, and
    ``failed`` holds a response that was not accepted. Both are null otherwise.
    """
    failed = F.when(F.isnotnull("failure"), F.struct(*decoded.drop("doc").columns))
    with_failures = decoded.withColumn("failed", failed)
    flattened = scoreboard.flatten_games_outer(with_failures, "fetched_at", "failed")
    typed = cleaning.coerce_types_with_raw(flattened, datasets.SCOREBOARD)
    is_valid = cleaning.is_valid(typed, datasets.SCOREBOARD)
    rejected = F.when(
        ~is_valid & ~F.col("is_blank"), F.col("raw").dropFields("failed", "is_blank")
    )
    return typed.select(
        *_LIVE_COLUMNS, is_valid.alias("is_valid"), rejected.alias("rejected"), "failed"
    )


def _valid_rows(arrivals: DataFrame) -> DataFrame:
    return scoreboard.extract_valid_games(
        responses.accepted(arrivals, scoreboard.FIELDS), "fetched_at"
    )


def _recency_key() -> Column:
    """Return a sort key that is highest for the latest response and, within it, the first row."""
    return F.struct(
        "fetched_at", "response_id", -F.col("event_pos"), -F.col("side_pos")
    )
