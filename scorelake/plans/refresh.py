"""End-to-end pipeline from logged responses to the published wide table, in resumable stages."""

import json
import logging
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import asdict, dataclass
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from scorelake import datasets, schemas
from scorelake.concurrency import ahead
from scorelake.errors import StageFailed
from scorelake.feeds import teams, venues
from scorelake.operators import checks
from scorelake.operators.rules import CleaningRules
from scorelake.operators.timeline import number_rows
from scorelake.plans import clean, gate, ingest, unify
from scorelake.sources import files
from scorelake.sources.inputs import read_table
from scorelake.sources.lake import Lake, LayerFormat
from scorelake.sources.tables import SnapshotTable
from scorelake.sources.writes import Stored, read_parquet

log = logging.getLogger(__name__)

_Decoded = DataFrame | ingest.ResolvedVenues

_DECODERS = {
    "team_responses": partial(ingest.decoded_once, fields=teams.FIELDS),
    "venue_responses": ingest.resolve_venues,
    "timezone_responses": partial(ingest.decoded_once, fields=venues.TIMEZONE_FIELDS),
    "scoreboard_responses": ingest.decode_scoreboards,
}


def published_table(lake: Lake) -> SnapshotTable:
    """Return the wide table as of the last refresh that passed the quality gate."""
    return SnapshotTable(
        lake.spark, lake.path("published"), datasets.WIDE_PARTITION_COLUMNS
    )


@dataclass(frozen=True)
class FinishedStage:
    """Completion record for a stage, written only after its output is fully written."""

    stage_no: int
    stage: str
    row_count: int
    run_no: int
    output_path: str


class Refresh:
    """A full refresh of a lake. Each stage reads upstream outputs and persists its own.

    Run metadata is stored in ``runs/<run_no>``. A resumed run reuses the completed stages of the
    previous run if their settings match. Otherwise, the run starts from the first stage.
    """

    def __init__(
        self, lake: Lake, data_dir: str, strict: bool = False, time_zones: bool = True
    ):
        self.lake = lake
        self.data_dir = data_dir
        self.strict = strict
        self.time_zones = time_zones
        self.finished: dict[str, FinishedStage] = {}
        self._decoded: dict[str, Future[_Decoded]] = {}
        self.stages = (
            self.ingest_teams,
            self.ingest_venues,
            self.ingest_scoreboard,
            self.clean_teams,
            self.clean_venues,
            self.clean_scoreboard,
            self.join,
            self.validate,
        )

    def run(self, resume: bool = False) -> DataFrame:
        """Run the pending stages and return the wide table, whether or not it was published."""
        last_run_no = self._last_run_no()
        run_no = last_run_no + 1
        self.finished = self._finished_in(last_run_no) if resume else {}
        self._record(run_no, "_started", self._settings())
        with ahead(self.lake.spark, self._decodings()) as self._decoded:
            for stage_no, stage_fn in enumerate(self.stages, start=1):
                name = stage_fn.__name__
                if name not in self.finished:
                    self.finished[name] = self._run_stage(run_no, stage_no, stage_fn)
                self._record(run_no, name, asdict(self.finished[name]))
        return self._wide_table()

    def run_record(self) -> DataFrame:
        """Return the latest run's completed stages: stage_no, stage, row_count and run_no."""
        schema = "stage_no int, stage string, row_count bigint, run_no int"
        run_dir = self.lake.path(f"runs/{self._last_run_no()}")
        return self.lake.spark.read.schema(schema).json(run_dir)

    def ingest_teams(self) -> Stored:
        """Flatten the current team lists."""
        return ingest.write_raw_teams(
            self.lake, self._log("team_responses"), self.strict
        )

    def ingest_venues(self) -> Stored:
        """Resolve and flatten the current venue lists."""
        timezone_log = self._log("timezone_responses") if self.time_zones else None
        venue_log = self._log("venue_responses")
        return ingest.write_raw_venues(self.lake, venue_log, timezone_log, self.strict)

    def ingest_scoreboard(self) -> Stored:
        """Flatten the current scoreboards."""
        scoreboard_log = self._log("scoreboard_responses")
        return ingest.write_raw_scoreboard(self.lake, scoreboard_log, current_only=True)

    def clean_teams(self) -> Stored:
        """Clean the raw teams."""
        return self._clean(datasets.TEAMS)

    def clean_venues(self) -> Stored:
        """Clean the raw venues."""
        return self._clean(datasets.VENUES)

    def clean_scoreboard(self) -> Stored:
        """Clean the raw scoreboard."""
        return self._clean(datasets.SCOREBOARD)

    def join(self) -> Stored:
        """Write the wide table as a draft snapshot so it can be published without copying data."""
        return published_table(self.lake).write_draft(unify.unify_layers(self.lake))

    def validate(self) -> Stored:
        """Run the data quality checks on the draft and publish it if they pass."""
        wide_df = self._wide_table()
        draft_path = self.finished["join"].output_path
        rules = gate.build_quality_checks(wide_df)
        counts = checks.run_checks(wide_df, rules)
        failure_reason = checks.describe_first_failure(rules, counts)
        if failure_reason is None:
            published_table(self.lake).publish(draft_path)
        else:
            log.warning("The wide table is not published: %s", failure_reason)
        self.lake.report(
            "output_gate",
            published=failure_reason is None,
            problem=failure_reason,
            rows=counts["row_count"],
            columns=len(wide_df.columns),
        )
        if self.strict:
            checks.raise_on_violations(rules, counts, "output_gate")
        return Stored(draft_path, wide_df, counts)

    def _run_stage(
        self, run_no: int, stage_no: int, stage_fn: Callable[[], Stored]
    ) -> FinishedStage:
        name = stage_fn.__name__
        try:
            output = stage_fn()
        except Exception as error:
            self._record(run_no, "_failed", {"stage": name, "error": str(error)})
            raise StageFailed(f"Stage {stage_no}, {name}, failed: {error}") from error
        log.info(
            "stage %d, %s, finished with %d rows", stage_no, name, output.row_count
        )
        return FinishedStage(stage_no, name, output.row_count, run_no, output.path)

    def _decodings(self) -> dict[str, Callable[[], _Decoded]]:
        """Return decoders for the logs pending stages need. They write only to scratch space."""
        required_logs = {
            "team_responses": "ingest_teams" not in self.finished,
            "venue_responses": "ingest_venues" not in self.finished,
            "timezone_responses": "ingest_venues" not in self.finished
            and self.time_zones,
            "scoreboard_responses": "ingest_scoreboard" not in self.finished,
        }
        return {
            name: partial(self._decode, name)
            for name, required in required_logs.items()
            if required
        }

    def _decode(self, name: str) -> _Decoded:
        return _DECODERS[name](read_table(self.lake.spark, self.data_dir, name))

    def _log(self, name: str) -> _Decoded:
        return self._decoded[name].result()

    def _clean(self, rules: CleaningRules) -> Stored:
        layer = f"raw/{rules.dataset}"
        raw_df = self.lake.read_layer(layer)
        path = self.lake.path(layer)
        return clean.write_clean_layer(
            self.lake, raw_df, rules, strict=self.strict, raw_path=path
        )

    def _wide_table(self) -> DataFrame:
        return read_parquet(self.lake.spark, self.finished["join"].output_path)

    def _last_run_no(self) -> int:
        names = files.list_names(self.lake.spark, self.lake.path("runs"))
        return max((int(name) for name in names if name.isdigit()), default=0)

    def _record_path(self, run_no: int, name: str) -> str:
        return self.lake.path(f"runs/{run_no}/{name}.json")

    def _record(self, run_no: int, name: str, payload: dict) -> None:
        files.write_text(
            self.lake.spark, self._record_path(run_no, name), json.dumps(payload) + "\n"
        )

    def _recorded(self, run_no: int, name: str) -> dict | None:
        """Read a run metadata record, or return None if it is missing or truncated."""
        spark = self.lake.spark
        path = self._record_path(run_no, name)
        record = files.read_text(spark, path) if files.exists(spark, path) else ""
        return json.loads(record) if record.endswith("\n") else None

    def _settings(self) -> dict:
        return {
            "data_dir": str(self.data_dir),
            "strict": self.strict,
            "time_zones": self.time_zones,
            "layer_format": self.lake.layer_format,
        }

    def _finished_in(self, run_no: int) -> dict[str, FinishedStage]:
        """Return the stages before a run's first incomplete stage, if its settings match."""
        if self._recorded(run_no, "_started") != self._settings():
            return {}
        records = takewhile(
            bool,
            (self._recorded(run_no, stage_fn.__name__) for stage_fn in self.stages),
        )
        return {record["stage"]: FinishedStage(**record) for record in records}


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resume: bool = False,
    strict: bool = False,
    time_zones: bool = True,
    layer_format: LayerFormat = "parquet",
) -> DataFrame:
    """Flatten, clean, join and validate the current responses, and return the wide table.

    The result replaces the published table only if it passes the quality gate. A ``strict`` run
    also raises on missing list responses, broken links, missing required values or a failed gate.
    With ``resume``, stages completed by the previous run in ``out_dir`` are skipped.
    """
    return Refresh(
        Lake.at(spark, out_dir, layer_format), data_dir, strict, time_zones
    ).run(resume)


def stage_handover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the ingest, clean, join and validation jobs in order, and return the stored wide table.

    The jobs share state only through ``out_dir``, so a scheduler could run each in its own Spark
    session. The validation result is written to ``reports/gate`` and does not fail the pipeline.
    """
    lake = Lake.at(spark, out_dir)
    ingest.ingest_teams(spark, data_dir, lake.root)
    ingest.ingest_venues(spark, data_dir, lake.root)
    ingest.ingest_scoreboard(spark, data_dir, lake.root, current_only=True)
    for job in (
        clean.clean_teams,
        clean.clean_venues,
        clean.clean_scoreboard,
        unify.build_unified,
    ):
        job(spark, lake.root, lake.root)
    lake.write_table("reports/gate", gate.validate_unified(spark, lake.root))
    return lake.read_layer("unified")


def load_published(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load the table published in ``out_dir`` as the reports' input, numbered by kickoff time."""
    wide_df = published_table(Lake.at(spark, out_dir)).read()
    numbered_df = number_rows(wide_df, [], ["date", *schemas.TEAM_GAME_KEY], "row_no")
    games_table = datasets.get_games_table(spark, data_dir)
    return games_table.replace(numbered_df.select("row_no", *wide_df.columns)).rows
