"""Builders for test input tables. All teams, URLs, bodies and corrupted values are synthetic."""

import csv
import io
import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scorelake import schemas

START = datetime(2023, 11, 5, 5, 30, tzinfo=UTC)
AWAY_TEAM_ID = 99

RULE_LISTS = (
    "required_columns",
    "non_nullable",
    "numeric_columns",
    "integer_columns",
    "date_columns",
    "dedupe_subset",
)

TABLE_SCHEMAS = {
    **schemas.RESPONSE_LOGS,
    "scoreboard_raw": {
        "line_no": "bigint",
        **dict.fromkeys(schemas.SCOREBOARD, "string"),
    },
    "teams_raw": {"line_no": "bigint", **dict.fromkeys(schemas.TEAMS, "string")},
    "venues_raw": {"line_no": "bigint", **dict.fromkeys(schemas.VENUES, "string")},
    "team_games": {"row_no": "bigint", **schemas.WIDE},
    "csv_files": {
        "file_id": "bigint",
        **dict.fromkeys(["dataset", "file_name", "content"], "string"),
    },
    "unified_exports": {
        "file_id": "bigint",
        "file_name": "string",
        "content": "string",
    },
    "cleaning_rules": {
        "dataset": "string",
        **dict.fromkeys(RULE_LISTS, "array<string>"),
    },
    "dashboard_selections": {
        **dict.fromkeys(["selection_id", "season_from", "season_to"], "bigint"),
        "season_types": "array<bigint>",
        **dict.fromkeys(["week_from", "week_to"], "bigint"),
        **dict.fromkeys(["home_filter", "team_mode", "team_a", "team_b"], "string"),
    },
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
}

NAMES = [
    "Owls",
    "owls",
    " Owls ",
    "Élans",
    "E" + chr(0x301),
    'A "B", C\\',
    "A\r\nB",
    "𝔸",
    "ｚ",
]
_TEXTS = [*NAMES, "NA", "", " ", None]
_TEAM_IDS = [
    AWAY_TEAM_ID,
    AWAY_TEAM_ID,
    AWAY_TEAM_ID,
    AWAY_TEAM_ID,
    1,
    2,
    3,
    4,
    5,
    6,
    -7,
    2**40,
]
_TIMES = [
    "2023-11-05T06:30Z",
    "2023-11-05 01:30:00-05:00",
    "2023-11-05",
    "2023-11-06T07:00:01.25",
]
_COORDINATES = [
    (0, 0),
    (0, 0),
    (-0.0, 0.0),
    (40.5, -74.25),
    (40.5, 105.75),
    (-33.9, 151.2),
]


def table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow input table.

    Missing values default to null, except in the first column, which gets the 1-based row number.
    """
    column_types = TABLE_SCHEMAS[table_name]
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in column_types.items()
    )
    numbered_rows = [
        {schema.names[0]: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def create_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build an input table with ``table`` and convert it to a DataFrame."""
    return spark.createDataFrame(table(table_name, rows))


def write_tables(directory: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all input tables to ``directory`` as Parquet. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def game(
    game_id: int, home_id: int, away_id: int, score: tuple, **overrides
) -> list[dict]:
    """Build the home and away wide-table rows for a game ``game_id`` days after ``START``."""
    defaults = {
        "date": START + timedelta(game_id),
        "season": 2023,
        "seasontype": 2,
        "week": 1,
    }
    return [
        {
            "game_id": game_id,
            "team_id": team_id,
            "opponent_id": opponent_id,
            "is_home": is_home,
            "team_score": score[1 - is_home],
            "opponent_score": score[is_home],
            "team_team_name": f"Team {team_id}",
            "opp_team_name": f"Team {opponent_id}",
            **defaults,
            **overrides,
        }
        for is_home, team_id, opponent_id in (
            (1, home_id, away_id),
            (0, away_id, home_id),
        )
    ]


def event(
    game_id: object, home_id: object, away_id: object, score: tuple = (21, 14)
) -> dict:
    """Build a scoreboard event at venue 1."""
    competitors = [
        {"homeAway": "home", "team": {"id": home_id}, "score": score[0]},
        {"homeAway": "away", "team": {"id": away_id}, "score": score[1]},
    ]
    competition = {"venue": {"id": 1, "fullName": "Park"}, "competitors": competitors}
    return {"id": game_id, "date": "2023-11-05T18:00Z", "competitions": [competition]}


def make_team_list_body(*teams: dict | None) -> dict:
    """Build the body of a team list response."""
    return {"sports": [{"leagues": [{"teams": [{"team": team} for team in teams]}]}]}


def response(url: str, body: object, offset_hours: float = 0, **columns) -> dict:
    """Build a successful response row for any log, fetched ``offset_hours`` after ``START``."""
    return {
        "league_id": 1,
        "url": url,
        "kind": "list",
        "season": 2023,
        "seasontype": 2,
        "week": 1,
        "status": 200,
        "body": body if isinstance(body, str) else json.dumps(body),
        "fetched_at": START + timedelta(hours=offset_hours),
        **columns,
    }


def write_edge_case_tables(directory: Path, seed: int = 1) -> str:
    """Write all input tables, sampling low-cardinality values to force duplicates and conflicts."""
    generator = _EdgeCaseRowGenerator(Random(seed))
    return write_tables(
        directory,
        scoreboard_responses=generator.log(generator.scoreboard_response, 90),
        team_responses=generator.log(generator.team_response, 70),
        venue_responses=generator.log(generator.venue_response, 70),
        timezone_responses=generator.log(generator.zone_response, 12),
        scoreboard_raw=generator.numbered(
            "line_no", [generator.raw_game() for _ in range(300)]
        ),
        teams_raw=generator.numbered(
            "line_no", [generator.raw_team() for _ in range(16)]
        ),
        venues_raw=generator.numbered(
            "line_no", [generator.raw_venue() for _ in range(24)]
        ),
        team_games=generator.numbered(
            "row_no", [row for n in range(220) for row in generator.wide_rows(n)]
        ),
        csv_files=[generator.csv_file() for _ in range(120)],
        cleaning_rules=_EDGE_CASE_RULES,
        dashboard_selections=[generator.selection() for _ in range(40)],
    )


_EDGE_CASE_RULES = [
    {
        "dataset": "scoreboard",
        "required_columns": ["team_id", None, "game_id", "team_id"],
        "non_nullable": ["game_id", "date", "not_there"],
        "numeric_columns": ["game_id", "team_id", "week"],
        "integer_columns": ["game_id"],
        "date_columns": ["date"],
        "dedupe_subset": ["date", "team_id", "not_there"],
    },
    {"dataset": "un/ruled", "required_columns": [], "dedupe_subset": ["not_there"]},
]


class _EdgeCaseRowGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.pick = rng.choice

    def mostly(
        self, default: object, *alternatives: object, share: float = 0.85
    ) -> object:
        return default if self.random.random() < share else self.pick(alternatives)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def spelled(self, number: int) -> str | None:
        variants = [
            f"{number}.0",
            f" {number} ",
            f"{number}0e-1",
            f"{number}.5",
            "TBD",
            "N/A",
            None,
        ]
        return self.mostly(str(number), *variants, share=0.9)

    def time(self) -> str | None:
        return self.mostly(
            self.pick(_TIMES), "2023-02-30", "2023", "", None, share=0.93
        )

    def numbered(self, column: str, rows: list[dict]) -> list[dict]:
        row_numbers = self.random.sample(range(-5, 3 * len(rows)), len(rows))
        return [
            {**row, column: row_number} for row, row_number in zip(rows, row_numbers)
        ]

    def log(self, response_factory, count: int) -> list[dict]:
        rows = []
        for response_id in range(count):
            row = {**response_factory(), "response_id": response_id}
            offset_seconds = self.random.randrange(40) * 1800 + self.mostly(0, 0.5)
            row["fetched_at"] += timedelta(seconds=offset_seconds)
            status_overrides = [
                {"status": 400},
                {"status": None},
                {"error": "reset"},
                {"status": 399},
            ]
            invalid_bodies = [
                None,
                "",
                "[]",
                "{}",
                "<html>",
                row["body"][:-1],
                row["body"] + "{}",
            ]
            row.update(
                self.mostly(
                    {},
                    *status_overrides,
                    *[{"body": body} for body in invalid_bodies],
                    share=0.8,
                )
            )
            rows += [row] * self.mostly(1, 2, 3)
        self.random.shuffle(rows)
        return rows

    def competitor(self) -> object:
        team_id = self.pick(_TEAM_IDS)
        score = self.random.randrange(3)
        record = {
            "homeAway": self.pick(["home", "away", "home", "away", "HOME", None]),
            "team": self.mostly(
                {"id": self.pick([team_id, self.spelled(team_id)])}, None, 5, [1]
            ),
            "score": self.pick([score, self.spelled(score)]),
        }
        return self.mostly(record, None, "x", share=0.97)

    def event(self) -> object:
        venue = {
            "id": self.spelled(self.random.randrange(6)),
            "name": self.pick(_TEXTS),
        }
        competitors = [self.competitor() for _ in range(self.mostly(2, 0, 1, 3, 4))]
        competition = {
            "venue": self.mostly(
                {**venue, "fullName": self.pick(_TEXTS)}, None, "Park"
            ),
            "competitors": self.mostly(competitors, None, {}, share=0.95),
        }
        record = {
            "id": self.spelled(self.mostly(1, *range(2, 12), share=0.4)),
            "date": self.time(),
            "competitions": self.mostly(
                [competition], [], None, [None], [{}, competition]
            ),
        }
        return self.mostly(record, None, 7, share=0.95)

    def scoreboard_response(self) -> dict:
        request = {
            "league_id": self.mostly(1, 2, -3, share=0.6),
            "week": self.pick([1, 2, 18]),
        }
        request["season"] = self.pick([2022, 2023])
        body = {
            "events": self.mostly(self.some(self.event, 8), None, "none", share=0.95)
        }
        return response(str(request), body, **request)

    def team_response(self) -> dict:
        def make_team() -> dict | None:
            logos = self.pick([[], None, [{"href": "a"}, {"href": "b"}], [None]])
            team = {
                "id": self.spelled(self.pick(_TEAM_IDS)),
                "color": "001e50",
                "logos": logos,
            }
            return self.mostly(
                {**team, "displayName": self.mostly("Owls", *_TEXTS, share=0.5)}, None
            )

        league_id = self.random.randrange(6)
        body = self.mostly(
            make_team_list_body(*self.some(make_team, 7)),
            {"sports": []},
            {"sports": [{}]},
        )
        return response(f"teams/{league_id}", body, league_id=league_id)

    def detail(self) -> dict:
        latitude, longitude = self.pick(_COORDINATES)
        record = {
            "id": self.spelled(self.random.randrange(5)),
            "fullName": self.pick(_TEXTS),
            "name": self.pick(_TEXTS),
            "capacity": self.pick([500, "12,500", None]),
            "grass": self.pick([True, False, "true", 1, None]),
            "address": self.mostly(
                {"city": self.pick(_TEXTS), "zipCode": "00460"}, None, "Elm St"
            ),
            "geo": {
                "latitude": self.mostly(latitude, "40.50", "40N", None),
                "longitude": longitude,
            },
        }
        return self.mostly(record, {}, {"id": None})

    def venue_response(self) -> dict:
        def make_item() -> object:
            url = self.mostly(
                f"venue/{self.random.randrange(6)}", "gone", "5", share=0.95
            )
            variants = [
                url,
                {"$ref": url, "id": 9},
                self.detail(),
                {**self.detail(), "$ref": None},
            ]
            return self.mostly(self.pick(variants), None, 5, True, [url])

        resource_id = self.random.randrange(12)
        if self.pick([True, False]):
            return response(
                f"venue/{resource_id}",
                {"items": self.some(make_item, 7)},
                league_id=resource_id,
            )
        body = self.mostly(self.detail(), {"$ref": "venue/0"}, " { } ")
        return response(f"venue/{resource_id % 6}", body, kind="detail")

    def zone_response(self) -> dict:
        latitude, longitude = self.pick(_COORDINATES)
        body = {
            "timezone": self.pick(
                ["Etc/GMT", "Asia/Kolkata", "Europe/Berlin", "NA", None]
            )
        }
        return response("", body, latitude=latitude, longitude=longitude)

    def raw_game(self) -> dict:
        numeric_fields = {
            "game_id": self.mostly(1, *range(2, 30), share=0.4),
            "team_id": self.pick([*_TEAM_IDS, 77]),
            "opponent_id": self.pick(_TEAM_IDS),
            "venue_id": self.mostly(0, *range(1, 12), share=0.4),
            "season": self.pick([2022, 2023]),
            **dict.fromkeys(
                ["is_home", "team_score", "opponent_score", "seasontype", "week"], 1
            ),
        }
        text_fields = {"date": self.time(), "venue_name": self.mostly("Park", *_TEXTS)}
        return {
            **{name: self.spelled(value) for name, value in numeric_fields.items()},
            **text_fields,
        }

    def raw_team(self) -> dict:
        text_fields = {name: self.pick(_TEXTS) for name in schemas.TEAMS}
        return {**text_fields, "team_id": self.spelled(self.pick(_TEAM_IDS))}

    def raw_venue(self) -> dict:
        latitude, longitude = self.pick(_COORDINATES)
        return {
            **{name: self.pick(_TEXTS) for name in schemas.VENUES},
            "venue_id": self.spelled(self.random.randrange(10)),
            "venue_capacity": self.spelled(500),
            "venue_grass": self.pick(["TRUE", "false", " true", "1", None]),
            "venue_lat": self.mostly(str(latitude), "40N", "inf", "1e999", None),
            "venue_lon": f" {longitude} ",
            "timezone": self.pick([None, "N/A", "", "Given/Zone"]),
        }

    def wide_rows(self, game_id: int) -> list[dict]:
        latitude, longitude = self.pick(_COORDINATES)
        seasontype = self.pick([1, 2, 2, 2, 2, 4, None])
        rows = game(
            self.mostly(game_id, 1, share=0.9),
            self.pick(_TEAM_IDS),
            self.pick(_TEAM_IDS),
            [
                self.mostly(self.random.randrange(4), None, 130, -2, share=0.9)
                for _ in range(2)
            ],
            date=START
            + timedelta(
                hours=self.random.randrange(30), microseconds=self.mostly(0, 1)
            ),
            season=self.pick([2020, 2021, 2021, 2023, None]),
            seasontype=seasontype,
            week=(
                None
                if seasontype == 4
                else self.mostly(self.pick([1, 2, 10]), 0, 19, None)
            ),
            venue_id=self.pick([7000, 7000, 1, 2, None]),
            venue_name_x=self.pick(_TEXTS),
            venue_zip="00460",
            venue_lat=self.mostly(latitude, None, float("nan"), float("inf")),
            venue_lon=longitude,
            timezone=self.pick(
                ["America/New_York", "Asia/Kolkata", "asia/kolkata", "+01:00", None]
            ),
        )
        for row in rows:
            row.update(
                team_team_name=self.pick(_TEXTS), opp_team_name=self.pick(_TEXTS)
            )
            corruptions = [
                {"is_home": 2},
                {"team_score": 9},
                {"opponent_id": 55},
                {"venue_id": None},
            ]
            row.update(self.mostly({}, *corruptions, share=0.9))
        return self.mostly(rows, rows[:1], rows + rows[1:])

    def csv_file(self) -> dict:
        columns = [name for name in schemas.SCOREBOARD if self.random.random() < 0.9]
        self.random.shuffle(columns)
        columns += self.mostly([], ["week"], [""], ['Odd, "extra"'])
        unnormalized_columns = [
            f" {name.upper()}\t".replace("_", " \t") for name in columns
        ]
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=self.pick(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerows(
            [*self.mostly([], [[]]), self.pick([columns, unnormalized_columns])]
        )
        for row in self.some(self.raw_game, 9):
            fields = [row.get(name, "x") for name in columns]
            writer.writerow(self.mostly(fields, fields[:-2], [*fields, "surplus"], []))
        content = self.mostly(
            buffer.getvalue(), buffer.getvalue().rstrip("\r\n"), "", "\r\n\n", None
        )
        dataset = self.mostly("scoreboard", "un/ruled", "Scoreboard", share=0.75)
        return {"dataset": dataset, "file_name": "games.csv", "content": content}

    def selection(self) -> dict:
        return {
            "season_from": self.mostly(None, 2021, 2024, share=0.6),
            "season_to": self.mostly(None, 2020, 2022, share=0.6),
            "season_types": self.mostly(None, [], [4], [2, 2, None], [1, 4], share=0.4),
            "week_from": self.mostly(None, 2, share=0.6),
            "week_to": self.mostly(None, 1, 18, share=0.6),
            "home_filter": self.pick(
                ["All", "Home only", "Away only", "home only", None]
            ),
            "team_mode": self.pick(
                ["Single team", "Compare two teams", "Compare two teams", None]
            ),
            "team_a": self.pick(_TEXTS),
            "team_b": self.pick(_TEXTS),
        }
