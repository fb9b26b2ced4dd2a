"""Tests for decoding and flattening responses, using synthetic valid and malformed bodies."""

import json
from pathlib import Path

import pytest

from scorelake.errors import FeedError
from scorelake.feeds import responses, scoreboard, teams, venues
from scorelake.plans import ingest
from tests.compare import read_report, collect_sorted_rows
from tests.made_up import event, create_df, response, make_team_list_body


def scoreboard_rows(spark, *events):
    log_df = create_df(
        spark, "scoreboard_responses", [response("u", {"events": events})]
    )
    return scoreboard.flatten_games(responses.accepted(log_df, scoreboard.FIELDS))


def decoded(spark, table_name: str, rows: list[dict], fields: str):
    return responses.decode(create_df(spark, table_name, rows), fields)


FIELD_LISTS = [
    "",
    scoreboard.FIELDS,
    teams.FIELDS,
    venues.LIST_FIELDS,
    venues.DETAIL_FIELDS,
]


@pytest.mark.parametrize(
    "fields", FIELD_LISTS, ids=["none", "games", "teams", "list", "detail"]
)
def test_accepts_only_single_well_formed_json_object(spark, fields):
    valid = [
        "{}",
        ' {"events": []}\n',
        '{"events": 5}',
        '{"a": 1, "a": 2}',
        '{"_marker": 1}',
    ]
    malformed = [
        "",
        " ",
        "[]",
        "[{}]",
        "null",
        "5",
        '"{}"',
        "{",
        '{"events": [{}',
        "<html>",
    ]
    malformed += [
        "{} junk",
        "{}{}",
        "{},{}",
        "{}]}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    valid += ['{"n":1,"n":2,"events":[5],"items":[{"a":1,"a":2}],"sports":1,"geo":1}']
    valid += [
        '{"#": "end", "misfit": -0.0e+1}',
        r'{"a": "\"[\\", "b": "\\\"1"}',
        '{"a":1e999}',
    ]
    valid += ['{"id": %s}' % ("9" * 5000)]
    malformed += [
        '{},{"_marker":true}]} junk',
        '{},{"#":"end"}]} junk',
        r'{},{"\u0023":"end"}]}',
    ]
    malformed += [
        '{}],"#":[{}',
        "{1: 2}",
        "{true : 2}",
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": truer}',
    ]
    log_df = create_df(
        spark,
        "scoreboard_responses",
        [response("u", body) for body in valid + malformed],
    )
    failure_by_body = dict(
        collect_sorted_rows(responses.decode(log_df, fields), "body", "failure")
    )
    assert failure_by_body == {
        **dict.fromkeys(valid),
        **dict.fromkeys(malformed, "malformed"),
    }


def test_home_and_away_fall_back_independently(spark):
    cases = [
        ["away", "home"],
        [None, None],
        ["home", "home", "away"],
        ["away", None],
        ["home"],
    ]
    events = [
        {
            "id": game_id,
            "competitions": [
                {
                    "competitors": [
                        {"homeAway": t, "team": {"id": n}} for n, t in enumerate(tags)
                    ]
                }
            ],
        }
        for game_id, tags in enumerate(cases)
    ]
    home_df = scoreboard_rows(spark, *events).filter("is_home = 1")
    assert collect_sorted_rows(home_df, "game_id", "team_id", "opponent_id") == [
        ("0", "1", "0"),
        ("1", "0", "1"),
        ("2", "1", "2"),
        ("3", "0", "0"),
    ]


def test_schema_mismatch_drops_only_the_affected_value(spark):
    mismatched_event = event("[7] or so", "1", 2, score=({"value": 21}, "021"))
    games_df = scoreboard_rows(
        spark, 5, mismatched_event, {"competitions": "x"}, event(8, 3, 4)
    )
    assert collect_sorted_rows(
        games_df, "event_pos", "game_id", "team_id", "team_score"
    ) == [
        (1, "[7] or so", "1", None),
        (1, "[7] or so", "2", "021"),
        (3, "8", "3", "21"),
        (3, "8", "4", "14"),
    ]


@pytest.mark.parametrize("others", ["", ", 5"], ids=["well shaped", "misshapen"])
def test_preserves_leaf_text_and_tolerates_duplicate_keys(spark, others):
    numbers = ["21.0", "401547353.0", "9007199254740993.0", "-0", "1E+2", "true"]
    strings = ["[49]", "[]", "{}", "#1", "~", "~#", "", 'a "[1, 2.50]" \\', "é\n𝔸"]
    leaves = [*numbers, *map(json.dumps, strings), r'"\u005b]"', "[]", "{}", "null"]
    events = [json.dumps(event("ID", 1, 2)).replace('"ID"', leaf) for leaf in leaves]
    body = f'{{"n": 1, "n": 2, "events": 0, "events": [{", ".join(events)}{others}]}}'
    body = body if others else body.replace('"events": 0, ', "")
    log_df = decoded(
        spark, "scoreboard_responses", [response("u", body)], scoreboard.FIELDS
    )
    actual = collect_sorted_rows(
        scoreboard.flatten_games(log_df).filter("is_home = 1"), "event_pos", "game_id"
    )
    assert [text for _, text in actual] == [*numbers, *strings, "[]", None, None, None]


def test_inline_and_linked_venues_decode_identically(spark):
    detail = (
        '{"id": 1, "id": 7.0, "name": "[]", "grass": "true", "geo": {"latitude": 1.50}}'
    )
    rows = [
        response("a", f'{{"items": ["b", {detail}]}}'),
        response("b", detail, kind="detail"),
    ]
    items_df = venues.resolve_items(
        venues.decode_log(create_df(spark, "venue_responses", rows))
    )
    actual = collect_sorted_rows(
        items_df.select("detail.*"),
        "venue_id",
        "venue_name",
        "venue_grass",
        "venue_lat",
    )
    assert actual == [("7.0", "[]", None, 1.5)] * 2


def test_current_returns_latest_accepted_response(spark):
    attempts = [
        ("tied", 2, 200),
        ("current", 2, 200),
        ("late", 1, 200),
        ("failed", 3, 500),
    ]
    rows = [
        response("u", make_team_list_body({"id": i}, None), hour, status=s)
        for i, hour, s in attempts
    ]
    current_df = responses.current(
        create_df(spark, "team_responses", rows), teams.FIELDS
    )
    assert collect_sorted_rows(
        teams.flatten_teams(current_df), "entry_pos", "team_id"
    ) == [(0, "current"), (1, None)]


def test_resolution_outcome_for_each_venue_item_type(spark):
    items = [
        "u",
        {"$ref": "v", "id": 9},
        {"id": 3},
        None,
        5,
        {},
        "empty",
        "onward",
        "5",
    ]
    details = {"u": {"id": 1}, "v": {"id": "2"}, "empty": {}, "onward": {"$ref": "u"}}
    rows = [response(url, body, kind="detail") for url, body in details.items()]
    log_df = create_df(
        spark, "venue_responses", [response("u", {"items": items}), *rows]
    )
    items = venues.resolve_items(venues.decode_log(log_df))
    resolved = collect_sorted_rows(items, "item_pos", "outcome", "detail.venue_id")
    assert [row[1:] for row in resolved] == [
        ("resolved", "1"),
        ("resolved", "2"),
        ("resolved", "3"),
        ("skipped", None),
        ("skipped", None),
        ("empty", None),
        ("empty", None),
        ("resolved", None),
        ("dead", None),
    ]


def test_quarantines_failed_week_and_loads_other_weeks(spark, lake):
    rows = [
        response("a", {"events": [event(1, 1, 2)]}),
        response("b", "busy", status=503),
    ]
    log_df = ingest.decode_scoreboards(create_df(spark, "scoreboard_responses", rows))
    raw_layer = ingest.write_raw_scoreboard(lake, log_df)
    assert spark.read.csv(raw_layer.path, header=True).columns[:4] == [
        *scoreboard.FEED_ORDER,
        "game_id",
    ]
    assert read_report(lake, "ingest_scoreboard") == {"rows": 2, "failed_responses": 1}
    assert collect_sorted_rows(
        spark.read.parquet(lake.path("reports/raw_rows_per_season"))
    ) == [(2023, 2)]
    quarantine_df = spark.read.parquet(lake.path("quarantine/scoreboard_responses"))
    assert collect_sorted_rows(quarantine_df, "url", "body", "reason") == [
        ("b", "busy", "http")
    ]


def test_team_list_without_accepted_response_raises_only_in_strict_mode(spark, lake):
    rows = [
        response("a", make_team_list_body({"id": 1})),
        response("a", "", 1),
        response("b", "[]"),
    ]
    log_df = decoded(
        spark, "team_responses", [*rows, {**rows[2], "response_id": 3}], teams.FIELDS
    )
    with pytest.raises(FeedError, match="1 team lists"):
        ingest.write_raw_teams(lake, log_df, strict=True)
    assert not Path(lake.path("raw/teams")).exists()
    ingest.write_raw_teams(lake, log_df)
    assert read_report(lake, "ingest_teams") == {
        "rows": 1,
        "failed_responses": 2,
        "unanswered_lists": 1,
    }


def test_dead_link_fails_venue_list_but_failed_timezone_lookup_does_not(spark, lake):
    venue_items = [{"id": n, "geo": {"latitude": n, "longitude": 0}} for n in range(2)]
    list_responses = [
        response("a", {"items": venue_items}),
        response("b", {"items": [{"id": 5}, "gone"]}),
    ]
    failed_detail = response("gone", "", kind="detail", status=404)
    venue_log = ingest.resolve_venues(
        create_df(spark, "venue_responses", [*list_responses, failed_detail])
    )
    timezone_responses = [
        response("", {"timezone": "Etc/GMT"}, latitude=0, longitude=0),
        response("", {"timezone": "Etc/GMT"}, latitude=1, longitude=0, status=500),
    ]
    timezone_log_df = decoded(
        spark, "timezone_responses", timezone_responses, venues.TIMEZONE_FIELDS
    )
    with pytest.raises(FeedError, match="1 links are dead"):
        ingest.write_raw_venues(lake, venue_log, timezone_log_df, strict=True)
    raw_df = ingest.write_raw_venues(lake, venue_log, timezone_log_df).rows
    assert collect_sorted_rows(raw_df, "venue_id", "timezone") == [
        ("0", "Etc/GMT"),
        ("1", None),
    ]
    report = read_report(lake, "ingest_venues")
    assert (report["failed_responses"], report["failed_zone_lookups"]) == (1, 1)
    assert collect_sorted_rows(
        spark.read.parquet(lake.path("quarantine/venue_links"))
    ) == [(1, 2, 1, "gone")]
    assert collect_sorted_rows(
        ingest.write_raw_venues(lake, venue_log, None).rows, "timezone"
    ) == [(None,), (None,)]
