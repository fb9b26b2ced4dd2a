"""Tests for streaming ingest reads and writes, using synthetic valid and malformed responses."""

from scorelake import schemas
from scorelake.feeds import scoreboard
from scorelake.sources.tables import BatchTable
from scorelake.streaming import runtime, scores
from tests.compare import collect_sorted_rows
from tests.made_up import event, create_df, response
from tests.work_done import work_done


def deliver(lake, rows: list[dict]):
    log_df = create_df(lake.spark, "scoreboard_responses", rows)
    landing_path = lake.path("arrivals")
    log_df.coalesce(1).write.mode("append").parquet(landing_path)
    with work_done(lake.spark) as metrics:
        stream_df = runtime.read_parquet_stream(lake.spark, landing_path, log_df.schema)
        scores.start_ingest(lake, stream_df).awaitTermination()
    return metrics


def test_micro_batch_is_flattened_once_and_scanned_at_most_twice(lake, monkeypatch):
    plans, original_add = [], BatchTable.add

    def record_plan_and_add(table, rows, batch_id):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        plans.append(plan.partition("InMemoryRelation")[0])
        original_add(table, rows, batch_id)

    monkeypatch.setattr(BatchTable, "add", record_plan_and_add)
    responses = [
        response("a", {"events": [event(n, 1, 2)]}, response_id=n) for n in range(1001)
    ]
    deliver(lake, responses[:1])
    assert 1000 <= deliver(lake, responses[1:])["rows_read"] < 2500
    assert len(plans) == 8 and not any("Generate" in plan for plan in plans)


def test_stores_empty_failed_and_duplicate_responses_exactly_once(spark, lake):
    bodies = [
        {"events": [None, event(1, 1, 2), event(None, None, None, (None, None))]},
        {"events": [{"competitions": [{"competitors": [{}, {}]}]}]},
        {"events": [{"id": 3}]},
        {"events": []},
        {},
        "",
    ]
    responses = [response("a", body, response_id=n) for n, body in enumerate(bodies)]
    responses.append({**response("a", "", response_id=6), "status": None, "body": None})
    deliver(lake, responses + responses)
    deliver(lake, responses)

    def read_output(table_name: str):
        return BatchTable(spark, lake.path(table_name)).read()

    rejected_df = read_output("quarantine/live_rows")
    failed_df = read_output("quarantine/live_responses")
    assert collect_sorted_rows(
        read_output("live/scoreboard_rows"), "event_pos", "team_id"
    ) == [(1, 1), (1, 2)]
    assert collect_sorted_rows(read_output("live/response_ids")) == [
        (n,) for n in range(7)
    ]
    assert rejected_df.columns == [
        *scoreboard.FEED_ORDER,
        "fetched_at",
        *schemas.SCOREBOARD,
    ]
    assert collect_sorted_rows(rejected_df, *scoreboard.FEED_ORDER) == [
        (0, 2, 0),
        (0, 2, 1),
        (1, 0, 0),
        (1, 0, 1),
    ]
    assert failed_df.columns == [
        *schemas.RESPONSE_LOGS["scoreboard_responses"],
        "failure",
    ]
    assert collect_sorted_rows(failed_df, "body", "failure") == [
        (None, "transport"),
        ("", "malformed"),
    ]
