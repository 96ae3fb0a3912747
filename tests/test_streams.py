"""Tests that replays preserve order and stateful jobs are independent of batch boundaries."""

import json
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from echoless.plans.catalog import discover_plans
from echoless.plans.inputs import parse_valid_records
from echoless.sources import replay as replay_module
from echoless.sources import tables
from echoless.sources.replay import Replay
from echoless.sources.tables import AppendTable
from echoless.streaming.delivery import start_batches
from echoless.streaming.feed_monitors import RetryBurstMonitor, UnmatchedRecordMonitor
from echoless.streaming.payment_monitors import DeclineSpikeMonitor
from tests.support.capture import Capture
from tests.support.checking import check_plan
from tests.support.odd_capture import write_edge_case_capture
from tests.support.rows import timestamp_at, column, messages, collect_tuples, values


def delivered(
    replay: Replay, workspace, *columns: str, until_pause=False, limits=None
) -> list[tuple]:
    table = AppendTable(workspace / "delivered")
    first_stream, second_stream = replay.streams().values()
    batch_handler = limits.apply_to(table.append) if limits else table.append
    run = replay.run_to_pause if until_pause else replay.run
    run(
        lambda: start_batches(
            first_stream.union(second_stream), batch_handler, workspace
        )
    )
    return sorted(collect_tuples(table.read_with_batch().selectExpr(*columns, "batch")))


def test_replay_preserves_arrival_order_with_idle_feed(spark, work, monkeypatch):
    monkeypatch.setattr(replay_module, "MIN_SEGMENTS", 6)
    steady_df = messages(
        spark, [("k", "v", n * 7 % 100) for n in range(100)]
    ).repartition(3)
    sparse_df = messages(spark, [("k", "v", 99), ("k", "v", 0)])
    replay = Replay.in_arrival_order(
        {"a": steady_df, "b": sparse_df}, pause_at=timestamp_at(40)
    )

    assert len(delivered(replay, work, "arrival_time", until_pause=True)) == 41
    rows = delivered(replay, work, "arrival_time")
    assert len(rows) == 102
    assert len({batch_id for _, batch_id in rows}) >= 5
    assert all(prev[1] <= curr[1] for prev, curr in pairwise(rows))
    assert delivered(replay, work, "arrival_time") == rows


def test_detects_retry_bursts_with_ten_minute_feed_lag(spark, work, monkeypatch):
    monkeypatch.setattr(replay_module, "MIN_SEGMENTS", 4)
    on_time_rows = [
        ("k", "{}", 30_000),
        *((f"other{n}", "{}", n * 60_000) for n in range(1, 20)),
    ]
    lagging_rows = [("k", "{}", n * 1_000) for n in range(4)] + [
        ("next", "{}", 200_000)
    ] * 2
    feeds = {"a": messages(spark, on_time_rows), "b": messages(spark, lagging_rows)}
    monitor = RetryBurstMonitor(work, counted_feed="a", partitions=2)
    with Replay.in_arrival_order(feeds, delays_ms={"b": 600_000}) as replay:
        replay.run(lambda: monitor.start(parse_valid_records(replay.streams())))
    assert collect_tuples(monitor.bursts.read()) == [
        ("k", timestamp_at(0), timestamp_at(30_000), 5, 1)
    ]
    assert monitor.open_runs.read().filter("record_key = 'k'").isEmpty()


def authorization(merchant: str, status: str, arrival_ms: int) -> tuple[str, str, int]:
    # Synthetic test data.
    string_fields = dict.fromkeys(
        ["authId", "dc", "currency", "country", "cardBin"], "x"
    )
    numeric_fields = {"eventTime": 1_741_564_800_000, "amount": 1, "riskScore": 1}
    payload = (
        string_fields | numeric_fields | {"merchantId": merchant, "status": status}
    )
    return "k", json.dumps(payload), arrival_ms


def test_decline_spike_alerts_wait_for_lagging_feed(spark, work):
    def build_authorizations(
        merchant: str, status: str, count: int, arrival_ms: int = 0
    ) -> list:
        return [authorization(merchant, status, arrival_ms)] * count

    next_hour_rows = build_authorizations("other", "APPROVED", 2, 3_600_000)
    feeds = {
        "a": build_authorizations("failing", "DECLINED", 3)
        + build_authorizations("busy", "DECLINED", 5)
        + next_hour_rows,
        "b": build_authorizations("failing", "DECLINED", 3)
        + build_authorizations("busy", "APPROVED", 5)
        + next_hour_rows,
    }
    monitor = DeclineSpikeMonitor(work, partitions=2)
    for batch_id, (feed, rows) in enumerate(feeds.items()):
        monitor.add(parse_valid_records({feed: messages(spark, rows)}), batch_id)
    alerts = sorted(collect_tuples(monitor.alerts.read()))
    assert alerts == [
        (timestamp_at(-300_000), "failing", 6, 6),
        (timestamp_at(0), "failing", 6, 6),
    ]
    assert monitor.open_counts.read().filter("merchant_id != 'other'").isEmpty()


def test_matches_mirrored_records_from_late_starting_feed(spark, work):
    later_rows = [("later", "{}", 200_000)] * 2
    on_time_rows = [("mirrored", "{}", 0), ("alone", "{}", 0), *later_rows]
    feeds = {
        "a": messages(spark, on_time_rows),
        "b": messages(spark, [on_time_rows[0], *later_rows]),
    }
    monitor = UnmatchedRecordMonitor(work, partitions=2)
    with Replay.in_arrival_order(
        feeds, pause_at=timestamp_at(500_000), delays_ms={"b": 600_000}
    ) as replay:
        streams = [
            parse_valid_records({feed: stream})
            for feed, stream in replay.streams().items()
        ]
        replay.run(lambda: monitor.start(*streams))
    assert column(monitor.findings.read(), "record_key") == ["alone"]


@pytest.mark.parametrize(
    "name",
    [
        "deduped_window_totals_stream",
        "decline_spike_alerts_stream",
        "dedup_wall_clock_stream",
        "dedup_lagging_partitions",
        "retry_bursts_stream",
        "unmirrored_messages_stream",
        "late_events_stream",
        "approx_heavy_keys",
    ],
)
def test_results_are_correct_with_more_batches_and_batch_retry(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(replay_module, "MIN_SEGMENTS", 5)
    monkeypatch.setattr(tables, "REWRITE_BYTES", 0)
    original_foreach_batch = DataStreamWriter.foreachBatch
    original_run = Replay.run
    failed_batch_ids = []

    def flaky_foreach_batch(writer, batch_handler):
        def process_then_fail_once(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            if batch_id == 2 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise OSError("made up failure after all writes, before the checkpoint")

        return original_foreach_batch(writer, process_then_fail_once)

    def run_with_restart(replay, start_job):
        with pytest.raises(StreamingQueryException, match="made up failure"):
            original_run(replay, start_job)
        original_run(replay, start_job)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", flaky_foreach_batch)
    monkeypatch.setattr(Replay, "run", run_with_restart)
    capture = Capture(write_edge_case_capture(tmp_path, seed=1))
    check_plan(name, discover_plans()[name](spark, capture.folder).toArrow(), capture)
