"""Streaming monitors, run over a replay of both feeds."""

from pyspark.sql import DataFrame, SparkSession

from echoless.model import FEED_POSITION
from echoless.operators.ingest import union_feeds
from echoless.plans.inputs import (
    FEED_RULE,
    KEYED_POSITION,
    parse_valid_records,
    replay_feeds,
    read_stored_feeds,
)
from echoless.sources.folders import create_workspace
from echoless.sources.replay import Replay
from echoless.streaming.feed_monitors import (
    HeavyHitterMonitor,
    LateEventMonitor,
    RetryBurstMonitor,
    UnmatchedRecordMonitor,
)
from echoless.streaming.payment_monitors import DeclineSpikeMonitor, WindowTotals
from echoless.streaming.rolling_dedup import RollingDedup


def deduped_window_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deduplicated totals per currency in five-minute windows, across a restart."""
    workspace = create_workspace(spark, "window-totals")
    aggregator = WindowTotals(workspace / "totals")
    dedup = RollingDedup(FEED_RULE, workspace, aggregator.add)
    with replay_feeds(spark, data_dir) as replay:
        replay.run(lambda: dedup.start(_payload_stream(replay)))
    return aggregator.totals.read()


def decline_spike_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ten-minute windows where a merchant reaches five declines and an 80% decline rate after dedup."""
    workspace = create_workspace(spark, "decline-spikes")
    monitor = DeclineSpikeMonitor(workspace)
    dedup = RollingDedup(FEED_RULE, workspace, monitor.add)
    with replay_feeds(spark, data_dir) as replay:
        replay.run(lambda: dedup.start(_payload_stream(replay)))
    monitor.close()
    return monitor.alerts.read()


def retry_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more records per key, each within a minute of the previous one."""
    monitor = RetryBurstMonitor(
        create_workspace(spark, "retry-bursts"), counted_feed="a"
    )
    with replay_feeds(spark, data_dir) as replay:
        replay.run(lambda: monitor.start(parse_valid_records(replay.streams())))
    monitor.close()
    return monitor.bursts.read()


def unmirrored_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with no match in the other feed within a minute before or after."""
    monitor = UnmatchedRecordMonitor(create_workspace(spark, "unmirrored"))
    with replay_feeds(spark, data_dir) as replay:
        replay.run(lambda: monitor.start(*_stream_per_feed(replay)))
    monitor.close()
    return monitor.findings.read()


def late_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages more than five minutes behind their partition's event-time high-water mark."""
    monitor = LateEventMonitor(create_workspace(spark, "late-events"))
    with Replay.in_offset_order(read_stored_feeds(spark, data_dir)) as replay:
        replay.run(lambda: monitor.start(union_feeds(replay.streams())))
    return monitor.late.read().select(*FEED_POSITION, "event_time", "high_water")


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (keys with about 1% or more of a feed) using a fixed-size sketch."""
    monitor = HeavyHitterMonitor(create_workspace(spark, "heavy-keys"))
    with replay_feeds(spark, data_dir) as replay:
        replay.run(lambda: monitor.start(parse_valid_records(replay.streams())))
    return monitor.above(0.01).withColumnRenamed("count", "approx_records")


def _payload_stream(replay: Replay) -> DataFrame:
    return parse_valid_records(replay.streams()).select(*KEYED_POSITION, "payload")


def _stream_per_feed(replay: Replay) -> list[DataFrame]:
    return [
        parse_valid_records({feed: messages})
        for feed, messages in replay.streams().items()
    ]
