"""Streaming deduplication plans covering state expiry, backfill and TTL changes."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echoless.config import whole_number
from echoless.functions.times import MINUTE_MS
from echoless.model import DEFAULT_TTL_MS, FEED_POSITION
from echoless.operators.ingest import ingest_json, union_feeds
from echoless.plans.inputs import (
    CUTOVER,
    FEED_RULE,
    KEYED_POSITION,
    read_feed_records,
    parse_valid_records,
    replay_feeds,
    read_stored_feeds,
)
from echoless.sources.folders import create_workspace, stash
from echoless.sources.replay import Replay
from echoless.sources.tables import BEFORE_FIRST_BATCH, AppendTable
from echoless.streaming.delivery import fan_out_sequential, start_batches
from echoless.streaming.rolling_dedup import AlignedDedup, RollingDedup


def dedup_ttl_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate both feeds with a five-minute TTL, emitting each key's first record immediately."""
    workspace = create_workspace(spark, "dedup-stream")
    output_table = AppendTable(workspace / "survivors")
    dedup = RollingDedup(FEED_RULE, workspace, output_table.append)
    with replay_feeds(spark, data_dir) as replay:
        replay.run(partial(dedup.start, _record_stream(replay)))
    return output_table.read()


def dedup_lagging_partitions(
    spark: SparkSession, data_dir: str, lag_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Return the same records as ``dedup_ttl_stream`` with feed b delayed by ``lag_ms``.

    The deduplicator is given the partition count, but not the lag of any partition.
    """
    workspace = create_workspace(spark, "lagging")
    feeds = read_stored_feeds(spark, data_dir)
    output_table = AppendTable(workspace / "survivors")
    num_partitions = (
        union_feeds(feeds).select("feed", "topic", "partition_id").distinct().count()
    )
    dedup = AlignedDedup(
        FEED_RULE, workspace, output_table.append, partitions=num_partitions
    )
    with Replay.in_arrival_order(feeds, delays_ms={"b": lag_ms}) as replay:
        parsed = ingest_json(union_feeds(replay.streams())).drop(
            "payload", "key_source"
        )
        replay.run(partial(dedup.start, parsed))
    dedup.close()
    return output_table.read().select(*KEYED_POSITION)


def dedup_state_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unexpired windows left in the deduplication state after consuming both feeds.

    No partition can be lagging at that point, so state is expired up to the maximum arrival time.
    """
    workspace = create_workspace(spark, "dedup-state")
    dedup = RollingDedup(FEED_RULE, workspace)
    arrivals_table = AppendTable(workspace / "latest_arrivals")
    max_arrival = F.max("arrival_time").alias("arrival_time")
    handler = fan_out_sequential(
        lambda df, batch_id: arrivals_table.append(df.agg(max_arrival), batch_id),
        dedup.process,
    )
    with replay_feeds(spark, data_dir) as replay:
        replay.run(partial(start_batches, _record_stream(replay), handler, workspace))
    dedup.expire(arrivals_table.read().agg(max_arrival).scalar())
    return dedup.windows.read().select("record_key", "expires_at")


def dedup_backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill history in batch, then stream from that state to avoid duplicates at the cutover."""
    workspace = create_workspace(spark, "go-live")
    output_table = AppendTable(workspace / "survivors")
    dedup = RollingDedup(FEED_RULE, workspace, output_table.append)
    is_history = F.col("arrival_time") < CUTOVER

    history = read_feed_records(spark, data_dir, *KEYED_POSITION).filter(is_history)
    dedup.process(stash(history), BEFORE_FIRST_BATCH, now=CUTOVER)

    live_feeds = {
        name: df.filter(~is_history)
        for name, df in read_stored_feeds(spark, data_dir).items()
    }
    with Replay.in_arrival_order(live_feeds) as replay:
        replay.run(lambda: dedup.start(_record_stream(replay)))

    phase = F.when(F.col("batch") == BEFORE_FIRST_BATCH, "backfill").otherwise("stream")
    return output_table.read_with_batch().select(
        *FEED_POSITION, "record_key", phase.alias("phase")
    )


def dedup_ttl_change_on_restart(
    spark: SparkSession,
    data_dir: str,
    first_ttl_ms: int | str = DEFAULT_TTL_MS,
    second_ttl_ms: int | str = MINUTE_MS,
) -> DataFrame:
    """Restart the stream at the cutover with a new TTL; open windows keep their original expiry."""
    workspace = create_workspace(spark, "ttl-change")
    output_table = AppendTable(workspace / "survivors")

    def start_query(replay: Replay, ttl_ms: int | str) -> StreamingQuery:
        rule = replace(FEED_RULE, ttl_ms=whole_number(ttl_ms))

        def write_batch(df: DataFrame, batch_id: int) -> None:
            output_table.append(df.withColumn("valid_until", rule.window_end), batch_id)

        return RollingDedup(rule, workspace, write_batch).start(_record_stream(replay))

    with replay_feeds(spark, data_dir, pause_at=CUTOVER) as replay:
        replay.run_to_pause(lambda: start_query(replay, first_ttl_ms))
        replay.run(lambda: start_query(replay, second_ttl_ms))
    return output_table.read().select(*FEED_POSITION, "record_key", "valid_until")


def _record_stream(replay: Replay) -> DataFrame:
    return parse_valid_records(replay.streams()).select(*KEYED_POSITION)
