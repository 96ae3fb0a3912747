"""Health reports for the topics and their consumer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echoless.functions.avro_decoding import framed_schema_id
from echoless.functions.times import HOUR_MS, MINUTE_MS, millis_between, period_start
from echoless.operators.ingest import union_feeds, with_event_time
from echoless.operators.percentiles import exact_percentiles
from echoless.operators.topic_health import (
    compute_consumer_lag,
    find_offset_gaps,
    compute_partition_load,
    find_feed_outages,
    find_stalls_and_rewinds,
)
from echoless.plans.inputs import read_json_feeds, read_raw_feeds, replay_feeds
from echoless.sources.captures import read_capture
from echoless.sources.folders import create_workspace
from echoless.streaming.table_jobs import OffsetLog


def log_topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into a table of offset progress per partition and minute."""
    job = OffsetLog(create_workspace(spark, "offset-log"))
    with replay_feeds(spark, data_dir) as replay:
        replay.run(lambda: job.start(union_feeds(replay.streams())))
    return job.offsets.read()


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per partition at each offset log entry."""
    return compute_consumer_lag(
        read_capture(spark, data_dir, "offset_log"), read_raw_feeds(spark, data_dir)
    )


def consumer_stalls_and_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer stalls of at least five minutes, and offset rewinds."""
    return find_stalls_and_rewinds(
        read_capture(spark, data_dir, "offset_log"), 5 * MINUTE_MS
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the captured JSON topics, a sign of message loss."""
    tables = ("feed_a", "feed_b", "load_feed")
    return find_offset_gaps(
        union_feeds({t: read_capture(spark, data_dir, t) for t in tables})
    )


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message and byte skew across partitions, including the hottest key's share."""
    return compute_partition_load(read_raw_feeds(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed outages of at least ten minutes and whether the other feed stayed active."""
    return find_feed_outages(read_raw_feeds(spark, data_dir), 10 * MINUTE_MS)


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of event-to-arrival latency per feed and hour."""
    events = with_event_time(union_feeds(read_json_feeds(spark, data_dir)))
    delays = events.filter(F.isnotnull("event_time")).select(
        "feed",
        period_start("arrival_time", HOUR_MS).alias("hour_start"),
        millis_between("event_time", "arrival_time").alias("delay"),
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    metrics = exact_percentiles(delays, ["feed", "hour_start"], "delay", percentiles)
    return metrics.withColumnsRenamed({"total": "messages", "negatives": "from_future"})


def schema_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report writer schema usage per Avro topic and hour, including unregistered schema IDs."""
    hour_start = period_start("arrival_time", HOUR_MS).alias("hour_start")
    counts = (
        read_capture(spark, data_dir, "avro_feed")
        .withColumn("schema_id", framed_schema_id(F.col("msg_value")))
        .filter(F.isnotnull("schema_id"))
        .groupBy("topic", hour_start, "schema_id")
        .agg(F.count("*").alias("messages"))
    )
    share = F.col("messages") / F.sum("messages").over(
        Window.partitionBy("topic", "hour_start")
    )
    return (
        counts.withColumn("share", share)
        .join(read_capture(spark, data_dir, "schema_registry"), "schema_id", "left")
        .select(
            *counts.columns[:-1], "subject_name", "schema_version", "messages", "share"
        )
    )
