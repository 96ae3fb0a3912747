"""Topic and consumer health metrics derived from offsets and arrival times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoless.functions.times import (
    MINUTE_MS,
    millis_between,
    period_number,
    overlapping_periods,
)
from echoless.operators.skew import with_running_aggregate, with_previous_row
from echoless.sources.folders import stash

_OFFSETS_PER_BLOCK = 65_536
_BLOCK_MS = 10 * MINUTE_MS
_OFFSET_LOG_PARTITION_KEYS = ("topic_name", "partition_id")


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between each partition's lowest and highest offset."""
    partition_keys = ["topic", "partition_id"]
    block = F.expr(f"msg_offset div {_OFFSETS_PER_BLOCK}")
    positions = messages.select(*partition_keys, "msg_offset")
    with_previous = with_previous_row(positions, partition_keys, ["msg_offset"], block)
    offset = F.col("msg_offset")
    previous = F.col("previous.msg_offset")
    return with_previous.select(
        *partition_keys,
        (previous + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous - 1).alias("missing"),
    ).filter("missing > 0")


def compute_consumer_lag(offset_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the lag of each distinct logged position behind the highest offset received by then.

    This as-of join is a running maximum over arrivals and log entries merged into one timeline.
    """
    arrivals = messages.select(
        F.col("topic").alias("topic_name"),
        "partition_id",
        F.col("arrival_time").alias("created_at"),
        F.col("msg_offset").alias("arrived"),
    )
    # Arrivals have a null logged offset, so they sort before log entries with the same timestamp.
    order = ["created_at", "msg_offset"]
    timeline = (
        arrivals.unionByName(offset_log, allowMissingColumns=True)
        .groupBy(*_OFFSET_LOG_PARTITION_KEYS, *order)
        .agg(F.max("arrived").alias("arrived"))
    )
    block = period_number("created_at", _BLOCK_MS)
    with_head = with_running_aggregate(
        timeline,
        _OFFSET_LOG_PARTITION_KEYS,
        order,
        "head_offset",
        F.max,
        F.col("arrived"),
        block,
    )
    lag = F.col("head_offset") - F.col("msg_offset")
    return (
        with_head.filter(F.isnotnull("msg_offset"))
        .drop("arrived")
        .withColumn("offset_lag", lag)
    )


def find_stalls_and_rewinds(offset_log: DataFrame, min_stall_ms: int) -> DataFrame:
    """Find where a consumer's offset decreased or was unchanged for at least ``min_stall_ms``."""
    order = ["created_at", "msg_offset"]
    offset = F.col("msg_offset")
    previous = F.col("previous.msg_offset")
    entries = stash(offset_log.distinct())
    with_previous = stash(with_previous_row(entries, _OFFSET_LOG_PARTITION_KEYS, order))
    changed = (~offset.eqNullSafe(previous)).cast("bigint")
    # Gaps and islands: the running count of offset changes identifies each run of equal offsets.
    runs = (
        with_running_aggregate(
            with_previous, _OFFSET_LOG_PARTITION_KEYS, order, "moves", F.sum, changed
        )
        .groupBy(
            *_OFFSET_LOG_PARTITION_KEYS,
            "msg_offset",
            F.coalesce("moves", F.lit(0)) + changed,
        )
        .agg(
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
            F.max(F.when(offset < previous, F.col("previous.created_at"))).alias(
                "fell_at"
            ),
            F.max(F.when(offset < previous, previous)).alias("fell_from"),
        )
    )
    incident_type = (
        "struct<kind: string, started_at: timestamp, ended_at: timestamp, "
        "from_offset: bigint, to_offset: bigint>"
    )
    rewind = F.struct(F.lit("rewind"), "fell_at", "first", "fell_from", offset).cast(
        incident_type
    )
    stall = F.struct(F.lit("stall"), "first", "last", offset, offset).cast(
        incident_type
    )
    incidents = F.array(
        F.when(F.isnotnull("fell_at"), rewind),
        F.when(millis_between("first", "last") >= min_stall_ms, stall),
    )
    return runs.select(
        *_OFFSET_LOG_PARTITION_KEYS, F.inline(F.array_compact(incidents))
    )


def find_feed_outages(messages: DataFrame, min_gap_ms: int) -> DataFrame:
    """Find gaps of at least ``min_gap_ms`` per ``feed`` and count other feeds' messages in each.

    No such gap fits inside a period of that length, so only the first and last arrival of each
    period need to be compared.
    """
    arrivals = messages.select(
        "feed",
        "arrival_time",
        period_number("arrival_time", min_gap_ms).alias("period"),
    )
    start = F.col("silent_from")
    end = F.col("silent_until")
    gaps = (
        arrivals.groupBy("feed", "period")
        .agg(
            F.min("arrival_time").alias("silent_until"),
            F.max("arrival_time").alias("last"),
        )
        .withColumn(
            "silent_from",
            F.lag("last").over(Window.partitionBy("feed").orderBy("period")),
        )
        .select("feed", start, end, millis_between(start, end).alias("silent_ms"))
        .filter(F.col("silent_ms") >= min_gap_ms)
    )
    periods = F.explode(overlapping_periods(start, end, min_gap_ms))
    gaps_by_period = stash(gaps.withColumn("period", periods))
    is_during_gap = (F.col("arrival_time") > start) & (F.col("arrival_time") < end)
    other_feed_arrivals = (
        arrivals.withColumnRenamed("feed", "sender")
        .join(gaps_by_period, "period")
        .filter((F.col("sender") != F.col("feed")) & is_during_gap)
    )
    return (
        other_feed_arrivals.unionByName(gaps_by_period, allowMissingColumns=True)
        .groupBy(*gaps.columns)
        .agg(F.count("sender").alias("other_feed_messages"))
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Count messages, bytes and keys per partition, and compare its load to the topic mean."""
    has_key = F.isnotnull("msg_key")
    message_count = F.col("messages")
    per_key = messages.groupBy("topic", "partition_id", "msg_key").agg(
        F.count("*").alias("messages"),
        F.count_if(F.isnull("msg_value")).alias("tombstones"),
        F.sum(F.coalesce(F.length("msg_value"), F.lit(0))).alias("value_bytes"),
    )
    per_partition = per_key.groupBy("topic", "partition_id").agg(
        F.sum(message_count).alias("messages"),
        F.sum(F.when(has_key, 0).otherwise(message_count)).alias("keyless"),
        F.sum("tombstones").alias("tombstones"),
        F.sum("value_bytes").alias("value_bytes"),
        F.count("msg_key").alias("distinct_keys"),
        F.max(F.when(has_key, message_count).otherwise(0)).alias("top_key_messages"),
    )
    mean_load = F.avg(message_count).over(Window.partitionBy("topic"))
    return per_partition.withColumn("load_ratio", message_count / mean_load)
