"""Table maintenance: archiving, retention, offsets, upserts and compaction."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.functions.times import (
    MINUTE_MS,
    parse_event_time,
    period_start,
    plus_millis,
)
from echoless.model import DEFAULT_RETENTION_SECONDS, EVENT_DETAILS, OFFSET_SORT_KEY
from echoless.operators.evaluation import compute_once
from echoless.operators.ingest import with_payload_fields
from echoless.operators.quarantine import BAD_VALUE, MISSING_FIELD
from echoless.operators.skew import get_first_per_key

# The archive stores retention as an unsigned 32-bit number of seconds.
MAX_RETENTION_SECONDS = 2**32 - 1


def summarize_events(events: DataFrame) -> DataFrame:
    """Return one row with the event count and time range, for verifying a load."""
    return events.agg(
        F.count("*").alias("row_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def validate_event_time(records: DataFrame) -> DataFrame:
    """Add the payload's ``event_time``, marking the record rejected if it is missing or invalid."""
    raw_time = F.col("members.eventTime")
    timestamped = compute_once(
        with_payload_fields(records, ["eventTime"]),
        "event_time",
        parse_event_time(raw_time),
    )
    is_invalid = F.isnull("event_time")
    return timestamped.withColumns(
        {
            "reason": F.when(raw_time.isNull(), MISSING_FIELD).when(
                is_invalid, BAD_VALUE
            ),
            "bad_field": F.when(is_invalid, "eventTime"),
            "msg_key": F.when(is_invalid, F.col("record_key").cast("binary")),
            "msg_value": F.when(is_invalid, F.col("payload").cast("binary")),
        }
    ).drop("members")


def build_archive_rows(
    records: DataFrame,
    now: Column | None = None,
    ttl_seconds: int = DEFAULT_RETENTION_SECONDS,
) -> DataFrame:
    """Build archive table rows from records with an ``event_time``, processed at ``now``."""
    if not 0 <= ttl_seconds <= MAX_RETENTION_SECONDS:
        raise ValueError(
            f"retention must be 0 to {MAX_RETENTION_SECONDS} s, got {ttl_seconds}"
        )
    return records.select(
        F.col("record_key").alias("id"),
        "event_time",
        (F.current_timestamp() if now is None else now).alias("processed_time"),
        "payload",
        F.lit(ttl_seconds).cast("bigint").alias("ttl_seconds"),
    )


def filter_unexpired(archive: DataFrame, as_of: datetime) -> DataFrame:
    """Keep the rows whose TTL, measured from their processing time, expires after ``as_of``."""
    age_micros = F.unix_micros(F.lit(as_of)) - F.unix_micros("processed_time")
    return archive.filter(
        age_micros < F.col("ttl_seconds").cast("decimal(19,0)") * 1_000_000
    )


def max_offsets_by_period(messages: DataFrame, period_ms: int = MINUTE_MS) -> DataFrame:
    """Build offset table rows: each partition's max offset per period, timestamped at its end."""
    period_end = plus_millis(period_start("arrival_time", period_ms), period_ms)
    positions = messages.withColumns(
        {"topic_name": F.col("topic"), "created_at": period_end}
    )
    return highest_offsets(positions)


def highest_offsets(positions: DataFrame) -> DataFrame:
    max_offsets = positions.groupBy(*OFFSET_SORT_KEY).agg(
        F.max("msg_offset").alias("msg_offset")
    )
    return max_offsets.select("topic_name", "partition_id", "msg_offset", "created_at")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by ``order_by`` descending with nulls last."""
    return get_first_per_key(df, keys, [F.desc(column) for column in order_by])


def latest_events(events: DataFrame) -> DataFrame:
    """Return the latest row for each authorization, breaking ties on the other columns."""
    return get_latest_per_key(events, ["auth_id"], ["event_time", *EVENT_DETAILS])


def compact_topic(messages: DataFrame) -> DataFrame:
    """Keep a single topic's latest message per partition and key, unless it is a tombstone."""
    latest = get_latest_per_key(messages, ["msg_key", "partition_id"], ["msg_offset"])
    return latest.filter(F.isnotnull("msg_value"))


def find_missing_rows(
    candidates: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the first candidate row for each key that is not in ``existing``."""
    deduplicated = get_first_per_key(candidates, keys, order_by)
    return deduplicated.join(existing.select(*keys).distinct(), list(keys), "left_anti")
