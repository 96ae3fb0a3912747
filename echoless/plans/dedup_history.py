"""Batch deduplication of historical data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.functions.avro_schema import AvroType
from echoless.functions.coercion import convert
from echoless.functions.times import DAY_MS, local_as_utc, plus_millis, utc_day
from echoless.model import DEFAULT_TTL_MS, EVENT_SORT_KEY, FEED_POSITION, TOPIC_POSITION
from echoless.operators.dedup import DedupRule, deduplicate, label_duplicates
from echoless.operators.formats import ingest_feeds
from echoless.operators.ingest import get_payload_field, union_feeds
from echoless.plans.inputs import (
    FEED_RULE,
    KEYED_POSITION,
    distinct_events,
    read_feed_records,
    schema_registry,
    quarantine_rejects,
    materialize_feed_records,
)
from echoless.sources.captures import read_capture, read_messages
from echoless.sources.folders import create_workspace, stash
from echoless.sources.tables import AppendTable
from echoless.streaming.rolling_dedup import DailyDedup

# Wire format of each captured feed involved in the format migration.
MIGRATION_FORMATS = {"feed_a": "json", "avro_feed": "avro"}

# Names and types of the payload fields that identify a payment when its id is missing.
_CONTENT_TYPES = dict(
    merchantId="string", cardBin="string", currency="string", amount="double"
)


def dedup_ttl_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply five-minute TTL deduplication to an event table that was loaded without it."""
    output_table = AppendTable(create_workspace(spark, "backfill"), EVENT_SORT_KEY)
    output_table.append_next(distinct_events(spark, data_dir))
    return output_table.read()


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each record is a duplicate and which retained record opened its window."""
    labelled = label_duplicates(
        materialize_feed_records(spark, data_dir), FEED_RULE, kept=FEED_POSITION
    )
    return labelled.select(
        *FEED_POSITION,
        "record_key",
        "is_duplicate",
        F.col("kept.feed").alias("kept_feed"),
        F.col("kept.partition_id").alias("kept_partition_id"),
        F.col("kept.msg_offset").alias("kept_offset"),
        plus_millis("kept.arrival_time", FEED_RULE.ttl_ms).alias("valid_until"),
    )


def dedup_user_events_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a generic event log to at most one event per user in any 24 hours."""
    events = read_capture(spark, data_dir, "events").select("user_id", "ts", "event_id")
    valid_events = events.filter(F.isnotnull("ts"))
    if dict(valid_events.dtypes)["ts"] == "timestamp_ntz":
        valid_events = valid_events.withColumn("ts", local_as_utc(F.col("ts")))
    return deduplicate(
        valid_events, DedupRule(("user_id",), "ts", DAY_MS, ("event_id",))
    )


def dedup_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incrementally by day, carrying open windows forward, and return the run log.

    The last day runs twice to simulate a scheduler retry. The rerun is idempotent.
    """
    with_day = read_feed_records(
        spark, data_dir, *KEYED_POSITION, utc_day("arrival_time").alias("day")
    )
    records = stash(with_day, partition_by=("day",))
    days = sorted(row.day for row in records.select("day").distinct().collect())
    job = DailyDedup(FEED_RULE, create_workspace(spark, "daily-runs"))
    for day in days + days[-1:]:
        job.run(records.filter(F.col("day") == day).drop("day"), day)
    return job.read_log()


def dedup_mixed_format_feeds(
    spark: SparkSession, data_dir: str, formats: Mapping[str, str] = MIGRATION_FORMATS
) -> DataFrame:
    """Deduplicate across JSON and Avro feeds while producers migrate between the formats."""
    messages = {name: read_messages(spark, data_dir, name) for name in formats}
    validated = ingest_feeds(
        union_feeds(messages), formats, schema_registry(spark, data_dir)
    )
    records = quarantine_rejects(
        validated.drop("payload"), create_workspace(spark, "mixed-formats")
    )
    position = ("wire_format", *TOPIC_POSITION)
    keyed = (
        records.withColumn("wire_format", F.col("feed"))
        .replace(dict(formats), subset="wire_format")
        .select(*position, "record_key", "arrival_time")
    )
    return deduplicate(
        keyed, DedupRule(("record_key",), "arrival_time", DEFAULT_TTL_MS, position)
    )


def dedup_keyless_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate keyless records by their payment fields so unrelated records don't collide."""
    is_keyless = F.col("key_source") == "default"
    content_cols = (
        F.when(is_keyless, convert(get_payload_field(name), AvroType(type_name))).alias(
            name
        )
        for name, type_name in _CONTENT_TYPES.items()
    )
    columns = (*KEYED_POSITION, is_keyless.alias("by_content"), *content_cols)
    records = stash(
        read_feed_records(spark, data_dir, *columns, members=list(_CONTENT_TYPES))
    )
    keys = ("record_key", "by_content", *_CONTENT_TYPES)
    survivors = deduplicate(
        records, DedupRule(keys, "arrival_time", DEFAULT_TTL_MS, FEED_POSITION)
    )
    return survivors.select(*FEED_POSITION, "arrival_time", "by_content")
