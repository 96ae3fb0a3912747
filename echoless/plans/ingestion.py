"""Decoding captured topics: JSON, Avro and raw bytes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.functions.binary import is_readable, lower_hex, render_binary, utf8_text
from echoless.model import AUTHORIZATION, FEED_POSITION, TOPIC_POSITION
from echoless.operators.avro import align_versions, decode_avro
from echoless.operators.conform import event_columns
from echoless.operators.ingest import ingest_json, union_feeds, with_event_time
from echoless.operators.publish import to_messages
from echoless.operators.quarantine import fail_on_rejects, clear_valid_raw_bytes
from echoless.plans.inputs import (
    load_avro_feed_schemas,
    read_json_feeds,
    schema_registry,
    quarantine_rejects,
)
from echoless.sources.captures import read_messages
from echoless.sources.folders import create_workspace
from echoless.sources.registry import find_schema
from echoless.sources.topics import TopicWriter, folder_topic


def ingest_json_feeds(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse both JSON feeds into a single DataFrame of keyed records.

    Invalid messages are quarantined, or fail the job if ``strict`` is set.
    """
    parsed = ingest_json(union_feeds(read_json_feeds(spark, data_dir)))
    workspace = create_workspace(spark, "ingest-json")
    records = quarantine_rejects(
        fail_on_rejects(parsed) if strict else parsed, workspace
    )
    return records.select(
        *FEED_POSITION, "arrival_time", "record_key", "key_source", "payload"
    )


def ingest_avro_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Avro messages of mixed schema versions into one typed table, quarantining failures."""
    messages = read_messages(spark, data_dir, "avro_feed")
    keyed = messages.withColumn("record_key", utf8_text(F.col("msg_key")))
    parsed = decode_avro(keyed, load_avro_feed_schemas(spark, data_dir), AUTHORIZATION)
    records = quarantine_rejects(
        clear_valid_raw_bytes(parsed), create_workspace(spark, "ingest-avro")
    )
    fields = event_columns(F.col("record"))
    return records.select(*TOPIC_POSITION, "record_key", "schema_id", *fields)


def align_schema_versions(
    spark: SparkSession, data_dir: str, subject: str = "auth", version: int = 2
) -> DataFrame:
    """Re-encode the Avro topics with one schema version, so consumers only need that version."""
    workspace = create_workspace(spark, "align-versions")
    registry = load_avro_feed_schemas(spark, data_dir)
    target_schema = find_schema(schema_registry(spark, data_dir), subject, version)
    messages = read_messages(spark, data_dir, "avro_feed")
    converted = align_versions(messages, registry, target_schema)
    aligned = quarantine_rejects(converted, workspace)
    topic_writer = TopicWriter(spark, folder_topic(workspace, f"{subject}_v{version}"))
    ordered = aligned.orderBy("arrival_time", *TOPIC_POSITION)
    topic_writer.write(to_messages(ordered, F.col("msg_key"), F.col("aligned")))

    version_map = F.create_map(
        *(F.lit(n) for e in registry.entries for n in (e.schema_id, e.version))
    )
    writer_version = F.try_element_at(version_map.cast("map<bigint,int>"), "schema_id")
    avro_hex = lower_hex("aligned").alias("avro_hex")
    return aligned.select(
        *TOPIC_POSITION, writer_version.alias("writer_version"), avro_hex
    )


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON object's event time as a UTC timestamp and report its source format."""
    parsed = with_event_time(union_feeds(read_json_feeds(spark, data_dir)))
    return parsed.select(*FEED_POSITION, "time_form", "event_time")


def render_binary_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render message keys and values as text if mostly printable, otherwise as base64."""
    tables = {
        name: read_messages(spark, data_dir, name)
        for name in ("avro_feed", "load_feed")
    }
    value = F.col("msg_value")
    return (
        union_feeds(tables)
        .withColumn("value_is_text", is_readable(value))
        .select(
            F.col("feed").alias("source_table"),
            *TOPIC_POSITION,
            render_binary(F.col("msg_key")).alias("key_text"),
            render_binary(value, F.col("value_is_text")).alias("value_text"),
            "value_is_text",
        )
    )
