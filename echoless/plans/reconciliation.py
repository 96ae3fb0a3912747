"""Reconciliation checks across feeds, message formats and the event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.functions.times import millis_between
from echoless.model import AUTHORIZATION, EVENT_COLUMNS, KEY_MEMBER, TOPIC_POSITION
from echoless.operators.avro import decode_avro
from echoless.operators.conform import event_columns, parse_loadable_events
from echoless.operators.ingest import json_objects, get_payload_key, union_feeds
from echoless.operators.skew import get_first_per_key
from echoless.plans.inputs import (
    load_avro_feed_schemas,
    read_event_table,
    read_feed_records,
    read_json_feeds,
)
from echoless.sources.captures import read_messages


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each key's presence, record count and first arrival time across the two feeds."""
    is_feed_a = F.col("feed") == "a"
    arrival = F.col("arrival_time")
    records = read_feed_records(spark, data_dir, "feed", "record_key", "arrival_time")
    first_a = F.min(F.when(is_feed_a, arrival))
    first_b = F.min(F.when(~is_feed_a, arrival))
    presence = (
        F.when(first_b.isNull(), "only_a")
        .when(first_a.isNull(), "only_b")
        .otherwise("both")
    )
    return records.groupBy("record_key").agg(
        presence.alias("presence"),
        F.count_if(is_feed_a).alias("a_records"),
        F.count_if(~is_feed_a).alias("b_records"),
        first_a.alias("first_a"),
        first_b.alias("first_b"),
        millis_between(first_a, first_b).alias("b_delay_ms"),
    )


def reconcile_feeds_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authorizations sent but not stored, stored but not sent, or stored too many times."""
    payloads = json_objects(union_feeds(read_json_feeds(spark, data_dir)), [KEY_MEMBER])
    sent_ids = payloads.select(
        get_payload_key().alias("auth_id"), F.lit(True).alias("was_sent")
    )
    stored_ids = read_event_table(spark, data_dir).select(
        "auth_id", F.lit(False).alias("was_sent")
    )
    sent_count = F.col("sent")
    stored_count = F.col("stored")
    finding = (
        F.when(stored_count == 0, "not_stored")
        .when(sent_count == 0, "not_sent")
        .when(stored_count > sent_count, "stored_too_often")
    )
    return (
        sent_ids.unionByName(stored_ids)
        .groupBy("auth_id")
        .agg(
            F.count_if("was_sent").alias("sent"),
            F.count_if(~F.col("was_sent")).alias("stored"),
        )
        .withColumn("finding", finding)
        .dropna()
    )


def json_avro_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each authorization's first JSON and first Avro message field by field."""
    order_by = ["arrival_time", *TOPIC_POSITION]
    value_columns = EVENT_COLUMNS[1:]

    def get_first_messages(events: DataFrame, alias: str) -> DataFrame:
        first_events = get_first_per_key(
            events.filter(F.isnotnull("auth_id")), ["auth_id"], order_by
        )
        return first_events.select("auth_id", F.struct(*value_columns).alias(alias))

    registry = load_avro_feed_schemas(spark, data_dir)
    decoded = decode_avro(
        read_messages(spark, data_dir, "avro_feed"), registry, AUTHORIZATION
    )
    avro_df = get_first_messages(
        decoded.select(*order_by, *event_columns(F.col("record"))), "avro"
    )
    json_df = get_first_messages(
        parse_loadable_events(read_messages(spark, data_dir, "feed_a")), "json"
    )

    json_event = F.col("json")
    avro_event = F.col("avro")
    mismatches = (
        F.when(~json_event[name].eqNullSafe(avro_event[name]), name)
        for name in value_columns
    )
    differing_fields = F.when(
        json_event.isNotNull() & avro_event.isNotNull(), F.concat_ws(",", *mismatches)
    )
    match_status = (
        F.when(avro_event.isNull(), "only_json")
        .when(json_event.isNull(), "only_avro")
        .when(differing_fields == "", "equal")
        .otherwise("different")
    )
    joined = json_df.join(avro_df, "auth_id", "full")
    return joined.select(
        "auth_id", match_status.alias("verdict"), differing_fields.alias("differing")
    )
