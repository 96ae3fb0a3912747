"""Normalizing loosely typed JSON payloads and conforming them to schemas."""

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echoless.functions.avro_schema import AvroType, parse_schema
from echoless.functions.binary import lower_hex
from echoless.functions.json_values import member_types
from echoless.functions.times import utc_day
from echoless.model import AUTHORIZATION, FEED_POSITION
from echoless.operators.conform import (
    conform,
    conform_messages,
    event_columns,
    scalar_leaves,
)
from echoless.operators.ingest import (
    json_objects,
    get_payload_field,
    union_feeds,
    with_payload_fields,
)
from echoless.operators.normalize import explode_wrappers, normalize_payload
from echoless.operators.quarantine import clear_valid_raw_bytes
from echoless.plans.inputs import read_json_feeds, quarantine_rejects
from echoless.sources.captures import read_messages
from echoless.sources.folders import create_workspace
from echoless.sources.tables import AppendTable

_POSITION_COLUMNS = ("partition_id", "msg_offset")


def _record_schema(name: str, /, **fields: object) -> dict:
    avro_fields = [
        {"name": field, "type": avro_type} for field, avro_type in fields.items()
    ]
    return {"type": "record", "name": name, "fields": avro_fields}


def _schema(name: str, /, **fields: object) -> AvroType:
    return parse_schema(json.dumps(_record_schema(name, **fields)))


# Detail feed fields, grouped by the type conversion they require.
DETAIL_SCALARS = _schema(
    "Scalars",
    attempt="int",
    traceNo="long",
    fxRate="float",
    fee="double",
    recurring="boolean",
    memo="string",
    token="bytes",
    channel={
        "type": "enum",
        "name": "Channel",
        "symbols": ["STORE", "WEB", "APP", "PHONE"],
    },
)
DETAIL_CONTAINERS = _schema(
    "Containers",
    ruleHits={"type": "array", "items": "int"},
    counters={"type": "map", "values": "long"},
    terminal=_record_schema(
        "Terminal", id="string", geo=_record_schema("Place", lat="double", lon="double")
    ),
    splits={
        "type": "array",
        "items": _record_schema("Split", payee="string", cents="long"),
    },
)
DETAIL_UNIONS = _schema(
    "Unions",
    orderRef=["int", "string"],
    replyCode=["string", "int"],
    creditLimit=["null", "long"],
)


def normalize_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace byte wrappers at any depth in the detail payloads with readable strings."""
    normalized = normalize_payload(
        json_objects(read_messages(spark, data_dir, "detail_feed"))
    )
    chip_data = get_payload_field("chipData")
    return with_payload_fields(normalized, ["chipData"]).select(
        *_POSITION_COLUMNS,
        "payload",
        "replaced",
        F.when(chip_data.is_string(), chip_data.text).alias("chip_data"),
    )


def unwrap_byte_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path, format and rendered value of each byte wrapper in the detail payloads."""
    payloads = json_objects(read_messages(spark, data_dir, "detail_feed"))
    return explode_wrappers(payloads).select(
        *_POSITION_COLUMNS, "path", "form", "rendered"
    )


def conform_authorizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast both feeds' JSON objects to the authorization schema, reporting the first invalid field."""
    payloads = json_objects(
        union_feeds(read_json_feeds(spark, data_dir)), AUTHORIZATION.field_names
    )
    conformed = conform(payloads, AUTHORIZATION)
    return conformed.select(
        *FEED_POSITION, *event_columns(F.col("record")), "bad_field"
    )


def conform_scalar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the loosely typed scalar fields of each detail payload to their declared types."""
    record = F.col("record")
    bad_field_count = sum(
        record[name].isNull().cast("int") for name in DETAIL_SCALARS.field_names
    )
    return _conform_details(spark, data_dir, DETAIL_SCALARS).select(
        *_POSITION_COLUMNS,
        "record.attempt",
        record["traceNo"].alias("trace_no"),
        record["fxRate"].alias("fx_rate"),
        "record.fee",
        "record.recurring",
        "record.memo",
        lower_hex("record.token").alias("token_hex"),
        "record.channel",
        bad_field_count.alias("bad_fields"),
    )


def conform_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detail payloads' arrays, maps and records as nested types; return their leaf values.

    The whole payload is quarantined if any part of it fails schema validation.
    """
    workspace = create_workspace(spark, "nested-fields")
    parsed = conform_messages(
        read_messages(spark, data_dir, "detail_feed"), DETAIL_CONTAINERS
    )
    conformed = quarantine_rejects(clear_valid_raw_bytes(parsed), workspace).filter(
        F.isnotnull("record")
    )
    table = AppendTable(workspace / "details")
    table.append_next(conformed.select(*_POSITION_COLUMNS, "record.*"))
    leaves = scalar_leaves(
        F.struct(*DETAIL_CONTAINERS.field_names), DETAIL_CONTAINERS.spark_type
    )
    return table.read().select(*_POSITION_COLUMNS, F.inline(leaves))


def conform_union_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each union-typed field in the detail payloads to its first matching branch."""
    return _conform_details(spark, data_dir, DETAIL_UNIONS).select(
        *_POSITION_COLUMNS,
        F.col("record.orderRef.member0").alias("order_ref_int"),
        F.col("record.orderRef.member1").alias("order_ref_string"),
        F.col("record.replyCode.member0").alias("reply_code"),
        F.col("record.creditLimit").alias("credit_limit"),
        F.isnull("bad_field").alias("conforms"),
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types seen per feed and day, and whether each field is in the schema."""
    payloads = json_objects(union_feeds(read_json_feeds(spark, data_dir)))
    payload_fields = payloads.select(
        "feed",
        "arrival_time",
        utc_day("arrival_time").alias("arrival_day"),
        F.posexplode_outer(member_types(F.col("payload"))).alias("place", "member"),
    )
    name = F.col("member.key").alias("member_name")
    json_type = F.col("member.value").alias("json_type")
    # Each object has exactly one row at position 0 (null if empty), so count objects in the same pass.
    field_counts = payload_fields.groupBy("feed", "arrival_day", name, json_type).agg(
        F.count("*").alias("messages"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("objects"),
        F.min("arrival_time").alias("first_seen"),
    )
    daily_object_count = F.sum("objects").over(
        Window.partitionBy("feed", "arrival_day")
    )
    return field_counts.select(
        "feed",
        "arrival_day",
        "member_name",
        "json_type",
        "messages",
        (F.col("messages") / daily_object_count).alias("share"),
        "first_seen",
        F.col("member_name").isin(AUTHORIZATION.field_names).alias("in_schema"),
    ).filter(F.isnotnull("member_name"))


def _conform_details(spark: SparkSession, data_dir: str, schema: AvroType) -> DataFrame:
    messages = read_messages(spark, data_dir, "detail_feed")
    return conform(json_objects(messages, schema.field_names), schema)
