"""Schemas for topic messages, authorization events and the tables that store them."""

import json

from echoless.functions.avro_schema import parse_schema

# Topic message schema. A null value is a tombstone.
MESSAGE_SCHEMA = (
    "topic string, partition_id int, msg_offset bigint, arrival_time timestamp, "
    "msg_key binary, msg_value binary"
)
MESSAGE_COLUMNS = (
    "topic",
    "partition_id",
    "msg_offset",
    "arrival_time",
    "msg_key",
    "msg_value",
)

# Lineage of a published message: the position of its source message.
ORIGIN_TYPE = (
    "struct<feed: string, topic: string, partition_id: int, msg_offset: bigint>"
)

# Columns that uniquely identify a message across single-topic feeds, or across topics.
FEED_POSITION = ("feed", "partition_id", "msg_offset")
TOPIC_POSITION = ("topic", "partition_id", "msg_offset")

# Messages without a key fall back to this payload field, then to the default key.
KEY_MEMBER = "authId"
DEFAULT_KEY = "unknown"
DEFAULT_TTL_MS = 300_000

# Version 2 of the authorization event schema, and its schema registry id.
AUTHORIZATION_SCHEMA_ID = 412
AUTHORIZATION_SCHEMA_TEXT = json.dumps(
    {
        "type": "record",
        "name": "Authorization",
        "fields": [
            {"name": "authId", "type": "string"},
            {"name": "dc", "type": "string"},
            {
                "name": "eventTime",
                "type": {"type": "long", "logicalType": "timestamp-millis"},
            },
            {"name": "amount", "type": "double"},
            {"name": "currency", "type": "string"},
            {"name": "merchantId", "type": "string"},
            {"name": "country", "type": "string"},
            {"name": "status", "type": "string"},
            {"name": "riskScore", "type": "int"},
            {"name": "cardBin", "type": "string"},
            {"name": "deviceType", "type": ["null", "string"], "default": None},
        ],
    }
)
AUTHORIZATION = parse_schema(AUTHORIZATION_SCHEMA_TEXT)

# The event table has one column per field of the authorization event, in the same order.
EVENT_SCHEMA = (
    "auth_id string, dc string, event_time timestamp, amount double, currency string, "
    "merchant_id string, country string, status string, risk_score int, card_bin string, "
    "device_type string"
)
EVENT_COLUMNS = tuple(column.split()[0] for column in EVENT_SCHEMA.split(","))
EVENT_SORT_KEY = ("auth_id", "event_time")
# Tie-breaker columns for rows with the same sort key, so "first" and "latest" are deterministic.
EVENT_DETAILS = tuple(name for name in EVENT_COLUMNS if name not in EVENT_SORT_KEY)

ARCHIVE_SCHEMA = "id string, event_time timestamp, processed_time timestamp, payload string, ttl_seconds bigint"
ARCHIVE_SORT_KEY = ("id", "event_time")
DEFAULT_RETENTION_SECONDS = 300

OFFSET_SCHEMA = (
    "topic_name string, partition_id int, msg_offset bigint, created_at timestamp"
)
OFFSET_SORT_KEY = ("topic_name", "partition_id", "created_at")

REGISTRY_SCHEMA = (
    "schema_id bigint, subject_name string, schema_version int, schema_text string"
)
