"""Serialize records and table rows into topic message keys and values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.functions.avro_encoding import encode_message
from echoless.functions.avro_resolution import resolve
from echoless.functions.avro_schema import AvroType
from echoless.functions.json_writing import to_json_text
from echoless.model import AUTHORIZATION
from echoless.operators.conform import conform, event_record
from echoless.operators.ingest import with_payload_fields
from echoless.operators.normalize import normalize_payload

_ORIGIN_COLUMNS = ("feed", "topic", "partition_id", "msg_offset")


def to_messages(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Select a binary key and value, plus any source position columns as an ``origin`` struct."""
    position_cols = [name for name in _ORIGIN_COLUMNS if name in df.columns]
    origin = [F.struct(*position_cols).alias("origin")] if position_cols else []
    binary_cols = key.cast("binary").alias("msg_key"), value.cast("binary").alias(
        "msg_value"
    )
    return df.select(*binary_cols, *origin)


def records_as_json(records: DataFrame) -> DataFrame:
    """Build messages from the normalized JSON payload. A null payload becomes a tombstone."""
    return to_messages(
        normalize_payload(records), F.col("record_key"), F.col("payload")
    )


def records_as_avro(records: DataFrame, schema: AvroType, schema_id: int) -> DataFrame:
    """Conform the payload to the schema and encode it as ``avro`` (null for a null payload).

    An invalid payload gets a rejection ``reason`` and is retained as the dead-letter value.
    """
    validated = conform(
        with_payload_fields(records, schema.field_names), schema
    ).withColumns(
        {
            "msg_key": F.col("record_key").cast("binary"),
            "msg_value": F.when(F.isnotnull("reason"), F.col("payload").cast("binary")),
        }
    )
    return encode_conformed(validated, schema, schema_id).drop("payload", "members")


def encode_conformed(
    validated: DataFrame, schema: AvroType, schema_id: int
) -> DataFrame:
    """Replace the conformed ``record`` column with its framed Avro encoding, ``avro``."""
    value = F.when(F.isnull("reason"), encode_message("record", schema, schema_id))
    return validated.withColumn("avro", value).drop("record")


def to_avro_messages(encoded: DataFrame) -> DataFrame:
    """Build messages from the valid rows of ``records_as_avro`` or ``encode_conformed``."""
    return to_messages(
        encoded.filter(F.isnull("reason")), F.col("msg_key"), F.col("avro")
    )


def events_as_json(events: DataFrame) -> DataFrame:
    """Serialize each event table row as a JSON message keyed by authorization id."""
    records = events.select(
        "auth_id", event_record(F.col("event_time")).alias("record")
    )
    value = to_json_text(F.col("record"), records.schema["record"].dataType)
    return to_messages(records, F.col("auth_id"), value)


def events_as_avro(events: DataFrame, schema: AvroType, schema_id: int) -> DataFrame:
    """Serialize each event table row as an Avro message. The schema must already be registered.

    The job fails if a row is missing a value that the schema requires.
    """
    record = resolve(event_record(F.unix_millis("event_time")), AUTHORIZATION, schema)
    error_message = F.format_string(
        "authorization %s lacks a required value", "auth_id"
    )
    value = F.coalesce(
        encode_message("record", schema, schema_id), F.raise_error(error_message)
    )
    return to_messages(events.withColumn("record", record), F.col("auth_id"), value)
