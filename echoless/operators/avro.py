"""Process topics of Avro messages in schema registry wire format with mixed schema versions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.functions.avro_decoding import (
    decode_message,
    framed_schema_id,
    record_name,
)
from echoless.functions.avro_encoding import encode_message
from echoless.functions.avro_resolution import resolve
from echoless.functions.avro_schema import AvroField, AvroType
from echoless.functions.json_writing import to_json_text
from echoless.model import KEY_MEMBER
from echoless.operators.evaluation import compute_once
from echoless.operators.ingest import derive_key
from echoless.operators.quarantine import (
    BAD_BODY,
    MISSING_FIELD,
    NOT_FRAMED,
    UNKNOWN_SCHEMA,
    UNSUPPORTED_SCHEMA,
    clear_valid_raw_bytes,
)
from echoless.sources.registry import RegisteredSchema, Registry

_KEY_ONLY_SCHEMA = AvroType(
    "record", fields=(AvroField(KEY_MEMBER, AvroType("string")),)
)


def decode_avro(
    messages: DataFrame, registry: Registry, reader_schema: AvroType
) -> DataFrame:
    """Decode each message with its writer schema and resolve it to ``reader_schema`` as ``record``.

    Also adds ``schema_id``. Null values yield a null record; undecodable values get a ``reason``.
    """
    decoded = _decode(messages, registry)
    return decoded.withColumn(
        "record", _resolve_to_reader_schema(registry, reader_schema)
    ).drop("written")


def ingest_avro(messages: DataFrame, registry: Registry) -> DataFrame:
    """Convert Avro messages to keyed records in the same format as ``ingest_json``.

    The payload is a JSON object with the writer schema's fields. Null values yield an empty record.
    """
    json_exprs = (
        to_json_text(F.col("written")[record_name(schema_id)], schema.spark_type)
        for schema_id, schema in _writers(registry).items()
    )
    payload = F.when(F.isnull("msg_value"), "{}").otherwise(F.coalesce(*json_exprs))
    key_columns = derive_key(
        _resolve_to_reader_schema(registry, _KEY_ONLY_SCHEMA)[KEY_MEMBER]
    )
    records = _decode(messages, registry).withColumns(
        {"payload": payload, **key_columns}
    )
    return clear_valid_raw_bytes(records).drop("written", "schema_id")


def align_versions(
    messages: DataFrame, registry: Registry, target: RegisteredSchema
) -> DataFrame:
    """Add ``aligned``, each value re-encoded with the target schema. Tombstones stay null.

    Records missing a field required by the target schema get a ``reason``.
    """
    decoded = compute_once(
        _decode(messages, registry),
        "record",
        _resolve_to_reader_schema(registry, target.schema),
    )
    encoded_value = encode_message("record", target.schema, target.schema_id)
    is_missing_field = F.isnotnull("msg_value") & F.isnull("aligned")
    return (
        compute_once(decoded, "aligned", encoded_value)
        .withColumn(
            "reason", F.coalesce("reason", F.when(is_missing_field, MISSING_FIELD))
        )
        .drop("written", "record")
    )


def _writers(registry: Registry) -> dict[int, AvroType]:
    """Return writer schemas by id, or a placeholder if there are none.

    Expressions need at least one schema. The placeholder id exceeds four bytes, so it never matches.
    """
    return registry.schemas or {2**32: _KEY_ONLY_SCHEMA}


def _decode(messages: DataFrame, registry: Registry) -> DataFrame:
    value = F.col("msg_value")
    schema_id = F.col("schema_id")
    writer_records = F.col("written")
    writer_schemas = _writers(registry)
    decode_failed = reduce(
        and_,
        (
            writer_records[record_name(writer_id)].isNull()
            for writer_id in writer_schemas
        ),
    )
    reason = (
        F.when(value.isNull(), None)
        .when(schema_id.isNull(), NOT_FRAMED)
        .when(schema_id.isin(*registry.unsupported), UNSUPPORTED_SCHEMA)
        .when(~schema_id.isin(*writer_schemas), UNKNOWN_SCHEMA)
        .when(decode_failed, BAD_BODY)
    )
    with_schema_id = messages.withColumn("schema_id", framed_schema_id(value))
    decoded = compute_once(
        with_schema_id, "written", decode_message(value, schema_id, writer_schemas)
    )
    return decoded.withColumns(
        {"reason": reason, "bad_field": F.lit(None).cast("string")}
    )


def _resolve_to_reader_schema(registry: Registry, reader_schema: AvroType) -> Column:
    candidates = (
        resolve(F.col("written")[record_name(schema_id)], writer_schema, reader_schema)
        for schema_id, writer_schema in _writers(registry).items()
    )
    return F.coalesce(*candidates)
