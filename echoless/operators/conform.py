"""Conform untyped JSON payloads to a schema."""

from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
)

from echoless.functions.avro_schema import AvroField, AvroType
from echoless.functions.coercion import convert, fits
from echoless.functions.json_values import pointer_token
from echoless.functions.times import try_timestamp_millis
from echoless.model import AUTHORIZATION, EVENT_COLUMNS
from echoless.operators.evaluation import compute_once
from echoless.operators.ingest import (
    drop_tombstones,
    parse_json,
    get_payload_field,
    why_not_object,
)
from echoless.operators.quarantine import (
    BAD_VALUE,
    MISSING_FIELD,
    filter_valid_rows,
    clear_valid_raw_bytes,
)


def conform(parsed: DataFrame, schema: AvroType) -> DataFrame:
    """Convert the parsed ``members`` of each payload to a typed ``record``.

    An invalid field becomes null without affecting the others. ``bad_field`` names the first
    invalid field, and ``reason`` says whether it was missing or had a bad value. If ``members`` is
    null, all three columns are null.
    """
    record, bad_field, reason = _build_conform_expressions(schema)
    typed = compute_once(parsed, "record", record)
    return typed.withColumns({"bad_field": bad_field, "reason": reason})


def conform_messages(
    messages: DataFrame, schema: AvroType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Parse and ``conform`` JSON messages. Non-object values also get a rejection ``reason``.

    A tombstone has neither a reason nor a record. ``defaults`` fill in missing or null members,
    and ``defaulted`` lists the members that were filled.
    """
    parsed = parse_json(messages, schema.field_names)
    if defaults:
        ordered_defaults = {
            name: defaults[name] for name in schema.field_names if name in defaults
        }
        parsed = _fill_member_defaults(parsed, ordered_defaults)
    is_object = F.isnotnull("members")
    reason = F.when(is_object, F.col("reason")).when(
        F.isnotnull("msg_value"), why_not_object()
    )
    validated = compute_once(conform(parsed, schema), "reason", reason)
    return validated.drop("payload", "members", "is_json_null")


def parse_events(
    messages: DataFrame, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Apply ``conform_messages`` to authorizations and flatten them into event table columns."""
    validated = clear_valid_raw_bytes(
        conform_messages(messages, AUTHORIZATION, defaults)
    )
    return validated.select("*", *event_columns(F.col("record"))).drop("record")


def parse_loadable_events(messages: DataFrame) -> DataFrame:
    """Apply ``parse_events``, dropping tombstones and rejected messages."""
    return filter_valid_rows(parse_events(drop_tombstones(messages)))


def event_columns(record: Column) -> list[Column]:
    """Extract the event table columns from an authorization record."""
    return table_columns(record, AUTHORIZATION)


def table_columns(record: Column, schema: AvroType) -> list[Column]:
    return [table_column(record[field.name], field) for field in schema.fields]


def table_column(value: Column, field: AvroField) -> Column:
    """Alias a field to its ``column_name``, converting ``timestamp-millis`` to a timestamp."""
    resolved_type = (
        field.type.choices[0] if len(field.type.choices) == 1 else field.type
    )
    is_timestamp = resolved_type.logical == "timestamp-millis"
    return (try_timestamp_millis(value) if is_timestamp else value).alias(
        field.column_name
    )


def event_record(event_time: Column) -> Column:
    """Build an authorization record from the event table columns, with the given eventTime."""
    values = (
        event_time if name == "event_time" else F.col(name) for name in EVENT_COLUMNS
    )
    return F.struct(
        *(v.alias(name) for v, name in zip(values, AUTHORIZATION.field_names))
    )


def scalar_leaves(
    value: Column, data_type: DataType, path: Column | None = None
) -> Column:
    """Flatten a nested value into an array of scalars, each with its JSON Pointer as ``path``.

    A scalar is in ``long_value``, ``double_value`` or ``string_value``; the other two are null.
    """
    path = F.lit("") if path is None else path

    def flatten_child(token: Column, child: Column, child_type: DataType) -> Column:
        return scalar_leaves(child, child_type, F.concat_ws("/", path, token))

    match data_type:
        case StructType():
            return F.concat(
                *(
                    flatten_child(F.lit(f.name), value[f.name], f.dataType)
                    for f in data_type
                )
            )
        case ArrayType(elementType=element_type):
            return F.flatten(
                F.transform(value, lambda item, i: flatten_child(i, item, element_type))
            )
        case MapType(valueType=value_type):
            entries = F.map_entries(value)
            return F.flatten(
                F.transform(
                    entries,
                    lambda e: flatten_child(
                        pointer_token(e["key"]), e["value"], value_type
                    ),
                )
            )
    field_types = {
        "long_value": "bigint",
        "double_value": "double",
        "string_value": "string",
    }
    numeric_type = "bigint" if isinstance(data_type, IntegralType) else "double"
    target_type = numeric_type if isinstance(data_type, NumericType) else "string"
    fields = (
        (value if t == target_type else F.lit(None)).cast(t).alias(name)
        for name, t in field_types.items()
    )
    return F.array(F.struct(path.alias("path"), *fields))


@lru_cache(maxsize=32)
def _build_conform_expressions(schema: AvroType) -> tuple[Column, Column, Column]:
    """Build the ``conform`` expressions, cached as they are large and used in every micro-batch."""
    field_values = [(field, get_payload_field(field.name)) for field in schema.fields]
    converted = F.struct(
        *(convert(value, field.type).alias(field.name) for field, value in field_values)
    )
    record = F.col("record")
    bad_field = reason = F.when(record.isNull(), F.lit(None).cast("string"))
    for field, value in field_values:
        is_invalid = ~fits(record[field.name], value, field.type)
        bad_field = bad_field.when(is_invalid, field.name)
        reason = reason.when(
            is_invalid, F.nvl2(value.text, F.lit(BAD_VALUE), F.lit(MISSING_FIELD))
        )
    return F.when(F.isnotnull("members"), converted), bad_field, reason


def _fill_member_defaults(
    parsed: DataFrame, defaults: Mapping[str, object]
) -> DataFrame:
    members = filled = F.col("members")
    for name, default in defaults.items():
        filled = filled.withField(
            name, F.coalesce(members[name], F.lit(default).cast("string"))
        )
    missing_names = F.array(
        *(F.when(members[name].isNull(), name) for name in defaults)
    )
    return parsed.withColumns(
        {"members": filled, "defaulted": F.array_compact(missing_names)}
    )
