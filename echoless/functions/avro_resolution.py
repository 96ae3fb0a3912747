"""Avro schema resolution: convert values from a writer schema to a reader schema."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from echoless.functions.avro_schema import AvroField, AvroType
from echoless.functions.structs import field_values

# Type promotions from the Avro specification: reader type -> promotable writer types.
_PROMOTED_FROM = {
    "long": {"int"},
    "float": {"int", "long"},
    "double": {"int", "long", "float"},
    "string": {"bytes"},
    "bytes": {"string"},
}


def resolve(value: Column, writer: AvroType, reader: AvroType) -> Column:
    """Convert a value to the reader schema, matching fields by name and promoting types.

    Fields missing from the writer schema use the reader's default. Unresolvable values become null.
    """
    if writer == reader:
        return value
    if writer.kind == "union":
        if len(writer.choices) == 1:
            return resolve(value, writer.choices[0], reader)
        members = zip(writer.spark_type.names, writer.choices)
        return F.coalesce(
            *(resolve(value[name], choice, reader) for name, choice in members)
        )
    if reader.kind == "union":
        compatible = [
            choice for choice in reader.choices if _is_compatible(choice, writer)
        ]
        if not compatible:
            return _typed_null(reader)
        branch = min(
            compatible,
            key=lambda choice: (choice != writer, choice.kind != writer.kind),
        )
        return _wrap_union_branch(resolve(value, writer, branch), branch, reader)
    if not _is_compatible(reader, writer):
        return _typed_null(reader)
    match reader.kind:
        case "record":
            return F.when(value.isNotNull(), _resolve_fields(value, writer, reader))
        case "array":
            return F.transform(
                value, lambda item: resolve(item, writer.item, reader.item)
            )
        case "map":
            return F.transform_values(
                value, lambda _, v: resolve(v, writer.item, reader.item)
            )
        case "enum":
            return F.when(value.isin(*reader.symbols), value)
        case "string":
            return F.make_valid_utf8(value.cast("string"))
    return value.cast(reader.spark_type)


def field_default(field: AvroField) -> Column:
    """Return the field's declared default, or null if it has none."""
    return _default_literal(json.loads(field.default_json or "null"), field.type)


def is_lossless_conversion(reader: AvroType, writer: AvroType) -> bool:
    """Return whether converting the writer type to the reader type is guaranteed to be lossless."""
    reader, writer = (
        t.choices[0] if len(t.choices) == 1 else t for t in (reader, writer)
    )
    return reader == writer or (writer.kind, reader.kind) in {
        ("int", "long"),
        ("float", "double"),
    }


def _is_compatible(reader: AvroType, writer: AvroType) -> bool:
    same_type = (reader.kind, reader.size) == (writer.kind, writer.size)
    return same_type or writer.kind in _PROMOTED_FROM.get(reader.kind, ())


def _resolve_fields(record: Column, writer: AvroType, reader: AvroType) -> Column:
    values = field_values(record, writer.spark_type)
    writer_fields = {
        field.name: (value, field.type) for field, value in zip(writer.fields, values)
    }
    fields = []
    for field in reader.fields:
        if field.name in writer_fields:
            value = resolve(*writer_fields[field.name], field.type)
        else:
            value = field_default(field)
        fields.append(value.alias(field.name))
    return F.struct(*fields)


def _default_literal(value: object, avro_type: AvroType) -> Column:
    """Convert a field default to a literal. Union defaults use the first non-null branch."""
    if value is None:
        return _typed_null(avro_type)
    match avro_type.kind:
        case "union":
            branch = avro_type.choices[0]
            return _wrap_union_branch(
                _default_literal(value, branch), branch, avro_type
            )
        case "record":
            literal = F.struct(
                *(_default_literal(value.get(f.name), f.type) for f in avro_type.fields)
            )
        case "array":
            literal = F.array(
                *(_default_literal(item, avro_type.item) for item in value)
            )
        case "map":
            pairs = (
                (F.lit(key), _default_literal(item, avro_type.item))
                for key, item in value.items()
            )
            literal = F.create_map(*(part for pair in pairs for part in pair))
        case "bytes" | "fixed":
            literal = F.lit(value.encode("latin-1"))
        case _:
            literal = F.lit(value)
    return literal.cast(avro_type.spark_type)


def _wrap_union_branch(value: Column, branch: AvroType, union: AvroType) -> Column:
    if len(union.choices) == 1:
        return value
    members = (
        value if choice is branch else _typed_null(choice) for choice in union.choices
    )
    return F.when(value.isNotNull(), F.struct(*members).cast(union.spark_type))


def _typed_null(avro_type: AvroType) -> Column:
    return F.lit(None).cast(avro_type.spark_type)
