"""Serialize typed columns to JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StructType,
)

from echoless.functions.binary import render_binary
from echoless.functions.json_values import json_string
from echoless.functions.structs import field_values

_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "timeZone": "UTC",
}


def to_json_text(value: Column, data_type: DataType) -> Column:
    """Serialize the value to JSON, returning null for null input.

    Null fields are kept, binary values are rendered as readable text, and timestamps are in UTC.
    Map keys and non-finite numbers become strings. An Avro union is written as its non-null branch.
    """
    if not _contains_union(data_type):
        safe_value = _to_json_safe(value, data_type)
        if isinstance(data_type, AtomicType):
            text = F.btrim(F.to_json(F.array(safe_value), _OPTIONS), F.lit("[]"))
            return F.when(value.isNotNull(), text)
        return F.to_json(safe_value, _OPTIONS)

    # ``to_json`` can't write a value whose type varies, so build a union's containers manually.
    def serialize(
        item: Column, item_type: DataType, name: Column | None = None
    ) -> Column:
        text = F.coalesce(to_json_text(item, item_type), F.lit("null"))
        return text if name is None else F.concat_ws(":", json_string(name), text)

    match data_type:
        case ArrayType(elementType=item_type):
            template = "[%s]"
            items = F.transform(value, lambda item: serialize(item, item_type))
        case MapType(valueType=item_type):
            entries = F.transform_values(
                value, lambda key, item: serialize(item, item_type, key)
            )
            template, items = "{%s}", F.map_values(entries)
        case _ if _is_union(data_type):
            return F.coalesce(
                *(to_json_text(value[f.name], f.dataType) for f in data_type)
            )
        case _:
            fields = zip(data_type, field_values(value, data_type))
            members = (serialize(item, f.dataType, F.lit(f.name)) for f, item in fields)
            template, items = "{%s}", F.array(*members)
    return F.when(
        value.isNotNull(), F.format_string(template, F.array_join(items, ","))
    )


def _to_json_safe(value: Column, data_type: DataType) -> Column:
    match data_type:
        case BinaryType():
            return render_binary(value)
        case ArrayType():
            return F.transform(
                value, lambda item: _to_json_safe(item, data_type.elementType)
            )
        case MapType():
            rekeyed = F.transform_keys(
                value,
                lambda key, _: _to_json_safe(key, data_type.keyType).cast("string"),
            )
            return F.transform_values(
                rekeyed, lambda _, item: _to_json_safe(item, data_type.valueType)
            )
        case StructType():
            fields = zip(data_type, field_values(value, data_type))
            safe_fields = (
                _to_json_safe(item, f.dataType).alias(f.name) for f, item in fields
            )
            return F.when(value.isNotNull(), F.struct(*safe_fields))
    return value


def _is_union(schema: StructType) -> bool:
    return any(field.metadata.get("branch") for field in schema)


def _contains_union(data_type: DataType) -> bool:
    match data_type:
        case ArrayType(elementType=item_type) | MapType(valueType=item_type):
            return _contains_union(item_type)
        case StructType():
            return _is_union(data_type) or any(
                _contains_union(f.dataType) for f in data_type
            )
    return False
