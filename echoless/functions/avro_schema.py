"""Parse Avro schemas and map them to Spark types."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Parquet has no null-only type, so Avro's null is mapped to a boolean column.
_SCALAR_TYPES = {
    "null": BooleanType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
}


class SchemaError(ValueError):
    """Raised when a schema is not a valid Avro record or can't be mapped to a Spark type."""


@dataclass(frozen=True)
class AvroField:
    name: str
    type: AvroType
    default_json: str | None = None

    @property
    def column_name(self) -> str:
        """The field name in snake_case, e.g. ``auth_id`` for ``authId``."""
        return re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", self.name).lower()


@dataclass(frozen=True)
class AvroType:
    """A node in an Avro schema. ``kind`` determines which other attributes apply."""

    kind: str
    fields: tuple[AvroField, ...] = ()
    item: AvroType | None = None
    branches: tuple[AvroType, ...] = ()
    symbols: tuple[str, ...] = ()
    size: int = 0
    logical: str | None = None

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def choices(self) -> list[AvroType]:
        """The non-null branches of a union."""
        return [branch for branch in self.branches if branch.kind != "null"]

    @property
    def nullable(self) -> bool:
        return self.kind == "null" or len(self.choices) < len(self.branches)

    @property
    def spark_type(self) -> DataType:
        """The equivalent Spark type. Logical types map to their underlying type. A union of several
        non-null types maps to a struct of ``member0``, ``member1``, etc., with one field set.
        """
        match self.kind:
            case "record":
                return StructType(
                    [StructField(f.name, f.type.spark_type) for f in self.fields]
                )
            case "array":
                return ArrayType(self.item.spark_type)
            case "map":
                return MapType(StringType(), self.item.spark_type)
            case "enum":
                return StringType()
            case "fixed":
                return BinaryType()
            case "union" if len(self.choices) == 1:
                return self.choices[0].spark_type
            case "union":
                return StructType(
                    [
                        StructField(
                            f"member{n}", choice.spark_type, metadata={"branch": True}
                        )
                        for n, choice in enumerate(self.choices)
                    ]
                )
        return _SCALAR_TYPES[self.kind]


def parse_schema(schema_json: str) -> AvroType:
    """Parse an Avro record schema from JSON. Recursive types are rejected."""
    try:
        schema = _resolve(json.loads(schema_json), {}, "")
    except (ValueError, KeyError, TypeError, AttributeError) as error:
        raise SchemaError(f"unusable Avro schema: {error!r}") from error
    if schema.kind != "record":
        raise SchemaError(f"a message schema must be a record, not {schema.kind}")
    return schema


def _resolve(
    node: str | list | dict, named_types: dict[str, AvroType], namespace: str
) -> AvroType:
    if isinstance(node, str):
        if node in _SCALAR_TYPES:
            return AvroType(node)
        return named_types.get(f"{namespace}.{node}") or named_types[node]
    if isinstance(node, list):
        union = AvroType(
            "union", branches=tuple(_resolve(b, named_types, namespace) for b in node)
        )
        if not union.choices:
            raise ValueError("a union needs a branch other than null")
        return union
    kind = node["type"]
    if kind in ("record", "enum", "fixed"):
        return _define(node, named_types, namespace)
    if kind in ("array", "map"):
        item = _resolve(
            node["items" if kind == "array" else "values"], named_types, namespace
        )
        if _takes_no_bytes(item):
            raise ValueError(f"the items of this {kind} can hold nothing")
        return AvroType(kind, item=item)
    if isinstance(kind, str) and kind in _SCALAR_TYPES:
        return AvroType(kind, logical=node.get("logicalType"))
    return _resolve(kind, named_types, namespace)


def _define(node: dict, named_types: dict[str, AvroType], namespace: str) -> AvroType:
    prefix, _, name = node["name"].rpartition(".")
    namespace = prefix or node.get("namespace", namespace)
    if node["type"] == "enum":
        avro_type = AvroType("enum", symbols=_checked_names(node["symbols"]))
    elif node["type"] == "fixed":
        avro_type = AvroType("fixed", size=int(node["size"]))
    else:
        _checked_names([field["name"] for field in node["fields"]])
        fields = (
            AvroField(
                field["name"],
                _resolve(field["type"], named_types, namespace),
                json.dumps(field["default"]) if "default" in field else None,
            )
            for field in node["fields"]
        )
        avro_type = AvroType("record", fields=tuple(fields))
    named_types[f"{namespace}.{name}" if namespace else name] = avro_type
    return avro_type


def _checked_names(names: list[str]) -> tuple[str, ...]:
    """Require unique, valid Avro names, since they are interpolated into generated SQL."""
    valid_names = {
        name for name in names if re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", name)
    }
    if not names or len(valid_names) < len(names):
        raise ValueError(f"expected one or more distinct Avro names, got {names}")
    return tuple(names)


def _takes_no_bytes(avro_type: AvroType) -> bool:
    """Return whether the type encodes to zero bytes.

    These types are rejected as array or map items because a few corrupt bytes could declare
    billions of them.
    """
    if avro_type.kind == "record":
        return all(_takes_no_bytes(field.type) for field in avro_type.fields)
    return avro_type.kind == "null" or (
        avro_type.kind == "fixed" and avro_type.size == 0
    )
