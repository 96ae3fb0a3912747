"""Coerce loosely typed JSON values to the types of an Avro schema.

================  ==================================================================================
string            Any value. Non-strings become compact JSON, with numeric values preserved.
int, long         Integers wrap on overflow; other numbers are truncated and clamped. Strings must
                  contain an in-range integer with an optional sign.
timestamp-millis  Any format supported by ``parse_event_millis``.
float, double     Numbers, and strings containing a decimal number.
boolean           Booleans. A string is true if it equals "true" (case-insensitive); a number is
                  true if it is nonzero when converted to int.
bytes, fixed      Strings, encoded as UTF-8. For fixed, the byte length must match the schema.
enum              One of the declared symbols.
array, map        Every item must be valid.
record            Every field must be valid. Unknown fields are dropped; defaults are not applied.
union             The first branch that accepts the value.
================  ==================================================================================
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from echoless.functions.avro_schema import AvroType
from echoless.functions.json_values import (
    OVERFLOWED_NUMBERS,
    JsonValue,
    let,
    member,
    parse_members,
    transform_elements,
    transform_entries,
)
from echoless.functions.times import parse_event_millis

_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_NUMERIC_KINDS = {"int", "long", "float", "double"}
_INTEGER_TYPES = {32: "int", 64: "bigint"}


def convert(value: JsonValue, target: AvroType) -> Column:
    """Convert a value to ``target.spark_type``, returning null if missing, null or invalid."""
    match target.kind:
        case "string":
            return value.exact_text()
        case "long" if target.logical == "timestamp-millis":
            return parse_event_millis(value.text)
        case "int":
            return _to_integer(value, 32)
        case "long":
            return _to_integer(value, 64)
        case "double":
            return _to_double(value)
        case "float":
            return _to_double(value).cast("float")
        case "boolean":
            return _to_boolean(value)
        case "bytes":
            return F.when(value.is_string(), value.text.cast("binary"))
        case "fixed":
            size_matches = F.octet_length(value.text) == target.size
            return F.when(size_matches & value.is_string(), value.text.cast("binary"))
        case "enum":
            return F.when(value.text.isin(*target.symbols), value.text)
        case "array":
            return _when_container(
                value, "[", _to_array(_container_json(value, target), target.item)
            )
        case "map":
            return _when_container(
                value, "{", _to_map(_container_json(value, target), target.item)
            )
        case "record":
            return _when_container(
                value, "{", _to_record(_container_json(value, target), target)
            )
        case "union":
            return _to_union(value, target)
    return F.lit(None).cast(target.spark_type)


def fits(converted: Column, value: JsonValue, target: AvroType) -> Column:
    """Return whether ``converted``, the result of ``convert(value, target)``, is valid to store.

    Null is valid if the type is nullable and the input is missing. Nullable numeric types also
    accept non-numeric strings as null. Values of an incompatible JSON type are always invalid.
    """
    if target.kind == "null":
        return F.lit(True)
    is_valid = converted.isNotNull()
    if target.nullable:
        is_valid |= value.text.isNull()
        if any(choice.kind in _NUMERIC_KINDS for choice in target.choices):
            is_valid |= value.is_string()
    return is_valid


def _to_integer(value: JsonValue, bits: int) -> Column:
    sql_type = _INTEGER_TYPES[bits]
    is_integer = value.text.rlike(_INTEGER)
    number = _parse_number(value.text)
    limit = F.when(number > 0, 2 ** (bits - 1) - 1).when(number < 0, -(2 ** (bits - 1)))
    truncated = F.coalesce(number.try_cast(sql_type), limit)
    narrowed = F.when(is_integer, _wrap_integer_overflow(value.text, bits)).otherwise(
        truncated
    )
    return F.coalesce(
        F.when(is_integer, value.text.try_cast(sql_type)),
        F.when(~value.is_string(), narrowed),
    )


def _wrap_integer_overflow(integer_text: Column, bits: int) -> Column:
    """Wrap a decimal integer of any length to a two's-complement integer of the given bit width.

    Since ``10**bits`` is a multiple of ``2**bits``, only the last ``bits`` digits matter. They are
    reduced 16 at a time to stay within Spark's 38-digit decimal precision.
    """
    digits = F.substring(F.translate(integer_text, "-", ""), -bits, bits)
    padded = F.lpad(digits, bits, "0")
    modulus = F.expr(f"{2**bits}BD")
    half_range = F.expr(f"{2 ** (bits - 1)}BD")
    chunks = (
        F.substring(padded, n + 1, 16).try_cast("decimal(16,0)")
        for n in range(0, bits, 16)
    )
    low_bits = reduce(lambda acc, chunk: F.pmod(acc * 10**16 + chunk, modulus), chunks)
    signed = low_bits * F.when(integer_text.startswith("-"), -1).otherwise(1)
    return (F.pmod(signed + half_range, modulus) - half_range).cast(
        _INTEGER_TYPES[bits]
    )


def _parse_number(text: Column) -> Column:
    return F.btrim(text, F.lit('"')).try_cast("double")


def _to_double(value: JsonValue) -> Column:
    overflowed = value.text.isin(*OVERFLOWED_NUMBERS) & ~value.is_string()
    return F.when(value.text.rlike(_DECIMAL) | overflowed, _parse_number(value.text))


def _to_boolean(value: JsonValue) -> Column:
    return (
        F.when(value.text.rlike(r"(?i)\Atrue\z"), True)
        .when((value.text == "false") | value.is_string(), False)
        .otherwise(_to_integer(value, 32) != 0)
    )


def _container_json(value: JsonValue, container_type: AvroType) -> Column:
    """Return a container's JSON text. Exact numbers are needed only if they may become strings."""

    def contains_string(avro_type: AvroType) -> bool:
        nested = (
            avro_type.item,
            *avro_type.branches,
            *(field.type for field in avro_type.fields),
        )
        return avro_type.kind == "string" or any(
            contains_string(t) for t in nested if t
        )

    return value.exact_text() if contains_string(container_type) else value.text


def _when_container(value: JsonValue, open_bracket: str, converted: Column) -> Column:
    return F.when(value.text.startswith(open_bracket) & ~value.is_string(), converted)


def _make_checked_converter(target: AvroType) -> Callable[[JsonValue], Column]:
    """Build an item converter that returns a struct of ``value`` and a ``fits`` validity flag."""

    def convert_and_validate(item: JsonValue) -> Column:
        return let(
            convert(item, target),
            lambda value: F.struct(
                value.alias("value"), fits(value, item, target).alias("fits")
            ),
        )

    return convert_and_validate


def _to_array(json_text: Column, item_type: AvroType) -> Column:
    return let(
        transform_elements(json_text, _make_checked_converter(item_type)),
        lambda items: F.when(~F.array_contains(items["fits"], False), items["value"]),
    )


def _to_map(json_text: Column, value_type: AvroType) -> Column:
    def build_map(entries: Column) -> Column:
        items = entries["value"]
        all_valid = ~F.array_contains(items["fits"], False)
        return F.when(all_valid, F.map_from_arrays(entries["key"], items["value"]))

    return let(
        transform_entries(json_text, _make_checked_converter(value_type)), build_map
    )


def _to_record(json_text: Column, target: AvroType) -> Column:
    def build_record(members: Column) -> Column:
        fields = [
            (field, member(json_text, members, field.name)) for field in target.fields
        ]

        def null_if_invalid(record: Column) -> Column:
            checks = (
                fits(record[field.name], value, field.type) for field, value in fields
            )
            return F.when(reduce(and_, checks), record)

        converted = (
            convert(value, field.type).alias(field.name) for field, value in fields
        )
        return let(F.struct(*converted), null_if_invalid)

    return let(parse_members(json_text, target.field_names), build_record)


def _to_union(value: JsonValue, target: AvroType) -> Column:
    candidates = [convert(value, choice) for choice in target.choices]
    if len(candidates) == 1:
        return candidates[0]
    names = target.spark_type.fieldNames()

    def select_first_match(converted: Column) -> Column:
        members, unmatched = [], F.lit(True)
        for name in names:
            members.append(F.when(unmatched, converted[name]).alias(name))
            unmatched &= converted[name].isNull()
        return F.when(~unmatched, F.struct(*members))

    return let(
        F.struct(*(c.alias(name) for c, name in zip(candidates, names))),
        select_first_match,
    )
