"""Encode typed columns as Avro in the Schema Registry wire format, using only built-in functions.

Spark's ``to_avro`` requires an optional module, so a SQL expression is generated from the schema.
Its subexpressions produce hex strings, which are converted to binary once at the end.
"""

import struct

from pyspark.sql import Column
from pyspark.sql import functions as F

from echoless.functions.avro_schema import AvroType

# IEEE 754 layouts: (exponent bits, fraction bits, ``struct`` format).
_FLOAT_LAYOUTS = {"float": (8, 23, "<f"), "double": (11, 52, "<d")}


def encode_message(record_col: str, schema: AvroType, schema_id: int) -> Column:
    """Encode ``record_col`` as a zero magic byte, the big-endian schema id and the Avro payload.

    The result is null if the record or any required value is null.
    """
    if not 0 <= schema_id < 2**32:
        raise ValueError(f"a schema id must fit in four bytes, got {schema_id}")
    return F.expr(f"unhex('00{schema_id:08x}' || {_encode(f'`{record_col}`', schema)})")


def _encode(value: str, avro_type: AvroType) -> str:
    match avro_type.kind:
        case "boolean":
            return _byte_to_hex(f"int({value})")
        case "int":
            return _encode_int(value)
        case "long":
            return _encode_long(value)
        case "float" | "double":
            return _encode_ieee754(value, *_FLOAT_LAYOUTS[avro_type.kind])
        case "string" | "bytes":
            return _encode_length_prefixed(value)
        case "fixed":
            return f"if(octet_length({value}) = {avro_type.size}, hex({value}), NULL)"
        case "enum":
            cases = (
                f"WHEN '{s}' THEN {_encode_int_literal(n)}"
                for n, s in enumerate(avro_type.symbols)
            )
            return f"CASE {value} {' '.join(cases)} END"
        case "record":
            fields = (
                _encode(f"{value}.`{field.name}`", field.type)
                for field in avro_type.fields
            )
            return f"if({value} IS NULL, NULL, concat({', '.join(fields)}))"
        case "array":
            return _block(value, _encode("item", avro_type.item))
        case "map":
            entry = f"concat({_encode_length_prefixed('item.key')}, {_encode('item.value', avro_type.item)})"
            return _block(f"map_entries({value})", entry)
        case "union":
            return _encode_union(value, avro_type)
    return "''"


def _byte_to_hex(number: str) -> str:
    return f"lpad(hex({number}), 2, '0')"


def _encode_zigzag(number: str) -> str:
    return f"((bigint({number}) << 1) ^ (bigint({number}) >> 63))"


def _encode_varint_byte(bits: str, byte_index: int | str) -> str:
    """Encode one 7-bit varint group (least significant first) with the continuation bit set."""
    return f"hex({bits} >>> 7 * {byte_index} & 127 | 128)"


def _encode_varint(bits: str, prefix_hex: str) -> str:
    n_prefix = f"int((length(bin({bits})) - 1) div 7)"
    multibyte = f"left({prefix_hex}, 2 * {n_prefix}) || {_byte_to_hex(f'{bits} >>> 7 * {n_prefix}')}"
    return f"if({bits} >>> 7 = 0, {_byte_to_hex(bits)}, {multibyte})"


def _encode_long(number: str) -> str:
    bits = _encode_zigzag(number)
    return _encode_varint(
        bits, f"concat({', '.join(_encode_varint_byte(bits, n) for n in range(9))})"
    )


def _encode_int(number: str) -> str:
    """Encode an int or length. Most take one byte; the rest use a loop to keep the plan small."""
    bits = _encode_zigzag(number)
    prefix_hex = f"array_join(transform(sequence(0, 3), n -> {_encode_varint_byte(bits, 'n')}), '')"
    return _encode_varint(bits, prefix_hex)


def _encode_int_literal(number: int) -> str:
    return f"'{2 * number:02x}'" if number < 64 else _encode_int(str(number))


def _encode_length_prefixed(data: str) -> str:
    return f"concat({_encode_int(f'octet_length({data})')}, hex({data}))"


def _block(items: str, encoded_item: str) -> str:
    """Encode all items as one count-prefixed block, followed by the empty terminator block.

    An item that encodes to null is written as "?". This is invalid hex, so the whole message
    becomes null.
    """
    joined = f"array_join(transform({items}, item -> {encoded_item}), '', '?')"
    return f"if(size({items}) = 0, '00', concat({_encode_int(f'size({items})')}, {joined}, '00'))"


def _encode_union(value: str, union: AvroType) -> str:
    cases = []
    member_indices = iter(range(len(union.choices)))
    for tag, branch in enumerate(union.branches):
        if branch.kind == "null":
            cases.append(f"WHEN {value} IS NULL THEN {_encode_int_literal(tag)}")
            continue
        member = (
            f"{value}.member{next(member_indices)}" if len(union.choices) > 1 else value
        )
        cases.append(
            f"WHEN {member} IS NOT NULL THEN {_encode_int_literal(tag)} || {_encode(member, branch)}"
        )
    return f"CASE {' '.join(cases)} END"


def _encode_ieee754(
    value: str, exponent_bits: int, fraction_bits: int, struct_format: str
) -> str:
    """Encode as little-endian IEEE 754. Scaling by powers of two is exact, so this is lossless."""
    bias = 2 ** (exponent_bits - 1) - 1
    width = struct.calcsize(struct_format)
    abs_value = f"abs(double({value}))"
    rounded_log2 = f"rint(log2({abs_value}))"
    exponent = f"greatest({rounded_log2} - int(pow(2, {rounded_log2}) > {abs_value}), {1 - bias})"
    # The significand's leading 1 carries into the exponent field, so use bias - 1 to compensate.
    significand = f"bigint({abs_value} / pow(2, {exponent}) * {2**fraction_bits})"
    magnitude = f"(bigint({exponent} + {bias - 1}) << {fraction_bits}) + {significand}"
    sign = f"bigint({value} < 0) << {exponent_bits + fraction_bits}"
    big_endian = f"lpad(hex(({magnitude}) | ({sign})), {2 * width}, '0')"
    reversed_groups = "".join(f"${n}" for n in range(width, 0, -1))
    little_endian = (
        f"regexp_replace({big_endian}, '{'(..)' * width}', '{reversed_groups}')"
    )

    special_cases = " ".join(
        f"WHEN '{literal}' THEN '{struct.pack(struct_format, float(literal)).hex()}'"
        for literal in ("0.0", "-0.0", "Infinity", "-Infinity", "NaN")
    )
    is_finite_nonzero = f"{abs_value} > 0 AND {abs_value} < double('Infinity')"
    return f"if({is_finite_nonzero}, {little_endian}, CASE string({value}) {special_cases} END)"
