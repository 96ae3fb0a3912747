"""Row-by-row Python reference implementation of the value and message processing rules."""

import base64
import io
import json
import math
import re
import struct
from datetime import UTC, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
MALFORMED = object()


class ConversionError(Exception):
    """Raised when a value can't be converted, encoded or decoded."""


def decode_utf8(data: bytes | None) -> str | None:
    return None if data is None else data.decode("utf-8", "replace")


def parse_strict_json(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return MALFORMED


def millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // MILLISECOND


def floor_time(timestamp: datetime, period: timedelta) -> datetime:
    return timestamp - (timestamp - EPOCH) % period


def event_time(value) -> tuple[str, datetime | None]:
    if value is None:
        return "missing", None
    text = str(value) if type(value) in (int, str) else ""
    if re.fullmatch("[0-9]{13}", text):
        return "millis", EPOCH + int(text) * MILLISECOND
    if re.fullmatch("[0-9]{9,10}", text):
        return "seconds", EPOCH + timedelta(seconds=int(text))
    time_pattern = r"[ T]\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)?"
    if re.fullmatch(rf"\d{{4}}-\d\d-\d\d({time_pattern})?", text, re.ASCII):
        try:
            parsed = datetime.fromisoformat(text)
        except ValueError:
            return "invalid", None
        return (
            "text",
            EPOCH + millis(parsed.replace(tzinfo=parsed.tzinfo or UTC)) * MILLISECOND,
        )
    return "invalid", None


def to_integer(value, bits: int) -> int:
    low = -(2 ** (bits - 1))
    high = 2 ** (bits - 1) - 1
    if type(value) is int:
        return (value - low) % 2**bits + low
    if type(value) is float:
        return int(min(max(value, low), high))
    if (
        type(value) is str
        and re.fullmatch("[+-]?[0-9]+", value)
        and low <= int(value) <= high
    ):
        return int(value)
    raise ConversionError


def coerce(value, schema):
    """Coerce a JSON value to an Avro schema. Unions are returned as ``(branch index, value)``."""
    if isinstance(schema, list):
        for index, branch in enumerate(schema):
            if (
                branch != "null"
                and (converted := try_coerce(value, branch)) is not None
            ):
                return index, converted
        has_numeric_branch = any(
            branch in ("int", "long", "float", "double") for branch in schema
        )
        if "null" in schema and (
            value is None or (has_numeric_branch and type(value) is str)
        ):
            return schema.index("null"), None
        raise ConversionError
    if value is None:
        raise ConversionError
    avro_type = (
        schema if isinstance(schema, str) else schema.get("logicalType", schema["type"])
    )
    decimal_pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    match avro_type, value:
        case "string", str():
            return value
        case "string", _:
            return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        case "timestamp-millis", _ if event_time(value)[1]:
            return millis(event_time(value)[1])
        case "int" | "long", _:
            return to_integer(value, 32 if avro_type == "int" else 64)
        case "double", int() | float() if type(value) is not bool:
            return float(value)
        case "double", str() if re.fullmatch(decimal_pattern, value, re.ASCII):
            return float(value)
        case "float", _:
            double = coerce(value, "double")
            if abs(double) > 3.5e38:
                return math.copysign(math.inf, double)
            return struct.unpack("f", struct.pack("f", double))[0]
        case "boolean", bool():
            return value
        case "boolean", str():
            return value.lower() == "true"
        case "boolean", _:
            return to_integer(value, 32) != 0
        case "bytes", str():
            return value.encode()
        case "fixed", str() if len(value.encode()) == schema["size"]:
            return value.encode()
        case "enum", str() if value in schema["symbols"]:
            return value
        case "array", list():
            return [coerce(item, schema["items"]) for item in value]
        case "map", dict():
            return {key: coerce(item, schema["values"]) for key, item in value.items()}
        case "record", dict():
            return {
                f["name"]: coerce(value.get(f["name"]), f["type"])
                for f in schema["fields"]
            }
    raise ConversionError


def try_coerce(value, schema):
    try:
        return coerce(value, schema)
    except ConversionError:
        return None


def is_readable(data: bytes) -> bool:
    text = decode_utf8(data)
    printable_count = sum(char in "\t\n\r" or " " <= char <= "~" for char in text)
    return printable_count >= len(text.encode("utf-16-le")) // 2 * 85 // 100


def render_bytes(data: bytes | None) -> str | None:
    if data is None:
        return None
    return decode_utf8(data) if is_readable(data) else base64.b64encode(data).decode()


def unwrap_payload(text: str) -> tuple[str, str]:
    unpadded = text.rstrip("=")
    padding = -len(unpadded) % 4
    has_valid_padding = len(text) - len(unpadded) in (0, padding) and padding != 3
    if not (has_valid_padding and re.fullmatch("[A-Za-z0-9+/]*", unpadded)):
        return "invalid", text
    data = base64.b64decode(unpadded + "=" * padding)
    return "text" if is_readable(data) else "base64", render_bytes(data)


def extend_json_pointer(path: str, segment) -> str:
    return path + "/" + str(segment).replace("~", "~0").replace("/", "~1")


def normalize(value, wrappers: list, path: str = ""):
    """Unwrap nested byte wrappers, appending each one's path, format and text to ``wrappers``."""
    if isinstance(value, list):
        return [
            normalize(item, wrappers, extend_json_pointer(path, i))
            for i, item in enumerate(value)
        ]
    if not isinstance(value, dict):
        return value
    extra_keys = set(value) - {"bytes", "length", "byteLength", "empty"}
    if path and not extra_keys and isinstance(value.get("bytes"), str):
        wrappers.append((path, *unwrap_payload(value["bytes"])))
        return wrappers[-1][2]
    return {
        name: normalize(item, wrappers, extend_json_pointer(path, name))
        for name, item in value.items()
    }


def avro_encode(value, schema) -> bytes:
    if isinstance(schema, list):
        return avro_encode(value[0], "long") + avro_encode(value[1], schema[value[0]])
    match schema if isinstance(schema, str) else schema["type"]:
        case "null":
            return b""
        case "boolean":
            return bytes([value])
        case "int" | "long":
            zigzag = (value << 1) ^ (value >> 63)
            encoded = b""
            while zigzag > 127:
                zigzag, encoded = zigzag >> 7, encoded + bytes([zigzag & 127 | 128])
            return encoded + bytes([zigzag])
        case "float":
            return struct.pack("<f", value)
        case "double":
            return struct.pack("<d", value)
        case "string" | "bytes":
            data = value.encode() if isinstance(value, str) else value
            return avro_encode(len(data), "long") + data
        case "fixed":
            return value
        case "enum":
            return avro_encode(schema["symbols"].index(value), "long")
        case "record":
            return b"".join(
                avro_encode(value[f["name"]], f["type"]) for f in schema["fields"]
            )
        case "array":
            items = [avro_encode(item, schema["items"]) for item in value]
        case _:
            pairs = value.items()
            items = [
                avro_encode(k, "string") + avro_encode(v, schema["values"])
                for k, v in pairs
            ]
    return (avro_encode(len(items), "long") if items else b"") + b"".join(items) + b"\0"


def encode_avro_message(value, schema, schema_id: int) -> bytes:
    return b"\0" + schema_id.to_bytes(4) + avro_encode(value, schema)


def avro_decode(stream: io.BytesIO, schema):
    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(stream.getvalue()) - stream.tell():
            raise ConversionError
        return stream.read(size)

    def read_varint(low: int = -(2**63), high: int = 2**63) -> int:
        zigzag = 0
        for shift in range(0, 64, 7):
            [byte] = read_bytes(1)
            zigzag = (zigzag | (byte & 127) << shift) % 2**64
            if byte < 128 and low <= (value := (zigzag >> 1) ^ -(zigzag & 1)) < high:
                return value
            if byte < 128:
                break
        raise ConversionError

    def read_blocks(read_item) -> list:
        items = []
        while count := read_varint():
            if count < 0:
                read_varint()
            items += [read_item() for _ in range(abs(count))]
        return items

    if isinstance(schema, list):
        return avro_decode(stream, schema[read_varint(0, len(schema))])
    match schema if isinstance(schema, str) else schema["type"]:
        case "boolean":
            if (byte := read_bytes(1)[0]) > 1:
                raise ConversionError
            return bool(byte)
        case "int":
            return read_varint(-(2**31), 2**31)
        case "long":
            return read_varint()
        case "float":
            return struct.unpack("<f", read_bytes(4))[0]
        case "double":
            return struct.unpack("<d", read_bytes(8))[0]
        case "bytes":
            return read_bytes(read_varint())
        case "string":
            return decode_utf8(read_bytes(read_varint()))
        case "fixed":
            return read_bytes(schema["size"])
        case "enum":
            return schema["symbols"][read_varint(0, len(schema["symbols"]))]
        case "record":
            return {f["name"]: avro_decode(stream, f["type"]) for f in schema["fields"]}
        case "array":
            return read_blocks(lambda: avro_decode(stream, schema["items"]))
        case "map":
            entry_types = "string", schema["values"]
            return dict(
                read_blocks(
                    lambda: [
                        avro_decode(stream, avro_type) for avro_type in entry_types
                    ]
                )
            )
    return None


def to_json_value(value):
    """Convert a decoded Avro value to its JSON representation."""
    match value:
        case bytes():
            return render_bytes(value)
        case float() if not math.isfinite(value):
            return json.dumps(value)
        case list():
            return [to_json_value(item) for item in value]
        case dict():
            return {name: to_json_value(item) for name, item in value.items()}
    return value


def make_sort_key(*values) -> tuple:
    """Build a sort key that orders nulls first and NaNs last."""
    return tuple((0, 0) if v is None else (2, 0) if v != v else (1, v) for v in values)


def assign_dedup_windows(rows, get_key, get_time, get_ttl) -> list[tuple]:
    """Pair each row with the retained row that opened its deduplication window.

    ``rows`` must already be ordered. ``get_ttl`` returns the length of the window a row would open.
    """
    retained_by_key, pairs = {}, []
    for row in rows:
        last_retained = retained_by_key.get(get_key(row))
        if last_retained is None or get_time(row) >= get_time(last_retained) + get_ttl(
            last_retained
        ):
            retained_by_key[get_key(row)] = row
        pairs.append((row, retained_by_key[get_key(row)]))
    return pairs
