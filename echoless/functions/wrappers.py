"""Byte wrappers: objects such as ``{"bytes": "aGk=", "length": 2}`` that stand for binary data.

They occur at any depth, and column expressions can't recurse, so a Python function finds them.
It sees only the payloads that may hold one. Decoding and rendering stay column expressions.
"""

import json
from json.encoder import encode_basestring_ascii

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from echoless.functions.binary import render_binary, try_unbase64
from echoless.functions.json_values import json_string, let

# A wrapper must have a string "bytes" member and no members outside this set.
WRAPPER_MEMBERS = frozenset({"bytes", "length", "byteLength", "empty"})

_SPLIT_SCHEMA = (
    "wrappers array<struct<before: string, path: string, data: string>>, rest string"
)


def split_at_wrappers(payload: Column) -> Column:
    """Split a JSON object at the wrappers below its top level, or return null if there are none.

    Each entry in ``wrappers`` has its JSON Pointer as ``path``, its "bytes" member as ``data``, and
    the JSON text since the previous wrapper as ``before``. ``rest`` holds the remaining text.
    """

    @F.arrow_udf(_SPLIT_SCHEMA)
    def find_wrappers(payloads: pa.Array) -> pa.Array:
        wrapper_type = pa.struct(
            {"before": pa.string(), "path": pa.string(), "data": pa.string()}
        )
        splits = [text and _split_payload(text) for text in payloads.to_pylist()]
        return pa.array(
            splits, pa.struct({"wrappers": pa.list_(wrapper_type), "rest": pa.string()})
        )

    # The letters of "bytes" may also be written as Unicode escapes (\u0062 to \u0079).
    has_escapes = payload.contains("\\u006") | payload.contains("\\u007")
    return find_wrappers(F.when(payload.contains('"bytes"') | has_escapes, payload))


def render_unwrapped_json(split: Column) -> Column:
    """Reassemble JSON from a ``split_at_wrappers`` result, replacing each wrapper with a string.

    The string is the decoded data rendered as readable text. Invalid base64 is left unchanged.
    """

    def render_segment(wrapper: Column) -> Column:
        rendered = F.coalesce(
            let(try_unbase64(wrapper["data"]), render_binary), wrapper["data"]
        )
        return F.concat(wrapper["before"], json_string(rendered))

    return F.concat(
        F.array_join(F.transform(split["wrappers"], render_segment), ""), split["rest"]
    )


def _split_payload(payload: str) -> tuple[list[tuple], str] | None:
    """Split a single payload at its wrappers.

    Numbers are parsed as bytes to preserve every digit and distinguish them from strings.
    """
    try:
        root = json.loads(payload, parse_int=str.encode, parse_float=str.encode)
    except ValueError:
        return None
    if not isinstance(root, dict):
        return None
    wrappers, parts = [], ["{"]
    stack = [("", enumerate(root.items()), "}")]
    while stack:
        path, children, closing_bracket = stack[-1]
        for index, (key, value) in children:
            if index:
                parts.append(",")
            if closing_bracket == "}":
                parts.append(encode_basestring_ascii(key) + ":")
            if not isinstance(value, (dict, list)):
                parts.append(
                    value.decode() if isinstance(value, bytes) else json.dumps(value)
                )
                continue
            child_path = f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}"
            if isinstance(value, list):
                parts.append("[")
                stack.append((child_path, enumerate(enumerate(value)), "]"))
            elif (
                isinstance(value.get("bytes"), str) and value.keys() <= WRAPPER_MEMBERS
            ):
                wrappers.append(
                    (
                        "".join(parts),
                        _encode_utf8(child_path),
                        _encode_utf8(value["bytes"]),
                    )
                )
                parts.clear()
            else:
                parts.append("{")
                stack.append((child_path, enumerate(value.items()), "}"))
            break
        else:
            parts.append(closing_bracket)
            stack.pop()
    return (wrappers, "".join(parts)) if wrappers else None


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing unpaired surrogates from JSON escapes with "?" as Spark does."""
    return text.encode("utf-8", "replace")
