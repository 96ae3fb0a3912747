"""Strict JSON parsing with loosely typed members.

Members are parsed as strings with ``from_json``: a JSON string yields its content, any other value
yields its compact JSON, and duplicate keys resolve to the last value. That text is enough for
almost every conversion. The enclosing JSON is parsed again only when ``42`` must be distinguished
from ``"42"``, and only for the affected rows.
"""

import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

# ``from_json`` stops after the first value and ignores trailing content. To detect it, the text is
# parsed as the first element of an array that must end with a sentinel object. The sentinel is
# generated randomly per process so that a message cannot forge it.
_SENTINEL = secrets.token_hex(16)
_END_KEY = "echoless:end"
_ENVELOPE_PREFIX = '{"echoless:values":['
_ENVELOPE_SUFFIX = f',{{"{_END_KEY}":"{_SENTINEL}"}}]}}'
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "echoless:error",
}

# How ``from_json`` represents numbers that overflow a double.
OVERFLOWED_NUMBERS = ('"Infinity"', '"-Infinity"')
_MAY_BE_UNQUOTED = r'\A(?:[-0-9\[{]|(?:true|false|"-?Infinity")\z)'

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
# _INEXACT matches a number whose fraction or exponent may not fit in a double. _UP_TO_INEXACT
# captures everything before the next such number, then the number itself.
_INEXACT = r"-?(?=\d++[.eE])(?:[.\d]{16}|[.\d]++[eE][+-]?\d{3})"
_NUMBER = r"[-\d][-+.\deE]*+"
_UP_TO_INEXACT = rf'\G((?:{_STRING}|[^-"\d]++|(?!{_INEXACT}){_NUMBER})*+)({_NUMBER})'
_MAY_BE_ROUNDED = r'(?s)\A[-0-9\[{"].*?(?:\.|Infinity)'

# The nesting depth at which the parser rejects input, accounting for the envelope.
_NESTING_DEPTH_LIMIT = 999


@dataclass(frozen=True)
class JsonValue:
    """A JSON value as ``text`` (null if missing or JSON null), with a lazy string type check.

    Fractional numbers in ``text`` are rounded to doubles. ``exact_text`` preserves full precision.
    """

    text: Column
    is_string: Callable[[], Column]
    exact_text: Callable[[], Column]


def parse_document(text: Column, names: Sequence[str]) -> Column:
    """Parse RFC 8259 text, extracting the named members if it is an object.

    Store the result in a column, and read it with ``document_members`` and ``is_null_document``.
    """
    return _parse_with_envelope(text, _string_struct_type([*names, _END_KEY]))


def document_members(document: Column) -> Column:
    """Return the extracted members as a struct of strings, or null if not a JSON object."""
    return F.when(_is_complete(document), F.get(document["echoless:values"], 0))


def is_null_document(document: Column) -> Column:
    return _is_complete(document) & F.get(document["echoless:values"], 0).isNull()


def is_json(text: Column) -> Column:
    """Return whether the text is strictly valid JSON of any type."""
    document = _parse_with_envelope(text, StringType())
    values = document["echoless:values"]
    is_complete = (F.size(values) == 2) & F.get(values, 1).contains(_SENTINEL)
    return document["echoless:error"].isNull() & is_complete.eqNullSafe(True)


def exceeds_parser_limits(text: Column) -> Column:
    """Return whether text rejected by ``is_json`` failed because of a parser limit.

    The parser rejects numbers over 1,000 digits, keys over 50,000 characters, and nesting of 999
    levels or more. Numbers and strings are truncated and the text is validated again. Text that is
    nested too deeply is only checked for balanced brackets.
    """
    truncated = F.regexp_replace(
        F.regexp_replace(text, _STRING, '""'), r"(\d\d)\d++", "$1"
    )

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc["depth"] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.struct(
            depth.alias("depth"), F.greatest(depth, acc["most"]).alias("most")
        )

    too_deep = F.aggregate(
        F.regexp_extract_all(truncated, F.lit(r"[\[\]{}]"), 0),
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("most")),
        track_depth,
        lambda acc: (acc["depth"] == 0) & (acc["most"] >= _NESTING_DEPTH_LIMIT),
    )
    return F.when(
        F.octet_length(text) > 1_000, is_json(truncated) | too_deep
    ).otherwise(False)


def parse_members(source: Column, names: Sequence[str]) -> Column:
    """Parse the named members of an already validated JSON object into a struct of strings."""
    return F.from_json(source, _string_struct_type(names))


def member(source: Column, members: Column, name: str) -> JsonValue:
    """Return the member ``name`` of the object ``source``, given its parsed ``members``."""
    text = members[name]

    def is_string() -> Column:
        quoted_prefix = F.concat(F.lit('"'), F.substring(text, 1, 1))
        may_be_quoted = source.contains(quoted_prefix) | source.contains("\\u00")
        is_quoted = _is_marked(
            parse_members(_mark_strings(source), [f" {name}"])[f" {name}"]
        )
        quote_check = F.when(may_be_quoted, is_quoted).otherwise(False)
        return F.when(text.rlike(_MAY_BE_UNQUOTED), quote_check).otherwise(
            text.isNotNull()
        )

    def exact_text() -> Column:
        literal = _unescape_numbers(
            parse_members(_escape_inexact_numbers(source), [name])[name]
        )
        return F.when(text.rlike(_MAY_BE_ROUNDED), literal).otherwise(text)

    return JsonValue(text, is_string, exact_text)


def transform_elements(
    source: Column, convert: Callable[[JsonValue], Column]
) -> Column:
    """Apply ``convert`` to each element of a JSON array."""
    elements = F.from_json(_escape_inexact_numbers(source), "array<string>")
    return _convert_each(
        elements, F.from_json(_mark_strings(source), "array<string>"), convert
    )


def transform_entries(source: Column, convert: Callable[[JsonValue], Column]) -> Column:
    """Return a JSON object's ``(key, value)`` entries, with ``convert`` applied to each value."""

    def build_entries(members: Column) -> Column:
        values = _convert_each(F.map_values(members), _marked_values(source), convert)
        return _deduplicate_entries(F.map_keys(members), values)

    return let(
        F.from_json(_escape_inexact_numbers(source), "map<string,string>"),
        build_entries,
    )


def member_types(source: Column) -> Column:
    """Return ``(key, value)`` entries mapping each key of a JSON object to its JSON type name."""

    def infer_json_type(marked: Column) -> Column:
        return (
            F.when(_is_marked(marked), "string")
            .when(marked.isNull(), "null")
            .when(marked.startswith("{"), "object")
            .when(marked.startswith("["), "array")
            .when(marked.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    types = F.transform(_marked_values(source), infer_json_type)
    return let(
        F.json_object_keys(source), lambda keys: _deduplicate_entries(keys, types)
    )


def json_string(text: Column) -> Column:
    """Encode the text as a JSON string, including the quotes."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def pointer_token(name: Column) -> Column:
    """Escape a member name as a JSON Pointer reference token (RFC 6901)."""
    return F.replace(F.replace(name, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once regardless of how often ``body`` uses it, even inside a lambda."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def _string_struct_type(names: Sequence[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in dict.fromkeys(names)]
    )


def _parse_with_envelope(text: Column, value_type: DataType) -> Column:
    schema = StructType().add("echoless:values", ArrayType(value_type))
    schema.add("echoless:error", StringType())
    return F.from_json(
        F.concat(F.lit(_ENVELOPE_PREFIX), text, F.lit(_ENVELOPE_SUFFIX)),
        schema,
        _STRICT_OPTIONS,
    )


def _is_complete(document: Column) -> Column:
    values = document["echoless:values"]
    ends_with_sentinel = F.get(values, 1)[_END_KEY].eqNullSafe(_SENTINEL) & (
        F.size(values) == 2
    )
    return document["echoless:error"].isNull() & ends_with_sentinel


def _mark_strings(source: Column) -> Column:
    """Prefix every JSON string and key with a space to distinguish strings from other types.

    A space is inserted after every quote; after a closing quote it is insignificant whitespace.
    """
    return F.replace(source, F.lit('"'), F.lit('" '))


def _marked_values(source: Column) -> Column:
    return F.map_values(F.from_json(_mark_strings(source), "map<string,string>"))


def _is_marked(text: Column) -> Column:
    return text.startswith(" ")


def _escape_inexact_numbers(source: Column) -> Column:
    """Wrap numbers that could lose precision during parsing in sentinel-delimited strings."""
    return F.regexp_replace(source, _UP_TO_INEXACT, f'$1"<{_SENTINEL}>$2<{_SENTINEL}>"')


def _unescape_numbers(text: Column) -> Column:
    return F.regexp_replace(text, f'"?<{_SENTINEL}>"?', "")


def _convert_each(
    escaped: Column, marked: Column, convert: Callable[[JsonValue], Column]
) -> Column:
    def convert_value(text: Column, marked_text: Column) -> Column:
        return convert(JsonValue(text, lambda: _is_marked(marked_text), lambda: text))

    return F.zip_with(F.transform(escaped, _unescape_numbers), marked, convert_value)


def _deduplicate_entries(keys: Column, values: Column) -> Column:
    entries = F.arrays_zip(keys.alias("key"), values.alias("value"))
    count = F.size(keys)
    last_per_key = F.filter(
        entries,
        lambda entry, i: F.array_position(F.reverse(keys), entry["key"]) == count - i,
    )
    return F.when(F.size(F.array_distinct(keys)) == count, entries).otherwise(
        last_per_key
    )
