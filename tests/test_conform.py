import json
from decimal import Decimal
from functools import partial

import pytest

from echoless.functions.avro_schema import parse_schema
from echoless.operators.conform import conform_messages
from echoless.operators.publish import encode_conformed
from tests.support import rules
from tests.support.odd_capture import LARGE_NUMBERS, COERCION_INPUTS, record
from tests.support.rows import column, collect_tuples, values

CONVERSION_FAILED = object()

# Each case pairs an Avro type with a mapping from JSON literal to expected coerced value.
COERCION_CASES = [
    (
        "int",
        {
            "42.9": 42,
            '"+42"': 42,
            "4294967297": 1,
            "1e20": 2**31 - 1,
            '" 42 "': CONVERSION_FAILED,
        },
    ),
    (
        "long",
        {
            '"1725703200000"': 1725703200000,
            '"2024-09-07 10:00:00.000"': CONVERSION_FAILED,
        },
    ),
    ("double", {'"19.99"': 19.99, "5": 5.0, "true": CONVERSION_FAILED}),
    (
        "boolean",
        {'"TRUE"': True, "2": True, '"yes"': False, '"1"': False, "0.5": False},
    ),
    ("string", {"411111": "411111", "true": "true", "null": CONVERSION_FAILED}),
    ("bytes", {'"hi"': b"hi", "7": CONVERSION_FAILED}),
    ("null", {"7": None}),
    (record("R", a="int"), {'{"a":"1","b":2}': {"a": 1}, '{"A":1}': CONVERSION_FAILED}),
    (["null", "int"], {'"abc"': None, "null": None, "true": CONVERSION_FAILED}),
]

NUMERIC_TYPES = ["int", "long", "float", "double", "boolean"]
NON_NUMERIC_TYPES = [
    "string",
    "bytes",
    {"type": "fixed", "name": "Pair", "size": 2},
    {"type": "enum", "name": "Channel", "symbols": ["APP", "WEB"]},
    {"type": "array", "items": ["int", "null"]},
    {"type": "map", "values": "long"},
    record("Inner", a="double", b=["null", "string"]),
    ["long", "boolean", {"type": "array", "items": "string"}, "null"],
]


def conform_texts(spark, avro_type, texts):
    schema = parse_schema(json.dumps(record("Outer", x=avro_type)))
    return (
        conform_messages(values(spark, [f'{{"x":{text}}}' for text in texts]), schema),
        schema,
    )


@pytest.mark.parametrize(
    ("kind", "cases"), COERCION_CASES, ids=lambda case: str(case)[:20]
)
def test_coercion_returns_expected_values(spark, kind, cases):
    conformed_df, _ = conform_texts(spark, kind, cases)
    results = collect_tuples(
        conformed_df.orderBy("msg_offset").select("record.x", "reason")
    )
    assert [
        CONVERSION_FAILED if reason else value for value, reason in results
    ] == list(cases.values())


@pytest.mark.parametrize(
    "kind", NUMERIC_TYPES + NON_NUMERIC_TYPES, ids=lambda kind: str(kind)[:20]
)
def test_coercion_matches_python_reference(spark, kind):
    texts = COERCION_INPUTS + (LARGE_NUMBERS if kind in NUMERIC_TYPES else [])
    conformed_df, schema = conform_texts(spark, kind, texts)
    encoded = column(encode_conformed(conformed_df, schema, 1), "avro")
    for text, message in zip(texts, encoded, strict=True):
        value = rules.try_coerce(json.loads(text), kind)
        assert message == (
            None if value is None else rules.encode_avro_message(value, kind, 1)
        ), text


def test_string_coercion_preserves_numeric_precision(spark):
    numbers = [
        *LARGE_NUMBERS,
        "12345678901234567890.5",
        "-0.10000000000000000001",
        "1.50",
    ]
    texts = [*numbers, f'{{"a\\"1e999":[{",".join(numbers)},"1e999",true]}}']
    nested_schema = record(
        "Inner", one="string", many={"type": "array", "items": "string"}
    )
    flat_df, _ = conform_texts(spark, "string", texts)
    nested_df, _ = conform_texts(
        spark, nested_schema, [f'{{"one":{t},"many":[{t}]}}' for t in texts]
    )
    parse_json = partial(json.loads, parse_float=Decimal)
    for text, flat, nested in zip(
        texts, column(flat_df, "record.x"), column(nested_df, "record.x")
    ):
        assert (
            parse_json(flat)
            == parse_json(nested["one"])
            == parse_json(nested["many"][0])
            == parse_json(text)
        )


def test_reports_first_invalid_field_and_coerces_remaining_fields(spark):
    schema = parse_schema(json.dumps(record("R", a="int", b="int", c="int")))
    payloads = ['{"c":3,"b":"x"}', '{"a":1,"b":"x"}', "[]", None]
    conformed_df = conform_messages(values(spark, payloads), schema).orderBy(
        "msg_offset"
    )
    assert collect_tuples(conformed_df.select("record.c", "bad_field", "reason")) == [
        (3, "a", "missing_field"),
        (None, "b", "bad_value"),
        (None, None, "not_object"),
        (None, None, None),
    ]
