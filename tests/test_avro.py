"""Tests for Avro encoding and decoding. All authorizations and corrupted bytes are synthetic."""

import io
import json
import math
import random
import struct

import pyarrow as pa
import pytest

from echoless.functions.avro_encoding import encode_message
from echoless.functions.avro_schema import SchemaError, parse_schema
from echoless.model import AUTHORIZATION, REGISTRY_SCHEMA
from echoless.operators.avro import align_versions, decode_avro, ingest_avro
from echoless.operators.conform import conform_messages
from echoless.operators.publish import encode_conformed
from echoless.sources.registry import (
    RegisteredSchema,
    Registry,
    find_schema,
    load_referenced_schemas,
)
from tests.support import rules
from tests.support.odd_capture import record
from tests.support.rows import column, values_equal, values

POINT_SCHEMA = record(
    "Point", x="float", tags={"type": "map", "values": ["null", "string"]}
)
ALL_TYPES_SCHEMA = record(
    "Everything",
    flag="boolean",
    small="int",
    large="long",
    ratio="double",
    text="string",
    data="bytes",
    code={"type": "fixed", "name": "Code", "size": 2},
    level={"type": "enum", "name": "Level", "symbols": [f"L{n}" for n in range(70)]},
    grid={"type": "array", "items": {"type": "array", "items": "long"}},
    either=["int", "null", POINT_SCHEMA, "string"],
)
SAMPLES = [
    dict(
        flag=n % 2 == 0,
        small=[0, -1, 63, 64, -(2**31), 2**31 - 1][n % 6],
        large=(-1) ** n * (2**n - 1),
        ratio=n / 7,
        text="é" * n * 3,
        data="x" * (n * 150),
        code="ab",
        level=f"L{69 - n}",
        grid=[list(range(n + 5)), []][: n % 3],
        either=[n, None, {"x": 0.5, "tags": {"a": None, "": "b"}}, "text"][n % 4],
    )
    for n in range(64)
]


def build_registry(*schemas) -> Registry:
    parsed = (parse_schema(json.dumps(schema)) for schema in schemas)
    return Registry(
        tuple(RegisteredSchema(n, "s", n, s) for n, s in enumerate(parsed, 1))
    )


def encode(spark, payloads, schema, schema_id=1):
    conformed_df = conform_messages(values(spark, map(json.dumps, payloads)), schema)
    return column(encode_conformed(conformed_df, schema, schema_id), "avro")


def decode(spark, payloads, *schemas):
    registry = build_registry(*schemas)
    return decode_avro(values(spark, payloads), registry, registry.entries[-1].schema)


def test_authorization_encoding_matches_avro_library(spark):
    fields = (
        "TX1",
        "DC1",
        "2024-09-07 10:00:00.000",
        19.99,
        "USD",
        "M1",
        "US",
        "OK",
        42,
        "4",
        "APP",
    )
    [value] = encode(
        spark, [dict(zip(AUTHORIZATION.field_names, fields))], AUTHORIZATION, 258
    )
    assert value == bytes.fromhex(
        "00 00000102 06545831 06444331 80f4e8beb964 3d0ad7a370fd3340 06555344 044d31 045553 044f4b"
        "54 0234 02 06415050"
    )


def test_all_types_round_trip_through_avro_library(spark):
    avro = spark._jvm.org.apache.avro
    schema = avro.Schema.Parser().parse(json.dumps(ALL_TYPES_SCHEMA))
    reader = avro.generic.GenericDatumReader(schema)
    writer = avro.generic.GenericDatumWriter(schema)
    for sample, value in zip(
        SAMPLES, encode(spark, SAMPLES, parse_schema(json.dumps(ALL_TYPES_SCHEMA)))
    ):
        datum = reader.read(
            None, avro.io.DecoderFactory.get().binaryDecoder(value[5:], None)
        )
        reencoded = spark._jvm.java.io.ByteArrayOutputStream()
        writer.write(
            datum, avro.io.EncoderFactory.get().directBinaryEncoder(reencoded, None)
        )
        decoded = rules.avro_decode(
            io.BytesIO(reencoded.toByteArray()), ALL_TYPES_SCHEMA
        )
        assert rules.to_json_value(decoded) == sample
        assert reencoded.size() == len(value) - 5


@pytest.mark.parametrize(("kind", "layout"), [("float", "<f"), ("double", "<d")])
def test_floating_point_encoding_is_bit_exact(spark, kind, layout):
    rng = random.Random(0)
    width = struct.calcsize(layout)
    fraction_bits = 23 if kind == "float" else 52
    powers_of_two = range(0, 2 ** (8 * width), 2**fraction_bits)
    patterns = [
        (bits + step) % 2 ** (8 * width)
        for bits in powers_of_two
        for step in (-1, 0, 1)
    ]
    patterns += [rng.getrandbits(8 * width) for _ in range(2_000)]
    numbers = [
        struct.unpack(layout, bits.to_bytes(width, "little"))[0] for bits in patterns
    ]
    df = spark.createDataFrame(
        pa.table({"msg_offset": range(len(numbers)), "x": numbers})
    )
    value = encode_message("record", parse_schema(json.dumps(record("R", x=kind))), 0)
    encoded_df = df.selectExpr("*", f"struct({kind}(x) AS x) AS record").withColumn(
        "value", value
    )
    expected = [
        bytes(5) + struct.pack(layout, math.nan if math.isnan(x) else x)
        for x in numbers
    ]
    assert column(encoded_df, "value") == expected


def test_missing_required_value_encodes_to_null(spark):
    schema = record("R", a="string", b={"type": "array", "items": "int"})
    df = spark.sql("""SELECT col1 AS msg_offset, struct(col2 AS a, col3 AS b) AS record
        FROM VALUES (0, NULL, array(1)), (1, '', array(1, NULL)), (2, '', NULL)""")
    value = encode_message("record", parse_schema(json.dumps(schema)), 1)
    assert column(df.withColumn("value", value), "value") == [None] * 3


def test_corrupted_message_decoding_matches_python_reference(spark):
    rng = random.Random(0)

    def encode_body(sample: dict) -> bytes:
        return rules.avro_encode(
            rules.coerce(sample, ALL_TYPES_SCHEMA), ALL_TYPES_SCHEMA
        )

    valid_bodies = [encode_body(sample) for sample in SAMPLES]
    short_bodies = [encode_body(sample | {"data": ""}) for sample in SAMPLES[:8]]
    bodies = valid_bodies + [
        short_bodies[2][:length] for length in range(len(short_bodies[2]))
    ]
    for _ in range(3_000):
        body = bytearray(rng.choice(short_bodies))
        body[rng.randrange(len(body))] = rng.randrange(256)
        bodies.append(bytes(body))

    def decode_with_reference(body: bytes) -> dict | None:
        try:
            return rules.avro_decode(io.BytesIO(body), ALL_TYPES_SCHEMA)
        except rules.ConversionError:
            return None

    messages_df = values(spark, [b"\0\0\0\0\1" + body for body in bodies])
    for body, payload in zip(
        bodies,
        column(ingest_avro(messages_df, build_registry(ALL_TYPES_SCHEMA)), "payload"),
    ):
        assert values_equal(
            payload and json.loads(payload),
            rules.to_json_value(decode_with_reference(body)),
            1e-7,
        ), body


def test_decodes_multi_block_arrays_with_size_prefix(spark):
    schema = record("R", items={"type": "array", "items": "int"})
    value = bytes.fromhex("0000000001 03 04 0204 02 06 00")
    assert column(decode(spark, [value], schema), "record") == [{"items": [1, 2, 3]}]


def test_invalid_messages_report_rejection_reason(spark):
    hex_payloads = [
        "000000000102ff",
        "",
        "00000000",
        "010000000102",
        "00ffffffff02",
        "0000000001",
    ]
    decoded_df = decode(
        spark, [*map(bytes.fromhex, hex_payloads), None], record("R", a="int")
    )
    reasons = [
        None,
        "not_framed",
        "not_framed",
        "not_framed",
        "unknown_schema",
        "bad_body",
        None,
    ]
    assert column(decoded_df, "reason") == reasons


def test_schema_evolution_widens_types_fills_defaults_and_is_idempotent(spark):
    old_schema = record(
        "R", dropped="string", n="int", inner=record("I", a="float"), note="string"
    )
    new_schema = record(
        "R", inner=["null", record("I", a="double")], n="long", note=["int", "bytes"]
    )
    int_array_schema = {"type": "array", "items": "int"}
    new_schema["fields"].append(
        {"name": "hits", "type": int_array_schema, "default": [7]}
    )
    registry = build_registry(old_schema, new_schema)
    old_payload = rules.encode_avro_message(
        {"dropped": "x", "n": -5, "inner": {"a": 0.5}, "note": "é"}, old_schema, 1
    )
    expected_record = {"inner": (1, {"a": 0.5}), "n": -5, "note": (1, "é"), "hits": [7]}
    new_payload = rules.encode_avro_message(expected_record, new_schema, 2)
    messages_df = values(spark, [old_payload, new_payload, None])
    upgraded_df = align_versions(messages_df, registry, registry.entries[-1])
    assert column(upgraded_df, "aligned") == [new_payload, new_payload, None]
    downgraded_df = align_versions(messages_df, registry, registry.entries[0])
    assert column(downgraded_df, "reason") == [None, "missing_field", None]


def test_resolves_named_type_references():
    schema = record("a.R", first=record("P", x="int"), second="P", third="a.P")
    assert len({field.type for field in parse_schema(json.dumps(schema)).fields}) == 1


@pytest.mark.parametrize(
    "schema",
    [
        "string",
        record("R"),
        record("R", x="nope"),
        record("R", next=["null", "R"]),
        record("R", **{"x`) --": "int"}),
        record("R", x={"type": "array", "items": "null"}),
    ],
)
def test_rejects_invalid_or_unsupported_schemas(schema):
    with pytest.raises(SchemaError):
        parse_schema(json.dumps(schema))


def test_loads_only_referenced_schemas_from_large_registry(spark):
    case_colliding_schema = record("R", id="int", ID="string")
    recursive_schema = record("R", next=["null", "R"])
    schemas = [POINT_SCHEMA] * 2_000 + [case_colliding_schema, recursive_schema]
    rows = [(n, "s", n, json.dumps(schema)) for n, schema in enumerate(schemas)]
    registry_df = spark.createDataFrame(rows, REGISTRY_SCHEMA)
    payloads = [
        rules.encode_avro_message({"id": 1, "ID": "x"}, case_colliding_schema, n)
        for n in (2_000, 2_001, 2_002)
    ]
    registry = load_referenced_schemas(registry_df, values(spark, payloads))
    assert list(registry.schemas) == [2_000]
    ingested_df = ingest_avro(values(spark, payloads), registry)
    assert column(ingested_df, "payload") == ['{"id":1,"ID":"x"}', None, None]
    assert column(ingested_df, "reason") == [
        None,
        "unsupported_schema",
        "unknown_schema",
    ]
    unknown_schema_df = values(spark, payloads[2:])
    ingested_df = ingest_avro(
        unknown_schema_df, load_referenced_schemas(registry_df, unknown_schema_df)
    )
    assert column(ingested_df, "reason") == ["unknown_schema"]

    assert find_schema(registry_df, "s", 7).schema_id == 7
    with pytest.raises(LookupError):
        find_schema(registry_df, "other")
