import json
import random

from pyspark.sql import functions as F

from echoless.functions.binary import render_binary
from echoless.functions.json_writing import to_json_text
from echoless.operators.ingest import json_objects
from echoless.operators.normalize import explode_wrappers, normalize_payload
from tests.support import rules
from tests.support.odd_capture import BYTES_WRAPPERS
from tests.support.rows import column, collect_tuples, values

RENDER_CASES = {
    b"": "",
    b"hello": "hello",
    b"\x00": "\x00",
    b"\xff": "�",
    b"\x00\x01": "AAE=",
    b"a" * 17 + b"\0" * 3: "a" * 17 + "\0" * 3,
    b"a" * 16 + b"\0" * 4: "YWFhYWFhYWFhYWFhYWFhYQAAAAA=",
    "Привет".encode(): "0J/RgNC40LLQtdGC",
    "😀".encode(): "8J+YgA==",
    None: None,
}


def rendered(spark, payloads):
    return column(
        values(spark, payloads).withColumn("text", render_binary(F.col("msg_value"))),
        "text",
    )


def get_normalized_payloads(spark, payloads):
    return column(normalize_payload(json_objects(values(spark, payloads))), "payload")


def test_render_binary_known_cases(spark):
    assert rendered(spark, RENDER_CASES) == list(RENDER_CASES.values())


def test_render_binary_matches_reference_near_base64_threshold(spark):
    rng = random.Random(0)
    alphabet = b"a" * 70 + b"\t\x7f\x00\x80\xa0\xbf\xc2\xe0\xed\xf0\x9f\xf4"
    payloads = [
        bytes(rng.choices(alphabet, k=rng.randrange(150))) for _ in range(2_000)
    ]
    assert rendered(spark, payloads) == [rules.render_bytes(data) for data in payloads]


def test_bytes_wrapper_normalization_matches_reference(spark):
    payloads = [f'{{"x":{wrapper},"y":[null,{wrapper}]}}' for wrapper in BYTES_WRAPPERS]
    expected = [rules.normalize(json.loads(text), []) for text in payloads]
    assert [
        json.loads(text) for text in get_normalized_payloads(spark, payloads)
    ] == expected


def test_preserves_json_text_outside_bytes_wrappers(spark):
    passthrough_payloads = ['{"bytes":"aGk="}', '{ "x" : {"bytes":5}, "n":1250.00 }']
    assert get_normalized_payloads(spark, passthrough_payloads) == passthrough_payloads
    numbers = '"n":[1e400,0.1000000000000000055511,-0]'
    [result] = get_normalized_payloads(spark, [f'{{{numbers},"x":{{"bytes":"aGk"}}}}'])
    assert result == f'{{{numbers},"x":"hi"}}'


def test_handles_deep_nesting_and_unpaired_surrogates(spark):
    nested_payload = '{"x":' + "[" * 900 + '{"bytes":"aGk="}' + "]" * 900 + "}"
    payloads = [nested_payload, '{"\\ud800":{"bytes":"\\udc00"}}']
    wrappers_df = explode_wrappers(json_objects(values(spark, payloads))).orderBy(
        "msg_offset"
    )
    assert collect_tuples(wrappers_df.select("path", "rendered")) == [
        ("/x" + "/0" * 900, "hi"),
        ("/?", "?"),
    ]


def test_serializes_typed_rows_to_valid_json(spark):
    df = spark.sql("""SELECT struct(
            array(X'6869', X'0001', NULL) AS blobs, map(7, X'6869') AS by_number,
            double('NaN') AS odd, string(NULL) AS nothing, timestamp_millis(1) AS time
        ) AS row""")
    [(text,)] = collect_tuples(
        df.select(to_json_text(F.col("row"), df.schema["row"].dataType))
    )
    assert json.loads(text) == {
        "blobs": ["hi", "AAE=", None],
        "by_number": {"7": "hi"},
        "odd": "NaN",
        "nothing": None,
        "time": "1970-01-01 00:00:00.001",
    }
