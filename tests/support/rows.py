"""Helpers for building small test DataFrames and comparing results."""

import math
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support.rules import make_sort_key

START_TIME = datetime(2025, 3, 10, tzinfo=UTC)
UTC_TIMESTAMP = pa.timestamp("us", "UTC")
MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "topic": pa.string(),
        "partition_id": pa.int32(),
        "msg_offset": pa.int64(),
        "arrival_time": UTC_TIMESTAMP,
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    }
)


def timestamp_at(millis: int) -> datetime:
    return START_TIME + timedelta(milliseconds=millis)


def build_arrow_table(rows, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def build_message_table(records, first_offset: int = 0, topic: str = "t") -> pa.Table:
    """Build a single-partition message table from ``(key, value)`` or ``(key, value, arrival_ms)``."""
    rows = [
        (topic, 0, offset, timestamp_at(*arrival_ms or [0]), key, value)
        for offset, (key, value, *arrival_ms) in enumerate(records, first_offset)
    ]
    return build_arrow_table(rows, MESSAGE_ARROW_SCHEMA)


def messages(spark: SparkSession, records) -> DataFrame:
    return spark.createDataFrame(build_message_table(records))


def values(spark: SparkSession, payloads) -> DataFrame:
    """Build a message DataFrame from the given payloads, all with the same key."""
    return messages(spark, [("k", value) for value in payloads])


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        c.cast(UTC_TIMESTAMP) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def column(df: DataFrame, name: str) -> list:
    """Collect one column of a message DataFrame, ordered by offset."""
    return [value for _, value in sorted(collect_tuples(df.select("msg_offset", name)))]


def values_equal(actual, expected, tolerance: float = 0.0) -> bool:
    """Compare values recursively, treating NaNs as equal and using a relative float tolerance."""
    if isinstance(actual, dict) and isinstance(expected, dict):
        return values_equal(list(actual.items()), list(expected.items()), tolerance)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            values_equal(a, e, tolerance) for a, e in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=tolerance)
    return actual == expected and isinstance(actual, bool) == isinstance(expected, bool)


def assert_same_rows(actual, expected, tolerance: float = 0.0) -> None:
    """Assert rows are equal as multisets. Floats must match exactly unless a tolerance is given."""

    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, dict))
        ]
        dict_values = [repr(value) for value in row if isinstance(value, dict)]
        return (
            exact_values,
            dict_values,
            make_sort_key(*(value for value in row if isinstance(value, float))),
        )

    def to_utc(row):
        return [
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        ]

    actual, expected = (
        sorted(map(to_utc, rows), key=sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert values_equal(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)
