"""Event time parsing and UTC period helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Event time formats used by producers.
_EPOCH_MILLIS = r"\A\d{13}\z"
_EPOCH_SECONDS = r"\A\d{9,10}\z"
_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"

_MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def parse_event_millis(text: Column) -> Column:
    """Parse an event time to epoch milliseconds, or null if it is unrecognized or invalid.

    Supported formats are 13 digits (milliseconds), 9 or 10 digits (seconds), a date, and a datetime
    with optional fractional seconds and an optional time zone. The time zone defaults to UTC, and
    fractional seconds are truncated to milliseconds.
    """
    text_with_zone = (
        F.when(text.rlike(rf"{_DATE}{_TIME}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"{_DATE}{_TIME}{_ZONE}\z"), text)
        .when(text.rlike(rf"{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    epoch_value = text.try_cast("bigint")
    return (
        F.when(text.rlike(_EPOCH_MILLIS), epoch_value)
        .when(text.rlike(_EPOCH_SECONDS), F.try_multiply(epoch_value, F.lit(SECOND_MS)))
        .otherwise(F.unix_millis(text_with_zone.try_cast("timestamp_ltz")))
    )


def parse_event_time(text: Column) -> Column:
    """Parse an event time to a timestamp. See ``parse_event_millis`` for supported formats."""
    return F.timestamp_millis(parse_event_millis(text))


def classify_event_time_format(text: Column, event_time: Column) -> Column:
    """Classify the source format as "millis", "seconds", "text", "missing" or "invalid"."""
    return (
        F.when(text.isNull(), "missing")
        .when(event_time.isNull(), "invalid")
        .when(text.contains("-"), "text")
        .when(F.length(text) == 13, "millis")
        .otherwise("seconds")
    )


def try_timestamp_millis(millis: Column) -> Column:
    """Like ``timestamp_millis``, but return null for values outside the timestamp range."""
    in_range = millis.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS)
    return F.timestamp_millis(F.when(in_range, millis))


def period_start(timestamp: Column | str, period_ms: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_ms * 1000)))


def utc_day(timestamp: Column | str) -> Column:
    days = F.unix_millis(period_start(timestamp, DAY_MS)) / DAY_MS
    return F.date_from_unix_date(days.cast("int"))


def plus_millis(timestamp: Column | str, millis: Column | int) -> Column:
    """Add an exact duration to ``timestamp``, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + millis * 1000)


def millis_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_millis(end) - F.unix_millis(start)


def overlapping_periods(
    start: Column | str, end: Column | str, period_ms: int
) -> Column:
    """Return the ``period_number`` of every period from ``start`` to ``end``, inclusive."""
    return F.sequence(period_number(start, period_ms), period_number(end, period_ms))


def period_number(timestamp: Column | str, period_ms: int) -> Column:
    return F.floor(F.unix_millis(timestamp) / period_ms)


def local_as_utc(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_seconds((timestamp_ntz - epoch).cast("decimal(19,6)"))
