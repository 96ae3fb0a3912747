"""Dead-letter and fail-fast handling of rejected messages.

Operators never drop an unreadable message. They set its ``reason`` and, if a specific field is
invalid, its ``bad_field``. The caller then quarantines the message or fails the job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoless.model import MESSAGE_COLUMNS

MALFORMED = "malformed"
NOT_OBJECT = "not_object"
LIMITS_EXCEEDED = "beyond_limits"
BAD_KEY = "bad_key"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"
NOT_FRAMED = "not_framed"
UNKNOWN_SCHEMA = "unknown_schema"
UNSUPPORTED_SCHEMA = "unsupported_schema"
BAD_BODY = "bad_body"


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows with no rejection reason, dropping the dead-letter columns."""
    valid_rows = validated.filter(F.isnull("reason"))
    return valid_rows.drop("reason", "bad_field", "msg_key", "msg_value")


def dead_letters(validated: DataFrame) -> DataFrame:
    """Return the rejected messages with their position, raw bytes and rejection reason."""
    source_cols = [name for name in ("feed", "origin") if name in validated.columns]
    rejected = validated.filter(F.isnotnull("reason"))
    return rejected.select(*source_cols, *MESSAGE_COLUMNS, "reason", "bad_field")


def fail_on_rejects(validated: DataFrame) -> DataFrame:
    """Pass all rows through, but fail the job on the first rejected message (strict mode)."""
    error_message = F.format_string(
        "bad message (%s) in %s, partition %d, offset %d",
        "reason",
        "topic",
        "partition_id",
        "msg_offset",
    )
    return validated.filter(
        F.when(F.isnull("reason"), True).otherwise(F.raise_error(error_message))
    )


def clear_valid_raw_bytes(df: DataFrame) -> DataFrame:
    """Null out the raw bytes of valid messages, which halves the data stored or cached."""
    is_rejected = F.isnotnull("reason")
    return df.withColumns(
        {c: F.when(is_rejected, F.col(c)) for c in ("msg_key", "msg_value")}
    )
