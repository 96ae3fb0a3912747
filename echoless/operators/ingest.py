"""Parse topic messages into keyed records."""

from collections.abc import Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.functions.binary import utf8_text
from echoless.functions.json_values import (
    JsonValue,
    document_members,
    exceeds_parser_limits,
    is_json,
    is_null_document,
    member,
    parse_document,
    parse_members,
)
from echoless.functions.times import classify_event_time_format, parse_event_time
from echoless.model import DEFAULT_KEY, KEY_MEMBER
from echoless.operators.evaluation import compute_once
from echoless.operators.quarantine import (
    BAD_KEY,
    LIMITS_EXCEEDED,
    MALFORMED,
    NOT_OBJECT,
    clear_valid_raw_bytes,
)


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all feeds, tagging each row with its ``feed`` name."""
    tagged_dfs = (df.withColumn("feed", F.lit(name)) for name, df in feeds.items())
    return reduce(DataFrame.unionByName, tagged_dfs)


def route_topics(messages: DataFrame, routes: Mapping[str, str]) -> DataFrame:
    """Filter messages to the topics in ``routes`` and add each topic's ``target_table``."""
    topic_to_table = F.create_map(
        *(F.lit(name) for route in routes.items() for name in route)
    )
    subscribed = messages.filter(F.col("topic").isin(*routes))
    return subscribed.withColumn("target_table", topic_to_table[F.col("topic")])


def drop_tombstones(messages: DataFrame) -> DataFrame:
    return messages.filter(F.isnotnull("msg_value"))


def parse_json(messages: DataFrame, field_names: Sequence[str] = ()) -> DataFrame:
    """Parse each message value once, as strict JSON.

    Adds ``members``, a struct with the text of the named fields, and ``payload``, the value as
    text. Both are null unless the value is an object. ``is_json_null`` flags the literal ``null``.
    """
    decoded = messages.withColumn("payload", utf8_text(F.col("msg_value")))
    parsed = compute_once(
        decoded, "document", parse_document(F.col("payload"), field_names)
    )
    members = document_members(F.col("document"))
    return parsed.withColumns(
        {
            "payload": F.when(members.isNotNull(), F.col("payload")),
            "members": members,
            "is_json_null": is_null_document(F.col("document")),
        }
    ).drop("document")


def json_objects(messages: DataFrame, field_names: Sequence[str] = ()) -> DataFrame:
    """Apply ``parse_json`` and keep only the messages whose value is a JSON object."""
    parsed = parse_json(drop_tombstones(messages), field_names)
    return parsed.filter(F.isnotnull("members")).drop("is_json_null")


def with_event_time(messages: DataFrame) -> DataFrame:
    """Keep the messages whose value is a JSON object and add ``event_time`` and ``time_form``."""
    parsed = json_objects(messages, ["eventTime"])
    raw_time = F.col("members.eventTime")
    timestamped = compute_once(parsed, "event_time", parse_event_time(raw_time))
    time_format = classify_event_time_format(raw_time, F.col("event_time"))
    return timestamped.withColumn("time_form", time_format).drop("members", "payload")


def with_payload_fields(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add ``members``, as ``parse_json`` does, to records whose payload is known to be valid."""
    return compute_once(
        records, "members", parse_members(F.col("payload"), field_names)
    )


def get_payload_field(name: str) -> JsonValue:
    """Return the named field from the parsed ``members`` of the ``payload``."""
    return member(F.col("payload"), F.col("members"), name)


@cache
def why_not_object() -> Column:
    text = utf8_text(F.col("msg_value"))
    parse_error = F.when(exceeds_parser_limits(text), LIMITS_EXCEEDED).otherwise(
        MALFORMED
    )
    return F.when(is_json(text), NOT_OBJECT).otherwise(parse_error)


def derive_key(payload_key: Column) -> dict[str, Column]:
    """Derive ``record_key`` from the message key (even if empty), the payload key or the default.

    The first non-null one is used, and ``key_source`` records which. All keyless records share the
    default key, so they are deduplicated against each other.
    """
    has_key = F.isnotnull("msg_key")
    source = F.when(has_key, "message").when(payload_key.isNotNull(), "payload")
    return {
        "record_key": F.coalesce(
            utf8_text(F.col("msg_key")), payload_key, F.lit(DEFAULT_KEY)
        ),
        "key_source": source.otherwise("default"),
    }


def ingest_json(messages: DataFrame, keep_members: Sequence[str] = ()) -> DataFrame:
    """Parse JSON messages into records with a ``record_key``, ``key_source`` and ``payload``.

    A value must be a JSON object, or ``null`` if the message has a key. Without a message key, the
    payload's key field must be a string if it is set. Tombstones are dropped, and invalid messages
    get a rejection ``reason``.
    """
    key = get_payload_field(KEY_MEMBER)
    is_keyless = F.isnull("msg_key")
    is_object = F.isnotnull("members")
    uses_payload_key = is_keyless & key.text.isNotNull()
    reason = (
        F.when(is_object, F.when(uses_payload_key, F.when(~key.is_string(), BAD_KEY)))
        .when(F.col("is_json_null"), F.when(is_keyless, NOT_OBJECT))
        .otherwise(why_not_object())
    )
    parsed = parse_json(drop_tombstones(messages), [KEY_MEMBER, *keep_members])
    validated = compute_once(parsed, "reason", reason)
    bad_field = F.when(F.col("reason") == BAD_KEY, KEY_MEMBER)
    records = clear_valid_raw_bytes(
        validated.withColumns({**derive_key(key.text), "bad_field": bad_field})
    )
    return records.drop("is_json_null", *([] if keep_members else ["members"]))


def get_payload_key() -> Column:
    """Return the payload's key field if it is a string. The field must be in ``members``."""
    key = get_payload_field(KEY_MEMBER)
    return F.when(key.is_string(), key.text)
