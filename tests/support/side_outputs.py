"""Expected side outputs of plans: sorted tables and rejected messages."""

import pyarrow.parquet as pq

from tests.support import expected, rules

_BY_ID = ("auth_id", "event_time")
_ARCHIVE_ORDER = ("id", "event_time")
_EVENT_TABLE = {"tables/authorizations": _BY_ID}


def _get_unreadable_messages(capture):
    return [m for m in capture.feeds if m.record_key is None]


def _make_invalid_message_selector(table_name: str, topic: str):
    return lambda capture: [
        m for m in capture.json_topic(table_name) if m.topic == topic and not m.passes
    ]


def _exclude_returned_messages(messages, result_rows, get_position):
    returned_positions = {row[: len(get_position(messages[0]))] for row in result_rows}
    return [m for m in messages if get_position(m) not in returned_positions]


def _place(m):
    return m.topic, m.partition_id, m.msg_offset


def _get_undecodable_messages(capture):
    return _exclude_returned_messages(
        capture.table("avro_feed"), expected.ingest_avro_feed(capture), _place
    )


def _filter_by_timestamp_presence(messages, has_timestamp: bool):
    timestamps = (
        m.is_object and rules.event_time(m.value.get("eventTime"))[1] for m in messages
    )
    return [
        m
        for m, timestamp in zip(messages, timestamps)
        if bool(timestamp) == has_timestamp
    ]
