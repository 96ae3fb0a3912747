"""In-memory capture data, with the plans' derived datasets computed row by row for reference."""

import io
import json
from collections import defaultdict, namedtuple
from datetime import timedelta
from functools import cached_property
from operator import attrgetter
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.support import rules

TTL = timedelta(seconds=300)

# Maps each authorization field to its event table column and Avro type.
FIELDS = {
    "authId": ("auth_id", "string"),
    "dc": ("dc", "string"),
    "eventTime": ("event_time", {"type": "long", "logicalType": "timestamp-millis"}),
    "amount": ("amount", "double"),
    "currency": ("currency", "string"),
    "merchantId": ("merchant_id", "string"),
    "country": ("country", "string"),
    "status": ("status", "string"),
    "riskScore": ("risk_score", "int"),
    "cardBin": ("card_bin", "string"),
    "deviceType": ("device_type", "string"),
}
Event = namedtuple("Event", [name for name, _ in FIELDS.values()])


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def record_to_event(record: dict) -> Event:
    event = Event(*(record.get(name) for name in FIELDS))
    if event.event_time is None:
        return event
    return event._replace(event_time=rules.EPOCH + event.event_time * rules.MILLISECOND)


def event_order(event: Event) -> tuple:
    return rules.make_sort_key(event.event_time, *event)


def dedup_by_arrival(
    records, key=attrgetter("record_key"), ttl=lambda _: TTL
) -> list[tuple]:
    return rules.assign_dedup_windows(records, key, attrgetter("arrival_time"), ttl)


def get_survivors(decisions) -> list:
    return [row for row, survivor in decisions if row is survivor]


class Capture:
    def __init__(self, folder):
        self.folder = str(folder)
        self._json_topics = {}

    def table(self, name: str) -> list[SimpleNamespace]:
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    def json_topic(self, name: str) -> list[SimpleNamespace]:
        if name not in self._json_topics:
            self._json_topics[name] = [
                _read_json(msg, name[-1]) for msg in self.table(name)
            ]
        return self._json_topics[name]

    @cached_property
    def feeds(self):
        messages = self.json_topic("feed_a") + self.json_topic("feed_b")
        return sorted(messages, key=attrgetter("arrival_time", "position"))

    @cached_property
    def objects(self):
        return [msg for msg in self.feeds if msg.is_object]

    @cached_property
    def details(self):
        return [msg for msg in self.json_topic("detail_feed") if msg.is_object]

    @cached_property
    def records(self):
        return [msg for msg in self.feeds if msg.record_key is not None]

    @cached_property
    def decisions(self):
        return dedup_by_arrival(self.records)

    @cached_property
    def survivors(self):
        return get_survivors(self.decisions)

    @cached_property
    def events(self) -> list[Event]:
        return sorted(
            (Event(**vars(row)) for row in self.table("auth_events")), key=event_order
        )

    @cached_property
    def event_decisions(self):
        get_key = attrgetter("auth_id")
        get_time = attrgetter("event_time")
        return rules.assign_dedup_windows(self.events, get_key, get_time, lambda _: TTL)

    @cached_property
    def distinct_events(self) -> list[Event]:
        return get_survivors(self.event_decisions)

    @cached_property
    def registry(self) -> dict:
        entries = {row.schema_id: row for row in self.table("schema_registry")}
        for entry in entries.values():
            entry.schema = json.loads(entry.schema_text)
        return entries

    @cached_property
    def avro_records(self):
        """Decoded Avro messages in arrival order, excluding those that fail to decode."""
        decoded = []
        for msg in self.table("avro_feed"):
            msg.place = msg.topic, msg.partition_id, msg.msg_offset
            msg.schema_id, msg.record = parse_schema_id(msg.msg_value), {}
            if msg.msg_value is not None:
                try:
                    schema = self.registry[msg.schema_id].schema
                    msg.record = rules.avro_decode(
                        io.BytesIO(msg.msg_value[5:]), schema
                    )
                except (KeyError, rules.ConversionError):
                    continue
            msg.event = record_to_event(msg.record)
            candidate_keys = (
                rules.decode_utf8(msg.msg_key),
                msg.record.get("authId"),
                "unknown",
            )
            msg.record_key = next(key for key in candidate_keys if key is not None)
            decoded.append(msg)
        return sorted(decoded, key=attrgetter("arrival_time", "place"))

    def avro_hex(self, event: Event) -> str:
        record = dict(
            zip(FIELDS, event._replace(event_time=rules.millis(event.event_time)))
        )
        record["deviceType"] = int(event.device_type is not None), event.device_type
        return rules.encode_avro_message(record, self.registry[412].schema, 412).hex()


def parse_schema_id(value: bytes | None) -> int | None:
    return (
        int.from_bytes(value[1:5])
        if value and len(value) >= 5 and value[0] == 0
        else None
    )


def coerce_event(fields: dict) -> tuple[Event, str | None]:
    """Coerce a JSON object to an Event and return it with the first invalid field name, if any."""
    record = {
        name: rules.try_coerce(fields.get(name), t) for name, (_, t) in FIELDS.items()
    }
    invalid_fields = (
        name for name, value in record.items() if value is None and name != "deviceType"
    )
    return record_to_event(record), next(invalid_fields, None)


def _read_json(msg: SimpleNamespace, feed: str) -> SimpleNamespace:
    msg.feed = feed
    msg.position = feed, msg.partition_id, msg.msg_offset
    msg.place = msg.topic, msg.partition_id, msg.msg_offset
    msg.value = rules.parse_strict_json(rules.decode_utf8(msg.msg_value) or "")
    msg.is_object = isinstance(msg.value, dict)
    msg.payload = rules.decode_utf8(msg.msg_value) if msg.is_object else None
    fields = msg.value if msg.is_object else {}
    msg.event, msg.bad_field = coerce_event(fields)
    msg.passes = msg.bad_field is None
    raw_auth_id = fields.get("authId")
    msg.auth_id = raw_auth_id if isinstance(raw_auth_id, str) else None
    msg.record_key = msg.key_source = None
    if msg.msg_key is not None and (msg.is_object or msg.value is None):
        msg.record_key, msg.key_source = rules.decode_utf8(msg.msg_key), "message"
    elif msg.auth_id is not None:
        msg.record_key, msg.key_source = msg.auth_id, "payload"
    elif msg.is_object and raw_auth_id is None:
        msg.record_key, msg.key_source = "unknown", "default"
    return msg
