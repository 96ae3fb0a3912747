"""Brute-force reference implementations that compute each deterministic plan's expected rows.

Each function is named after its plan and takes a ``Capture``.
"""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import groupby, pairwise
from operator import attrgetter
from statistics import fmean

from tests.support import rules
from tests.support.capture import (
    FIELDS,
    TTL,
    Event,
    dedup_by_arrival,
    event_order,
    parse_schema_id,
    group_by,
    get_survivors,
    coerce_event,
)
from tests.support.rules import MILLISECOND, floor_time

CUTOVER = datetime(2025, 3, 12, tzinfo=UTC)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def _length(data):
    return None if data is None else len(data)


def _hex(data):
    return None if data is None else data.hex()


def _sum_charged(events) -> float:
    return math.fsum(
        e.amount for e in events if e.status == "APPROVED" and 0 < e.amount < math.inf
    )


def _count_declined(events) -> int:
    return sum(e.status == "DECLINED" for e in events)


def _values_differ(one, other) -> bool:
    return rules.make_sort_key(one) != rules.make_sort_key(other)


# Publishing


def dedup_and_publish_feeds(c):
    for r in c.survivors:
        avro = c.avro_hex(r.event) if r.passes else None
        yield *r.position, r.record_key, rules.normalize(r.value, []), avro


def dedup_publish_restart(c):
    for r in get_survivors(dedup_by_arrival(c.records, ttl=lambda _: MINUTE)):
        yield "json", *r.position, r.record_key, r.value is None
        if r.passes or r.value is None:
            yield "avro", *r.position, r.record_key, r.value is None


def feeds_to_table_summary(c):
    times = [r.event.event_time for r in c.survivors if r.passes]
    tombstones = sum(r.value is None for r in c.survivors)
    dead_letters = len(c.survivors) - tombstones - len(times)
    time_range = min(times, default=None), max(times, default=None)
    yield len(c.feeds), len(c.survivors), tombstones, dead_letters, len(
        times
    ), *time_range


def dedup_avro_feeds(c):
    for r in get_survivors(dedup_by_arrival(c.avro_records)):
        value = rules.to_json_value(r.record)
        yield *r.place, r.record_key, value, len(value), value.get("authId"), value.get(
            "chipData"
        )


def publish_json_topic(c):
    for e in c.events:
        time = e.event_time.replace(tzinfo=None).isoformat(" ", "milliseconds")
        value = rules.to_json_value(dict(zip(FIELDS, e._replace(event_time=time))))
        yield e.auth_id, value, ",".join(FIELDS), time, e.amount, e.device_type


def publish_avro_topic(c):
    return [(e.auth_id, c.avro_hex(e)) for e in c.events]


def publish_avro_any_schema(c):
    schema = c.registry[70140].schema
    for m in c.json_topic("detail_feed"):
        if m.msg_value is None:
            yield *m.place[1:], "tombstone", None, None, None
        elif not m.is_object:
            yield *m.place[1:], "quarantined", None, _non_object_reason(m), None
        elif record := rules.try_coerce(m.value, schema):
            value = rules.encode_avro_message(record, schema, 70140).hex()
            yield *m.place[1:], "published", value, None, None
        else:
            fields = ((f["name"], f["type"]) for f in schema["fields"])
            bad_field = next(
                n for n, t in fields if rules.try_coerce(m.value.get(n), t) is None
            )
            yield *m.place[1:], "quarantined", None, _bad_field_reason(
                m, bad_field
            ), bad_field


def dedup_wall_clock_stream(c):
    """Yield only the first record per key, since a replay finishes before the TTL expires."""
    for r, *_ in group_by(c.records, attrgetter("record_key")).values():
        yield *r.position, r.record_key, rules.normalize(r.value, [])


# Loading


def _non_object_reason(message) -> str:
    return "malformed" if message.value is rules.MALFORMED else "not_object"


def _bad_field_reason(message, field: str) -> str:
    return "missing_field" if message.value.get(field) is None else "bad_value"


def load_prepared_topic(c):
    return [
        m.event
        for m in c.json_topic("load_feed")
        if m.topic == "auth_prepared" and m.passes
    ]


def load_routed_topics(c):
    all_messages = c.feeds + c.json_topic("load_feed")
    routed = (m for m in all_messages if m.topic in ("auth_north", "auth_prepared"))
    for partition, messages in group_by(routed, lambda m: m.place[:2]).items():
        times = [m.event.event_time for m in messages if m.passes]
        tombstones = sum(m.msg_value is None for m in messages)
        counts = (
            len(messages),
            tombstones,
            len(times),
            len(messages) - tombstones - len(times),
        )
        time_range = min(times, default=None), max(times, default=None)
        yield *partition, "authorizations", *counts, *time_range


load_topic_to_database = load_prepared_topic


def load_shared_table(c):
    raw = (
        m.event for m in c.json_topic("feed_a") if m.topic == "auth_north" and m.passes
    )
    return [*raw, *load_prepared_topic(c)]


def load_resent_topic_once(c):
    for m in c.json_topic("load_feed"):
        deliveries = 1 + (CUTOVER - DAY <= m.arrival_time < CUTOVER)
        if m.passes:
            yield *m.place, "loaded", deliveries, *m.event
        elif m.msg_value is not None:
            yield *m.place, "dead_letter", deliveries, *[None] * len(FIELDS)


def load_topics_to_own_tables(c):
    for e in load_prepared_topic(c):
        yield "authorizations", e.auth_id, e.event_time, e.amount, *[None] * 4
    names = "authId traceNo channel terminal ruleHits attempt fxRate fee recurring memo token"
    for m in c.details:
        fields = _detail_fields(c, m, *names.split(), "counters", "splits")
        if m.topic == "auth_detail" and None not in fields:
            auth_id, trace_no, channel, terminal, rule_hits, *_ = fields
            yield "details", auth_id, None, None, trace_no, channel, terminal[
                "id"
            ], len(rule_hits)


def load_evolving_table(c):
    for r in c.avro_records:
        if r.msg_value is not None:
            rule_hits = ",".join(map(str, r.record.get("ruleHits", [])))
            yield *r.place, *r.event, _hex(r.record.get("chipData")), rule_hits


def dead_letter_messages(c):
    for m in c.json_topic("load_feed"):
        original = _hex(m.msg_key), _hex(m.msg_value)
        if m.is_object and not m.passes:
            yield *m.place, _bad_field_reason(m, m.bad_field), m.bad_field, *original
        elif m.msg_value is not None and not m.is_object:
            yield *m.place, _non_object_reason(m), None, *original


def redrive_dead_letters(c):
    required = ("authId", "eventTime", "amount", "deviceType")
    for m in c.json_topic("load_feed"):
        if m.is_object and not m.passes:
            missing = [
                n for n in FIELDS if n not in required and m.value.get(n) is None
            ]
            event, bad_field = coerce_event(
                m.value | {n: 0 if n == "riskScore" else "" for n in missing}
            )
            if not bad_field:
                yield *m.place, *event, ",".join(missing)


def tail_feed_from_latest(c):
    for messages in group_by(
        c.json_topic("feed_a"), attrgetter("partition_id")
    ).values():
        end = max(
            (m.msg_offset for m in messages if m.arrival_time < CUTOVER),
            default=-math.inf,
        )
        for m in messages:
            if m.msg_offset > end:
                yield m.partition_id, m.msg_offset, m.arrival_time, _length(m.msg_value)


# Ingestion


def ingest_json_feeds(c):
    return [
        (*r.position, r.arrival_time, r.record_key, r.key_source, r.payload)
        for r in c.records
    ]


def ingest_avro_feed(c):
    return [
        (*r.place, rules.decode_utf8(r.msg_key), r.schema_id, *r.event)
        for r in c.avro_records
    ]


def align_schema_versions(c):
    for r in c.avro_records:
        if r.msg_value is None:
            yield *r.place, None, None
        elif None not in r.event[:-1]:
            yield *r.place, c.registry[r.schema_id].schema_version, c.avro_hex(r.event)


def parse_event_times(c):
    return [
        (*m.position, *rules.event_time(m.value.get("eventTime"))) for m in c.objects
    ]


def render_binary_messages(c):
    for table_name in ("avro_feed", "load_feed"):
        for m in c.table(table_name):
            readable = None if m.msg_value is None else rules.is_readable(m.msg_value)
            rendered = rules.render_bytes(m.msg_key), rules.render_bytes(m.msg_value)
            yield table_name, m.topic, m.partition_id, m.msg_offset, *rendered, readable


# Payloads


def normalize_payloads(c):
    for m in c.details:
        value = rules.normalize(m.value, wrappers := [])
        chip_data = value.get("chipData")
        yield *m.place[1:], value, len(wrappers), (
            chip_data if isinstance(chip_data, str) else None
        )


def unwrap_byte_fields(c):
    for m in c.details:
        rules.normalize(m.value, wrappers := [])
        yield from ((*m.place[1:], *wrapper) for wrapper in wrappers)


def conform_authorizations(c):
    return [(*m.position, *m.event, m.bad_field) for m in c.objects]


def _detail_fields(c, message, *names):
    types = {f["name"]: f["type"] for f in c.registry[70140].schema["fields"]}
    return [rules.try_coerce(message.value.get(name), types[name]) for name in names]


def conform_scalar_fields(c):
    names = (
        "attempt",
        "traceNo",
        "fxRate",
        "fee",
        "recurring",
        "memo",
        "token",
        "channel",
    )
    for m in c.details:
        *other_fields, token, channel = fields = _detail_fields(c, m, *names)
        yield *m.place[1:], *other_fields, _hex(token), channel, fields.count(None)


def conform_nested_fields(c):
    def flatten(value, path):
        if isinstance(value, (list, dict)):
            for key, item in (
                value.items() if isinstance(value, dict) else enumerate(value)
            ):
                yield from flatten(item, rules.extend_json_pointer(path, key))
        else:
            yield path, *(
                value if type(value) is dtype else None for dtype in (int, float, str)
            )

    names = "ruleHits", "counters", "terminal", "splits"
    for m in c.details:
        if None not in (fields := _detail_fields(c, m, *names)):
            yield from (
                (*m.place[1:], *leaf) for leaf in flatten(dict(zip(names, fields)), "")
            )


def conform_union_fields(c):
    for m in c.details:
        fields = _detail_fields(c, m, "orderRef", "replyCode", "creditLimit")
        order, reply, limit = (dict([field] if field else []) for field in fields)
        branches = order.get(0), order.get(1), reply.get(0), limit.get(1)
        yield *m.place[1:], *branches, None not in fields


def payload_field_drift(c):
    types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    for key, messages in group_by(
        c.objects, lambda m: (m.feed, m.arrival_time.date())
    ).items():
        field_rows = (
            (name, types.get(type(value), "number"), m.arrival_time)
            for m in messages
            for name, value in m.value.items()
        )
        for (name, dtype), rows in group_by(field_rows, lambda row: row[:2]).items():
            yield *key, name, dtype, len(rows), len(rows) / len(messages), min(rows)[
                2
            ], name in FIELDS


# Deduplication


def dedup_ttl_stream(c):
    return [(*r.position, r.record_key, r.arrival_time) for r in c.survivors]


dedup_lagging_partitions = dedup_ttl_stream


def dedup_state_expiry(c):
    expiries = {r.record_key: r.arrival_time + TTL for r in c.survivors}
    return [
        (key, expiry)
        for key, expiry in expiries.items()
        if expiry > c.records[-1].arrival_time
    ]


def dedup_backfill_then_stream(c):
    for r in c.survivors:
        yield *r.position, r.record_key, (
            "backfill" if r.arrival_time < CUTOVER else "stream"
        )


def dedup_ttl_change_on_restart(c):
    def get_ttl(record):
        return TTL if record.arrival_time < CUTOVER else MINUTE

    for r in get_survivors(dedup_by_arrival(c.records, ttl=get_ttl)):
        yield *r.position, r.record_key, r.arrival_time + get_ttl(r)


def dedup_ttl_backfill(c):
    return c.distinct_events


def dedup_audit(c):
    for r, first in c.decisions:
        yield *r.position, r.record_key, r is not first, *first.position, first.arrival_time + TTL


def dedup_user_events_daily(c):
    events = sorted(
        (e for e in c.table("events") if e.ts), key=attrgetter("ts", "event_id")
    )
    pairs = rules.assign_dedup_windows(
        events, attrgetter("user_id"), attrgetter("ts"), lambda _: DAY
    )
    return [
        (e.user_id, e.ts.replace(tzinfo=UTC), e.event_id) for e in get_survivors(pairs)
    ]


def dedup_incremental_runs(c):
    for day, pairs in group_by(
        c.decisions, lambda p: floor_time(p[0].arrival_time, DAY)
    ).items():
        survivors = get_survivors(pairs)
        cross_day_duplicates = sum(first.arrival_time < day for _, first in pairs)
        open_windows = sum(r.arrival_time + TTL > day + DAY for r in survivors)
        yield day.date(), len(pairs), len(survivors), cross_day_duplicates, open_windows


def dedup_mixed_format_feeds(c):
    def get_wire_format(record):
        return "avro" if hasattr(record, "schema_id") else "json"

    records = c.avro_records + [r for r in c.records if r.feed == "a"]
    records.sort(key=lambda r: (r.arrival_time, get_wire_format(r), r.place))
    for r in get_survivors(dedup_by_arrival(records)):
        yield get_wire_format(r), *r.place, r.record_key, r.arrival_time


def dedup_keyless_by_content(c):
    content_key = attrgetter("merchant_id", "card_bin", "currency", "amount")

    def get_dedup_key(record):
        return (
            content_key(record.event)
            if record.key_source == "default"
            else record.record_key
        )

    for r in get_survivors(dedup_by_arrival(c.records, get_dedup_key)):
        yield *r.position, r.arrival_time, r.key_source == "default"


# Deduplication reports


def duplicate_rate_by_hour(c):
    by_feed_hour = group_by(
        c.decisions, lambda p: (p[0].feed, floor_time(p[0].arrival_time, HOUR))
    )
    for feed_hour, pairs in by_feed_hour.items():
        duplicates = Counter(
            r.feed == first.feed for r, first in pairs if r is not first
        )
        counts = (
            len(pairs),
            len(pairs) - duplicates.total(),
            duplicates[True],
            duplicates[False],
        )
        yield *feed_hour, *counts, duplicates.total() / len(pairs)


def ttl_sweep(c):
    for seconds in (0, 1, 60, 300, 3600, 86400):
        survivors = get_survivors(
            dedup_by_arrival(c.records, ttl=lambda _, s=seconds: timedelta(seconds=s))
        )
        repeated_keys = sum(
            n > 1 for n in Counter(r.record_key for r in survivors).values()
        )
        yield seconds, len(survivors), len(c.records) - len(survivors), repeated_keys


def dedup_state_size(c):
    state_entries = (
        (minute, len(r.record_key.encode()))
        for r in c.survivors
        for minute in (
            floor_time(r.arrival_time, MINUTE) + n * MINUTE for n in range(7)
        )
        if r.arrival_time <= minute < r.arrival_time + TTL
    )
    for minute, entries in group_by(state_entries, lambda entry: entry[0]).items():
        yield minute, len(entries), sum(size for _, size in entries)


def hot_keys(c):
    by_key = group_by(c.records, attrgetter("record_key"))
    for rank, key in enumerate(
        sorted(by_key, key=lambda k: (-len(by_key[k]), k))[:20], 1
    ):
        peak = max(
            Counter(floor_time(r.arrival_time, MINUTE) for r in by_key[key]).values()
        )
        yield rank, key, len(by_key[key]), len(by_key[key]) / len(c.records), peak


def wrongly_suppressed_records(c):
    for r, first in c.decisions:
        auth_ids = r.auth_id, first.auth_id
        if r is not first and r.key_source == "default":
            yield *r.position, r.record_key, "keyless", *auth_ids
        elif None not in auth_ids and r.auth_id != first.auth_id:
            yield *r.position, r.record_key, "other_id", *auth_ids


def leaked_duplicates(c):
    for records in group_by(
        (r for r in c.survivors if r.auth_id), attrgetter("auth_id")
    ).values():
        for prev, r in pairwise(records):
            cause = "ttl_passed" if prev.record_key == r.record_key else "other_key"
            gap_ms = (r.arrival_time - prev.arrival_time) // MILLISECOND
            yield *r.position, r.auth_id, gap_ms, cause


def link_key_aliases(c):
    components = {}
    for r in c.records:
        if r.record_key and r.auth_id and r.record_key != r.auth_id:
            to_merge = (
                components.setdefault(key, {key}) for key in (r.record_key, r.auth_id)
            )
            smaller, larger = sorted(to_merge, key=len)
            if smaller is not larger:
                larger |= smaller
                components.update(dict.fromkeys(smaller, larger))
    for component in {
        id(component): component for component in components.values()
    }.values():
        canonical_key = min(component)
        yield from ((key, canonical_key, len(component)) for key in component)


# Stored tables


def ingest_summary(c):
    times = [e.event_time for e in c.events]
    yield len(times), min(times, default=None), max(times, default=None)


def earliest_events(c):
    return c.events[:10]


def event_table_profile(c):
    for name, dtype in FIELDS.values():
        if dtype == "string":
            values = [
                value for e in c.events if (value := getattr(e, name)) is not None
            ]
            normalized = {value.strip(" ").encode().upper() for value in values}
            padded_count = sum(value != value.strip(" ") for value in values)
            counts = len(c.events) - len(values), values.count(""), padded_count
            yield name, *counts, len(set(values)), len(normalized), max(
                map(len, values), default=None
            )


def duplicate_conflicts(c):
    for auth_id, events in group_by(c.events, attrgetter("auth_id")).items():
        if len(events) > 1:
            variants = {rules.make_sort_key(*e) for e in events}
            conflicts = [
                n
                for n, vals in zip(Event._fields, zip(*variants))
                if len(set(vals)) > 1
            ]
            span_ms = (events[-1].event_time - events[0].event_time) // MILLISECOND
            yield auth_id, len(events), len(variants), span_ms, ",".join(conflicts)


def upsert_latest_authorizations(c):
    return [
        max(rows, key=event_order)
        for rows in group_by(c.events, lambda e: e.auth_id).values()
    ]


def merge_missing_authorizations(c):
    yield from ((*e, False) for e in c.events)
    stored_ids = {e.auth_id for e in c.events}
    for m in c.feeds:
        if m.feed == "b" and m.passes and m.event.auth_id not in stored_ids:
            stored_ids.add(m.event.auth_id)
            yield *m.event, True


def archive_survivors(c):
    records = (r for r in c.survivors if r.event.event_time)
    return [
        (r.record_key, r.event.event_time, r.arrival_time, r.payload, 300)
        for r in records
    ]


def append_archive_to_database(c):
    return [tuple(vars(row).values()) for row in c.table("auth_archive")]


def expire_archive_rows(c):
    for row in c.table("auth_archive"):
        if row.processed_time + timedelta(seconds=row.ttl_seconds) > CUTOVER:
            yield tuple(vars(row).values())


def compact_feed_by_key(c):
    messages = sorted(c.json_topic("feed_a"), key=attrgetter("msg_offset"))
    for m in {(m.partition_id, m.msg_key): m for m in messages}.values():
        if m.msg_key is not None and m.msg_value is not None:
            yield m.partition_id, m.msg_key.hex(), m.msg_offset, len(m.msg_value)


# Reconciliation


def reconcile_feeds(c):
    for key, records in group_by(c.records, attrgetter("record_key")).items():
        a, b = ([r.arrival_time for r in records if r.feed == feed] for feed in "ab")
        presence = "both" if a and b else "only_a" if a else "only_b"
        delay_ms = (b[0] - a[0]) // MILLISECOND if a and b else None
        yield key, presence, len(a), len(b), min(a, default=None), min(
            b, default=None
        ), delay_ms


def reconcile_feeds_with_table(c):
    sent = Counter(m.auth_id for m in c.objects if m.auth_id is not None)
    stored = Counter(e.auth_id for e in c.events)
    for key in sent | stored:
        if not stored[key]:
            yield key, sent[key], 0, "not_stored"
        elif stored[key] > sent[key]:
            yield key, sent[key], stored[key], (
                "stored_too_often" if sent[key] else "not_sent"
            )


def json_avro_parity(c):
    json_events = {
        m.event.auth_id: m.event for m in c.feeds[::-1] if m.feed == "a" and m.passes
    }
    avro_events = {r.event.auth_id: r.event for r in c.avro_records[::-1]}
    for auth_id in (json_events | avro_events).keys() - {None}:
        if auth_id in json_events and auth_id in avro_events:
            columns = zip(Event._fields, json_events[auth_id], avro_events[auth_id])
            mismatches = ",".join(
                column for column, *values in columns if _values_differ(*values)
            )
            yield auth_id, "different" if mismatches else "equal", mismatches
        else:
            yield auth_id, "only_json" if auth_id in json_events else "only_avro", None


# Topics


def log_topic_offsets(c):
    by_minute = group_by(
        c.feeds, lambda m: (*m.place[:2], floor_time(m.arrival_time, MINUTE))
    )
    for (*partition, minute), messages in by_minute.items():
        yield *partition, max(m.msg_offset for m in messages), minute + MINUTE


def _get_offset_log_entries(c) -> list[tuple]:
    get_entry = attrgetter("topic_name", "partition_id", "created_at", "msg_offset")
    return sorted(set(map(get_entry, c.table("offset_log"))))


def consumer_lag(c):
    partitions = group_by(c.feeds, lambda m: m.place[:2])
    for topic, partition, time, offset in _get_offset_log_entries(c):
        offsets = (
            m.msg_offset for m in partitions[topic, partition] if m.arrival_time <= time
        )
        latest = max(offsets, default=None)
        yield topic, partition, time, offset, latest, (
            None if latest is None else latest - offset
        )


def consumer_stalls_and_rewinds(c):
    for partition, entries in group_by(
        _get_offset_log_entries(c), lambda entry: entry[:2]
    ).items():
        for (*_, start, prev_offset), (*_, end, curr_offset) in pairwise(entries):
            if curr_offset < prev_offset:
                yield *partition, "rewind", start, end, prev_offset, curr_offset
        for offset, run in groupby(entries, lambda entry: entry[3]):
            times = [entry[2] for entry in run]
            if times[-1] - times[0] >= TTL:
                yield *partition, "stall", times[0], times[-1], offset, offset


def offset_gaps(c):
    for key, messages in group_by(
        c.feeds + c.json_topic("load_feed"), lambda m: m.place[:2]
    ).items():
        for prev_offset, curr_offset in pairwise(
            sorted(m.msg_offset for m in messages)
        ):
            if curr_offset > prev_offset + 1:
                yield *key, prev_offset + 1, curr_offset - 1, curr_offset - prev_offset - 1


def partition_skew(c):
    for topic, topic_messages in group_by(c.feeds, attrgetter("topic")).items():
        partitions = group_by(topic_messages, attrgetter("partition_id"))
        for partition, messages in partitions.items():
            keys = Counter(m.msg_key for m in messages if m.msg_key is not None)
            sizes = [len(m.msg_value) for m in messages if m.msg_value is not None]
            counts = (
                len(messages),
                len(messages) - keys.total(),
                len(messages) - len(sizes),
                sum(sizes),
            )
            skew_ratio = len(messages) / (len(topic_messages) / len(partitions))
            yield topic, partition, *counts, len(keys), max(
                keys.values(), default=0
            ), skew_ratio


def feed_outages(c):
    for feed, messages in group_by(c.feeds, attrgetter("feed")).items():
        for start, end in pairwise(m.arrival_time for m in messages):
            if end - start >= 10 * MINUTE:
                other_count = sum(
                    m.feed != feed and start < m.arrival_time < end for m in c.feeds
                )
                yield feed, start, end, (end - start) // MILLISECOND, other_count


def event_lateness(c):
    timestamped = (m for m in c.feeds if m.event.event_time)
    for key, messages in group_by(
        timestamped, lambda m: (m.feed, floor_time(m.arrival_time, HOUR))
    ).items():
        delays = sorted(
            (m.arrival_time - m.event.event_time) // MILLISECOND for m in messages
        )
        percentiles = (
            delays[math.ceil(p * len(delays) / 100) - 1] for p in (50, 95, 99, 100)
        )
        yield *key, len(delays), sum(delay < 0 for delay in delays), *percentiles


def schema_version_adoption(c):
    framed = (
        m for m in c.table("avro_feed") if parse_schema_id(m.msg_value) is not None
    )
    for key, messages in group_by(
        framed, lambda m: (m.topic, floor_time(m.arrival_time, HOUR))
    ).items():
        for schema_id, count in Counter(
            parse_schema_id(m.msg_value) for m in messages
        ).items():
            entry = c.registry.get(schema_id)
            subject_version = (
                (entry.subject_name, entry.schema_version) if entry else (None, None)
            )
            yield *key, schema_id, *subject_version, count, count / len(messages)


# Payments


def daily_merchant_totals(c):
    def get_group_key(pair):
        return pair[0].event_time.date(), pair[0].merchant_id, pair[0].currency

    for key, pairs in group_by(c.event_decisions, get_group_key).items():
        survivors = get_survivors(pairs)
        dropped = [e for e, first in pairs if e is not first]
        yield *key, len(survivors), len(dropped), _sum_charged(survivors), _sum_charged(
            dropped
        )


def approval_rate_rollup(c):
    grains = {
        "device": attrgetter("country", "device_type"),
        "country": lambda e: (e.country, None),
        "all": lambda e: (None, None),
    }
    for grain, key in grains.items():
        for group, events in group_by(c.distinct_events, key).items():
            approved = sum(e.status == "APPROVED" for e in events)
            means = approved / len(events), fmean(e.risk_score for e in events)
            yield grain, *group, len(events), approved, _count_declined(events), *means


def suspected_double_charges(c):
    content_key = attrgetter("merchant_id", "card_bin", "currency", "amount")
    charges = {
        (content_key(e), e.auth_id): e for e in c.events[::-1] if _sum_charged([e])
    }
    ordered = sorted(charges.values(), key=event_order)
    for e, first in rules.assign_dedup_windows(
        ordered, content_key, attrgetter("event_time"), lambda _: TTL
    ):
        if e is not first:
            gap_ms = (e.event_time - first.event_time) // MILLISECOND
            yield *content_key(e), e.auth_id, e.event_time, first.auth_id, gap_ms


def card_bin_velocity(c):
    for events in group_by(c.distinct_events, attrgetter("card_bin")).values():
        for e in events:
            recent = [
                o for o in events if timedelta() <= e.event_time - o.event_time < TTL
            ]
            yield e.auth_id, e.event_time, e.card_bin, len(recent), _count_declined(
                recent
            )


# Monitors


def deduped_window_totals_stream(c):
    valid = (r for r in c.survivors if r.passes)
    windows = group_by(
        valid, lambda r: (floor_time(r.arrival_time, TTL), r.event.currency)
    )
    for window, records in windows.items():
        events = [r.event for r in records]
        yield *window, len(events), _count_declined(events), _sum_charged(events)


def decline_spike_alerts_stream(c):
    windowed_events = (
        (
            floor_time(r.arrival_time, TTL) - slide_index * TTL,
            r.event.merchant_id,
            r.event,
        )
        for r in c.survivors
        for slide_index in (0, 1)
        if r.passes
    )
    for window, entries in group_by(windowed_events, lambda entry: entry[:2]).items():
        declined = _count_declined(entry[2] for entry in entries)
        if declined >= 5 and 5 * declined >= 4 * len(entries):
            yield *window, len(entries), declined


def retry_bursts_stream(c):
    for key, records in group_by(c.records, attrgetter("record_key")).items():
        bursts = [records[:1]]
        for prev, r in pairwise(records):
            if r.arrival_time - prev.arrival_time > MINUTE:
                bursts.append([])
            bursts[-1].append(r)
        for burst in bursts:
            if len(burst) >= 3:
                time_range = burst[0].arrival_time, burst[-1].arrival_time
                yield key, *time_range, len(burst), sum(r.feed == "a" for r in burst)


def unmirrored_messages_stream(c):
    for key, records in group_by(c.records, attrgetter("record_key")).items():
        for r in records:
            other_feed_times = (
                other.arrival_time for other in records if other.feed != r.feed
            )
            if all(abs(time - r.arrival_time) > MINUTE for time in other_feed_times):
                yield *r.position, key, r.arrival_time


def late_events_stream(c):
    high_watermarks = {}
    for m in sorted(c.feeds, key=attrgetter("position")):
        if event_time := m.event.event_time:
            clamped_time = min(event_time, m.arrival_time)
            high_watermark = high_watermarks.get(m.position[:2], clamped_time)
            if high_watermark - event_time > TTL:
                yield *m.position, event_time, high_watermark
            high_watermarks[m.position[:2]] = max(high_watermark, clamped_time)
