"""A small capture dataset with a high proportion of edge cases.

All authorizations, card prefixes and corrupted messages here are synthetic test data.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import rules
from tests.support.capture import FIELDS
from tests.support.rows import UTC_TIMESTAMP, MESSAGE_ARROW_SCHEMA, build_arrow_table

NON_OBJECT_PAYLOADS = [
    b"",
    b" ",
    b"null",
    b" null\n",
    b"17",
    b'"ping"',
    b'""',
    b"true",
    b"[]",
    b'[{"authId":"A"}]',
    b"{bad",
    b'{"authId":"A"',
    b'{"authId":"A',
    b"{'authId':'A'}",
    b'{"authId":"A",}',
    b'{"amount":NaN}',
    b'{"amount":01}',
    b'{"note":"tab\there"}',
    b'{"note":"\\x"}',
    b'{"note":[1,}',
    b'{"authId":"A"} trailing',
    b'{"authId":"A"}{"authId":"B"}',
    b'{"authId":"A"},{"authId":"B"}',
    b'{"authId":"A"}]}',
    b'{"authId":"A"}],"more":[{}',
    b'\xef\xbb\xbf{"authId":"A"}',
    b"\x00\xff\xfe",
]

# JSON literals that can be substituted for any field value.
COERCION_INPUTS = [
    *(
        "null",
        "true",
        "false",
        '"true"',
        '"TRUE"',
        '" true"',
        '"null"',
        '""',
        '"text"',
        '"ñ🧾"',
    ),
    *("0", "-0.0", "0.5", "-1.9", "42", "42.9", "2147483648", "4294967296"),
    *("-4294967297", "9007199254740993", "18446744073709551617", "-" + "123456789" * 9),
    *(
        '"42"',
        '"+42"',
        '"-007"',
        '" 42 "',
        '"42.0"',
        '"42\\n"',
        '"4294967297"',
        '"\\u0034\\u0032"',
    ),
    *(
        '"-.5"',
        '"5."',
        '"1,5"',
        '"8e-3"',
        '"NaN"',
        '"1d"',
        '"0x10"',
        '"٤٢"',
        '"WEB"',
        '"web"',
    ),
    *(
        "[]",
        "{}",
        '[1, "2", 3.9]',
        "[null]",
        '"[1]"',
        '"{}"',
        '"\\u005b1]"',
        '{"b": 1, "a": "2"}',
    ),
]
# The string representation of these numbers is unspecified, so they only replace numeric values.
LARGE_NUMBERS = [
    "4294967297.0",
    "3e15",
    "-10e12",
    "84e20",
    "1e400",
    "-1e400",
    "8973e-2",
    "1e-400",
]

EVENT_TIMES = [
    *(
        '"2025-03-11"',
        '"2025-03-11 08:15:00"',
        '"2025-03-11T08:15:00.123456789Z"',
        "1741565888",
    ),
    *(
        '"2025-03-11T08:15:00.9-08:00"',
        '"2025-03-09 02:30:00.999"',
        '"1741565253008"',
        "999999999",
    ),
    *(
        '"1969-12-31T23:59:59.9999+05:30"',
        '"1582-10-10"',
        '"2026-03-11 00:00:00"',
        '"0000-01-01"',
    ),
    *(
        '"2025-02-29"',
        '"2025-03-11 24:00:00"',
        '"2025-03-11 08:15:60"',
        '"2025-03-11 08:15"',
    ),
    *(
        '" 2025-03-11"',
        '"2025-03-11\\n"',
        '"2025-3-11"',
        '"2025-03-11Z"',
        "17415652530",
        "1.5",
    ),
    *(
        '"2025-03-11T08:15:00+0530"',
        '"2025-03-11T08:15:00+05:60"',
        '"2025-03-11t08:15:00"',
    ),
]

BYTES_WRAPPERS = [
    *(
        '{"bytes":"aGk=","length":2}',
        '{"bytes":"aGk"}',
        '{"bytes":"AAECAw"}',
        '{"bytes":"aG k="}',
    ),
    *(
        '{"bytes":""}',
        '{"bytes":"a"}',
        '{"bytes":"aQ="}',
        '{"bytes":"aGk=\\n"}',
        '{"bytes":"[é]"}',
    ),
    *(
        '{"bytes":5}',
        '{"Bytes":"aGk="}',
        '{"bytes":"aGk=","other":1}',
        '{"b\\u0079tes":"aGk="}',
    ),
    *(
        '{"bytes":5,"bytes":"aGk="}',
        '{"bytes":"aGk=","length":{"bytes":"aGk="}}',
        '"bytes"',
    ),
    '{"bytes":{"bytes":"IlwK"},"empty":false}',
    '{"a/b~":[0.10,{"bytes":"0J/RgNC40LLQtdGC"},[],{}],"n":123456789012345678901234567890}',
    '{"bytes":"' + "/////wAA" * 30 + '"}',
    '[{"in":' * 40 + '{"bytes":"aGk="}' + "}]" * 40,
]

_EDGE_CASE_KEYS = ["", "unknown", "k1 ", "K1", "k\0a", "k\0b", "ключ", "🧾", "\uffff"]
_KEYS = ["HOT"] * 12 + _EDGE_CASE_KEYS + [f"k{n}" for n in range(20)]
_STEPS_MS = [0, 0, 1, 500, 999, 1_000, 20_000, 59_999, 60_000, 60_001, 299_999, 300_000]
_BASE_TIMESTAMPS = [
    datetime(2025, 3, 10, 9, 50, tzinfo=UTC),
    datetime(2025, 3, 10, 23, 55, tzinfo=UTC),
    datetime(2025, 3, 11, 23, 55, tzinfo=UTC),
    datetime(2025, 3, 11, 23, 59, tzinfo=UTC),
    datetime(2025, 3, 12, 5, 0, tzinfo=UTC),
]


def record(name: str, /, **fields) -> dict:
    field_defs = [
        {"name": field, "type": avro_type} for field, avro_type in fields.items()
    ]
    return {"type": "record", "name": name, "fields": field_defs}


_V1_FIELDS = {
    name: avro_type for name, (_, avro_type) in FIELDS.items() if name != "deviceType"
}
_INT_ARRAY_SCHEMA = {"type": "array", "items": "int"}
SCHEMAS = {
    37: record("Auth", **_V1_FIELDS),
    412: record("Auth", **_V1_FIELDS, deviceType=["null", "string"]),
    70001: record(
        "Auth",
        **_V1_FIELDS,
        chipData=["null", "bytes"],
        ruleHits=_INT_ARRAY_SCHEMA,
        deviceType=["null", "string"],
    ),
    70140: record(
        "Detail",
        authId="string",
        attempt="int",
        traceNo="long",
        fxRate="float",
        fee="double",
        recurring="boolean",
        memo="string",
        token="bytes",
        channel={
            "type": "enum",
            "name": "Channel",
            "symbols": ["STORE", "WEB", "APP", "PHONE"],
        },
        ruleHits=_INT_ARRAY_SCHEMA,
        counters={"type": "map", "values": "long"},
        terminal=record(
            "Terminal", id="string", geo=record("Place", lat="double", lon="double")
        ),
        splits={
            "type": "array",
            "items": record("Split", payee="string", cents="long"),
        },
        orderRef=["int", "string"],
        replyCode=["string", "int"],
        creditLimit=["null", "long"],
    ),
}

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_EVENT_TYPES = {"event_time": UTC_TIMESTAMP, "amount": pa.float64(), "risk_score": _INT}
_TABLE_TYPES = {
    "auth_events": {name: _EVENT_TYPES.get(name, _TEXT) for name, _ in FIELDS.values()},
    "auth_archive": dict(
        id=_TEXT,
        event_time=UTC_TIMESTAMP,
        processed_time=UTC_TIMESTAMP,
        payload=_TEXT,
        ttl_seconds=_LONG,
    ),
    "offset_log": dict(
        topic_name=_TEXT, partition_id=_INT, msg_offset=_LONG, created_at=UTC_TIMESTAMP
    ),
    "schema_registry": dict(
        schema_id=_LONG, subject_name=_TEXT, schema_version=_INT, schema_text=_TEXT
    ),
    "events": dict(event_id=_LONG, ts=pa.timestamp("us"), user_id=_LONG),
}


def write_edge_case_capture(output_dir: Path, seed: int = 0, size: int = 400) -> Path:
    """Write all capture tables as Parquet. If ``size`` is 0, only the schema registry has rows."""
    generator = _CaptureGenerator(seed)
    subjects = [("auth", 1), ("auth", 2), ("auth", 3), ("auth_detail", 1)]
    events = [generator.event() for _ in range(size)]
    archive = [generator.archive_row() for _ in range(size // 4)]
    offset_log = [generator.log_entry() for _ in range(size // 2)]
    clicks = [generator.click() for _ in range(size // 2)]
    tables = {
        "feed_a": generator.topic(size, generator.json_value, "auth_north"),
        "feed_b": generator.topic(size, generator.json_value, "auth_south"),
        "load_feed": generator.topic(
            size, generator.json_value, "auth_prepared", "AUTH_PREPARED"
        ),
        "avro_feed": generator.topic(
            size, generator.avro_value, "north_avro", "south_avro"
        ),
        "detail_feed": generator.topic(size, generator.detail_value, "auth_detail"),
        "auth_events": events + events[::9],
        "auth_archive": archive + archive[::9],
        "offset_log": offset_log + offset_log[::9],
        "events": clicks + clicks[::9],
        "schema_registry": [
            (schema_id, *subject, json.dumps(schema))
            for (schema_id, schema), subject in zip(SCHEMAS.items(), subjects)
        ],
    }
    for name, rows in tables.items():
        schema = (
            pa.schema(_TABLE_TYPES[name])
            if name in _TABLE_TYPES
            else MESSAGE_ARROW_SCHEMA
        )
        pq.write_table(build_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return output_dir


class _CaptureGenerator(random.Random):
    def time(self) -> datetime:
        """Generate a timestamp. Values are clustered, often exactly one minute or one TTL apart."""
        steps = self.choices(_STEPS_MS, k=self.randint(0, 4))
        return self.choice(_BASE_TIMESTAMPS) + timedelta(milliseconds=sum(steps))

    def name(self) -> str:
        return self.choice(_KEYS) if self.random() < 0.7 else f"AU{self.randrange(300)}"

    def topic(self, size: int, make_value, *topic_names: str) -> list[tuple]:
        rows, offset = [], 2**32 - 200
        times = [self.time() for _ in range(size)]
        for time in sorted(
            times, key=lambda t: t + timedelta(seconds=self.randint(0, 90))
        ):
            offset += self.choice([1] * 8 + [2, 3, 100_000])
            auth_id = self.name()
            key = self.choice(
                [auth_id.encode()] * 5 + [None, None, self.name().encode(), b"k\xff"]
            )
            value = None if self.random() < 0.04 else make_value(auth_id, time)
            rows.append(
                (
                    self.choice(topic_names),
                    self.choice([0, 0, 1, 7]),
                    offset,
                    time,
                    key,
                    value,
                )
            )
        self.shuffle(rows)
        return rows

    def authorization(self, name: str, time: datetime) -> dict:
        merchant = self.choice(["M1", "M1", "m1", "M2/é", "DECLINER", "DECLINER"])
        statuses = ["DECLINED"] * (20 if merchant == "DECLINER" else 1) + [
            "APPROVED"
        ] * 3
        return {
            "authId": name,
            "dc": self.choice(["NORTH", "NORTH", "SOUTH", "north"]),
            "eventTime": rules.millis(time)
            - self.choice([*_STEPS_MS, -5_000, 300_001, 10**7]),
            "amount": self.choice([12.5, 12.5, 12.5, 19.99, 0.0, -3.0, 1e15, 5e-324]),
            "currency": self.choice(["EUR", "EUR", "EUR", "eur", ""]),
            "merchantId": merchant,
            "country": self.choice(["NA", "DE", " DE", "de ", "ß", ""]),
            "status": self.choice([*statuses, "declined"]),
            "riskScore": self.choice([self.randrange(100), -1, 255, 2**31 - 1]),
            "cardBin": self.choice(["099999", "099999", "99999", "9999**", "x" * 200]),
            "deviceType": self.choice([None, "", "MOBILE", 'MÓVIL "\\\n']),
        }

    def loosened(
        self, json_fields: dict[str, str], numeric_fields: tuple[str, ...]
    ) -> bytes:
        """Build a fuzzed payload from JSON literals, dropping, replacing or duplicating some fields."""
        if self.random() < 0.12:
            return self.choice(NON_OBJECT_PAYLOADS)
        pairs = []
        for name, text in json_fields.items():
            fuzzed = self.choice(
                COERCION_INPUTS + (LARGE_NUMBERS * 2 if name in numeric_fields else [])
            )
            [texts] = self.choices(
                [[text], [], [fuzzed], [fuzzed, text], [text, fuzzed]], [90, 2, 4, 1, 1]
            )
            pairs += [f'"{name}"{self.choice([":", " : "])}{text}' for text in texts]
        return f' {{{",".join(pairs)}}}\n'.encode().replace(b"M2/", b"M2\xe2\x82/")

    def json_value(self, name: str, time: datetime) -> bytes:
        json_fields = {
            key: json.dumps(value)
            for key, value in self.authorization(name, time).items()
        }
        if self.random() < 0.25:
            json_fields["eventTime"] = self.choice(EVENT_TIMES)
        if self.random() < 0.2:
            del json_fields["authId"]
        extras = {
            "chipData": self.choice(BYTES_WRAPPERS),
            "merchantID": '"M"',
            "d\\u0063": '"EAST"',
        }
        extras |= {"preAuth": '{"authId":"inner"}', "": "1"}
        json_fields |= self.sample(sorted(extras.items()), self.choice([0, 0, 1, 2]))
        return (
            b"{}"
            if self.random() < 0.02
            else self.loosened(json_fields, ("amount", "riskScore"))
        )

    def detail(self, name: str) -> dict[str, str]:
        def fuzz(default: str) -> str:
            return default if self.random() < 0.93 else self.choice(COERCION_INPUTS)

        return {
            "authId": json.dumps(name),
            "attempt": fuzz("1"),
            "traceNo": fuzz("-9223372036854775808"),
            "fxRate": fuzz("1.426"),
            "fee": fuzz('" 0.56 "'),
            "recurring": fuzz("false"),
            "memo": self.choice(COERCION_INPUTS[1:]),
            "token": fuzz('"tök"'),
            "channel": fuzz('"PHONE"'),
            "ruleHits": self.choice(["[]", f"[{fuzz('153')},{fuzz('-64')}]"]),
            "counters": f'{{"a/~":{fuzz("1")},"":"2","twice":true,"twice":{fuzz("3")}}}',
            "terminal": f'{{"geo":{{"lon":{fuzz("1.5")},"lat":-2,"z":0}},"id":{fuzz("7")}}}',
            "splits": f'[{{"payee":{fuzz("5")},"cents":{fuzz("875")}}},{{"cents":"1","payee":""}}]',
            "orderRef": self.choice(COERCION_INPUTS),
            "replyCode": self.choice(COERCION_INPUTS),
            "creditLimit": self.choice(["null", "2500", '"none"', fuzz("1")]),
            "chipData": self.choice(BYTES_WRAPPERS),
            "receipts": f"[{','.join(self.sample(BYTES_WRAPPERS, self.randrange(3)))}]",
        }

    def detail_value(self, name: str, _: datetime) -> bytes:
        if self.random() < 0.02:
            return b'{"bytes":"aGk="}'
        numeric_fields = (
            "attempt",
            "traceNo",
            "fxRate",
            "fee",
            "recurring",
            "creditLimit",
        )
        return self.loosened(self.detail(name), numeric_fields)

    def avro_value(self, name: str, time: datetime) -> bytes:
        fields = self.authorization(name, time)
        chip_data = self.choice([None, b"", b"chip=1", b"\x00\x01\xff"])
        fields |= {
            "amount": self.choice([fields["amount"]] * 9 + [math.nan, -math.inf, -0.0]),
            "dc": self.choice([fields["dc"]] * 9 + [b"N\xed\xa0\x80"]),
            "deviceType": (int(fields["deviceType"] is not None), fields["deviceType"]),
            "chipData": (int(chip_data is not None), chip_data),
            "ruleHits": list(range(-3, self.randint(-3, 90))),
        }
        schema_id = self.choice([37, 412, 70001])
        raw_detail = {key: json.loads(text) for key, text in self.detail(name).items()}
        if self.random() < 0.1 and (
            detail := rules.try_coerce(raw_detail, SCHEMAS[70140])
        ):
            schema_id, fields = 70140, detail
        value = rules.encode_avro_message(fields, SCHEMAS[schema_id], schema_id)
        corrupted = (
            value[: self.randrange(len(value))],
            b"\1" + value[1:],
            b"\0\xff" + value[2:],
        )
        return self.choice(
            [value] * 20 + [value + b"more", value[:5] + b"\xff" * 30, *corrupted]
        )

    def event(self) -> tuple:
        time = self.choice(
            [self.time()] * 20 + [rules.EPOCH, rules.EPOCH - rules.MILLISECOND]
        )
        fields = self.authorization(self.name(), time) | {"eventTime": time}
        fields["amount"] = self.choice([fields["amount"]] * 20 + [math.nan, math.inf])
        return tuple(fields.values())

    def archive_row(self) -> tuple:
        payload = self.choice(["", " {} ", '{"note":"🧾"}', "long " * 20_000])
        ttl_seconds = self.choice([0, 60, 300, 300, 2**32 - 1])
        return self.name(), self.time(), self.time(), payload, ttl_seconds

    def log_entry(self) -> tuple:
        topic = self.choice(["auth_north", "auth_north", "auth_south", "Auth_North"])
        time = self.time()
        offset = 2**32 + time.day * 100 + self.choice([0, 0, 0, 0, 5, 10**9])
        return topic, self.choice([0, 0, 1, 3]), offset, time

    def click(self) -> tuple:
        """Generate a click near the start of DST. Local times are whole days apart, with 1 us jitter."""
        time = datetime(2024, 3, 8, 2, 30) + timedelta(
            self.randrange(5), 0, self.randint(-1, 1)
        )
        user_id = self.choice([None, 1, 1, 1, 2, self.randrange(50)])
        return self.randrange(40), self.choice([time] * 9 + [None]), user_id
