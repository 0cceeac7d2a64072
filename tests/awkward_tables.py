"""Small edge-case input tables with ties, nulls, duplicates, boundary times and malformed text.

All data is synthetic, and the malformed JSON and CSV is intentional. Values are sampled from small
pools, so keys collide and are skewed: one user and one session account for a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from policylake.queries import dates
from policylake.schemas import EVENT, INPUT_TABLES, ORDER_TABLES, TIME
from tests.support import append_rows, epoch_millis

BOUNDARY_TIMESTAMPS = [
    *dates.OUTAGE,
    *dates.REENRICHED_MONTH,
    *dates.ROLLUP_CUTOFFS,
    *dates.CONVERGENCE_CUTOFFS,
    dates.CHECKPOINT_LOSS,
    dates.OLDEST_RETAINED,
    dates.TRAINING_END,
    dates.AS_OF,
    dates.AS_OF - timedelta(days=30),
    # This time falls in a DST gap in Sydney, the tests' session time zone.
    datetime(2025, 10, 5, 2, 30),
    *(datetime(2025, 10, day, 12) for day in range(12, 22)),
]
TIME_OFFSETS_SECONDS = [
    0,
    0,
    0,
    1,
    -1,
    10,
    120,
    300,
    301,
    -300,
    3599,
    3600,
    -3600,
    3601,
    7200,
    -7200,
    86_400,
]
USER_IDS = [777] * 6 + [0, -5, 1, 2, 3, 4, 5, 6, 7, 2**33, 2**63 - 1, -(2**63)]
SESSION_IDS = ["hot"] * 5 + [
    "",
    "a",
    "A",
    "b|c",
    "123",
    "null",
    "é",
    "é",
    "\U0001f600",
    "￮",
]
EVENT_TYPES = ["purchase"] * 8 + ["quote_view", "click", "signup"] * 3
EVENT_TYPES += ["", "Purchase", "purchase ", "a", "b", "c", "d", "é"]
CHANNELS = ["web", "web", "Web", " web", "", None, "app", 'say "hi", go\\']
CITIES = ["Oakmere", "oakmere", "Oakmere ", "", "NULL", 'Old "Quay", North', "Ünd"]
AMOUNTS = [0, 1, 100, 100, 999, -150, 12_345_678, 2**53 + 1]
PRODUCTS = [
    "third",
    "third",
    "body",
    "medical",
    "fire",
    "Body",
    "",
    "travel/x",
    "financial",
]
MESSAGE_KEYS = ["777", "10", "9", "", None]
CHECK_NAMES = ["check_0"] * 3 + ["check_1", "check_2", "Check_2", "retired", ""]
STATUSES = ["pass"] * 5 + ["fail", "fail", "error", "warn", "FAIL", "skipped"]

# Raw JSON literals substituted for a field's value.
EDGE_CASE_JSON_VALUES = [
    "null",
    "true",
    "7",
    "-1",
    "-0",
    "1.0",
    "1e3",
    "1e999",
    "255",
    "256",
    "65536",
    "2147483648",
    "4294967295999",
    "4294967296000",
    "9223372036854775808",
    "-9223372036854775809",
    '"7"',
    '""',
    '"null"',
    '":x"',
    '"a\\"b\\\\"',
    '"\\u0070urchase"',
    '"\\u0001"',
    '"$1"',
    "[]",
    '["x"]',
    "{}",
    '{"a": 1, "a": 2}',
    '{"user_id": 1}',
    '"2025-02-30 10:00:00"',
    '"2025-10-15T24:00:00"',
    '"2025-10-15 10:00:60"',
    '"2025-10-15"',
    '"2025-10-15 10:00:00.5"',
    '"2025-10-15 10:00:00\\n"',
    '" 2025-10-15 10:00:00"',
    '"2025-10-15T10:00:00"',
    '"2025-10-15 10:00:00Z"',
    '"1969-12-31 22:59:59"',
    "NaN",
    "007",
    "+1",
    "'x'",
    "[1 2]",
    '"a\nb"',
    '"\\q"',
    "tru",
]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"x"',
    "[]",
    "[{}]",
    "{",
    "{}{}",
    "{},{}",
    "{} x",
    "{}]",
]
EDGE_CASE_CSV_FIELDS = [
    "",
    " 7",
    "7 ",
    "+7",
    "-0",
    "007",
    "7.0",
    "1e3",
    "٧",
    "9223372036854775808",
    '"7"',
    '""',
    '"',
    'a"b',
    '"a"b',
    '"a""b"',
    '"a,b"',
    "a,b",
    "x" * 32,
    "x" * 33,
    "é" * 64,
    "\U0001f600" * 64,
    "x" * 65,
    "2025-02-29",
    "2024-02-29",
    "2025-1-5",
    "0000-01-01",
    "2025-10-01T10:00:00",
    "2025-10-01 24:00:00",
    "NULL",
    "#x",
    "\\",
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all input tables, each as two files, and return the directory path."""
    generator = _EdgeCaseGenerator(random.Random(seed))
    orders = {name: generator.order_rows(name) for name in ORDER_TABLES}
    events = [generator.event() for _ in range(500)]
    tables = {
        **orders,
        "user_events": generator.stored_events(events),
        "topic_messages": generator.messages(events, orders),
        "users": [
            generator.user(user_id) for user_id in sorted(set(USER_IDS) - {3, 4, -5})
        ],
        "csv_lines": generator.csv_lines(),
        "offset_commits": generator.commits(),
        "dq_checks": generator.checks(),
        "dq_results": generator.results(),
    }
    for name, rows in tables.items():
        generator.random.shuffle(rows)
        append_rows(data_dir, name, rows[::2])
        append_rows(data_dir, name, rows[1::2])
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write all input tables with no rows, except for the check definitions in dq_checks."""
    for name in INPUT_TABLES:
        append_rows(
            data_dir,
            name,
            (
                _EdgeCaseGenerator(random.Random(0)).checks()
                if name == "dq_checks"
                else []
            ),
        )
    return str(data_dir)


class _EdgeCaseGenerator:
    def __init__(self, source: random.Random) -> None:
        self.random = source
        self.pick = source.choice

    def time(self, reference_time: datetime | None = None) -> datetime:
        base = (
            reference_time
            if reference_time and self.random.random() < 0.8
            else self.pick(BOUNDARY_TIMESTAMPS)
        )
        micros = self.pick([0] * 8 + [1, 500_000, 999_999])
        return base + timedelta(
            seconds=self.pick(TIME_OFFSETS_SECONDS), microseconds=micros
        )

    def user(self, user_id: int) -> dict:
        return {
            "user_id": user_id,
            "signup_date": self.pick(
                [date(2024, 2, 29), date(2025, 10, 31), date(2025, 12, 1)]
            ),
            "city": self.pick(CITIES),
            "device_type": self.pick(["phone", "", "desktop"]),
        }

    def event(self) -> dict:
        return {
            "event_time": self.time(self.pick([dates.OUTAGE[0], None, None])),
            "user_id": self.pick(USER_IDS),
            "session_id": self.pick(SESSION_IDS),
            "event_type": self.pick(EVENT_TYPES),
            "channel": self.pick(CHANNELS),
            "premium_amount": self.pick([*AMOUNTS, None]),
        }

    def version(self, event: dict) -> dict:
        other_event = self.event()
        changed_fields = self.pick([(), ("channel",), ("premium_amount",)])
        return {**event, **{name: other_event[name] for name in changed_fields}}

    def stored_events(self, events: list[dict]) -> list[dict]:
        rows = [
            {**self.version(event), "ingested_at": self.time(event["event_time"])}
            for event in self.random.choices(events, k=900)
        ]
        return rows + rows[:30] + rows[:1] * 200

    def order_rows(self, table: str) -> list[dict]:
        pools = {
            "user_id": USER_IDS,
            "session_id": SESSION_IDS,
            "order_id": range(70),
            "product_type": PRODUCTS,
            "payment_method": ["card", "installments", "Installments"],
            "payment_status": ["paid"] * 6 + ["pending", "failed", "Paid"],
            "installments_count": [1, 1, 3, 12, 0, 24],
            "tax_amount": [0, 9, 89, 90, -13],
            "discount_amount": [0, 0, 15, 16, 149, 150, -22],
            "string": ["x", "X", "", "y z"],
            "int": [0, 1, 1, 30, 255, -1],
            "bigint": AMOUNTS,
        }

        def sample_value(name: str, data_type: str):
            return self.pick(pools.get(name) or pools[data_type])

        columns, rows = ORDER_TABLES[table], []
        num_rows = 300 if table == "financial_order" else 50
        for row_id in self.random.sample(range(num_rows * 3 // 2), num_rows):
            purchase_time = self.time(self.pick([dates.OUTAGE[0], None]))
            row = {
                name: (
                    self.time(purchase_time)
                    if data_type == TIME
                    else sample_value(name, data_type)
                )
                for name, data_type in columns.items()
            }
            rows.append(
                {**row, next(iter(columns)): row_id, "event_time": purchase_time}
            )
        return rows

    def payload(self, fields: dict) -> str | None:
        members = [
            [json.dumps(name), json.dumps(value, ensure_ascii=self.pick([True, False]))]
            for name, value in fields.items()
        ]
        mutation = self.random.randrange(40)
        member = self.pick(members)
        if mutation < 6:
            member[1] = self.pick(EDGE_CASE_JSON_VALUES)
        elif mutation < 9:
            extra_key = self.pick(
                [member[0], member[0].upper(), '"seal"', '""', '"\\u0075ser_id"']
            )
            members.insert(
                self.pick([0, len(members)]),
                [extra_key, self.pick(EDGE_CASE_JSON_VALUES)],
            )
        elif mutation == 9:
            members.remove(member)
        elif mutation == 10:
            self.random.shuffle(members)
        elif mutation == 11:
            return self.pick([*NON_OBJECT_PAYLOADS, "{}"])
        colon, comma = self.pick(
            [(":", ","), (": ", ", "), (": ", ", "), (" :\t", "\n,")]
        )
        text = "{" + comma.join(colon.join(member) for member in members) + "}"
        if mutation == 12:
            return text[: self.random.randrange(len(text))]
        if mutation == 13:
            injection_payload = text + ',{"seal":1}]}'
            return self.pick(
                [
                    f" {text}\n",
                    text + "}",
                    f"[{text}]",
                    injection_payload,
                    text[:-1] + ",}",
                ]
            )
        return text

    def messages(self, events: list[dict], orders: dict[str, list[dict]]) -> list[dict]:
        records = []
        for event in self.random.choices(events, k=1100):
            fields = {
                **self.version(event),
                "event_time": str(event["event_time"])[:19],
            }
            records.append(
                (
                    self.pick(["user_events"] * 30 + ["users"]),
                    event["event_time"],
                    fields,
                )
            )
        for topic, rows in orders.items():
            for row in self.random.choices(rows, k=2 * len(rows)):
                changed_field = self.pick(
                    ["user_id", "session_id", "order_id", *["created_at"] * 3]
                )
                version = self.pick(
                    [row, {**row, changed_field: self.pick(rows)[changed_field]}]
                )
                fields = json.loads(json.dumps(version, default=epoch_millis))
                records.append((topic, row["created_at"], fields))
        records = [
            (self.time(reference_time), topic, fields)
            for topic, reference_time, fields in records
        ]
        records.sort(key=lambda record: self.time(record[0]))
        offsets, messages = {}, []
        for record_time, topic, fields in records:
            partition = self.pick([0, 0, 1, 5])
            last_offset = offsets.get((topic, partition), partition * 2**31)
            offsets[topic, partition] = last_offset + self.pick([1] * 9 + [2, 70_000])
            messages.append(
                {
                    "topic": topic,
                    "partition_id": partition,
                    "msg_offset": offsets[topic, partition],
                    "record_time": record_time,
                    "msg_key": (
                        self.pick(MESSAGE_KEYS) if topic == "user_events" else None
                    ),
                    "payload": self.payload(fields),
                }
            )
        return messages

    def csv_line(self, feed: str) -> str:
        exported_ids = [*USER_IDS[8:], *range(50, 80)]
        row = self.user(self.pick(exported_ids)) if feed == "users" else self.event()
        texts = [
            "" if value is None else str(value).partition(".")[0]
            for value in row.values()
        ]
        fields = [
            (
                '"' + text.replace('"', '""') + '"'
                if '"' in text or self.random.random() < 0.1
                else text
            )
            for text in texts
        ]
        if self.random.random() < 0.4:
            fields[self.random.randrange(len(fields))] = self.pick(EDGE_CASE_CSV_FIELDS)
        return self.pick(
            [",".join(fields)] * 30 + ["", ",".join(fields[1:]), ",".join(row)]
        )

    def csv_lines(self) -> list[dict]:
        feeds_by_file_id = {
            9: "users",
            10: "users",
            3: "user_events",
            20: "user_events",
            4: "Users",
        }
        return [
            {
                "file_id": file_id,
                "line_no": line_no,
                "feed": feed,
                "line_text": self.csv_line(feed),
            }
            for file_id, feed in feeds_by_file_id.items()
            for line_no in range(1, 220)
        ]

    def commits(self) -> list[dict]:
        rows = []
        for _ in range(300):
            partition = self.pick([0, 1, 5, 8])
            offset = partition * 2**31 + self.pick([0, 3, 70_010, 400_000, 1_500_000])
            rows.append(
                {
                    "consumer_group": self.pick(
                        ["standby_loader", "rollup_writer", "", "x"]
                    ),
                    "topic": self.pick(
                        ["user_events", "user_events", "fire_order", "none"]
                    ),
                    "partition_id": partition,
                    "committed_offset": self.pick([offset] * 4 + [None, -1]),
                    "committed_at": self.time(self.pick([dates.AS_OF, None])),
                }
            )
        return rows + rows[:20]

    def checks(self) -> list[dict]:
        layers = ["source", "mirror", "log", "purchases", "enriched", "Log", None]
        pools = {
            "check_type": ["sql_equality", "sql_threshold"] * 2
            + [
                "sql_nonzero",
                "schema_sha",
                "kafka_lag",
                "kafka_message_shape",
                "SQL_NONZERO",
            ],
            "severity": ["critical", "", None],
            "interval_seconds": [0, 1, 300, -5, 2**31 - 1, None],
            "metric": ["rows", "premium", "age"] * 2 + ["Rows", None],
            "layer_a": layers,
            "layer_b": layers,
            "tolerance": [0, -1, 100, 2**63 - 1, None],
            "min_value": [0, 300, 301, -(10**6), None],
            "max_value": [0, 299, 300, 2**63 - 1, None],
            "target_table": [
                "users",
                "user_events",
                "fire_order",
                "dq_checks",
                "Users",
                None,
            ],
            "expected_sha256": ["", "BOOTSTRAP", "bootstrap", "ab" * 32, None],
            "topic": [
                "user_events",
                "user_events",
                "fire_order",
                "users",
                "none",
                "",
                None,
            ],
            "consumer_group": ["standby_loader", "x", "nobody", "", None],
            "max_lag": [0, -1, 10**12, None],
            "sample_size": [0, -3, 1, 7, 200, 2**31 - 1, None],
            "required_fields": [
                [],
                ["user_id", None, "user_id"],
                ["it's"],
                list(EVENT),
                None,
            ],
            "forbid_extra": [True, False, None],
        }
        return [
            {
                "check_name": f"check_{n}",
                **{name: self.pick(pool) for name, pool in pools.items()},
            }
            for n in range(220)
        ]

    def results(self) -> list[dict]:
        rows = [
            {
                "check_name": self.pick(CHECK_NAMES),
                "check_type": "sql_nonzero",
                "severity": self.pick(["critical", "critical", "Critical", "info"]),
                "status": self.pick(STATUSES),
                "check_value": self.pick([0.0, 1.5, -3.0, float("nan"), None]),
                "expected": "",
                "message": self.pick(["ok", "two\nlines"]),
                "duration_ms": self.pick([0.1, 12.5]),
                "ts": self.time(),
            }
            for _ in range(600)
        ]
        return rows + rows[:40]
