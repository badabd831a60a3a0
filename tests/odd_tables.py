"""Small input tables of edge-case rows. All values are synthetic, and many are intentionally invalid.

Each table is skewed, with about a third of its rows on one key, and many rows share a timestamp or are exact duplicates.
"""

from __future__ import annotations

import base64
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2023, 12, 25)
ZERO_TIME = datetime.min
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
UUID = "123e4567-E89b-12d3-a456-426614174000"
# Exceeds the maximum length of a directory name.
LONG_NAME = "x" * 300

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "plain",
    "a b,c=d",
    'q"uote',
    "back\\slash\\",
    "\\b\\u001F",
    "two\nlines\r",
    "<&>\u2028\u2029",
]
EDGE_CASE_STRINGS += [
    "\x00\x08\x0b\x0c\x1f\x7f\t",
    "İß😀\u0085",
    "\ufeffmark",
    "x 12",
    "\\\n",
    "long " * 3000,
]
EDGE_CASE_FLOATS = [
    None,
    0.0,
    -0.0,
    1.5,
    -1e-9,
    5e-7,
    0.0078125,
    16777.217,
    2.5e9,
    3e20,
    3e38,
    math.nan,
    math.inf,
    -math.inf,
]
# DuckDB formats larger doubles inexactly, so the token tests compare those against Python's output instead.
EDGE_CASE_DOUBLES = [
    *EDGE_CASE_FLOATS,
    999999999.9999996,
    1e9 + 2**-7,
    4503599627370495.5,
    1e22,
    -1.7e40,
    5e-324,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    ZERO_TIME,
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 998500),
    datetime(1582, 10, 10, 1),
]
EDGE_CASE_TIMESTAMPS += [
    datetime(1677, 12, 31, 23),
    datetime(1678, 1, 1),
    datetime(2262, 1, 1),
    datetime.max,
]
EDGE_CASE_LONGS = [None, 0, 1, -1, 4325, LONG_MIN, LONG_MAX]
LAG_SECONDS = [0, 0, 240, 1800, -60, 90000]
DEVICES = ["dev-000000"] * 4 + [
    "dev-000007",
    "DEV-000007",
    "dev-000007 ",
    "a,b\n",
    "",
    None,
]
EMAILS = ["busy@example.test"] * 3 + ["Busy@example.test", "a b@example.test", "", None]
JSON_TEXTS = [
    *(
        '{"abc":1,"xyz":"a"}',
        '{"ABC":-5,"xYz":"\\u00e9\\n\\""}',
        '{"abc":1,"Abc":2,"abc":null}',
        " null ",
        "{}",
        "",
    ),
    *(
        '{"abc":"1"}',
        '{"abc":1.0}',
        '{"abc":1e2}',
        '{"xyz":5}',
        '{"xyz":true}',
        '{"abc":[1]}',
        '{"abc":"x","abc":1}',
    ),
    *(
        '{"abc":9223372036854775807}',
        '{"abc":9223372036854775808}',
        '{"\\u0061bc":7}',
        '{"xyz":"s"}',
        '{"xyz":""}',
    ),
    *(
        '{"more":{"k":1,"k":[{"abc":"x"}]},"abc":3}',
        "[1]",
        "7",
        '"text"',
        "true",
        '{"abc":1} x',
        '{"abc":1}]',
        "1,2",
    ),
    *(
        "{'abc':1}",
        '{"abc":01}',
        '{"abc":1,}',
        '{"more":NaN}',
        '{"xyz":"raw\ttab"}',
        '{"xyz":"\\x"}',
        '{"abc":1',
    ),
    "1,0]",
]
PAYLOADS = [base64.b64encode(text.encode()).decode() for text in JSON_TEXTS] * 2
PAYLOADS += [
    "aGk",
    "aG k=",
    "aGk=aGk=",
    "a-_k",
    "====",
    "e3\r\n0=",
    "e30=\n",
    "Iv8i",
    "!!!!",
]
TEXT_CASES_BY_TYPE = {
    "boolean": (["true", "false"], ["TRUE", "t", "1"]),
    "byte": (["0", "-0", "-128", "007"], ["128", "+1", "1.0"]),
    "short": (["0", "200", "503", "-32768"], ["32768", " 200", "200\n", "２００"]),
    "int": (["0", "2147483647"], ["2147483648", "1e3"]),
    "long": (["0", str(LONG_MIN), "0" * 30 + "5"], [str(LONG_MAX + 1), "5i", "-"]),
    "float": (["0", "-0.0", "1e-60", "16777.217", "1e39", "3e20"], ["NaN", "1f"]),
    "double": (
        ["0.0", "-0", "1e-400", "12.5", "1E+400", "-1e-9", "1e22"],
        ["12d", ".5", "5.", "Infinity"],
    ),
    "char": (["a", "😀", "0", "\t"], ["ab", " ", '"', "\n"]),
    "uuid": ([UUID], [UUID[:-1], UUID + "\n"]),
    "timestamp": (
        [
            "2024-01-02T03:04:05Z",
            "1969-12-31T23:59:59.9985Z",
            "1970-01-01T00:00:00Z",
            "0001-01-01T00:00:00.000Z",
        ],
        [
            "2023-02-29T00:00:00Z",
            "2024-01-02T24:00:00Z",
            "2262-01-01T00:00:00Z",
            "2024-01-02 03:04:05Z",
        ],
    ),
}
TEXT_CASES_BY_TYPE["date"] = TEXT_CASES_BY_TYPE["timestamp"]
ALL_TYPES = [*TEXT_CASES_BY_TYPE, "symbol", "string", "binary", "json"]
TOKENS = {
    "long": ["0i", "-7i", "200i", "503i", "40000i", f"{LONG_MAX}i"],
    "double": [
        "0",
        "-0.0",
        "7",
        "1.5",
        "300",
        "1e400",
        "NaN",
        "+Inf",
        "-Inf",
        "1704164645123",
        "-62135596800000",
    ],
    "boolean": ["t", "f", "true", "false"],
    "timestamp": ["0t", "-1t", "253402300799999999t"],
    "string": [
        '""',
        '"a b,c=d 5"',
        '"q\\"\\\\"',
        '"two\\\nlines"',
        f'"{UUID}"',
        '"aG\\\nk="',
    ],
    "payload": [f'"{payload}"' for payload in PAYLOADS if "\n" not in payload],
    "none": [
        "x",
        "=",
        "😀",
        "T",
        "1.i",
        "Inf",
        f"{LONG_MAX + 1}i",
        "253402300800000000t",
        "a=b",
        "5\r",
    ],
}
SYMBOLS = [
    "",
    "a",
    "mail\\ out",
    "mail\\ out",
    "Mail\\ out",
    'x="y',
    "a\\,b\\\\",
    "l\\\n2",
    "\\z",
    "12",
]
LINE_COLUMNS = {
    "readings": (
        "device site",
        "reading_id:long temperature:double humidity:double rpm:long battery:long rssi:double grade:none "
        "alarm:boolean note:string calibrated:double booted:timestamp frame:payload extra:payload trace:string",
    ),
    "http_requests": (
        "host route zone",
        "row_id:long status:long latency_ms:double cached:boolean upstream_ms:double",
    ),
    "queue_stats": ("queue", "depth:long oldest:timestamp drained:boolean"),
    "app_logs": ("host level job", "message:string code:long"),
    "_odd": (
        "line names _part",
        "tokens:long nanos:double select:string table_name:boolean never:none",
    ),
    **dict.fromkeys((LONG_NAME, f"{LONG_NAME}y"), ("host", "v:long")),
}
MALFORMED_LINES = [
    "",
    " ",
    "t ",
    ",s=a v=1i",
    "t v=1i abc",
    "t junk,v=1i",
    't v="open 1',
    "t v=1i\n",
    "t,s=a\\",
    "t v=",
]
MALFORMED_LINES += [
    "t,a=1 A=2",
    "t timestamp=1t",
    f"t v=1 {LONG_MAX + 1}",
    "1t v=1",
    "t  v=1",
    't v="a"b',
    "t,s=a 1 2",
]


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def sometimes(
        self, probability: float, edge_cases: list, default: object
    ) -> object:
        return self.pick(edge_cases) if self.random.random() < probability else default

    def moment(self) -> datetime:
        """Return a random timestamp, usually aligned to 30 minutes to produce ties and hit window boundaries exactly."""
        return START + timedelta(
            minutes=30 * self.random.randrange(672),
            microseconds=self.pick([0, 0, 0, 1, 777]),
        )

    def ids(self, count: int) -> list[int]:
        return self.random.sample(range(-5, 2 * count), count)

    def text_form(self, column_type: str, invalid_rate: float) -> str | None:
        valid, invalid = TEXT_CASES_BY_TYPE.get(
            column_type, (EDGE_CASE_STRINGS, EDGE_CASE_STRINGS)
        )
        return self.sometimes(
            invalid_rate, invalid, self.pick([*valid, *valid, "", None])
        )

    def sensor_readings(self) -> list[dict]:
        rows = [
            {
                "reading_id": reading_id,
                "received_at": (received_at := self.moment()),
                "device": self.pick(DEVICES),
                "site": self.pick(
                    ["hall a,bay 3", "Hall a,bay 3", *EDGE_CASE_STRINGS[:-1]]
                ),
                "ts": self.sometimes(
                    0.1,
                    EDGE_CASE_TIMESTAMPS,
                    received_at - timedelta(seconds=self.pick(LAG_SECONDS)),
                ),
                "temperature": self.sometimes(
                    0.1,
                    EDGE_CASE_FLOATS[:8] + EDGE_CASE_FLOATS[-3:],
                    round(self.random.gauss(20, 3), 1),
                ),
                "humidity": self.pick(EDGE_CASE_FLOATS),
                "pulses": self.pick(EDGE_CASE_LONGS),
                "rpm": self.pick([None, 0, -32768, 900]),
                "battery": self.pick([None, 0, -128, 50]),
                "rssi": self.pick([None, 0, 127, -70]),
                "grade": self.sometimes(
                    0.3,
                    [None, 0, -1, 10, 32, 92, 0xE9, 0xD800, 0xFEFF, 0x1F600, 0x110000],
                    65,
                ),
                "alarm": self.pick([None, True, False]),
                "note": self.pick(EDGE_CASE_STRINGS),
                "calibrated": self.pick(EDGE_CASE_TIMESTAMPS),
                "booted": self.pick(EDGE_CASE_TIMESTAMPS),
                "frame": self.pick([None, b"", b"\x00\xff", bytes(range(200))]),
                "extra": self.sometimes(
                    0.3,
                    [None, {}, {"fw": "", "retries": 0}, {"flags": []}],
                    self.extra(),
                ),
                "trace": self.sometimes(0.3, [None, "", "no uuid"], UUID),
            }
            for reading_id in self.ids(1500)
        ]
        return self.shuffled(
            rows
            + rows[:100]
            + [{**rows[0], "device": "dev-000000", "reading_id": -9}] * 700
        )

    def extra(self) -> dict:
        return {
            "fw": self.pick(EDGE_CASE_STRINGS[:-1]),
            "retries": self.pick(EDGE_CASE_LONGS),
            "flags": self.text_list(),
        }

    def text_list(self) -> list | None:
        return self.sometimes(
            0.3, [None, []], self.random.choices(EDGE_CASE_STRINGS[:-1], k=3)
        )

    def shuffled(self, rows: list[dict]) -> list[dict]:
        return self.random.sample(rows, len(rows))

    def status_reports(self) -> list[dict]:
        addresses = [
            "10.0.0.1",
            "0.0.0.0",
            "255.255.255.255",
            "256.1.1.1",
            "01.2.3.4",
            "1.2.3",
            "1.2.3.4\n",
            "",
            None,
        ]
        return [
            {
                "report_id": report_id,
                "received_at": self.moment(),
                "device": self.pick(DEVICES),
                "mode": self.pick(
                    ["running", "running", "fault", "fault", "idle", "Fault", "", None]
                ),
                "temp_offset": self.pick(EDGE_CASE_DOUBLES),
                "uptime": self.pick([None, 0, 7]),
                "built_ms": self.pick(
                    [
                        *EDGE_CASE_LONGS,
                        -62135596800000,
                        253402300799999,
                        253402300800000,
                    ]
                ),
                "net": self.sometimes(
                    0.3,
                    [None, {}, {"drops": 0, "peer": {}}],
                    dict(
                        carrier=self.pick(EDGE_CASE_STRINGS),
                        drops=3,
                        peer={"address": self.pick(addresses), "port": report_id},
                    ),
                ),
                "tags": self.text_list(),
                "debug": "ignored",
            }
            for report_id in self.ids(600)
        ]

    def user(self) -> dict:
        return {
            "name": self.pick(EDGE_CASE_STRINGS),
            "email": self.pick(EMAILS),
            "email_me_2": self.pick(EMAILS),
            "age": self.pick([None, 0, 45, -1]),
            "birthday": self.pick(EDGE_CASE_TIMESTAMPS),
        }

    def user_records(self) -> list[dict]:
        return [
            {
                **self.user(),
                "record_id": record_id,
                "received_at": self.moment(),
                "long_number": self.pick(EDGE_CASE_LONGS),
                "ts": self.sometimes(0.2, EDGE_CASE_TIMESTAMPS, self.moment()),
                "body": self.pick([None, b"", b"\xff\xfe", bytes(300)]),
                "options": self.pick(
                    [
                        None,
                        {
                            "max_age": self.pick(EDGE_CASE_LONGS),
                            "length_max": self.pick(EDGE_CASE_STRINGS),
                        },
                    ]
                ),
                "json_field": self.sometimes(
                    0.1,
                    [None],
                    {
                        "abc": self.pick(EDGE_CASE_LONGS),
                        "xyz": self.pick(EDGE_CASE_STRINGS),
                    },
                ),
            }
            for record_id in self.ids(300)
        ]

    def stored_users(self) -> list[dict]:
        return [
            {
                **self.user(),
                "record_id": self.random.randrange(5),
                "long_num": self.pick(EDGE_CASE_LONGS),
                "ts": self.sometimes(0.3, EDGE_CASE_TIMESTAMPS[2:], self.moment()),
                "body": self.sometimes(0.5, PAYLOADS, None),
                "opts_max_age": self.pick(EDGE_CASE_LONGS),
                "opts_length_max": self.pick(EDGE_CASE_STRINGS),
                "json_field": payload,
            }
            for payload in [*PAYLOADS, None] * 4
        ]

    def request_rows(self) -> list[dict]:
        column_specs = "host:symbol route:symbol status:short bytes_out:long latency_ms:double cached:boolean retries:byte"
        columns = [
            spec.split(":")
            for spec in f"{column_specs} tier:char trace:uuid ts:timestamp".split()
        ]
        return [
            {
                "row_id": row_id,
                "received_at": self.moment(),
                **{
                    name: self.text_form(column_type, 0.08)
                    for name, column_type in columns
                },
            }
            for row_id in self.ids(600)
        ]

    def line(self) -> str:
        table = self.pick(["readings", *LINE_COLUMNS])
        symbol_names, field_specs = LINE_COLUMNS[table]
        symbols = [
            f"{name}={self.pick(SYMBOLS)}"
            for name in symbol_names.split()
            if self.random.random() < 0.8
        ]
        fields = []
        for spec in self.shuffled(
            [*field_specs.split(), *self.sometimes(0.02, [["ts:timestamp"]], [])]
        )[:4]:
            name, token_type = spec.split(":")
            field_key = self.sometimes(0.1, [name.upper()], name)
            pair = f"{field_key}={self.pick(TOKENS[self.sometimes(0.03, list(TOKENS), token_type)])}"
            if self.random.random() < 0.8:
                self.sometimes(0.02, [symbols], fields).append(pair)
        epoch_nanos = (self.moment() - datetime(1970, 1, 1)) // timedelta(
            microseconds=1
        ) * 1000 + 999
        timestamp = self.sometimes(
            0.3,
            ["", "", "0", "-1", "007", str(LONG_MIN), str(LONG_MAX)],
            str(epoch_nanos),
        )
        series_key = ",".join([self.sometimes(0.1, [table.upper()], table), *symbols])
        full_line = " ".join(filter(None, [series_key, ",".join(fields), timestamp]))
        return self.sometimes(0.1, [*MALFORMED_LINES, "bare", "bare 5"], full_line)

    def feed_lines(self) -> list[dict]:
        duplicate_lines = ["queue_stats,queue=mail\\ out depth=0i"]
        return [
            {
                "line_id": line_id,
                "received_at": self.moment(),
                "sender": self.pick(["gw-0", "gw-0", "GW-0", ""]),
                "line": self.sometimes(0.3, duplicate_lines, self.line()),
            }
            for line_id in self.ids(3000)
        ]

    def spool_chunks(self) -> list[dict]:
        text_by_connection = {
            0: "".join(self.line() + "\n" for _ in range(150)) + "app_logs code=1i",
            1: "".join(
                self.random.choices(["\\", "\\", "\n", "\n", "é", "\r"], k=1500)
            ),
            2: 'app_logs message="a\\\napp_logs code=2i\\\n"\n\n\n',
            3: "",
            -4: "\\",
        }
        arrivals = []
        for conn_id, text in text_by_connection.items():
            split_offsets = sorted(
                self.random.choices(range(len(text) + 1), k=min(len(text), 900))
            )
            chunks = [
                text[start:stop]
                for start, stop in zip([0, *split_offsets], [*split_offsets, len(text)])
            ]
            arrivals += zip(
                sorted(self.random.random() for _ in chunks),
                [conn_id] * len(chunks),
                chunks,
            )
        return [
            {"chunk_id": 3 * index - 7, "conn_id": conn_id, "content": content}
            for index, (_, conn_id, content) in enumerate(sorted(arrivals))
        ]

    def batch_records(self) -> list[dict]:
        fields_by_type = {
            "Every": [*zip(ALL_TYPES, ALL_TYPES), ("At", "timestamp")],
            "EveryKept": [*zip(ALL_TYPES, ALL_TYPES)],
            "Clashing": [("A", "string"), ("B", "timestamp"), ("C", "string")],
            "Outer": [("In.Digit", "long"), ("In.At", "timestamp")],
        }
        rows = []
        for record_id in self.ids(900):
            batch_id = self.sometimes(0.3, [0], self.random.randrange(1, 150))
            invalid_rate = 0.01 if batch_id else 0
            type_name = self.pick(list(fields_by_type))
            cells = [
                {"path": path, "value": self.text_form(column_type, invalid_rate)}
                for path, column_type in fields_by_type[type_name]
            ]
            cells = [
                None,
                {"value": "x"},
                *self.shuffled(cells),
                {"path": cells[0]["path"], "value": "later"},
            ]
            rows.append(
                {
                    "record_id": record_id,
                    "batch_id": batch_id,
                    "received_at": self.moment(),
                    "type_name": self.sometimes(
                        2 * invalid_rate, ["every", "Inner", "Loop", ""], type_name
                    ),
                    "overrides": self.sometimes(
                        2 * invalid_rate,
                        [["a b"], ["ok", "1st"], ["x\n"]],
                        self.pick(
                            [
                                None,
                                [],
                                ["a b", "Shared", "", None],
                                [LONG_NAME],
                                [f"{LONG_NAME}y"],
                            ]
                        ),
                    ),
                    "cells": self.sometimes(0.05, [None, []], cells),
                }
            )
        return rows

    def record_types(self) -> list[dict]:
        def make_field(
            source: str,
            column_type: str | None,
            name: str | None = None,
            **options: object,
        ) -> dict:
            return {
                "field": source,
                "name": name or source,
                "type": column_type,
                **options,
            }

        def make_embedded_field(
            embedded_type: str, prefix: str | None = "p_", **options: object
        ) -> dict:
            return make_field(
                "In", "embedded", embeds=embedded_type, prefix=prefix, **options
            )

        fields_by_type = {
            "Every": [
                *map(make_field, ALL_TYPES, ALL_TYPES),
                make_field("At", "timestamp", designated=True, keep_zero=True),
            ],
            "EveryKept": [
                make_field(
                    column_type, column_type, column_type.upper(), keep_zero=True
                )
                for column_type in ALL_TYPES
                if column_type != "timestamp"
            ],
            "Clashing": [
                make_field("A", "string", "long"),
                make_field("B", "timestamp", "at"),
                make_field("C", "string", "long__string"),
            ],
            "Inner": [
                make_field("Digit", "long", "1st"),
                make_field("At", "timestamp", "timestamp"),
            ],
            "Outer": [
                make_embedded_field("Inner"),
                make_field("Skip", "nonsense", "-"),
            ],
            "Loop": [make_field("x", "long"), make_embedded_field("Loop")],
            "AboveLoop": [make_embedded_field("Loop")],
            "Hollow": [],
            "AroundHollow": [make_field("x", "long"), make_embedded_field("Hollow")],
            "NullField": [make_field("x", "long"), None],
            "NoPrefix": [make_embedded_field("Every", "")],
            "IndexedStruct": [make_embedded_field("Every", indexed=True)],
            "NoType": [make_embedded_field(None)],
            "HTTPServerV2Log_Entry": [make_field("x", "symbol", indexed=True)],
            "Spaced Name": [make_field("x", "long")],
            "Level0": [make_field("x", "long")],
            **{
                f"Level{n}": [
                    make_field("x", "long"),
                    make_embedded_field(f"Level{n - 1}", f"l{n}_"),
                ]
                for n in range(1, 12)
            },
        }
        return [
            {
                "type_name": name,
                "declared_table": (
                    "Levels" if name.startswith("Level") else self.pick([None, ""])
                ),
                "partition_by": self.pick(["DAY", "MONTH", "YEAR", "day", None]),
                "max_uncommitted_rows": self.pick([None, 0, -1, 50]),
                "commit_lag": self.pick([None, "", "soon", "15s"]),
                "fields": fields,
            }
            for name, fields in fields_by_type.items()
        ]

    def events(self) -> list[dict]:
        return [
            {
                "event_id": self.random.randrange(2),
                "ts": self.pick([None, ZERO_TIME, START]),
                "user_id": self.pick([None, 0]),
                "event_type": self.pick(["purchase", "purchase", "Purchase", "", None]),
                "value": self.pick([None, 0.0, 5.0, math.nan]),
                "props": self.pick(EDGE_CASE_STRINGS),
            }
            for _ in range(300)
        ] + [
            {"event_id": 9, "ts": datetime(2030, 1, day), "event_type": "view"}
            for day in range(1, 4)
        ]

    def documents(self) -> list[dict]:
        return [
            {
                "doc_id": doc_id,
                **{
                    name: self.pick(EDGE_CASE_STRINGS)
                    for name in ("text", "lang", "source")
                },
                "n_chars": self.pick(EDGE_CASE_LONGS),
            }
            for doc_id in range(200)
        ]


TABLES = (
    *(
        "sensor_readings",
        "status_reports",
        "user_records",
        "stored_users",
        "request_rows",
        "feed_lines",
    ),
    *("spool_chunks", "batch_records", "record_types", "events", "documents"),
)


def generate_edge_case_rows(table: str, seed: int = 0) -> list[dict]:
    return getattr(_RowGenerator(seed), table)()


def append_parquet_file(
    output_dir: Path, like: Path, table: str, rows: list[dict]
) -> None:
    """Append `rows` as a new Parquet file to a table in `output_dir`, using its schema from the `like` directory."""
    table_dir = output_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        rows, pq.ParquetDataset(like / f"{table}.parquet").schema.remove_metadata()
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_edge_case_tables(output_dir: Path, like: Path, seed: int = 0) -> None:
    for table in TABLES:
        rows = generate_edge_case_rows(table, seed)
        for start in range(2):
            append_parquet_file(output_dir, like, table, rows[start::2])


def write_empty_tables(output_dir: Path, like: Path) -> None:
    for table in TABLES:
        append_parquet_file(output_dir, like, table, [])
