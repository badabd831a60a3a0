"""Test byte-exact JSON serialization and error handling for values that cannot be encoded or decoded."""

import base64
import json
import math
import re
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_rows
from tests.helpers import frame
from tickloom import (
    Codec,
    Model,
    append_records,
    column,
    encode_records,
    query_records,
    read_records,
)
from tickloom.functions.json_writing import to_json_text
from tickloom.jobs.models import USER_JSON

NOTE = Model("Note", (column("id", "long"), column("body", "json", keep_zero=True)))


def number_text(value):
    if (
        value == 0
        or -6 <= int(np.format_float_scientific(value).partition("e")[2]) < 21
    ):
        return np.format_float_positional(value, trim="-")
    return np.format_float_scientific(value, trim="-", exp_digits=1)


def encode_json_string(text):
    escapes = {
        "\\b": "\\u0008",
        "\\f": "\\u000c",
        **{c: f"\\u{ord(c):04x}" for c in "<>&\u2028\u2029"},
    }
    return re.sub(
        r"(?s)\\.|.",
        lambda match: escapes.get(match[0], match[0]),
        json.dumps(text, ensure_ascii=False),
    )


def serialize_with_spark(spark, ddl, values):
    df = frame(spark, f"value {ddl}", [(value,) for value in values])
    return [
        row[0]
        for row in df.select(
            to_json_text(df.value, df.schema["value"].dataType)
        ).collect()
    ]


@pytest.mark.parametrize("ddl, kind", [("double", np.float64), ("float", np.float32)])
def test_floats_serialize_to_shortest_round_trip_decimal(spark, ddl, kind):
    rng = np.random.default_rng(0)
    edge_cases = [
        0.0,
        -0.0,
        21,
        100,
        0.1,
        1e7,
        1e-3,
        1e-6,
        9.9e-7,
        1e20,
        1e21,
        1.5e21,
        2e23,
        2e-9,
        123456789.125,
    ]
    random_bit_floats = np.frombuffer(rng.bytes(8000), kind)
    typical_values = rng.normal(size=999) * 10.0 ** (np.arange(999) % 32 - 8)
    values = [
        *kind(edge_cases),
        *kind(typical_values),
        *random_bit_floats[np.isfinite(random_bit_floats)],
    ]
    values += [kind(n) * np.finfo(kind).smallest_subnormal for n in range(1, 1500)]
    assert serialize_with_spark(spark, ddl, map(float, values)) == list(
        map(number_text, values)
    )


def test_serializes_nested_timestamps_maps_and_nulls(spark):
    values = [
        {
            "at": datetime(2024, 1, 3, 9, 5, 0, 250000),
            "m": {"é": [1.0, None], "<": None, "B": []},
            "raw": b"\xff",
        },
        {"at": datetime.min, "m": None, "raw": None},
        {"at": None, "m": {"a": [math.nan]}, "raw": None},
        None,
    ]
    assert serialize_with_spark(
        spark, "struct<at timestamp, m map<string, array<double>>, raw binary>", values
    ) == [
        '{"at":"2024-01-03T09:05:00.25Z","m":{"\\u003c":null,"B":[],"é":[1,null]},"raw":"/w=="}',
        '{"at":"0001-01-01T00:00:00Z","m":null,"raw":null}',
        None,
        None,
    ]


def test_unserializable_value_fails_write_or_is_quarantined(spark, store):
    rows = [
        (1, {"inner": [{"x": 2.0}]}),
        (2, {"inner": [{"x": 1.0}, {"x": -math.inf}]}),
    ]
    records_df = frame(
        spark, "id bigint, body struct<inner array<struct<x double>>>", rows
    )
    with pytest.raises(Exception, match="body.inner.x is not finite"):
        append_records(store, records_df, NOTE)
    table = append_records(store, records_df, NOTE, on_error="quarantine")
    assert collect_rows(table.read().select("id", "body")) == [
        (1, '{"inner":[{"x":2}]}')
    ]
    assert collect_rows(
        store.quarantine("notes_no_json").read().select("id", "bad_member")
    ) == [(2, "inner.x")]
    lines_df, rejected_df = encode_records(records_df, NOTE)
    assert collect_rows(lines_df.select("line")) == [
        ('notes id=1i,body="eyJpbm5lciI6W3sieCI6Mn1dfQ=="',)
    ]
    assert collect_rows(rejected_df.select("id", "failed_columns")) == [(2, ["body"])]


def test_undecodable_rows_raise_or_are_quarantined_with_failed_columns(spark, store):
    rows = [
        (1, '{"abc":5}'),
        (2, '{"abc":"5"}'),
        (3, "{"),
        (0, None),
        (0, "[]"),
        (None, None),
    ]
    df = frame(spark, "id bigint, body string", rows).selectExpr(
        "*", "now() AS timestamp"
    )
    store.create_table(NOTE).append(df)
    reciprocal_codec = Codec(
        decode=lambda number: 1 / number, fails=lambda number: number == 0
    )
    model = Model(
        "Note",
        (
            column("id", "long", codec=reciprocal_codec),
            column("body", "json", shape=USER_JSON),
        ),
    )
    assert collect_rows(
        read_records(store, model, on_error="quarantine").select("id", "body.abc")
    ) == [(None, None), (1, 5)]
    quarantined_df = (
        store.quarantine("notes_unreadable").read().select("id", "failed_columns")
    )
    assert collect_rows(quarantined_df) == [
        (0, ["id", "body"]),
        (0, ["id"]),
        (2, ["body"]),
        (3, ["body"]),
    ]
    for record_id, column_name in ((0, "id"), (2, "body")):
        with pytest.raises(Exception, match=f"cannot read the column {column_name}"):
            query_records(
                store, "SELECT id, body FROM notes WHERE id = ?", model, [record_id]
            ).count()


def expected_packed_row(row):
    for name in ("temperature", "humidity"):
        if not math.isfinite(row[name] or 0):
            return row["reading_id"], None, None, name
    row = {**row, "flags": (row["extra"] or {}).get("flags")}
    serializers = {
        "ts": lambda ts: f'"{ts.isoformat(timespec="microseconds").rstrip("0").rstrip(".")}Z"',
        "temperature": lambda number: number_text(np.float64(number)),
        "humidity": lambda number: number_text(np.float32(number)),
        "frame": lambda data: f'"{base64.b64encode(data).decode()}"',
        "flags": lambda flags: format_json_object(
            {flag: flags.count(flag) for flag in sorted(set(flags) - {None})}
        ),
    }
    text = format_json_object(
        {
            name: "null" if row[name] is None else serialize(row[name])
            for name, serialize in serializers.items()
        }
    )
    return row["reading_id"], text, base64.b64encode(text.encode()).decode(), None


def format_json_object(members):
    return (
        "{"
        + ",".join(
            f"{encode_json_string(name)}:{text}" for name, text in members.items()
        )
        + "}"
    )
