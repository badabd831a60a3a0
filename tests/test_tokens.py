"""Tests for value encoding and parsing: tokens, JSON, base64 and plain text. Malformed samples are synthetic."""

import base64
import json
import math
import struct
from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import StructType

from tests.comparing import collect_rows
from tests.helpers import frame
from tests.odd_tables import JSON_TEXTS, TEXT_CASES_BY_TYPE, UUID
from tickloom.functions.base64_text import from_base64, to_base64
from tickloom.functions.json_text import from_json_text, matches_json_schema, is_json
from tickloom.functions.json_writing import to_json_text
from tickloom.functions.text_form import from_text
from tickloom.functions.times import from_nanos
from tickloom.functions.tokens import (
    from_token,
    to_token,
    token_matches_type,
    token_kind,
)
from tickloom.model import STORAGE_TYPES

SAMPLE_TIMESTAMP = datetime(2024, 1, 2, 3, 4, 5, 123456)


def apply_to_values(spark, column_fn, data_type, values):
    df = frame(spark, f"place int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in collect_rows(df.select("place", column_fn(col("value"))))
    ]


@pytest.mark.parametrize(
    "column_type, value, token",
    [
        ("boolean", True, "true"),
        ("byte", -128, "-128"),
        ("short", 32767, "32767i"),
        ("int", 2147483647, "2147483647i"),
        ("long", -(2**63), "-9223372036854775808i"),
        ("float", 16777.216796875, "16777.216797"),
        ("double", -math.inf, "-Inf"),
        ("char", "中", "中"),
        ("symbol", 'a b,c=d"e\\\n\r', 'a\\ b\\,c\\=d"e\\\\\\\n\\\r'),
        ("string", 'a b,c=d"e\\\n\r', '"a b,c=d\\"e\\\\\\\n\\\r"'),
        ("uuid", UUID, f'"{UUID}"'),
        ("binary", b"hi", '"aGk="'),
        ("json", '{"k":1}', '"eyJrIjoxfQ=="'),
        ("date", SAMPLE_TIMESTAMP.replace(microsecond=123000), "1704164645123"),
        ("timestamp", SAMPLE_TIMESTAMP, "1704164645123456t"),
    ],
)
def test_token_round_trips_for_each_type(spark, column_type, value, token):
    assert apply_to_values(
        spark,
        lambda v: to_token(v, column_type),
        STORAGE_TYPES[column_type],
        [value, None],
    ) == [token, None]
    assert apply_to_values(
        spark, lambda t: from_token(t, column_type), "string", [token, None]
    ) == [value, None]
    assert apply_to_values(
        spark, lambda t: token_matches_type(t, column_type), "string", [token]
    ) == [column_type != "symbol"]


def test_double_token_rounds_exact_binary_value_to_six_decimals(spark):
    rng = Random(1)
    random_doubles = (struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000))
    numbers = [
        0.0,
        -0.0,
        -1e-9,
        5e-7,
        1e9,
        1e16,
        2.0**63,
        -1.7e300,
        *filter(math.isfinite, random_doubles),
    ]
    numbers += [
        (rng.randrange(10 ** rng.randrange(1, 17)) + 0.5) / 1e6 for _ in range(5000)
    ]
    numbers += [rng.randrange(2 ** rng.randrange(1, 53)) / 128 for _ in range(5000)]
    assert apply_to_values(
        spark, lambda v: to_token(v, "double"), "double", numbers
    ) == [f"{number:.6f}" for number in numbers]


def test_infers_token_types(spark):
    expected_types = {
        '"a"': "string",
        "-1i": "long",
        "5t": "timestamp",
        "t": "boolean",
        "7": "double",
        "+Inf": "double",
    }
    expected_types |= dict.fromkeys(
        [
            "x",
            "T",
            "1.5i",
            "9223372036854775808i",
            "253402300800000000t",
            "1.",
            "Inf",
            "1d",
        ]
    )
    assert apply_to_values(spark, token_kind, "string", expected_types) == list(
        expected_types.values()
    )


def test_nanoseconds_are_floored(spark):
    nanos = [1999, -1, -1000, -1001, -(2**63), 2**63 - 1]
    assert apply_to_values(
        spark, lambda n: unix_micros(from_nanos(n)), "bigint", nanos
    ) == [n // 1000 for n in nanos]


def test_base64_encodes_without_line_breaks_and_decodes_strictly(spark):
    data = bytes(range(256))
    assert apply_to_values(spark, to_base64, "binary", [data, b"", None]) == [
        base64.b64encode(data).decode(),
        "",
        None,
    ]
    decoded = {
        "aGk=": b"hi",
        "aG\r\nk=": b"hi",
        "": b"",
        **dict.fromkeys(["aGk", "aG k=", "aQ==aQ==", "a-_k", "!!!!"]),
    }
    assert apply_to_values(spark, from_base64, "string", decoded) == list(
        decoded.values()
    )


def test_json_escapes_special_characters(spark):
    text = '"\\b\n\r\t\b\f\x1f<>&' + chr(0x2028) + "é/]"
    expected = (
        '"\\"\\\\b\\n\\r\\t'
        + "".join(f"\\u{code:04x}" for code in (8, 12, 31, 60, 62, 38, 0x2028))
        + 'é/]"'
    )
    string_type = StructType.fromDDL("string")
    assert apply_to_values(
        spark, lambda v: to_json_text(v, string_type), "string", [text, None]
    ) == [expected, None]


def test_strict_json_validation_matches_python_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_strict_json(text):
        try:
            json.loads(text, parse_constant=reject_constant)
        except ValueError:
            return False
        return True

    rng = Random(2)
    fragments = [*'{}[]:," \\-.e01', '"k"', '"k":', "null", "true", "1.5"]
    texts = JSON_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(20_000)
    ]
    assert apply_to_values(spark, is_json, "string", texts) == list(
        map(is_strict_json, texts)
    )


def test_parses_json_with_nested_schema(spark):
    schema = StructType.fromDDL(
        "n int, items array<struct<ok boolean, x double>>, by_name map<string,binary>"
    )
    valid_text = '{"N":1,"n":null,"Items":[{"ok":true,"x":2},null],"by_name":{"a":"aGk=","b":null,"a":"aG8="},"more":0}'
    [value] = apply_to_values(
        spark, lambda t: from_json_text(t, schema), "string", [valid_text]
    )
    assert (value["n"], value["items"]) == (1, [{"ok": True, "x": 2.0}, None])
    assert dict(value["by_name"]) == {"a": b"ho", "b": None}
    invalid_texts = [
        '{"n":"1"}',
        '{"n":2147483648}',
        '{"items":[{"ok":1}]}',
        '{"items":{}}',
        '{"by_name":{"a":"?"}}',
        "[]",
    ]
    is_valid = apply_to_values(
        spark,
        lambda t: matches_json_schema(t, schema),
        "string",
        [valid_text, "null", *invalid_texts],
    )
    assert is_valid == [True] * 2 + [False] * len(invalid_texts)


@pytest.mark.parametrize("column_type", TEXT_CASES_BY_TYPE)
def test_from_text_parses_only_valid_values(spark, column_type):
    valid_texts, invalid_texts = TEXT_CASES_BY_TYPE[column_type]
    is_valid = apply_to_values(
        spark,
        lambda t: from_text(t, column_type).isNotNull(),
        "string",
        valid_texts + invalid_texts,
    )
    assert is_valid == [True] * len(valid_texts) + [False] * len(invalid_texts)


def test_from_text_accepts_only_years_in_nanosecond_range(spark):
    texts = [f"{year:04d}-06-15T00:00:00Z" for year in range(10_000)]
    timestamps = apply_to_values(
        spark, lambda t: from_text(t, "timestamp"), "string", texts
    )
    assert [ts.year for ts in timestamps if ts] == list(range(1678, 2262))
