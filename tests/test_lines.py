"""Test raw lines, line files and connection chunks. The lines are synthetic, and many are deliberately malformed."""

import re
from datetime import datetime
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct, timestamp_micros, to_json

from tests.comparing import collect_dicts, collect_rows
from tests.helpers import frame, create_lines_df, local_path, reopen_store
from tests.odd_tables import MALFORMED_LINES
from tickloom import (
    FeedRules,
    Model,
    Store,
    append_records,
    column,
    encode_records,
    encode_rows,
    export_table,
    forward_by_table,
    ingest_lines,
    parse_lines,
    read_line_files,
    symbol_lookup,
)
from tickloom.functions.times import time_literal
from tickloom.jobs.models import DEVICE_STATUS, READING
from tickloom.operators.inference import classify_lines
from tickloom.operators.parsing import (
    parse_with_fast_path,
    to_typed_rows,
    parse_valid_lines,
)
from tickloom.operators.spool import split_spool
from tickloom.sources.line_files import lines_of_files, list_files

NOON = datetime(2024, 1, 1, 12)


def ingest(store, *lines):
    lines_df = create_lines_df(store.spark, *lines)
    return ingest_lines(
        store, lines_df, arrival=time_literal(NOON), arrival_order=["line_id"]
    )


def reference_split_lines(text):
    """Split text on unescaped newlines, one character at a time, and return (line, complete) pairs."""
    lines, line, is_escaped = [], "", False
    for character in text:
        if character == "\n" and not is_escaped:
            lines.append((line, True))
            line = ""
        else:
            line += character
        is_escaped = character == "\\" and not is_escaped
    return [*lines, (line, False)] if line else lines


def test_ingesting_raw_line_creates_table(store):
    line = "table_abc,symbol_a=abcd1234 col_a=42323532i,col_b=f,ts=1704164645123456t 1704164645123456789"
    [table] = ingest(store, line).tables
    expected_ts = datetime(2024, 1, 2, 3, 4, 5, 123456)
    assert [field.type for field in table.model.fields] == [
        "symbol",
        "long",
        "boolean",
        "timestamp",
        "timestamp",
    ]
    assert collect_dicts(symbol_lookup(table, symbol_a="abcd1234")) == [
        {
            "symbol_a": "abcd1234",
            "col_a": 42323532,
            "col_b": False,
            "ts": expected_ts,
            "timestamp": expected_ts,
        }
    ]


def test_parses_well_formed_lines(spark):
    expected = {
        "T": ("t", [], [], None),
        "t 5": ("t", [], [], 5),
        "t,S=a\\ 5": ("t", ["s"], ["a\\ 5"], None),
        "t,s= v=0i -1000": ("t", ["s", "v"], ["", "0i"], -1000),
        't,s="a=b v="x, y=\\"z\\" 7",w=a=b': (
            "t",
            ["s", "v", "w"],
            ['"a=b', '"x, y=\\"z\\" 7"', "a=b"],
            None,
        ),
        't v="'
        + '\\"' * 200_000
        + '"': ("t", ["v"], ['"' + '\\"' * 200_000 + '"'], None),
    }
    parsed_df = parse_lines(create_lines_df(spark, *expected)).select(
        "line", "table_name", "names", "tokens", "nanos"
    )
    assert {row[0]: row[1:] for row in collect_rows(parsed_df)} == expected


def test_malformed_lines_are_quarantined_unchanged(store):
    assert ingest(store, *MALFORMED_LINES).tables == []
    quarantined = collect_rows(store.quarantine("lines").read())
    assert quarantined == [
        (*row, "malformed", None, None) for row in enumerate(MALFORMED_LINES)
    ]


def test_schema_evolution_keeps_first_inferred_type_across_sessions_and_adds_columns(
    store,
):
    ingest(store, "t v=?", "t v=1i,w=?")
    store = reopen_store(store)
    [table], rejected_df = ingest(store, "t v=1.5", "t,s=a v=2i", "t s=3i")
    assert collect_rows(rejected_df.select("line_id", "reason", "column_name")) == [
        (0, "conflict", "v"),
        (2, "conflict", "s"),
    ]
    assert collect_dicts(table.read()) == [{"v": 2, "timestamp": NOON, "s": "a"}]


def test_ingest_enforces_column_types_of_existing_table(store):
    fields = (
        column("level", "byte"),
        column("grade", "char"),
        column("at", "timestamp", designated=True),
    )
    store.create_table(Model("Gauge", fields))
    [table], rejected_df = ingest(
        store, "gauges level=7,grade=t,more=1i 1000", "gauges level=300", "gauges at=1t"
    )
    assert collect_rows(table.read()) == [
        (7, "t", datetime(1970, 1, 1, microsecond=1), 1)
    ]
    assert collect_rows(rejected_df.select("reason", "column_name")) == [
        ("misfit", "at"),
        ("misfit", "level"),
    ]


def test_quarantined_lines_can_be_reingested_with_corrected_model(
    spark, store, tmp_path
):
    narrow_rules, wide_rules = (
        FeedRules([Model("Gauge", (column("level", column_type),))])
        for column_type in ("short", "int")
    )
    ingest_lines(
        store,
        create_lines_df(spark, "gauges level=1i", "gauges level=70000i"),
        narrow_rules,
    )
    [table], rejected_df = ingest_lines(
        Store(spark, str(tmp_path / "other")),
        store.quarantine("lines").read(),
        wide_rules,
    )
    assert (
        collect_rows(table.read().select("level")) == [(70000,)]
        and rejected_df.isEmpty()
    )


def test_fast_path_matches_general_parser(spark, odd_dir, tiny_dir):
    rng = Random(3)
    edge_case_df, typical_df = (
        spark.read.parquet(f"{folder}/sensor_readings.parquet")
        for folder in (odd_dir, tiny_dir)
    )
    records_df = edge_case_df.union(typical_df)
    encoded_lines = [
        line
        for (line,) in collect_rows(
            encode_records(records_df, READING).accepted.select("line").distinct()
        )
    ]

    def corrupt_line(line):
        position = rng.randrange(len(line) + 1)
        return (
            line[:position]
            + rng.choice(["", *' ,="\\\n9-iA'])
            + line[position + rng.choice([0, 1, 9, 999]) :]
        )

    lines_df = create_lines_df(
        spark,
        *encoded_lines,
        *map(corrupt_line, [line for line in encoded_lines if len(line) < 999] * 30),
    )
    lines_df = lines_df.repartition(4)

    def collect_readings_as_json(parsed_df, expected_model):
        classified_df = classify_lines(
            parsed_df, {READING.table: READING.fields}, lit(False)
        )
        valid_df = classified_df.filter("table_name = 'readings' AND misfit IS NULL")
        typed_df = to_typed_rows(
            valid_df, READING, timestamp_micros("line_id"), expected_model
        )
        return collect_rows(typed_df.select(to_json(struct("*"))))

    fast_path_df = parse_with_fast_path(lines_df, [READING])
    assert (
        fast_path_df.filter("table_name IS NOT NULL AND names IS NULL").count() > 1000
    )
    assert collect_readings_as_json(fast_path_df, READING) == collect_readings_as_json(
        parse_lines(lines_df), None
    )


ROW_STRATEGY = st.tuples(
    *(
        st.none() | strategy
        for strategy in [
            st.text(),
            st.text(' ,="\\\n\rx1'),
            st.text(' ,="\\\n\rx1'),
            st.binary(),
        ]
    ),
    *(
        st.none() | strategy
        for strategy in [
            st.integers(-(2**63), 2**63 - 1),
            st.booleans(),
            st.datetimes(),
        ]
    ),
    st.datetimes(datetime(1678, 1, 1), datetime(2261, 12, 31)),
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(ROW_STRATEGY, min_size=30, max_size=60))
def test_encode_parse_round_trip(spark, values):
    column_types = [
        "symbol",
        "symbol",
        "string",
        "binary",
        "long",
        "boolean",
        "timestamp",
    ]
    model = Model(
        "Any",
        (
            *map(column, "abcdefg", column_types),
            column("ts", "timestamp", designated=True),
        ),
    )
    df = frame(
        spark,
        ", ".join(f"{field.name} {field.storage_type}" for field in model.fields),
        values,
    )
    lines_df = encode_rows(df, model).accepted.select("line")
    assert collect_rows(
        to_typed_rows(parse_valid_lines(lines_df), model, lit(None))
    ) == collect_rows(df)


@pytest.mark.parametrize("range_bytes", [1, 7, 64, 1 << 20])
def test_reading_line_files_is_independent_of_split_size(spark, tmp_path, range_bytes):
    rng = Random(range_bytes)
    texts = [
        "",
        "\n",
        "\\",
        "a\\\n",
        "a\\\\\nb",
        *("".join(rng.choices("\\\\\n\r é", k=150)) for _ in range(6)),
    ]
    folder = tmp_path / "odd %41 name"
    folder.mkdir()
    for index, text in enumerate(texts):
        (folder / f"{index:02d}").write_bytes(text.encode())
    lines = collect_rows(
        lines_of_files(list_files(spark.read, str(folder)), range_bytes)
    )
    assert [row[2:] for row in lines] == [
        record for text in texts for record in reference_split_lines(text)
    ]


def test_reads_line_spanning_multiple_splits(spark, tmp_path):
    text = "a\n" + "\\" * 400_001 + "\nb\n" + "\\" * 400_000 + "\nc"
    (tmp_path / "long").write_text(text)
    lines = collect_rows(
        lines_of_files(list_files(spark.read, str(tmp_path)), range_bytes=100_000)
    )
    assert [row[2:] for row in lines] == reference_split_lines(text)


def test_unterminated_lines_and_invalid_utf8_are_quarantined(spark, store, tmp_path):
    (tmp_path / "feed").write_bytes(b't v=1i\nt s="\xff"\nt v=2i')
    [table], rejected_df = ingest_lines(
        store, read_line_files(spark, str(tmp_path / "feed"))
    )
    assert collect_rows(table.read().drop("timestamp")) == [(1,)]
    assert collect_rows(rejected_df.select("offset", "reason")) == [
        (7, "malformed"),
        (15, "unfinished"),
    ]


def test_export_ingest_round_trip(spark, store, tmp_path, tiny_dir):
    reports_df = spark.read.parquet(str(tiny_dir / "status_reports.parquet"))
    table = append_records(store, reports_df, DEVICE_STATUS, arrival="received_at")
    export_table(store, table, start=NOON)
    lines_df = read_line_files(spark, store.exports(table.name).paths())
    [reloaded_table], _ = ingest_lines(
        Store(spark, str(tmp_path / "other")), lines_df, FeedRules([DEVICE_STATUS])
    )
    assert (
        collect_rows(reloaded_table.read())
        == collect_rows(table.read(start=NOON))
        != []
    )


def test_forwarding_adds_missing_timestamps_once_and_partitions_by_table(spark, store):
    lines_df = create_lines_df(spark, "A v=1i", 'b v="x\\\ny 5" 7', "broken line")
    forward_by_table(store, lines_df, "first", arrival=time_literal(NOON))
    [path] = store.exports("first").paths()
    partition_contents = {
        file.parent.name: file.read_bytes()
        for file in local_path(path).glob("*/part-*")
    }
    assert partition_contents == {
        "table_name=a": b"A v=1i 1704110400000000000\n",
        "table_name=b": b'b v="x\\\ny 5" 7\n',
    }
    second_result = forward_by_table(store, read_line_files(spark, path), "second")
    assert collect_rows(second_result.accepted.select("stamped")) == [
        (False,),
        (False,),
    ]
    assert collect_rows(store.quarantine("lines").read().select("line")) == [
        ("broken line",)
    ]


@pytest.mark.parametrize("longest_chunk", [1, 3, 40])
def test_split_spool_is_independent_of_chunk_size(spark, small_slices, longest_chunk):
    rng = Random(longest_chunk)
    texts = [
        "".join(rng.choices(["\\", "\n", "a", "\\" * 30], [4, 4, 2, 0.1], k=size))
        for size in (3000, 40, 1)
    ]
    split_into_chunks = re.compile(f"(?s).{{,{longest_chunk}}}").findall
    chunks = enumerate(
        (conn_id, chunk)
        for conn_id, text in enumerate(texts)
        for chunk in split_into_chunks(text)
    )
    chunks_df = frame(
        spark,
        "chunk_id bigint, conn_id bigint, content string",
        [(n, *chunk) for n, chunk in chunks],
    )
    assert collect_rows(split_spool(chunks_df)) == [
        (conn_id, line_no, *record)
        for conn_id, text in enumerate(texts)
        for line_no, record in enumerate(
            (record for record in reference_split_lines(text) if record[0]), start=1
        )
    ]
