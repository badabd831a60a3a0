"""Tests for converting records to and from table rows and line protocol. All names and addresses are fictional."""

from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql.functions import lit, pandas_udf

from tests.comparing import collect_dicts, collect_rows
from tests.helpers import frame
from tickloom import (
    Codec,
    Model,
    ModelError,
    ValidationError,
    append_batch,
    append_records,
    append_text_rows,
    column,
    embedded,
    encode_records,
    nest_records,
    query_records,
    read_records,
    to_stored_form,
)
from tickloom.jobs.models import USER

BIRTHDAY = datetime(2024, 1, 2, 3, 4, 5, 123456)
USER_COLUMNS = """
    record_id bigint, name string, email string, email_me_2 string, age smallint, long_number bigint,
    birthday timestamp, ts timestamp, body binary, options struct<max_age bigint, length_max string>,
    json_field struct<abc bigint, xyz string>
"""
USER_RECORD = (
    *(
        0,
        "Ada Example",
        "ada@example.test",
        "ada.2@example.test",
        45,
        123456789012345,
        BIRTHDAY,
    ),
    *(BIRTHDAY.replace(year=2027), b"hi", (4325, "455"), (245, "a test")),
)
SPARSE = Model(
    "Sparse",
    (
        column("s", "symbol"),
        column("n", "long"),
        column("k", "long", keep_zero=True),
        column("b", "boolean"),
        column("ts", "timestamp", designated=True),
    ),
    table="t",
)


@pytest.fixture
def user(spark):
    return frame(spark, USER_COLUMNS, [USER_RECORD])


def test_encodes_nested_record_as_line(user):
    [row] = collect_dicts(
        encode_records(user.withColumn("ignored_field", lit("x")), USER).accepted
    )
    assert row["line"] == (
        'users,email=ada@example.test record_id=0i,name="Ada Example",email_me_2="ada.2@example.test",age=45i,'
        'long_num=123456789012345i,birthday=1704164645123456t,body="aGk=",opts_max_age=4325i,opts_length_max="455",'
        'json_field="eyJhYmMiOjI0NSwieHl6IjoiYSB0ZXN0In0=" 1798859045123456000'
    )


def test_encoding_omits_zero_values_and_empty_sections(spark):
    expected_lines = {
        (
            "a",
            1,
            2,
            True,
            datetime(1970, 1, 1, 0, 0, 1),
        ): "t,s=a n=1i,k=2i,b=true 1000000000",
        ("", 0, 0, False, datetime(1970, 1, 1)): "t k=0i 0",
        ("a", 0, 0, False, datetime.min): "t,s=a k=0i",
        ("a", 0, None, False, datetime(1969, 12, 31, 23, 59, 59)): "t,s=a -1000000000",
        (None, None, None, None, None): "t",
    }
    records_df = frame(
        spark,
        "s string, n bigint, k bigint, b boolean, ts timestamp",
        list(expected_lines),
    )
    assert {
        row[:-1]: row[-1]
        for row in collect_rows(encode_records(records_df, SPARSE).accepted)
    } == expected_lines


def test_keep_zero_encodes_zero_values(spark):
    zeros = {
        "symbol": "''",
        "string": "''",
        "uuid": "''",
        "char": "0",
        "date": "0L",
        "timestamp": "0L",
        "float": "0F",
    }
    zeros |= {"json": "named_struct('k', 0)", "binary": "''"}
    model = Model(
        "Zero",
        [
            column(column_type, column_type, column_type[:2], keep_zero=True)
            for column_type in zeros
        ],
    )
    records_df = spark.range(1).selectExpr(
        *(f"{zero} AS `{column_type}`" for column_type, zero in zeros.items())
    )
    [row] = collect_dicts(encode_records(records_df, model).accepted)
    assert (
        row["line"]
        == 'zeros,sy= st="",uu="",ch=\0,da=0,ti=0t,fl=0.000000,js="eyJrIjowfQ==",bi=""'
    )


def test_rejects_unencodable_records_and_lists_invalid_columns(spark):
    model = Model(
        "Any",
        (
            column("c", "char"),
            column("u", "uuid"),
            column("ts", "timestamp", designated=True),
        ),
    )
    records_df = frame(
        spark,
        "c int, u string, ts timestamp",
        [(32, "x", None), (65, None, datetime(2262, 1, 1))],
    )
    accepted_df, rejected_df = encode_records(records_df, model)
    assert accepted_df.isEmpty()
    assert collect_rows(rejected_df) == [
        (32, "x", None, ["c", "u"]),
        (65, None, datetime(2262, 1, 1), ["ts"]),
    ]


def test_record_round_trips_through_table(store, user):
    append_records(store, user, USER)
    assert collect_rows(read_records(store, USER)) == collect_rows(user)


def test_query_records_maps_columns_by_position(store, user):
    append_records(store, user, USER)
    model = Model(
        "Summary",
        (
            column("who", "symbol"),
            *embedded("figures", "f_", [column("years", "long")]),
        ),
    )
    statement = (
        "SELECT upper(email), max(age) FROM users WHERE name = :name GROUP BY email"
    )
    records_df = query_records(store, statement, model, {"name": "Ada Example"})
    assert collect_dicts(records_df) == [
        {"who": "ADA@EXAMPLE.TEST", "figures": {"years": 45}}
    ]
    assert query_records(store, statement, model, {"name": "x' OR '1' = '1"}).isEmpty()
    assert store.spark.catalog.currentDatabase() == "default"
    with pytest.raises(ModelError, match="2 columns"):
        nest_records(store.sql("SELECT email FROM users"), model)


def test_designated_timestamp_accepts_epoch_microseconds(spark):
    model = Model("Any", (column("ts", "timestamp", designated=True),))
    records_df = frame(
        spark, "ts bigint, received timestamp", [(1_500_000, BIRTHDAY), (0, BIRTHDAY)]
    )
    stored_rows = collect_rows(to_stored_form(records_df, model, "received"))
    assert stored_rows == [(datetime(1970, 1, 1, 0, 0, 1, 500000),), (BIRTHDAY,)]


@pytest.mark.parametrize(
    "given, message",
    [
        ("port bigint", "net.port: .* does not take bigint"),
        ("port string", "net.port"),
        ("other int", "no such"),
    ],
)
def test_schema_mismatch_raises_before_creating_tables(
    spark, store, user, given, message
):
    invalid_input = (
        frame(spark, f"net struct<{given}>", []),
        Model("Peer", embedded("net", "net_", [column("port", "int")])),
    )
    with pytest.raises(ModelError, match=message):
        append_batch(store, [(user, USER), invalid_input])
    assert store.table_names() == []


def test_rejects_conflicting_column_type(spark, store):
    append_records(store, spark.range(1), Model("Any", (column("id", "long"),)))
    with pytest.raises(ModelError, match="another kind of column id"):
        append_records(store, spark.range(1), Model("Any", (column("id", "date"),)))


def test_codec_supports_pandas_udf(spark, store):
    @pandas_udf("bigint")
    def to_cents(price: pd.Series) -> pd.Series:
        return (price * 100).round().astype("int64")

    model = Model(
        "Price",
        (column("price", "long", codec=Codec(to_cents, lambda cents: cents / 100)),),
    )
    table = append_records(store, frame(spark, "price double", [(12.34,)]), model)
    assert collect_rows(table.read().select("price")) == [(1234,)]
    assert collect_rows(read_records(store, model)) == [(12.34,)]


class TestTextRows:
    MODEL = Model(
        "Request",
        (column("id", "long"), column("status", "short"), column("cached", "boolean")),
    )

    @pytest.fixture
    def rows(self, spark):
        return frame(
            spark,
            "id bigint, status string, cached string",
            [(1, "200", ""), (2, " 200", "TRUE")],
        )

    def test_strict_mode_reports_invalid_field_and_writes_nothing(self, store, rows):
        with pytest.raises(ValidationError, match="status: ' 200'"):
            append_text_rows(store, rows, self.MODEL)
        assert store.table_names() == []

    def test_strict_mode_writes_valid_rows(self, store, rows):
        table = append_text_rows(store, rows.where("id = 1"), self.MODEL)
        assert collect_rows(table.read().drop("timestamp")) == [(1, 200, None)]

    def test_quarantines_invalid_rows_unchanged(self, store, rows):
        assert (
            append_text_rows(store, rows, self.MODEL, on_error="quarantine")
            .read()
            .count()
            == 1
        )
        assert collect_rows(store.quarantine("requests").read()) == [
            (2, " 200", "TRUE", ["status", "cached"])
        ]
