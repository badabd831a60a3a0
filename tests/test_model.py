from datetime import timedelta

import pytest

from tickloom import Model, ModelError, column, embedded
from tickloom.jobs.models import DEVICE_STATUS, USER

VALUE = column("value", "long")


@pytest.mark.parametrize(
    "type_name, table",
    [
        ("User", "users"),
        ("Status", "statuss"),
        ("HTTPRequest", "http_requests"),
        ("IOWaitMS", "io_wait_mss"),
        ("Sha256Entry", "sha256_entrys"),
        ("Valve_Box", "valve__boxs"),
    ],
)
def test_default_table_name(type_name, table):
    assert Model(type_name, (VALUE,)).table == table


def test_table_name_uses_last_non_empty_override():
    model = Model("Any", (VALUE,), table="Declared")
    assert model.into().table == model.into("", None).table == "declared"
    assert model.into("a", "B", "").table == "b"


def test_embedded_fields_use_only_innermost_prefix():
    model = Model(
        "Any",
        embedded(
            "outer", "out_", [column("y", "long"), *embedded("inner", "in_", [VALUE])]
        ),
    )
    assert model.columns == ["out_y", "in_value"]
    assert model.field("in_value").source == "outer.inner.value"


def test_with_time_column_adds_timestamp_only_when_missing():
    assert "timestamp" not in DEVICE_STATUS.columns
    assert DEVICE_STATUS.with_time_column().columns == [
        *DEVICE_STATUS.columns,
        "timestamp",
    ]
    assert USER.with_time_column() == USER


@pytest.mark.parametrize(
    "declare",
    [
        lambda: column("x", "long256"),
        lambda: column("x", "geohash"),
        lambda: column("x", "encoded"),
        lambda: column("x", "Long"),
        lambda: column("x", "long", designated=True),
        lambda: column("x", "string", indexed=True),
        lambda: embedded("x", "", [VALUE]),
        lambda: Model("Any", ()),
        lambda: Model("Any", (VALUE, column("VALUE", "long"))),
        lambda: Model("Any", (column("timestamp", "timestamp"),)),
        lambda: Model("Any", (column("free-mb", "long"),)),
        lambda: Model(
            "Any", [column(name, "timestamp", designated=True) for name in "ab"]
        ),
        lambda: Model("Any", (VALUE,), partition_by="WEEK"),
        lambda: Model("Any", (VALUE,)).into("two words"),
    ],
)
def test_invalid_declarations_raise_model_error(declare):
    with pytest.raises(ModelError):
        declare()


def test_commit_lag():
    assert USER.commit_interval == timedelta(minutes=4)
    assert DEVICE_STATUS.commit_interval is None
    with pytest.raises(ModelError, match="commit lag"):
        _ = Model("Any", (VALUE,), commit_lag="soon").commit_interval


def test_model_serialization_round_trip():
    assert Model.from_dict(USER.to_dict()) == USER
