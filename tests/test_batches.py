"""Tests for record type declarations and mixed-type batches."""

from itertools import groupby

import pytest

from tests.comparing import collect_rows
from tests.helpers import frame, local_path
from tickloom import (
    check_record_types,
    export_batches,
    resolve_record_types,
    route_batches,
    valid_models,
)
from tickloom.operators import record_types


@pytest.fixture
def declarations(spark, odd_dir):
    return spark.read.parquet(str(odd_dir / "record_types.parquet"))


@pytest.fixture
def records(spark, odd_dir):
    return spark.read.parquet(str(odd_dir / "batch_records.parquet"))


def make_nested_types(declarations, depth, prefixes):
    """Build a chain of record types, each with one column and the previous type embedded once per prefix."""

    def make_fields(level):
        base_field = {"name": "inner", "type": "embedded", "embeds": f"T{level - 1}"}
        embedded_fields = [
            {**base_field, "field": prefix, "prefix": f"{prefix}{level}"}
            for prefix in prefixes
        ]
        return [
            {"field": "x", "name": "x", "type": "long"},
            *(embedded_fields if level else []),
        ]

    rows = [
        (f"T{level}", None, None, None, None, make_fields(level))
        for level in range(depth + 1)
    ]
    return frame(declarations.sparkSession, declarations.schema.toDDL(), rows)


def make_outermost_type(declarations, depth, prefixes):
    resolved_types = resolve_record_types(
        make_nested_types(declarations, depth, prefixes)
    )
    return next(
        record_type for record_type in resolved_types if record_type.name == f"T{depth}"
    )


def test_resolves_deeply_nested_types(declarations):
    outermost_type = make_outermost_type(declarations, 1100, "a")
    assert (outermost_type.depth, len(outermost_type.model.fields)) == (1100, 1101)


def test_exponential_column_growth_is_rejected_early(declarations):
    assert "comes twice" in make_outermost_type(declarations, 200, "ab").problem


@pytest.mark.parametrize("prefixes", ["a", "ab"])
def test_distributed_validation_matches_resolved_models(declarations, prefixes):
    declarations = declarations.union(make_nested_types(declarations, 70, prefixes))
    validation_df = check_record_types(declarations)
    resolved_types = resolve_record_types(declarations)
    assert valid_models(validation_df) == [
        record_type.model for record_type in resolved_types if record_type.model
    ]
    expected_depths = [
        (record_type.name, record_type.table, record_type.depth)
        for record_type in resolved_types
    ]
    assert (
        collect_rows(validation_df.select("type_name", "table_name", "depth"))
        == expected_depths
    )


def test_exceeding_type_limit_raises_instead_of_truncating(declarations, monkeypatch):
    monkeypatch.setattr(record_types, "MAX_RECORD_TYPES", 3)
    with pytest.raises(ValueError, match="more than 3 record types"):
        resolve_record_types(declarations)


def test_each_batch_is_fully_stored_or_fully_quarantined(store, declarations, records):
    tables = route_batches(store, records, resolve_record_types(declarations))
    quarantined_df = store.quarantine("batches").read()
    expected_df = records.join(quarantined_df, "batch_id", "semi")
    assert collect_rows(quarantined_df.select(*records.columns)) == collect_rows(
        expected_df.select(*records.columns)
    )
    assert (
        0
        < quarantined_df.count()
        == records.count() - sum(table.read().count() for table in tables)
    )
    column_types = {
        field.name: field.type for field in store.table("shared").model.fields
    }
    assert (column_types["long"], column_types["long__long"]) == ("string", "long")


def test_quarantined_batch_loads_once_its_type_is_declared(
    store, declarations, records
):
    resolved_types = resolve_record_types(declarations)
    batch_df = records.filter("batch_id = 0 AND type_name = 'Outer'")
    assert (
        route_batches(
            store,
            batch_df,
            [
                record_type
                for record_type in resolved_types
                if record_type.name != "Outer"
            ],
        )
        == []
    )
    tables = route_batches(store, store.quarantine("batches").read(), resolved_types)
    assert sum(table.read().count() for table in tables) == batch_df.count() > 0


def test_each_batch_is_exported_to_one_file_in_order(
    spark, store, declarations, records
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        accepted_df, _ = export_batches(
            store, records, resolve_record_types(declarations)
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    file_contents = [
        file.read_bytes()
        for path in store.exports("batches").paths()
        for file in local_path(path).glob("part-*")
    ]
    sorted_rows = collect_rows(accepted_df.select("batch_id", "record_id", "line"))
    messages = [
        "".join(f"{row[2]}\n" for row in rows).encode()
        for _, rows in groupby(sorted_rows, lambda row: row[0])
    ]
    assert len(file_contents) > 1 and sum(map(len, file_contents)) == sum(
        map(len, messages)
    )
    assert all(
        any(message in content for content in file_contents) for message in messages
    )
