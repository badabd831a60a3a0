"""Tests for table storage layout and recovery from a failure at any step of a write."""

import json
from dataclasses import replace
from datetime import datetime, timedelta
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, count_distinct, lit

from tests.comparing import collect_rows
from tests.helpers import (
    frame,
    create_lines_df,
    local_path,
    get_query_plan,
    reopen_store,
    stopping_at,
)
from tickloom import (
    Model,
    ModelError,
    Store,
    Table,
    Upsert,
    ValidationError,
    column,
    compact,
    expire_partitions,
    ingest_lines,
    latest_rows,
    read_archive,
    symbol_lookup,
    upsert_rows,
)
from tickloom.jobs.models import USER
from tickloom.model import PARTITION_UNITS
from tickloom.sources.folders import Folder, get_shared_folder, staged_by
from tickloom.sources.loads import LoadFolder

START = datetime(2023, 12, 30)
POINT = Model(
    "Point",
    (
        column("key", "symbol", indexed=True),
        column("ts", "timestamp", designated=True),
        column("n", "long"),
    ),
    partition_by="DAY",
)


def create_points_df(spark, hours, n=1):
    rows = [(f"k{hour % 3}", START + timedelta(hours=hour), n) for hour in hours]
    return frame(spark, "key string, ts timestamp, n bigint", rows)


def list_data_files(table, df=None):
    files_df = (
        (table.scan() if df is None else df).select("_metadata.file_path").distinct()
    )
    return {local_path(row[0]) for row in collect_rows(files_df)}


def count_rows_on_disk(table):
    return sum(
        pq.read_metadata(file).num_rows
        for file in local_path(table.folder.path).rglob("*.parquet")
    )


@pytest.fixture
def table(spark, store):
    table = store.create_table(POINT)
    table.append(create_points_df(spark, range(0, 96, 8)), "first")
    return table


def test_model_and_rows_persist_across_sessions(store, table):
    store.create_table(USER)
    reopened_store = reopen_store(store)
    assert reopened_store.table_names() == ["points", "users"]
    assert reopened_store.table("Users").model == USER
    assert collect_rows(
        reopened_store.create_table(replace(POINT, partition_by="YEAR")).read()
    ) == collect_rows(table.read())
    assert reopened_store.table("points").model.partition_by == "DAY"
    with pytest.raises(FileNotFoundError):
        reopened_store.table("missing")


def test_append_is_idempotent_only_for_named_loads(spark, table):
    table.append(create_points_df(spark, [0]), "first")
    assert table.read().count() == 12
    table.append(create_points_df(spark, [0]))
    table.append(create_points_df(spark, [0]))
    assert table.read().count() == 14


def test_append_rejects_schema_mismatch(spark, table):
    df = create_points_df(spark, [0])
    for invalid_df in (
        df.drop("ts"),
        df.withColumn("n", lit(1.5)),
        df.withColumn("other", lit(1)),
    ):
        with pytest.raises(ModelError):
            table.append(invalid_df)


def test_read_ignores_uncommitted_files(spark, store, table):
    with stopping_at(Table, "_update_catalog"):
        table.append(create_points_df(spark, [1]), "second")
    [success_marker] = local_path(table.folder.path).glob("loads/second/*/_SUCCESS")
    success_marker.unlink()
    table = reopen_store(store).table("points")
    assert table.read().count() == 12
    table.append(create_points_df(spark, [1]), "second")
    assert table.read().count() == 13


def test_task_retry_does_not_duplicate_rows(spark, store):
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 2 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost by the test")
            yield batch

    df = spark.range(100_000, numPartitions=2).selectExpr(
        "timestamp_seconds(id) AS ts", "id AS n"
    )
    table = store.create_table(POINT)
    table.append(df.mapInArrow(fail_first_attempt, df.schema))
    assert collect_rows(table.read().agg(count("n"), count_distinct("n"))) == [
        (100_000, 100_000)
    ]


def test_catalog_preserves_special_characters_in_model(spark, store):
    table = store.create_table(replace(POINT, name="it's \\ ${system:user.dir}"))
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table.identifier}").collect())
    assert json.loads(properties["tickloom.model"])["name"] == table.model.name


def test_load_retry_completes_catalog_update(spark, table):
    with stopping_at(Table, "_update_catalog"):
        table.append(create_points_df(spark, [1]), "second")
    table.append(create_points_df(spark, [1]), "second")
    assert table.read().count() == 13


def test_catalog_syncs_after_interrupted_schema_evolution(spark, store, table):
    with stopping_at(Table, "_alter"):
        table.add_columns([column("note", "string")])
    df = Store(spark, store.folder.path).table("points").read()
    assert df.filter("note IS NULL").count() == 12


def test_interrupted_registration_does_not_leave_empty_table(store, table):
    with stopping_at(Table, "recover_partitions"):
        reopen_store(store).table("points")
    assert reopen_store(store).table("points").read().count() == 12


def test_create_table_rejects_name_collision_with_unrelated_table(
    spark, store, tmp_path
):
    spark.sql(
        f"CREATE TABLE {store.database}.points (x int) USING parquet LOCATION '{tmp_path}/other'"
    )
    with pytest.raises(ModelError, match="unrelated"):
        store.create_table(POINT)


@pytest.mark.parametrize("unit", PARTITION_UNITS)
def test_time_range_reads_are_consistent_across_partition_units(spark, table, unit):
    table.set_partition_unit(unit)
    table.append(create_points_df(spark, range(1, 96, 8)))
    for start_hour, end_hour in [(0, 96), (8, 49), (48, 72), (25, 25)]:
        expected_df = create_points_df(
            spark, [hour for hour in range(start_hour, end_hour) if hour % 8 < 2]
        )
        assert collect_rows(
            table.read(
                START + timedelta(hours=start_hour), START + timedelta(hours=end_hour)
            )
        ) == collect_rows(expected_df)
    assert collect_rows(latest_rows(table, 3)) == collect_rows(
        create_points_df(spark, [81, 88, 89])
    )


def test_reads_prune_partitions(table):
    start = START + timedelta(days=3)
    # Corrupt the older files so the test fails if any of them is read.
    for file in list_data_files(
        table, table.scan().filter(col("ts") < start.isoformat())
    ):
        file.write_bytes(b"ruined")
    assert table.read(start).count() == 3
    assert latest_rows(table, 2).count() == 2


def test_latest_rows_falls_back_to_older_partitions(spark, table):
    table.append(create_points_df(spark, [-2000], n=7))
    assert collect_rows(latest_rows(table, where=col("n") == 7)) == collect_rows(
        create_points_df(spark, [-2000], n=7)
    )


def test_files_are_sorted_by_indexed_symbol_and_respect_row_limit(spark, store):
    table = store.create_table(replace(POINT, max_uncommitted_rows=10))
    table.append(create_points_df(spark, range(48)), capped=True)
    for file in list_data_files(table):
        keys = pq.ParquetFile(file).read()["key"].to_pylist()
        assert keys == sorted(keys) and len(keys) <= 10
    assert "EqualTo(key,k1)" in get_query_plan(symbol_lookup(table, key="k1"))
    with pytest.raises(ModelError, match="not a symbol"):
        symbol_lookup(table, n="1")


def test_bloom_filters_exclude_missing_values_and_scale_with_file_size(spark, store):
    table = store.create_table(POINT)
    table.append(
        spark.range(-1, 50_000).selectExpr(
            "concat('key-', id) AS key", "timestamp_millis(id) AS ts"
        )
    )
    small_file, large_file = sorted(list_data_files(table))
    assert small_file.stat().st_size < 10_000
    for key, is_excluded in (("key-7", False), ("key-7x", True)):
        probe_sql = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{large_file}', 'key', '{key}')"
        assert duckdb.sql(probe_sql).fetchall() == [(is_excluded,)]


@pytest.mark.parametrize("in_new_session", [False, True])
@pytest.mark.parametrize(
    "step", [(Folder, "write_json"), (Table, "_update_catalog"), (Table, "_alter", 2)]
)
def test_upsert_retry_does_not_double_count(spark, store, table, step, in_new_session):
    def run_upsert(target_table):
        upsert_rows(
            target_table,
            create_points_df(spark, [0, 1]),
            ["key", "ts"],
            ["ts"],
            summed=["n"],
            load="second",
        )

    unaffected_files = list_data_files(table, table.scan().filter("ts >= '2023-12-31'"))
    with stopping_at(*step):
        run_upsert(table)
    table = reopen_store(store).table("points") if in_new_session else table
    run_upsert(table)
    assert collect_rows(table.read()) == collect_rows(
        create_points_df(spark, [1, *range(8, 96, 8)]).union(
            create_points_df(spark, [0], n=2)
        )
    )
    assert unaffected_files < list_data_files(table)


def test_upsert_on_non_partition_key_rewrites_only_affected_partitions(spark, store):
    table = store.create_table(POINT)
    upsert_rows(table, create_points_df(spark, [0, 25, 50]), ["key"], ["ts"])
    unaffected_files = list_data_files(table, table.scan().filter("key != 'k1'"))
    upsert_rows(table, create_points_df(spark, [1, 73]), ["key"], ["ts"])
    assert collect_rows(table.read()) == collect_rows(
        create_points_df(spark, [0, 73, 50])
    )
    assert unaffected_files < list_data_files(table)


@pytest.mark.parametrize("step", [(Table, "rewrite"), (Table, "_update_catalog")])
def test_interrupted_compaction_has_no_loss_or_duplicates(spark, store, table, step):
    table.append(create_points_df(spark, range(1, 96, 8)))
    expected = collect_rows(table.read())
    with stopping_at(*step):
        compact(table, "MONTH")
    assert collect_rows(table.read()) == expected
    table = reopen_store(store).table("points")
    assert collect_rows(table.read()) == expected
    compact(table)
    assert collect_rows(table.read()) == expected
    assert [partition.period for partition in table.partitions()] == [
        "2023-12",
        "2024-01",
    ]
    assert len(table.dropped_folders()) == 8


@pytest.mark.parametrize("replacement", ["merge", "compaction"])
def test_readers_see_each_row_once_during_partition_replacement(
    spark, store, table, replacement
):
    table.append(create_points_df(spark, [1]))
    stale_df = table.read()
    with stopping_at(Table, "_alter", 2):
        if replacement == "merge":
            upsert_rows(table, create_points_df(spark, [1]), ["key", "ts"], ["n"])
        else:
            compact(table)
    expected = collect_rows(create_points_df(spark, [1, *range(0, 96, 8)]))
    reader_store = Store(spark, store.folder.path)
    assert spark.table(table.identifier).count() > len(expected)
    for df in (
        table.read(),
        reader_store.table("points").read(),
        reader_store.sql("SELECT * FROM points"),
    ):
        assert collect_rows(df) == expected
    with pytest.raises(Exception, match="being replaced"):
        stale_df.count()
    table.catch_up()
    assert spark.table(table.identifier).count() == stale_df.count() == len(expected)


def test_small_upsert_writes_only_its_batch_and_vacuum_leaves_only_live_rows(
    spark, store
):
    def create_updates_df(num_rows, day):
        return spark.range(num_rows).selectExpr(
            "string(id) AS key", f"timestamp'2024-01-0{day}' AS ts", "1L AS n"
        )

    table = store.create_table(
        replace(POINT, upsert=Upsert(("key",), ("ts",), summed=("n",)))
    )
    for batch_df in (
        create_updates_df(10_000, day=2),
        create_updates_df(10, day=3).union(create_updates_df(10, day=3)),
        create_updates_df(5, day=1),
    ):
        table.append(batch_df)
    assert count_rows_on_disk(table) == 10_015
    expected = [
        (datetime(2024, 1, 2), 1, 9990),
        (datetime(2024, 1, 3), 3, 5),
        (datetime(2024, 1, 3), 4, 5),
    ]
    assert (
        collect_rows(
            reopen_store(store).sql("SELECT ts, n, count(*) FROM points GROUP BY ALL")
        )
        == expected
    )
    assert table.read(end=datetime(2024, 1, 3)).count() == 9990
    assert collect_rows(latest_rows(table, ties=["key"])) == [
        ("9", datetime(2024, 1, 3), 3)
    ]
    compact(table)
    assert table.vacuum() == [] and count_rows_on_disk(table) == 10_000
    assert collect_rows(table.read().groupBy("ts", "n").count()) == expected


def test_vacuum_preserves_files_written_by_previous_run(store, table):
    reopened_table = reopen_store(store).table("points")
    compact(reopened_table, "YEAR")
    assert (
        len(reopened_table.vacuum()) == 4 and count_rows_on_disk(reopened_table) == 24
    )


def test_compaction_supports_column_named_metadata(spark, store):
    for _ in range(2):
        [table] = ingest_lines(store, create_lines_df(spark, "t _metadata=1i 5")).tables
    compact(table)
    assert (
        collect_rows(table.read().select("_metadata")) == [(1,), (1,)]
        and len(table.partitions()) == 1
    )


@pytest.mark.parametrize(
    "damage",
    [("1i", "1"), ("n=", "n "), ("n=", "m="), ("points", "pints"), ("0\n", "")],
)
def test_corrupt_archive_line_is_reported(spark, store, damage):
    table = store.create_table(POINT)
    table.append(create_points_df(spark, [0, 24]))
    expire_partitions(store, table, datetime(2025, 1, 1))
    # Corrupt one line and delete the checksum file so the corrupt data reaches the parser.
    file = min(local_path(store.archive("points").folder.path).rglob("part-*"))
    file.write_text(file.read_text().replace(*damage))
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(ValidationError, match="damaged line at byte 0"):
        read_archive(store, table)
    assert collect_rows(
        read_archive(store, table, on_error="quarantine")
    ) == collect_rows(create_points_df(spark, [24]))
    assert store.quarantine("points_damaged").read().count() == 1


@pytest.mark.parametrize("indexed", [False, True])
def test_compacted_files_are_sorted_by_index_then_timestamp(spark, store, indexed):
    table = store.create_table(
        replace(
            POINT, fields=(column("key", "symbol", indexed=indexed), *POINT.fields[1:])
        )
    )
    for start_hour in range(2):
        table.append(create_points_df(spark, range(start_hour, 96, 2)))
    compact(table, "MONTH")
    for file in list_data_files(table):
        sort_keys = [
            (indexed and row["key"], row["ts"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(sort_keys) > 24 and sort_keys == sorted(sort_keys)


def test_named_load_is_idempotent_after_compaction(spark, table):
    compact(table, "YEAR")
    table.append(create_points_df(spark, range(0, 96, 8)), "first")
    assert table.read().count() == 12


@pytest.mark.parametrize("step", [(LoadFolder, "write", 2), (Table, "drop_partitions")])
def test_interrupted_expiry_has_no_loss_or_duplicates(spark, store, table, step):
    cutoff = datetime(2024, 1, 1, 12)
    with stopping_at(*step):
        expire_partitions(store, table, cutoff)
    assert table.read().count() == 12
    table.append(create_points_df(spark, [1]))
    expire_partitions(store, table, cutoff)
    assert collect_rows(read_archive(store, table)) == collect_rows(
        create_points_df(spark, [1, *range(0, 48, 8)])
    )
    assert collect_rows(reopen_store(store).table("points").read()) == collect_rows(
        create_points_df(spark, range(48, 96, 8))
    )


def test_staging_uses_shared_folder_and_cleans_up(spark):
    shared_dir = local_path(get_shared_folder(spark))
    assert str(shared_dir) == spark.conf.get("spark.checkpoint.dir")
    with staged_by(create_points_df(spark, range(3)), "key") as staged:
        assert (
            staged.keys() == ["k0", "k1", "k2"]
            and staged.only(["k0", "k2"]).count() == 2
        )
        assert len(list(shared_dir.glob("staging-*"))) == 1
    assert list(shared_dir.glob("staging-*")) == []


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
