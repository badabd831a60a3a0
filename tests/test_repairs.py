"""Tests for row erasure, clock repair, reconciliation and quarantine replay, including retries of interrupted runs."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, collect_rows
from tests.helpers import frame, create_lines_df, local_path, reopen_store, stopping_at
from tickloom import (
    FeedRules,
    Model,
    ModelError,
    Table,
    column,
    erase_rows,
    ingest_lines,
    reconcile,
    repair_clock_faults,
    replay_quarantine,
)
from tickloom.jobs import JOBS
from tickloom.jobs.sql import statement
from tickloom.sources.loads import RowLog

SAMPLE = Model(
    "Sample",
    (
        column("key", "symbol"),
        *(
            column(name, "timestamp", designated=name == "ts")
            for name in ("ts", "clock", "got")
        ),
    ),
    partition_by="DAY",
)
GAUGE = Model("Gauge", (column("level", "byte"), column("tag", "uuid")))


def make_timestamp(day, minute=0):
    return datetime(2024, 1, day, 12, minute)


def create_samples_df(spark, *rows):
    return frame(spark, "key string, ts timestamp", list(rows))


def test_erase_rows_deletes_from_disk_and_preserves_other_partitions(spark, store):
    table = store.create_table(SAMPLE)
    table.append(
        create_samples_df(
            spark,
            ("gone", make_timestamp(1)),
            ("gone", make_timestamp(2)),
            (None, make_timestamp(2)),
            ("Gone", make_timestamp(3)),
        )
    )
    keys_df = frame(spark, "key string", [("gone",), (None,)])
    unaffected_partition = table.partitions()[-1]
    with stopping_at(Table, "_alter", 2):
        erase_rows(table, keys_df)
    assert collect_rows(table.read().select("key")) == [(None,), ("Gone",)]
    assert erase_rows(table, keys_df) == []
    files = local_path(table.folder.path).rglob("*.parquet")
    assert sorted(
        str(key) for file in files for key in pq.ParquetFile(file).read()["key"]
    ) == ["Gone", "None"]
    assert [partition.period for partition in table.partitions()] == [
        "2024-01-02",
        "2024-01-03",
    ] and unaffected_partition in table.partitions()


def test_clock_repair_uses_lower_median_lag_per_key(spark, store):
    epoch = datetime(1970, 1, 1)
    rows = [
        ("a", make_timestamp(9), make_timestamp(9, lag)) for lag in (1, 2, 3, 4)
    ] + [("a", None, make_timestamp(9))] * 3
    rows += [
        ("a", epoch, make_timestamp(10, 30)),
        ("b", epoch, make_timestamp(10)),
        (None, make_timestamp(9), make_timestamp(9, 5)),
        (None, make_timestamp(20), make_timestamp(10)),
    ]
    rows += [
        ("b", make_timestamp(17), make_timestamp(10)),
        ("c", make_timestamp(17, 1), make_timestamp(10)),
    ]
    table = store.create_table(SAMPLE)
    samples_df = frame(spark, "key string, clock timestamp, got timestamp", rows)
    table.append(samples_df.selectExpr("*", "coalesce(clock, got) AS ts"), "first")
    with stopping_at(Table, "_update_catalog"):
        repair_clock_faults(table, "key", "clock", "got", timedelta(days=7))
    table = reopen_store(store).table("samples")
    repair_clock_faults(table, "key", "clock", "got", timedelta(days=7))
    expected_repairs = [
        (None, make_timestamp(10)),
        ("a", make_timestamp(10, 28)),
        ("b", make_timestamp(17)),
        ("c", make_timestamp(10)),
    ]
    assert collect_rows(
        table.read().filter("ts != clock").select("key", "ts")
    ) == expected_repairs and table.read().count() == len(rows)
    assert [period for period, load in table.partitions() if load == "first"] == [
        "2024-01-09"
    ]


def test_reconcile_backfills_each_missing_row_once(spark, store):
    table = store.create_table(SAMPLE)
    table.append(
        create_samples_df(
            spark,
            *(
                (key, make_timestamp(1))
                for key in ("once", "twice", "twice", "foreign", "foreign")
            )
        )
    )
    log_df = create_samples_df(
        spark,
        *((key, make_timestamp(1)) for key in ("once", "once", "twice", "lost", "lost"))
    )
    with stopping_at(Table, "_update_catalog"):
        reconcile(store, table, log_df, ["key"], "repair")
    assert collect_rows(reconcile(store, table, log_df, ["key"], "repair")) == [
        ("lost", 0),
        ("twice", 2),
    ]
    assert (
        collect_rows(reconcile(store, table, log_df, ["key"])) == [("twice", 2)]
        and table.read().count() == 6
    )


@pytest.mark.parametrize(
    "step", [(Table, "_register"), (Table, "_commit"), (RowLog, "append", 2)]
)
def test_replay_retry_with_new_lines_has_no_loss_or_duplicates(spark, store, step):
    lines_df = create_lines_df(
        spark,
        "gauges level=1",
        "gauges level=2.5",
        "gauges level=x",
        "other v=x",
        "broken line here",
    )
    ingest_lines(store, lines_df, FeedRules([GAUGE], infer=True))
    corrected_rules = FeedRules([GAUGE.retyped(level="double", tag="string")])
    with stopping_at(*step):
        replay_quarantine(store, corrected_rules)
    store = reopen_store(store)
    assert store.quarantine("lines").read().count() == 4
    late_df = create_lines_df(spark, 'gauges level=3,tag="any"').selectExpr(
        "*", "'gauges' AS table_name"
    )
    store.quarantine("lines").append(late_df)
    replay_quarantine(store, corrected_rules)
    assert collect_rows(store.table("gauges").read().select("level")) == [
        (1.0,),
        (2.5,),
        (3.0,),
    ]
    quarantined_df = store.quarantine("lines").read().select("line")
    assert collect_rows(quarantined_df) == [
        ("broken line here",),
        ("gauges level=x",),
        ("other v=x",),
    ]


def test_widen_columns_rejects_type_narrowing(store):
    with pytest.raises(ModelError, match="cannot become"):
        store.create_table(GAUGE).widen_columns(GAUGE.retyped(level="boolean").fields)


def test_replay_job_is_idempotent(spark, store, tiny_dir):
    JOBS["quarantine_replay"](spark, str(tiny_dir), store)
    rerun_df = JOBS["quarantine_replay"](spark, str(tiny_dir), reopen_store(store))
    assert_matches_sql(rerun_df, statement("quarantine_replay"), tiny_dir)
