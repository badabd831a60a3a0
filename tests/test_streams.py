"""Tests that streaming results match batch results regardless of micro-batch boundaries or interrupted writes."""

import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, collect_rows
from tests.helpers import local_path, reopen_store, stopping_at
from tests.odd_tables import append_parquet_file, generate_edge_case_rows
from tickloom import Table, stream_line_folder, stream_records
from tickloom.jobs import JOBS
from tickloom.jobs.delivery import InputDataset
from tickloom.jobs.models import STREAM_SCHEMAS, USER
from tickloom.jobs.sql import statement
from tickloom.operators.spool import split_spool
from tickloom.sources.loads import LoadFolder
from tickloom.streaming.receiver import stream_spool

ARRIVAL_ORDER = ("received_at", "line_id")
# Maps each job to its input table and the columns that define the required arrival order.
FEEDS = {
    "stream_lines_ingest": ("feed_lines", ("line_id",)),
    "stream_inferred_tables": ("feed_lines", ARRIVAL_ORDER),
    "stream_drop_resends": ("feed_lines", ARRIVAL_ORDER),
    "stream_users_commit_policy": ("user_records", ("record_id",)),
    "stream_mixed_batches": ("batch_records", ("batch_id",)),
    "stream_status_export": ("status_reports", ("report_id",)),
    "stream_latest_status": ("status_reports", ("report_id",)),
    "stream_spool_split": ("spool_chunks", ("chunk_id",)),
    "stream_window_rollup": ("sensor_readings", ("reading_id",)),
}


def split_into_batches(table_name, order_cols, split_fractions):
    """Split the table's edge-case rows by `order_cols` at each fraction, keeping equal sort keys in the same batch."""
    rows = generate_edge_case_rows(table_name)
    sort_keys = sorted({tuple(row[name] for name in order_cols) for row in rows})
    boundaries = [
        sort_keys[int(fraction * len(sort_keys))] for fraction in split_fractions
    ]
    batches = [[] for _ in range(len(boundaries) + 1)]
    for row in rows:
        batches[
            sum(
                boundary <= tuple(row[name] for name in order_cols)
                for boundary in boundaries
            )
        ].append(row)
    return batches


@pytest.mark.parametrize("name", FEEDS)
def test_stream_recovers_from_interrupted_batch(spark, store, tmp_path, tiny_dir, name):
    (table_name, order_cols), data_dir = FEEDS[name], tmp_path / "data"
    first_batch, second_batch, third_batch = split_into_batches(
        table_name, order_cols, [0.01, 0.5]
    )
    append_parquet_file(
        data_dir, tiny_dir, "record_types", generate_edge_case_rows("record_types")
    )

    append_parquet_file(data_dir, tiny_dir, table_name, first_batch)
    JOBS[name](spark, str(data_dir), store)
    append_parquet_file(data_dir, tiny_dir, table_name, second_batch)
    step = (
        (LoadFolder, "write", 2)
        if name == "stream_status_export"
        else (Table, "_update_catalog")
    )
    with stopping_at(*step):
        JOBS[name](spark, str(data_dir), store)
    append_parquet_file(data_dir, tiny_dir, table_name, third_batch)
    assert_matches_sql(
        JOBS[name](spark, str(data_dir), reopen_store(store)), statement(name), data_dir
    )


def test_spool_preserves_line_numbers_across_batches(spark, store, tmp_path, tiny_dir):
    for batch in split_into_batches(
        "spool_chunks", ("chunk_id",), [0.2, 0.4, 0.6, 0.8]
    ):
        append_parquet_file(tmp_path, tiny_dir, "spool_chunks", batch)
        time.sleep(0.02)
    input_dir = str(tmp_path / "spool_chunks.parquet")
    chunks_df = (
        spark.readStream.schema(STREAM_SCHEMAS["spool_chunks"])
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    stream_spool(store, "spool", chunks_df).awaitTermination()
    expected_df = (
        split_spool(spark.read.parquet(input_dir)).filter("complete").drop("complete")
    )
    assert collect_rows(
        store.table("spool_lines").read().drop("timestamp")
    ) == collect_rows(expected_df)
    conn_file_pair_count = (
        spark.read.parquet(input_dir)
        .select("conn_id", "_metadata.file_name")
        .distinct()
        .count()
    )
    assert store.table("spool_connections").scan().count() == conn_file_pair_count


@pytest.mark.parametrize(
    "name", ["stream_inferred_tables", "stream_drop_resends", "stream_mixed_batches"]
)
def test_processes_ordered_backlog_in_bounded_batches(
    spark, store, tmp_path, tiny_dir, name
):
    (table_name, order_cols), data_dir = FEEDS[name], tmp_path / "data"
    append_parquet_file(
        data_dir, tiny_dir, "record_types", generate_edge_case_rows("record_types")
    )
    for batch in split_into_batches(table_name, order_cols, [0.3, 0.6]):
        append_parquet_file(data_dir, tiny_dir, table_name, batch)
        time.sleep(0.02)
    assert_matches_sql(
        JOBS[name](spark, str(data_dir), store, files_per_batch=1),
        statement(name),
        data_dir,
    )
    assert len(store.folder.glob("checkpoints/*/commits/[0-9]*")) == 3
    assert len(store.folder.glob("checkpoints/*/carried/*/*/_SUCCESS")) == (
        2 if name == "stream_drop_resends" else 0
    )


def test_follow_mode_respects_commit_lag_and_max_rows_per_file(
    spark, store, tmp_path, tiny_dir
):
    model = replace(USER, commit_lag="500ms", max_uncommitted_rows=5)
    records = generate_edge_case_rows("user_records")
    append_parquet_file(tmp_path, tiny_dir, "user_records", [])
    stream_df = InputDataset(spark, str(tmp_path)).stream("user_records")
    query = stream_records(
        store, "users", stream_df, model, arrival="received_at", follow=True
    )
    try:
        append_parquet_file(tmp_path / "outbox", tiny_dir, "user_records", records)
        [file] = (tmp_path / "outbox").glob("*/*")
        file.rename(tmp_path / "user_records.parquet/new.parquet")
        deadline = time.monotonic() + 60
        while store.table("users").read().count() < len(records):
            assert time.monotonic() < deadline and query.isActive
            time.sleep(0.2)
    finally:
        query.stop()
    files = local_path(store.table("users").folder.path).rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) == 5


def test_stream_line_folder_ingests_each_file_exactly_once(store, tmp_path):
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()

    def ingest_files(target_store):
        stream_line_folder(
            target_store, "files", str(input_dir), max_bytes_per_batch=1
        ).awaitTermination()

    (input_dir / "a").write_text('t v=1i,s="x\\\nt v=99i"\nt v=98i')
    ingest_files(store)
    (input_dir / "b").write_text("t v=2i\n")
    (input_dir / "c").write_text("t v=3i\n")
    with stopping_at(Table, "_update_catalog", 2):
        ingest_files(store)
    store = reopen_store(store)
    ingest_files(store)
    ingest_files(store)
    assert collect_rows(store.table("t").read().select("v", "s")) == [
        (1, "x\nt v=99i"),
        (2, None),
        (3, None),
    ]
    assert collect_rows(store.quarantine("lines").read().select("line", "reason")) == [
        ("t v=98i", "unfinished")
    ]
