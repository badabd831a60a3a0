"""Test feeds with many tables, very long table names and compressed files."""

import bz2
import gzip
import lzma

import pytest

from tests.comparing import collect_rows
from tests.helpers import create_lines_df, local_path, reopen_store, stopping_at
from tests.odd_tables import LONG_NAME
from tickloom import (
    Table,
    forward_by_table,
    ingest_lines,
    read_line_files,
    stream_line_folder,
)
from tickloom.sources import line_files
from tickloom.sources import table as table_module
from tickloom.sources.folders import short_name


def test_tables_with_same_schema_share_write_and_recover_from_interruption(
    spark, store, monkeypatch
):
    lines_df = create_lines_df(
        spark,
        *(f"t{n % 12} v={n}i {n * 10**14}" for n in range(60)),
        "empty v=1i,w=x",
        "odd w=t",
    )
    writer_calls = []
    load_writer = table_module.load_writer
    monkeypatch.setattr(
        table_module,
        "load_writer",
        lambda *args: writer_calls.append(args) or load_writer(*args),
    )
    with stopping_at(Table, "_commit", 5):
        ingest_lines(store, lines_df, load="once")
    assert len(writer_calls) == 2
    tables = {
        table.name: table
        for table in ingest_lines(reopen_store(store), lines_df, load="once").tables
    }
    assert (tables["empty"].read().count(), tables["odd"].read().count()) == (0, 1)
    for index in range(12):
        assert collect_rows(tables[f"t{index}"].read().select("v")) == [
            (n,) for n in range(index, 60, 12)
        ]


def test_long_table_names_do_not_collide(spark, store):
    names = [LONG_NAME, f"{LONG_NAME}y", short_name(LONG_NAME)]
    lines_df = create_lines_df(
        spark, *(f"{name} v={index}i" for index, name in enumerate(names))
    )
    ingest_lines(store, lines_df)
    assert reopen_store(store).table_names() == sorted(names)
    assert collect_rows(reopen_store(store).sql(f"SELECT v FROM {LONG_NAME}y")) == [
        (1,)
    ]
    forward_by_table(store, lines_df, "feed")
    folders = local_path(store.exports("feed").paths()[0]).glob("table_name=*")
    assert {folder.name for folder in folders} == {
        f"table_name={short_name(name)}" for name in names
    }


def test_compressed_files_are_read_in_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_files, "_WHOLE_FILE_BYTES", 7)
    lines = [f't v={n}i,s="a\\\nb"' for n in range(100)]
    content = "".join(f"{line}\n" for line in lines).encode()
    (tmp_path / "a[1] {x,y}.gz").write_bytes(
        gzip.compress(content[:500]) + gzip.compress(content[500:])
    )
    (tmp_path / "b.bz2").write_bytes(bz2.compress(content + b"tail"))
    actual = collect_rows(read_line_files(spark, str(tmp_path)))
    assert [row[2:] for row in actual] == [(line, True) for line in 2 * lines] + [
        ("tail", False)
    ]
    assert all(
        content[offset:].startswith(line.encode()) for _, offset, line, _ in actual[:-1]
    )


@pytest.mark.parametrize(
    "name, compress", [("lines.txt", gzip.compress), ("lines.xz", lzma.compress)]
)
def test_batch_fails_when_file_cannot_be_decompressed(store, tmp_path, name, compress):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / name).write_bytes(compress(b"t v=1i\n"))
    with pytest.raises(Exception, match="is compressed"):
        stream_line_folder(store, "files", str(tmp_path / "in")).awaitTermination()
    assert store.checkpoint("files").glob("commits/[0-9]*") == []
