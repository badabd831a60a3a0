import pytest

from tests.comparing import collect_rows
from tests.helpers import local_path
from tickloom.cli import main
from tickloom.jobs import JOBS


def run_cli(capsys, *args):
    main([str(arg) for arg in args])
    return capsys.readouterr().out


def test_lists_jobs_with_descriptions(capsys):
    job_descriptions = dict(
        line.split(maxsplit=1) for line in run_cli(capsys, "jobs").splitlines()
    )
    assert list(job_descriptions) == list(JOBS)


def test_table_lifecycle(spark, capsys, tmp_path):
    store_dir = tmp_path / "store"
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()
    (input_dir / "lines").write_text(
        "t,room=a v=1i 1000\nt,room=b v=2i 1704067200000000000\n"
    )
    run_cli(capsys, "load-lines", store_dir, input_dir)
    statement = "SELECT v FROM t WHERE room = :room"
    run_cli(
        capsys,
        "sql",
        store_dir,
        statement,
        "--arg",
        "room",
        "b",
        "--output",
        tmp_path / "found",
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "found"))) == [(2,)]
    run_cli(capsys, "compact", store_dir, "t", "--partition-by", "YEAR")
    assert (
        run_cli(capsys, "expire", store_dir, "t", "2000-01-01")
        == "expired 1 partitions\n"
    )
    assert len(run_cli(capsys, "dropped", store_dir, "t").splitlines()) == 3
    export_dir = local_path(run_cli(capsys, "export", store_dir, "t").strip())
    assert (
        "".join(file.read_text() for file in export_dir.glob("part-*"))
        == "t,room=b v=2i 1704067200000000000\n"
    )
