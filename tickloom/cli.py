"""The command line: run a job, load line files, query a store, or look after its tables."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.jobs import JOBS
from tickloom.model import PARTITION_UNITS
from tickloom.plans.export import export_table
from tickloom.plans.ingest import FeedRules
from tickloom.plans.retention import compact, expire_partitions
from tickloom.session import build_session
from tickloom.sources.folders import unique_name
from tickloom.sources.store import Store
from tickloom.streaming.feeds import stream_line_folder


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(args)


def _store(args: Namespace) -> Store:
    return Store(build_session(), args.store)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _jobs(_: Namespace) -> None:
    """list the ready-made jobs"""
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: Namespace) -> None:
    """run a ready-made job on a folder of input tables"""
    job, options = JOBS[args.job], {}
    for name in ("store", "follow"):
        if getattr(args, name):
            if name not in inspect.signature(job).parameters:
                raise SystemExit(f"{args.job} does not take --{name}")
            options[name] = _store(args) if name == "store" else True
    _output_result(job(build_session(), args.data, **options), args)


def _load_lines(args: Namespace) -> None:
    """load the line files of a folder that have not been loaded yet"""
    rules = FeedRules(infer=True, partition_by=args.partition_by)
    stream_line_folder(
        _store(args), args.name, args.folder, rules, follow=args.follow
    ).awaitTermination()


def _describe(args: Namespace) -> None:
    """list the columns of a store's tables"""
    _output_result(_store(args).describe(), args)


def _sql(args: Namespace) -> None:
    """run Spark SQL over a store's tables"""
    _output_result(
        _store(args).sql(args.statement, dict(args.arg), args.start, args.end), args
    )


def _export(args: Namespace) -> None:
    """write a table's rows as line files"""
    store, load = _store(args), unique_name()
    export_table(store, store.table(args.table), args.start, args.end, load)
    print(store.exports(args.table).find(load).path)


def _compact(args: Namespace) -> None:
    """rewrite a table's many small loads as few, ordered files"""
    compact(_store(args).table(args.table), args.partition_by)


def _expire(args: Namespace) -> None:
    """archive a table's old partitions as line files and drop them"""
    store = _store(args)
    print(
        f"expired {len(expire_partitions(store, store.table(args.table), args.before))} partitions"
    )


def _dropped(args: Namespace) -> None:
    """list the folders of a table that are no longer read and may be deleted"""
    for folder in _store(args).table(args.table).dropped_folders():
        print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tickloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable[[Namespace], None], *positional: str, has_result: bool = False
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.strip("_").replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in positional:
            subparser.add_argument(name)
        if has_result:
            subparser.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
        return subparser

    add(_jobs)
    run = add(_run, has_result=True)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data", help="the folder that holds <table>.parquet")
    run.add_argument(
        "--store",
        help="where tables are kept; by default a new folder under spark.checkpoint.dir",
    )
    run.add_argument("--follow", action="store_true", help="keep a stream open")

    load_lines = add(_load_lines, "store", "folder")
    load_lines.add_argument(
        "--name",
        default="line_files",
        help="names the checkpoint; use one name per folder",
    )
    load_lines.add_argument(
        "--partition-by", choices=PARTITION_UNITS, default="DAY", help="for new tables"
    )
    load_lines.add_argument(
        "--follow", action="store_true", help="keep waiting for new files"
    )

    add(_describe, "store", has_result=True)
    sql = add(_sql, "store", "statement", has_result=True)
    sql.add_argument(
        "--arg",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="binds :NAME",
    )

    for ranged in (sql, add(_export, "store", "table")):
        ranged.add_argument(
            "--start",
            type=datetime.fromisoformat,
            help="read only rows from this time on",
        )
        ranged.add_argument(
            "--end", type=datetime.fromisoformat, help="read only rows before this time"
        )
    add(_compact, "store", "table").add_argument(
        "--partition-by", choices=PARTITION_UNITS
    )
    add(_expire, "store", "table").add_argument("before", type=datetime.fromisoformat)
    add(_dropped, "store", "table")
    return parser
