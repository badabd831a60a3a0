"""Append-only folders of named loads. Writes are idempotent, so retrying after a failure does not duplicate rows."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter

from tickloom.sources.folders import Folder, UniqueFolder, unique_name

_SUCCESS = "_SUCCESS"
# Prefix of the load names generated by `RowLog.drain`.
DRAIN_PREFIX = "drain-"
_BEGUN, _ENDED = ".begun.json", ".ended.json"


class LoadFolder:
    """A folder that stores each load under `<load>/<attempt>/`.

    Each attempt writes to a new subfolder and is committed only when Spark writes its `_SUCCESS` marker. Nothing
    is overwritten, partial output from failed attempts is never read, and no atomic directory rename is required.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def finished(self) -> dict[str, str]:
        """Map each committed load to the relative path of its successful attempt."""
        return self._finished("*")

    def find(self, load: str) -> Folder | None:
        """Return the output folder of `load`, or None if it has not been committed."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", load):
            raise ValueError(
                f"a load's name is a letter or digit, then also '_', '.' and '-'; got {load!r}"
            )
        attempt = self._finished(load).get(load)
        return self.folder / attempt if attempt else None

    def _finished(self, pattern: str) -> dict[str, str]:
        markers = self.folder.glob(f"{pattern}/*/{_SUCCESS}")
        return {
            marker.partition("/")[0]: marker.rpartition("/")[0] for marker in markers
        }

    def begin(self, load: str) -> UniqueFolder:
        """Return a unique folder for a new attempt to write `load`."""
        return UniqueFolder(self.folder.spark, f"{self.folder.path}/{load}")

    @staticmethod
    def finish(attempt: Folder, writer: DataFrameWriter | None) -> Folder:
        """Write the attempt's rows, if any, and commit it with a success marker."""
        if writer is None:
            attempt.write_json(_SUCCESS, None)
        else:
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).mode("append").save(attempt.path)
        return attempt

    def write(self, writer: DataFrameWriter, load: str | None = None) -> Folder:
        """Run `writer` unless `load` is already committed, and return the load's output folder."""
        load = load or unique_name()
        return self.find(load) or self.finish(self.begin(load), writer)

    def paths(self) -> list[str]:
        """Return the output paths of all committed loads."""
        return [f"{self.folder.path}/{attempt}" for attempt in self.finished().values()]


class RowLog(LoadFolder):
    """An append-only Parquet dataset with an arbitrary schema, such as a quarantine."""

    def append(self, df: DataFrame, load: str | None = None) -> DataFrame:
        """Write `df` idempotently as `load`, rebalancing to even out file sizes, and return the persisted rows."""
        output_folder = self.write(df.hint("rebalance").write.format("parquet"), load)
        return self.folder.spark.read.schema(df.schema).parquet(output_folder.path)

    def finished(self) -> dict[str, str]:
        """Return the committed loads, excluding those already drained or written by a pending drain."""
        loads, (completed, pending) = super().finished(), self._drains()
        drained = {
            load
            for drain_id in completed
            for load in self.folder.read_json(drain_id + _BEGUN)
        }
        return {
            load: path
            for load, path in loads.items()
            if load not in drained and not load.startswith(pending)
        }

    def read(self, *loads: str) -> DataFrame:
        """Read the given loads, or all committed loads by default."""
        paths = (
            [folder.path for folder in map(self.find, loads) if folder]
            if loads
            else self.paths()
        )
        if len(paths) < max(len(loads), 1):
            raise FileNotFoundError(f"{self.folder.path} lacks {loads or 'any load'}")
        return self.folder.spark.read.option("mergeSchema", "true").parquet(*paths)

    def drain(self, handler: Callable[[DataFrame, str], None]) -> None:
        """Pass all rows to `handler`, then atomically replace them with any rows it appends to this log.

        `handler` also receives a drain ID, which must prefix all its load names. An interrupted drain is retried
        first with the same rows and ID, so each row is processed effectively once, even if new rows have arrived.
        """
        for drain_id in self._drains()[1]:
            self._run_drain(drain_id, handler)
        if loads := list(self.finished()):
            drain_id = f"{DRAIN_PREFIX}{len(self._drains()[0]):06d}"
            self.folder.write_json(drain_id + _BEGUN, loads)
            self._run_drain(drain_id, handler)

    def has_drained(self) -> bool:
        """Return whether a drain has ever been started."""
        return any(self._drains())

    def _run_drain(
        self, drain_id: str, handler: Callable[[DataFrame, str], None]
    ) -> None:
        handler(self.read(*self.folder.read_json(drain_id + _BEGUN)), drain_id)
        self.folder.write_json(drain_id + _ENDED, None)

    def _drains(self) -> tuple[set[str], tuple[str, ...]]:
        """Return the IDs of completed drains and of pending (started but incomplete) drains."""
        started, completed = (
            {marker.removesuffix(suffix) for marker in self.folder.glob(f"*{suffix}")}
            for suffix in (_BEGUN, _ENDED)
        )
        return completed, tuple(started - completed)
