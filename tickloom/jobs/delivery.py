"""Shared job setup: a directory of input tables and an output store."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Iterable
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from tickloom.jobs.models import ARRIVAL_ORDER, STREAM_SCHEMAS
from tickloom.model import Model
from tickloom.plans.append import append_records
from tickloom.plans.ingest import FeedRules, IngestResult, ingest_lines
from tickloom.session import configure, create_literal_df, parallelism, spread
from tickloom.sources.store import Store
from tickloom.sources.table import Table

_BATCH_BYTES_PER_TASK = 512 << 20
_LISTING_LOCK = threading.Lock()


class ChangedInputError(RuntimeError):
    """Raised when an input table's files have changed since the store first loaded them."""


class InputDataset:
    """A set of Parquet tables at `<data_dir>/<name>.parquet`, each a single file or a directory.

    Batch jobs derive their load IDs from `data_dir`, so reruns with the same directory and store are idempotent. If
    the input files have changed, `ChangedInputError` is raised instead of silently skipping the new rows: put each
    dataset in its own directory, or use a stream. Different jobs may load the same rows under different load IDs,
    so give each its own store. If `store` is omitted, jobs that write get a new one in the cluster's shared directory.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store: Store | None = None
    ) -> None:
        self.spark = configure(spark)
        self._data_dir = str(data_dir).rstrip("/")
        self._store = store

    @cached_property
    def store(self) -> Store:
        return self._store or Store.scratch(self.spark)

    def read(self, name: str) -> DataFrame:
        path = f"{self._data_dir}/{name}.parquet"
        if self._store:
            self._require_same_files(path, f"{self.load(name)}.json")
        return self.spark.read.parquet(path)

    def _require_same_files(self, path: str, manifest_name: str) -> None:
        """Check that the table's files are unchanged since the store first read them, using only file metadata."""
        checksum = bit_xor(xxhash64("path", "length", "modificationTime")).alias(
            "checksum"
        )
        file_stats_df = (
            self.spark.read.format("binaryFile")
            .load(path)
            .agg(count("*").alias("n_files"), checksum)
        )
        fingerprint = file_stats_df.first().asDict()
        manifest_dir = self.store.folder / "deliveries"
        with _LISTING_LOCK:
            if not manifest_dir.glob(manifest_name):
                manifest_dir.write_json(manifest_name, fingerprint)
        if manifest_dir.read_json(manifest_name) != fingerprint:
            raise ChangedInputError(
                f"the files of {path} have changed since {self.store.folder.path} first read them"
            )

    def read_spread(self, name: str) -> DataFrame:
        """Read a table, partitioned so that expensive per-row work uses all cores even for a single small file."""
        return spread(self.read(name))

    def stream(
        self, name: str, any_order: bool = False, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a table as a file stream, including files that are added later.

        Rows may be out of order across pending files, so by default those files form one micro-batch. Jobs that
        tolerate out-of-order rows can set `any_order` to split a large backlog into several micro-batches, reducing
        reprocessing after a restart. `files_per_batch` also splits the backlog, but the caller must guarantee that
        all rows in an older file precede those in newer files.
        """
        reader = self.spark.readStream.schema(STREAM_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        elif any_order:
            reader = reader.option(
                "maxBytesPerTrigger", _BATCH_BYTES_PER_TASK * parallelism(self.spark)
            )
        # The file stream source requires a directory or a glob pattern; the braces make the path a glob.
        return reader.parquet(f"{self._data_dir}/{{{name}.parquet}}")

    def load(self, part: str = "all") -> str:
        """Return the load ID used to write `part` of this dataset."""
        return f"{part}-{hashlib.sha256(self._data_dir.encode()).hexdigest()[:16]}"

    def append(self, records_df: DataFrame, model: Model, part: str = "all") -> Table:
        """Append typed records from this dataset. Missing timestamps default to the arrival time."""
        return append_records(
            self.store, records_df, model, arrival="received_at", load=self.load(part)
        )

    def ingest(
        self, lines_df: DataFrame, rules: FeedRules, part: str = "all"
    ) -> IngestResult:
        """Ingest lines from this dataset's raw feed in arrival order."""
        options = {
            "arrival": "received_at",
            "arrival_order": ARRIVAL_ORDER,
            "load": self.load(f"feed-{part}"),
        }
        return ingest_lines(self.store, spread(lines_df), rules, **options)


def received_before(cutoff: datetime) -> Column:
    """Build a filter for rows received before `cutoff`.

    The cutoff is passed as a string, which is coerced to the column's type, to allow Parquet predicate pushdown.
    """
    return col("received_at") < cutoff.isoformat()


def split_by_arrival(df: DataFrame, cutoff: datetime) -> dict[str, DataFrame]:
    """Split `df` into rows received before `cutoff` and rows received at or after it."""
    is_early = received_before(cutoff)
    return {"early": df.filter(is_early), "rest": df.filter(~is_early)}


def time_range_aggs(time_column: str) -> list[Column]:
    return [F.min(time_column).alias("first_ts"), F.max(time_column).alias("last_ts")]


def union_all(spark: SparkSession, dfs: Iterable[DataFrame], ddl: str) -> DataFrame:
    """Union any number of DataFrames with schema `ddl`, combining them pairwise to keep the query plan shallow."""
    level = list(dfs) or [create_literal_df(spark, [], ddl)]
    while len(level) > 1:
        unions = [left.union(right) for left, right in zip(level[::2], level[1::2])]
        level = unions + level[2 * len(unions) :]
    return level[0]
