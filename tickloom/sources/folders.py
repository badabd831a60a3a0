"""Hadoop file system helpers and scratch storage in the cluster's shared folder."""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
import zlib
from collections.abc import Callable, Collection, Iterator
from contextlib import closing, contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, substring, when

from tickloom.session import collect_bounded

MAX_STAGED_KEYS = 200_000

# File systems limit names to 255 bytes, and some metastores to 128.
_MAX_PLAIN_NAME = 100
_STEM_LENGTH = 70
_STAGING_FOLDER = "0_staged"
_STAGING_FOLDERS = 32
_ROW_GROUP_BYTES = 32 << 20

# Materialises a DataFrame in the shared folder and returns a DataFrame backed by those files.
PersistFn = Callable[[DataFrame], DataFrame]


def unique_name() -> str:
    return uuid.uuid4().hex


def short_name(name: str) -> str:
    """Return a length-limited version of `name` for use in paths and the catalog.

    A long name becomes a prefix plus a hash. The result is longer than any unmodified name, so the two cannot collide.
    """
    if len(name) <= _MAX_PLAIN_NAME:
        return name
    return f"{name[:_STEM_LENGTH]}_{hashlib.sha256(name.encode()).hexdigest()[:32]}"


def short_name_column(name: Column) -> Column:
    """Return the column expression equivalent of `short_name`."""
    shortened = concat_ws(
        "_", substring(name, 1, _STEM_LENGTH), substring(sha2(name, 256), 1, 32)
    )
    return when(length(name) > _MAX_PLAIN_NAME, shortened).otherwise(name)


class Folder:
    """Lists a folder and stores small JSON metadata files in it. Row data is only read and written through Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(location).toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _at(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match `pattern`."""
        statuses = self._fs.globStatus(self._at(pattern)) or []
        return sorted(
            status.getPath().toString()[len(self.path) + 1 :] for status in statuses
        )

    def read_json(self, name: str) -> Any:
        with closing(self._fs.open(self._at(name))) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, name: str, value: Any) -> None:
        """Write a JSON file atomically, failing if it already exists."""
        temp_path = self._at(f".{unique_name()}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(value).encode())
        if self._fs.exists(self._at(name)) or not self._fs.rename(
            temp_path, self._at(name)
        ):
            raise FileExistsError(
                f"another writer has already added {self.path}/{name}"
            )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by `spark.checkpoint.dir`.

    Only a local session may do without the setting; it is given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


class UniqueFolder(Folder):
    """A new, randomly named folder under `parent`. This is the only kind of folder the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        super().__init__(spark, f"{parent}/{prefix}{unique_name()}")

    def remove(self, name: str = "") -> None:
        """Recursively delete the folder, or only its child `name` if given."""
        self._fs.delete(self._at(name), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._at(""))

    def move(self, name: str, target: UniqueFolder) -> None:
        """Move the subfolder `name` to `target`, which must not exist yet."""
        self._fs.mkdirs(target._at("").getParent())
        self._rename(name, target._at(""))

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Change the extension of Spark's output files in this folder to reflect their format."""
        for name in self.glob(f"*{old_suffix}"):
            self._rename(name, self._at(name.removesuffix(old_suffix) + new_suffix))

    def _rename(self, name: str, target: Any) -> None:
        if not self._fs.rename(self._at(name), target):
            raise OSError(f"could not rename {self.path}/{name}")


def scratch_folder(spark: SparkSession, purpose: str) -> UniqueFolder:
    return UniqueFolder(spark, get_shared_folder(spark), f"{purpose}-")


def materialised(rows: DataFrame) -> DataFrame:
    """Materialise `rows` in the shared folder to back a lazy result. The files are deleted when the application exits.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics: a later join
    broadcasts the rows only if they are small, and can otherwise split its skewed partitions.
    """
    scratch = scratch_folder(rows.sparkSession, "rows")
    materialised_df = _written(rows, scratch.path)
    scratch.remove_at_exit()
    return materialised_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[PersistFn]:
    """Yield a function like `materialised` whose files are deleted when the context exits."""
    scratch = scratch_folder(spark, "work")
    try:
        yield lambda rows: _written(rows, f"{scratch.path}/{unique_name()}")
    finally:
        scratch.remove()


def _written(rows: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
        *partition_columns
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class StagedRows(NamedTuple):
    """Rows staged on disk for efficient filtering on the string column `key`."""

    rows: DataFrame
    key: str

    def keys(self) -> list[str]:
        """Return the distinct non-null key values, sorted."""
        keys_df = self.rows.select(self.key).dropna().distinct()
        return sorted(
            row[0]
            for row in collect_bounded(
                keys_df, MAX_STAGED_KEYS, f"values of {self.key}"
            )
        )

    def only(self, keys: Collection[str]) -> DataFrame:
        buckets = sorted({zlib.crc32(key.encode()) % _STAGING_FOLDERS for key in keys})
        return self.rows.filter(
            col(_STAGING_FOLDER).isin(buckets) & col(self.key).isin(list(keys))
        )


@contextmanager
def staged_by(rows: DataFrame, key: str) -> Iterator[StagedRows]:
    """Stage `rows` in scratch files hash-partitioned by `key`. The files are deleted when the context exits.

    Each task writes to a fixed number of buckets regardless of key cardinality. Rows are sorted by key within each
    bucket, so reading a rare key skips the row groups of a hot key.
    """
    scratch = scratch_folder(rows.sparkSession, "staging")
    bucketed_df = rows.withColumn(_STAGING_FOLDER, crc32(key) % _STAGING_FOLDERS)
    try:
        yield StagedRows(
            _written(
                bucketed_df.sortWithinPartitions(_STAGING_FOLDER, key),
                scratch.path,
                _STAGING_FOLDER,
            ),
            key,
        )
    finally:
        scratch.remove()
