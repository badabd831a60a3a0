"""Read and write directories of line-protocol text files.

An escaped newline is a backslash followed by a literal LF, so `spark.read.text` would split records incorrectly.
Small and compressed files are read whole by Spark. To avoid reading a large file in a single task, its byte ranges
are distributed across tasks. Each task opens the file through PyArrow and reads the records that start in its
ranges. File contents are never shuffled.
"""

from __future__ import annotations

import math
import posixpath
import re
import sys
from collections.abc import Iterable, Iterator
from functools import cache
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.streaming import DataStreamReader

from tickloom.session import collect_bounded

# Maximum number of files per read. Spark already holds the file listing on the driver.
MAX_FILES = 1_000_000

_WHOLE_FILE_BYTES = 16 << 20
_TASK_BYTES = 128 << 20
_RANGES_PER_TASK = 16
_MIN_RANGE_BYTES = 256 << 10
_LOOKAHEAD_BYTES = 1 << 16
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_LINE_SCHEMA = "file string, offset bigint, line binary, complete boolean"
# Codecs by file extension, and the magic bytes of gzip, bzip2, zstd, lz4, xz and zip.
_CODECS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}
_COMPRESSED = re.compile(
    rb"\x1f\x8b|BZh[1-9]1AY&SY|\x28\xb5\x2f\xfd|\x04\x22\x4d\x18|\xfd7zXZ|PK\x03\x04"
)
_LF, _BACKSLASH = b"\n\\"

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def line_writer(lines_df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that outputs the `line` column as LF-terminated UTF-8 text."""
    return (
        lines_df.select("line", *partition_by)
        .write.format("text")
        .option("lineSep", "\n")
        .partitionBy(*partition_by)
    )


def list_files(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Return the `path` and `length` of every file under `paths`.

    A streaming reader lists each file only once, so files must be created atomically.
    """
    files_df = (
        reader.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    return files_df.select("path", "length")


def read_line_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the lines of all files under `paths`. See `lines_of_files` for the output schema."""
    return lines_of_files(list_files(spark.read, paths))


def lines_of_files(files: DataFrame, range_bytes: int | None = None) -> DataFrame:
    """Read the listed files into a DataFrame with one row per line.

    The columns are `file`, `offset` (in bytes), `line` (without its LF) and `complete`, which is false for trailing
    text not terminated by an unescaped LF. Files with a `.gz`, `.bz2` or `.zst` extension are decompressed and are
    limited to 2 GB. Any other compressed file fails the job.
    """
    spark = files.sparkSession
    file_sizes = dict(collect_bounded(files, MAX_FILES, "line files"))
    large_files = {
        path: length
        for path, length in file_sizes.items()
        if length > (range_bytes or _WHOLE_FILE_BYTES)
        and not path.endswith(tuple(_CODECS))
    }
    contents_df = _load_exact_paths(
        spark, file_sizes.keys() - large_files.keys()
    ).select("path", "content")
    lines_df = contents_df.mapInArrow(_read_whole_files, _LINE_SCHEMA)
    if large_files:
        lines_df = lines_df.union(
            _read_lines_by_range(
                _load_exact_paths(spark, large_files),
                sum(large_files.values()),
                range_bytes,
            )
        )
    return lines_df.withColumn("line", col("line").cast("string"))


def _load_exact_paths(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in sorted(paths)
    ]
    return spark.read.format("binaryFile").schema(_LISTING_SCHEMA).load(escaped_paths)


def _read_lines_by_range(
    files: DataFrame, total_bytes: int, range_bytes: int | None
) -> DataFrame:
    num_tasks = max(
        math.ceil(total_bytes / _TASK_BYTES),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    range_bytes = range_bytes or max(
        total_bytes // (num_tasks * _RANGES_PER_TASK), _MIN_RANGE_BYTES
    )
    range_starts = sequence(lit(0), col("length") - 1, lit(range_bytes))
    return (
        files.select("path", "length", explode(range_starts).alias("start"))
        .withColumn("stop", col("start") + range_bytes)
        .repartition(min(num_tasks, total_bytes // range_bytes + 1))
        .mapInArrow(_read_ranges, _LINE_SCHEMA)
    )


def open_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path string to an Arrow file system and the path within it."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _read_whole_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = pa.input_stream(
                content.as_buffer(),
                compression=_CODECS.get(posixpath.splitext(path)[1]),
            )
            offset, data = 0, stream.read(_WHOLE_FILE_BYTES)
            while chunk := stream.read(_WHOLE_FILE_BYTES):
                if last_line_end := int(_find_line_ends(data).max(initial=0)):
                    yield _split_lines(path, offset, data[:last_line_end])
                offset = offset + last_line_end
                data = data[last_line_end:] + chunk
            if data:
                yield _split_lines(path, offset, data)


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    get_file_system = cache(open_file_system)
    for batch in batches:
        for split in batch.to_pylist():
            parent, name = posixpath.split(split["path"])
            file_system, folder = get_file_system(parent)
            with file_system.open_input_file(posixpath.join(folder, name)) as file:
                start, stop = (
                    _find_next_line_start(file, split[bound], split["length"])
                    for bound in ("start", "stop")
                )
                if start < stop:
                    yield _split_lines(split["path"], start, _read(file, start, stop))


def _read(file: BinaryIO, start: int, stop: int) -> bytes:
    file.seek(start)
    return file.read(stop - start)


def _find_next_line_start(file: BinaryIO, position: int, length: int) -> int:
    """Return the offset of the first line starting at or after `position`, or `length` if there is none."""
    if position == 0 or position >= length:
        return min(position, length)
    search_radius = _LOOKAHEAD_BYTES
    while True:
        start = max(position - search_radius, 0)
        stop = min(position + search_radius, length)
        data = _read(file, start, stop)
        has_full_backslash_run = start == 0 or data[: position - start - 1].strip(b"\\")
        line_starts = start + _find_line_ends(data)
        line_starts = line_starts[line_starts >= position]
        if has_full_backslash_run and (len(line_starts) or stop == length):
            return int(line_starts[0]) if len(line_starts) else length
        search_radius *= 4


def _find_line_ends(data: bytes) -> np.ndarray:
    """Return the offset after each unescaped LF, i.e. one preceded by zero or an even number of backslashes."""
    byte_values = np.frombuffer(data, np.uint8)
    newlines = np.flatnonzero(byte_values == _LF)
    backslashes = np.flatnonzero(byte_values == _BACKSLASH)
    run_starts = backslashes[np.diff(backslashes, prepend=-2) > 1]
    run_stops = backslashes[np.diff(backslashes, append=len(byte_values) + 1) > 1] + 1
    escaped_offsets = run_stops[(run_stops - run_starts) % 2 == 1]
    return np.setdiff1d(newlines, escaped_offsets, assume_unique=True) + 1


def _split_lines(path: str, offset: int, data: bytes) -> pa.RecordBatch:
    """Split `data` into lines. It must start at a line boundary."""
    if offset == 0 and _COMPRESSED.match(data):
        raise ValueError(
            f"{path} is compressed, but its name does not end in one of {list(_CODECS)}"
        )
    bounds = np.concatenate([[0], _find_line_ends(data)])
    num_complete = len(bounds) - 1
    if bounds[-1] < len(data):
        data += b"\n"
        bounds = np.append(bounds, len(data))
    count = len(bounds) - 1
    lines = pa.Array.from_buffers(
        pa.binary(),
        count,
        [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)],
    )
    return pa.record_batch(
        {
            "file": pa.repeat(path, count),
            "offset": offset + bounds[:-1],
            "line": pc.binary_slice(lines, 0, -1),
            "complete": np.arange(count) < num_complete,
        }
    )
