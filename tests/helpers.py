"""Test helpers for building DataFrames, inspecting query plans and injecting failures."""

from __future__ import annotations

import io
import itertools
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import Store


def frame(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame, interpreting naive timestamps as UTC regardless of the system time zone."""
    schema = StructType.fromDDL(ddl)
    data = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(data, schema)


def create_lines_df(spark: SparkSession, *lines: str) -> DataFrame:
    return frame(spark, "line_id bigint, line string", list(enumerate(lines)))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def reopen_store(store: Store) -> Store:
    """Reopen the store as if from a new session, with none of its tables registered in the catalog."""
    return Store(store.spark, store.folder.path, f"{store.database}_later")


@contextmanager
def stopping_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Simulate a crash on the `call`-th invocation of `method` and assert that the block raises the injected error."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, fail_on_nth_call)
        yield
