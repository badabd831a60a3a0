"""A store is a root folder of tables, quarantines, exports and stream checkpoints, plus a catalog database."""

from __future__ import annotations

import hashlib
import re
import threading
from collections.abc import Iterable
from contextlib import ExitStack
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickloom.model import Model, ModelError, is_valid_identifier
from tickloom.session import configure, create_literal_df
from tickloom.sources.folders import Folder, scratch_folder, short_name
from tickloom.sources.loads import LoadFolder, RowLog
from tickloom.sources.table import MODEL_NOTES, Table, sql_literal

_CATALOG_LOCK = threading.RLock()


class Store:
    """Open or create the store at `path`.

    Args:
        database: Catalog database for the store's tables. Defaults to a name derived from the path.
    """

    def __init__(
        self, spark: SparkSession, path: str, database: str | None = None
    ) -> None:
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self.database = _validate_and_normalise_name(
            database
            or "tickloom_" + hashlib.sha256(self.folder.path.encode()).hexdigest()[:16]
        )
        self._tables: dict[str, Table] = {}
        location = sql_literal(f"{self.folder.path}/tables")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {location}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the cluster's shared folder."""
        return cls(spark, scratch_folder(spark, "store").path)

    def create_table(self, model: Model) -> Table:
        """Create the model's table if it does not exist. An existing table keeps its data, schema and options."""
        return self._open(model.table, model)

    def table(self, name: str) -> Table:
        return self._open(_validate_and_normalise_name(name), None)

    def table_names(self) -> list[str]:
        model_files = {
            model_file.split("/")[1]: model_file
            for model_file in self.folder.glob(f"tables/*/{MODEL_NOTES}")
        }
        return sorted(
            (
                folder
                if short_name(folder) == folder
                else self.folder.read_json(model_file)["table"]
            )
            for folder, model_file in model_files.items()
        )

    def describe(self, names: Iterable[str] | None = None) -> DataFrame:
        """Return one row per column of the given tables (default: all), with its 1-based `position`, type and roles."""
        models = [
            self.table(name).model
            for name in (self.table_names() if names is None else names)
        ]
        rows = [
            (
                model.table,
                position,
                field.name,
                field.type,
                field.designated,
                field.indexed,
                model.partition_by,
            )
            for model in models
            for position, field in enumerate(model.fields, start=1)
        ]
        schema = (
            "table_name string, position int, column_name string, column_type string,"
            " designated boolean, indexed boolean, partition_by string"
        )
        return create_literal_df(self.spark, rows, schema)

    def _open(self, name: str, model_if_missing: Model | None) -> Table:
        with _CATALOG_LOCK:
            if name not in self._tables:
                self._tables[name] = Table(
                    self._place("tables", name), self.database, model_if_missing
                )
            return self._tables[name]

    def _place(self, category: str, name: str) -> Folder:
        return (
            self.folder / f"{category}/{short_name(_validate_and_normalise_name(name))}"
        )

    def quarantine(self, name: str) -> RowLog:
        """Return the named quarantine log for rejected input."""
        return RowLog(self._place("quarantine", name))

    def row_log(self, name: str) -> RowLog:
        """Return the named log for rows that do not belong to a table, such as nested records."""
        return RowLog(self._place("rows", name))

    def exports(self, name: str) -> LoadFolder:
        """Return the named folder for exported line files."""
        return LoadFolder(self._place("exports", name))

    def archive(self, table_name: str) -> LoadFolder:
        """Return the folder where a table's expired partitions are archived as line files."""
        return LoadFolder(self._place("archive", table_name))

    def checkpoint(self, stream_name: str) -> Folder:
        return self._place("checkpoints", stream_name)

    def sql(
        self,
        statement: str,
        args: dict[str, Any] | list[Any] | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Run Spark SQL, resolving the unqualified name of each store table to its `read(start, end)`.

        The statement sees only that time range, and partitions outside it are pruned. `args` are bound to the
        `:name` or `?` parameter markers and are never interpolated into the SQL text. Raises an error if an
        existing temporary view has the same name as a table mentioned in the statement.
        """
        catalog = self.spark.catalog
        tokens = set(re.findall(r"\w+", f"{statement} {args}".lower()))
        with _CATALOG_LOCK, ExitStack() as cleanup:
            for name in tokens.intersection(self.table_names()):
                self.table(name).read(start, end).createTempView(f"`{name}`")
                cleanup.callback(catalog.dropTempView, name)
            return self.spark.sql(statement, args)


def _validate_and_normalise_name(name: str) -> str:
    if not is_valid_identifier(name):
        raise ModelError(f"{name!r} is not a name")
    return name.lower()
