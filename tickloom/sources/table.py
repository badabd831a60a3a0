"""A time-partitioned Parquet table in Spark's catalog."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import assert_true, col, concat_ws, xxhash64

from tickloom.functions.periods import ALL_TIME, overlaps_range
from tickloom.functions.times import in_range
from tickloom.model import WIDER_TYPES, Field, Model, ModelError
from tickloom.session import collect_bounded, parallelism, run_concurrently
from tickloom.sources.folders import (
    Folder,
    UniqueFolder,
    short_name,
    short_name_column,
    unique_name,
)
from tickloom.sources.layout import (
    LOAD,
    PERIOD,
    deduplicate_by_upsert_key,
    load_writer,
    partition_period,
    sorted_writer,
)
from tickloom.sources.loads import LoadFolder

# Tables with more partitions than this are rejected. Compaction and expiry keep the partition count down.
MAX_PARTITIONS = 1_000_000
MODEL_NOTES = "model-*.json"

_REPLACES_NOTE = "_replaces.json"
_FOLDER_PROPERTY = "tickloom.folder"
_MODEL_PROPERTY = "tickloom.model"
_TABLE_FOLDER = "0_table"


class Partition(NamedTuple):
    """A table partition, identified by its time period and the load that wrote it."""

    period: str
    load: str

    @classmethod
    def parse(cls, path: str) -> Partition:
        """Parse a Hive-style partition path, `<column>=<period>/<column>=<load>`."""
        return cls(*(segment.partition("=")[2] for segment in path.split("/")))

    @property
    def spec(self) -> str:
        return f"PARTITION (`{PERIOD}` = {sql_literal(self.period)}, `{LOAD}` = {sql_literal(self.load)})"


# The catalog cannot add and drop partitions atomically. This empty marker partition is added with the new partitions
# and dropped with the old ones, so a reader that lists both also sees the marker and knows to exclude the old ones.
_REPLACING = Partition(ALL_TIME, "_replacing")


def sql_literal(text: str) -> str:
    """Quote `text` for DDL clauses that do not accept parameters, also preventing `${...}` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


class Table:
    """An external table partitioned by event-time period and load. Obtain instances from a `Store`.

    Each write goes to a separate folder, whose partitions are then added to the catalog. The model is saved with
    the data, so a session can re-register the table if it is missing from its catalog. Concurrent appends are
    safe; model changes and partition replacements require a single writer per table.
    """

    def __init__(
        self, folder: Folder, database: str, model_if_missing: Model | None = None
    ) -> None:
        self.spark = folder.spark
        self.folder = folder
        self._loads = LoadFolder(folder / "loads")
        model_files = folder.glob(MODEL_NOTES)
        self._version = len(model_files)
        if model_files:
            self.model = Model.from_dict(folder.read_json(model_files[-1]))
        elif model_if_missing:
            self._save_model(model_if_missing.with_time_column())
        else:
            raise FileNotFoundError(f"there is no table in {folder.path}")
        self.name = self.model.table
        self.identifier = f"`{database}`.`{short_name(self.name)}`"
        self._written_here: dict[str, UniqueFolder] = {}
        self._is_recovered = False
        catalog_properties = self._catalog_properties()
        if (
            not model_files
            or not self._properties().items() <= catalog_properties.items()
        ):
            self._register(replacing=bool(catalog_properties))

    def scan(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Return the stored rows of the given partitions (default: all), including the partition columns.

        Partition replacement never exposes duplicate rows. A query built before a replacement and started between
        its add and drop steps fails, and can be retried.
        """
        df = self.spark.table(self.identifier)
        if partitions is not None:
            return df.filter(
                col(PERIOD).isin(sorted({p.period for p in partitions}))
                & _partition_filter(partitions)
            )
        if self._listed(_REPLACING.spec):
            return df.filter(~_partition_filter(self._dropped(self._loads.finished())))
        return df.filter(
            assert_true(
                col(LOAD) != _REPLACING.load, "partitions are being replaced"
            ).isNull()
        )

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the rows with an event time in [start, end).

        Partitions outside the range are pruned, unless they may contain other versions of an upsert key.
        """
        df = self.scan()
        if not self.has_moving_keys:
            df = df.filter(overlaps_range(col(PERIOD), start, end))
        return deduplicate_by_upsert_key(df.drop(PERIOD, LOAD), self.model).filter(
            in_range(col(self.model.time_column), start, end)
        )

    @property
    def has_moving_keys(self) -> bool:
        """Whether versions of the same upsert key can span multiple periods."""
        return (
            self.model.upsert is not None
            and self.model.time_column not in self.model.upsert.keys
        )

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        return self.scan(partitions).drop(PERIOD, LOAD)

    def partitions(self) -> list[Partition]:
        registered = self._listed()
        if _REPLACING in registered:
            registered -= {_REPLACING, *self._dropped(self._loads.finished())}
        return sorted(registered)

    def partitions_of(self, scanned_df: DataFrame) -> list[Partition]:
        """Return the source partitions of `scanned_df`, which must be derived from `scan`."""
        rows = collect_bounded(
            scanned_df.select(PERIOD, LOAD).distinct(), MAX_PARTITIONS, "partitions"
        )
        return sorted(Partition(*row) for row in rows)

    def committed_partitions(self) -> list[Partition]:
        """Run `catch_up`, then return `partitions`. Intended for writers that will replace them."""
        self.catch_up()
        return self.partitions()

    def has_load(self, load: str) -> bool:
        return self._loads.find(load) is not None

    def dropped_folders(self) -> list[str]:
        """Return the paths of dropped and replaced partitions that still exist in storage."""
        return sorted(self._dropped_paths().values())

    def vacuum(self) -> list[str]:
        """Delete the files of dropped and replaced partitions written by this instance.

        The library never deletes data from earlier runs, so the remaining `dropped_folders` are returned for their
        owner to delete. Queries that started before the partitions were dropped must have finished.
        """
        self.catch_up()
        for period, load in self._dropped_paths():
            if load in self._written_here:
                self._written_here[load].remove(f"{PERIOD}={period}")
        return self.dropped_folders()

    def append(
        self,
        rows: DataFrame,
        load: str | None = None,
        replacing: Collection[Partition] = (),
        capped: bool = False,
    ) -> None:
        """Append rows that are already in the storage schema. Missing columns are read as null.

        Args:
            load: Idempotency key for the write. A load that is already committed is not written again.
            replacing: Partitions to drop when the load is committed.
            capped: Limit each file to the table's `max_uncommitted_rows`, as streaming writes do.
        """
        self._write(load_writer(rows, self.model, capped), load, replacing)

    def rewrite(self, partitions: Collection[Partition]) -> None:
        """Rewrite `partitions` into files range-partitioned by indexed symbol columns, if any, and then by time."""
        df = self.scan(partitions)
        num_splits = df.rdd.getNumPartitions()
        # `#place` breaks ties between rows with the same timestamp and is deterministic across task retries.
        if self.model.upsert:
            df = deduplicate_by_upsert_key(df, self.model).withColumn(
                "#place", xxhash64(*self.model.upsert.keys)
            )
        else:
            df = df.withColumn("#place", df.metadataColumn("_metadata")["row_index"])
        with_period_df = df.drop(LOAD).withColumn(PERIOD, partition_period(self.model))
        range_keys = [
            PERIOD,
            *self.model.indexed_columns,
            self.model.time_column,
            "#place",
        ]
        repartitioned_df = with_period_df.repartitionByRange(
            *([num_splits] if num_splits > parallelism(self.spark) else []), *range_keys
        )
        self._write(
            sorted_writer(repartitioned_df.drop("#place"), self.model), None, partitions
        )

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        if partitions:
            self._write(None, None, partitions)

    def add_columns(self, fields: Collection[Field]) -> None:
        """Add columns to the schema without rewriting files. The new columns are null for existing rows."""
        if fields:
            self._save_model(self.model.extended(fields))
            self._alter(f"ADD COLUMNS ({_format_columns_ddl(fields)})")
            self._publish_model()

    def widen_columns(self, fields: Iterable[Field]) -> None:
        """Widen existing columns to the types in `fields`, matching by name.

        Each type must be unchanged or allowed by `WIDER_TYPES`. No files are rewritten; values are converted on read.
        """
        existing = {field.name: field for field in self.model.fields}
        changed = {
            field.name: field
            for field in fields
            if existing.get(field.name, field).type != field.type
        }
        for name, field in changed.items():
            if field.type not in WIDER_TYPES.get(existing[name].type, ()):
                raise ModelError(
                    f"{name}: a stored {existing[name].type} cannot become a {field.type}"
                )
        if changed:
            self._save_model(
                replace(self.model, fields=tuple({**existing, **changed}.values()))
            )
            self._register(replacing=True)

    def set_partition_unit(self, unit: str) -> None:
        """Partition future writes by `unit`. Existing partitions are unchanged and remain readable."""
        if unit != self.model.partition_by:
            self._save_model(replace(self.model, partition_by=unit))
            self._publish_model()

    def recover_partitions(self) -> None:
        """Sync the catalog so it lists exactly the partitions that were committed and have not been dropped."""
        if committed_loads := self._loads.finished():
            dropped = self._dropped(committed_loads) | {_REPLACING}
            registered = self._listed()
            known = dropped | registered
            missing = {
                partition: path
                for partition, path in self._written(committed_loads).items()
                if partition not in known
            }
            self._update_catalog(missing, registered & dropped)
        self._is_recovered = True

    def catch_up(self) -> None:
        """Recover interrupted commits if needed. Writers call this before making decisions based on table contents."""
        if not self._is_recovered:
            self.recover_partitions()

    def _listed(self, spec: str = "") -> set[Partition]:
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.identifier} {spec}")
        return {
            Partition.parse(row.partition)
            for row in collect_bounded(partitions_df, MAX_PARTITIONS, "partitions")
        }

    def _write(
        self,
        writer: DataFrameWriter | None,
        load: str | None,
        replacing: Collection[Partition],
    ) -> None:
        self._commit(
            lambda attempt: self._loads.finish(attempt, writer), load, replacing
        )

    def _commit(
        self,
        write_attempt: Callable[[UniqueFolder], object],
        load: str | None,
        replacing: Collection[Partition],
    ) -> None:
        """Commit a load. `write_attempt` must populate the new attempt folder and mark it as successful."""
        if load and self.has_load(load):
            self.catch_up()
            return
        load = load or unique_name()
        attempt = self._written_here[load] = self._loads.begin(load)
        if replacing:
            # The manifest takes effect with the success marker, so a crash leaves either the old rows or the new.
            attempt.write_json(_REPLACES_NOTE, list(replacing))
        try:
            write_attempt(attempt)
            self._update_catalog(_list_partition_paths(attempt, load), replacing)
        except BaseException:
            self._is_recovered = False
            if not self.has_load(load):
                attempt.remove()
            raise

    def _written(self, committed_loads: dict[str, str]) -> dict[Partition, str]:
        folder, paths = self._loads.folder, {}
        for path in folder.glob(f"*/*/{PERIOD}=*"):
            load, attempt, period = path.split("/")
            if committed_loads.get(load) == f"{load}/{attempt}":
                paths[Partition(period.partition("=")[2], load)] = (
                    f"{folder.path}/{path}"
                )
        return paths

    def _dropped_paths(self) -> dict[Partition, str]:
        committed_loads = self._loads.finished()
        dropped = self._dropped(committed_loads)
        return {
            partition: path
            for partition, path in self._written(committed_loads).items()
            if partition in dropped
        }

    def _dropped(self, committed_loads: dict[str, str]) -> set[Partition]:
        folder = self._loads.folder
        attempts = set(committed_loads.values())
        manifests = [
            path
            for path in folder.glob(f"*/*/{_REPLACES_NOTE}")
            if path.rpartition("/")[0] in attempts
        ]
        return {
            Partition(*partition)
            for manifest in manifests
            for partition in folder.read_json(manifest)
        }

    def _update_catalog(
        self, added: dict[Partition, str], dropped: Collection[Partition]
    ) -> None:
        if added and dropped:
            added, dropped = {
                _REPLACING: f"{self.folder.path}/{_REPLACING.load}",
                **added,
            }, {*dropped, _REPLACING}
        if added:
            clauses = (
                f"{partition.spec} LOCATION {sql_literal(path)}"
                for partition, path in added.items()
            )
            self._alter("ADD IF NOT EXISTS " + " ".join(clauses))
        if dropped:
            drop_order = sorted(dropped, key=lambda partition: partition == _REPLACING)
            self._alter(
                "DROP IF EXISTS "
                + ", ".join(partition.spec for partition in drop_order)
            )
        self.spark.catalog.refreshTable(self.identifier)

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.identifier} {clause}")

    def _save_model(self, model: Model) -> None:
        model_dict = model.to_dict()
        self.folder.write_json(
            MODEL_NOTES.replace("*", f"{self._version + 1:06d}"), model_dict
        )
        self._version += 1
        self.model = Model.from_dict(model_dict)

    def _properties(self) -> dict[str, str]:
        return {
            _FOLDER_PROPERTY: self.folder.path,
            _MODEL_PROPERTY: json.dumps(self.model.to_dict()),
        }

    def _publish_model(self) -> None:
        """Write the current model to the table properties.

        This must be the last step of any catalog change, because an entry with the current model is considered complete.
        """
        self._alter(f"SET TBLPROPERTIES ({_format_properties(self._properties())})")

    def _catalog_properties(self) -> dict[str, str]:
        """Return the table properties from the catalog, or an empty dict if the table is not registered."""
        if not self.spark.catalog.tableExists(self.identifier):
            return {}
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier}").collect()
        )
        if properties.get(_FOLDER_PROPERTY) != self.folder.path:
            raise ModelError(
                f"the catalog already has an unrelated table {self.identifier}"
            )
        return properties

    def _register(self, replacing: bool) -> None:
        """Register the table in the catalog. It is external, so replacing a stale entry leaves its files untouched."""
        has_loads = bool(self._loads.finished())
        properties = (
            {_FOLDER_PROPERTY: self.folder.path} if has_loads else self._properties()
        )
        if replacing:
            self.spark.sql(f"DROP TABLE {self.identifier}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier}"
            f" ({_format_columns_ddl(self.model.fields)}, `{PERIOD}` string, `{LOAD}` string)"
            f" USING parquet PARTITIONED BY (`{PERIOD}`, `{LOAD}`)"
            f" LOCATION {sql_literal(self._loads.folder.path)} TBLPROPERTIES ({_format_properties(properties)})"
        )
        if has_loads:
            self.recover_partitions()
            self._publish_model()


def append_to_tables(
    tables: Sequence[Table],
    rows: DataFrame,
    key: str,
    load: str | None = None,
    capped: bool = False,
) -> None:
    """Append to tables whose models differ only in name, routing each row by the table name in the `key` column.

    Behaves like `Table.append`, but stages all rows with a single plan and job. Each table then commits its own
    subfolder of the staged output as a load.
    """
    first_table = tables[0]
    if len(tables) == 1:
        first_table.append(rows.drop(key), load, capped=capped)
        return
    staging_folder = UniqueFolder(
        first_table.spark, first_table.folder.path, "_writing-"
    )

    def commit_staged(table: Table, attempt: UniqueFolder) -> None:
        for subfolder in staging_folder.glob(
            f"{_TABLE_FOLDER}={short_name(table.name)}"
        ):
            staging_folder.move(subfolder, attempt)
        LoadFolder.finish(attempt, None)

    try:
        if pending_tables := [
            table.name for table in tables if not (load and table.has_load(load))
        ]:
            routed_df = rows.filter(col(key).isin(pending_tables)).withColumn(
                _TABLE_FOLDER, short_name_column(col(key))
            )
            load_writer(
                routed_df.drop(key), first_table.model, capped, _TABLE_FOLDER
            ).save(staging_folder.path)
        run_concurrently(
            first_table.spark,
            (
                partial(table._commit, partial(commit_staged, table), load, ())
                for table in tables
            ),
        )
    finally:
        staging_folder.remove()


def _partition_filter(partitions: Iterable[Partition]) -> Column:
    return concat_ws("/", PERIOD, LOAD).isin(list(map("/".join, partitions)))


def _format_properties(properties: dict[str, str]) -> str:
    return ", ".join(
        f"{sql_literal(key)} = {sql_literal(value)}"
        for key, value in properties.items()
    )


def _format_columns_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"`{field.name}` {field.storage_type}" for field in fields)


def _list_partition_paths(attempt: Folder, load: str) -> dict[Partition, str]:
    return {
        Partition(name.partition("=")[2], load): f"{attempt.path}/{name}"
        for name in attempt.glob(f"{PERIOD}=*")
    }
