"""Record models that map record fields to the columns of a time-series table."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Any

from pyspark.sql import Column
from pyspark.sql.types import DataType, StructField

# Maps each declared column type to its Spark storage type.
STORAGE_TYPES = {
    "boolean": "boolean",
    "byte": "tinyint",
    "short": "smallint",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "char": "string",
    "symbol": "string",
    "string": "string",
    "uuid": "string",
    "binary": "binary",
    "json": "string",
    "date": "timestamp",
    "timestamp": "timestamp",
}
# Allowed type widenings for a stored column. Each is lossless and supported by Parquet readers.
WIDER_TYPES = {
    "byte": ("short", "int", "long", "double"),
    "short": ("int", "long", "double"),
    "int": ("long", "double"),
    "float": ("double",),
    "date": ("timestamp",),
    **dict.fromkeys(("char", "symbol", "uuid", "json"), ("string",)),
}
PARTITION_UNITS = ("NONE", "YEAR", "MONTH", "DAY", "HOUR")
NAME_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"
DEFAULT_TIME_COLUMN = "timestamp"
CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<!^)(?=[A-Z][a-z])")

_LAG_UNITS = {
    "us": "microseconds",
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


class ModelError(ValueError):
    """Raised when a model is invalid, or the input lacks the fields and types its model requires."""


def is_valid_identifier(text: str) -> bool:
    """Return whether `text` is a valid table or column name."""
    return re.fullmatch(NAME_PATTERN, text) is not None


def default_table_name(type_name: str) -> str:
    """Derive the default table name from a type name, e.g. `DNSLookup` becomes `dns_lookups`."""
    return CAMEL_CASE_BOUNDARY.sub("_", type_name).lower() + "s"


@dataclass(frozen=True)
class Codec:
    """User-defined conversions for one column: `encode` runs before writing and `decode` after reading.

    `fails` flags the stored values, including nulls, that cannot be decoded. These are never passed to `decode`.
    """

    encode: Callable[[Column], Column] | None = None
    decode: Callable[[Column], Column] | None = None
    fails: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class Upsert:
    """Merge-on-read upsert: reads return the last row per key by `order`, with the `summed` columns totalled.

    A write only appends its own deduplicated rows, regardless of table size. Reads merge them, and compaction drops
    superseded rows. `order` holds SQL expressions over the table's columns.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    summed: tuple[str, ...] = ()


@dataclass(frozen=True)
class Field:
    """One column of a model. `path` locates its value in a nested record. Build it with `column`."""

    path: tuple[str, ...]
    name: str
    type: str
    keep_zero: bool = False
    designated: bool = False
    indexed: bool = False
    shape: DataType | None = None
    codec: Codec = Codec()

    def __post_init__(self) -> None:
        if self.type not in STORAGE_TYPES:
            raise ModelError(f"{self.source}: {self.type!r} is not a column type")
        if self.designated and self.type != "timestamp":
            raise ModelError(
                f"{self.source}: only a timestamp can be designated, not a {self.type}"
            )
        if self.indexed and self.type != "symbol":
            raise ModelError(
                f"{self.source}: only a symbol can be indexed, not a {self.type}"
            )
        if self.shape is not None and self.type != "json":
            raise ModelError(
                f"{self.source}: only a json column has a shape, not a {self.type}"
            )

    @property
    def source(self) -> str:
        return ".".join(self.path)

    @property
    def storage_type(self) -> str:
        return STORAGE_TYPES[self.type]

    def to_dict(self) -> dict[str, Any]:
        """Return the field as a JSON-serialisable dict. The codec holds callables, so it is omitted."""
        data = {
            key: value
            for key, value in vars(self).items()
            if key not in ("shape", "codec")
        }
        if self.shape is not None:
            data["shape"] = StructField(self.name, self.shape).jsonValue()
        return data

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> Field:
        shape = (
            StructField.fromJson(data["shape"]).dataType if "shape" in data else None
        )
        return cls(**{**data, "path": tuple(data["path"]), "shape": shape})


def column(
    source: str,
    type: str,
    name: str | None = None,
    *,
    keep_zero: bool = False,
    designated: bool = False,
    indexed: bool = False,
    shape: DataType | None = None,
    codec: Codec | None = None,
) -> Field:
    """Map the record field `source` to a column of the given `type`.

    Args:
        name: The column name. Defaults to `source`.
        keep_zero: Store 0, false and empty strings. By default they are treated as missing and stored as null.
        designated: Use this timestamp as the table's time column.
        indexed: Optimise the table layout for equality lookups on this symbol.
        shape: The Spark type that a json column is decoded into when records are read back.
        codec: Conversions between the field value and the stored value.
    """
    name = source if name is None else name
    return Field(
        (source,), name, type, keep_zero, designated, indexed, shape, codec or Codec()
    )


def embedded(source: str, prefix: str, fields: Iterable[Field]) -> list[Field]:
    """Flatten the `fields` of the struct `source` into prefixed columns. Unpack the result into a model with `*`.

    Prefixes do not accumulate: a column only takes the prefix of its immediate parent struct.
    """
    if not prefix:
        raise ModelError(f"{source}: an embedded struct needs a prefix")
    return [
        replace(
            field,
            path=(source, *field.path),
            name=field.name if len(field.path) > 1 else prefix + field.name,
        )
        for field in fields
    ]


def require_unique_names(names: Iterable[str]) -> None:
    """Raise `ModelError` on duplicate column names, compared case-insensitively."""
    duplicates = [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]
    if duplicates:
        raise ModelError(f"column {duplicates[0]} comes twice")


@dataclass(frozen=True)
class Model:
    """The schema of a record type: its ordered columns, target table and table options.

    Record fields not declared in the model are ignored. Table and column names are normalised to lower case.

    Attributes:
        table: Defaults to `name` in snake case plus `s`.
        partition_by: One of `PARTITION_UNITS`.
        max_uncommitted_rows: The maximum number of rows a stream writes to one data file.
        commit_lag: The maximum time a stream waits before committing rows, such as `240s`.
        upsert: Keep one row per key instead of every row.
    """

    name: str
    fields: tuple[Field, ...]
    table: str = ""
    partition_by: str = "NONE"
    max_uncommitted_rows: int | None = None
    commit_lag: str | None = None
    upsert: Upsert | None = None

    def __post_init__(self) -> None:
        table = self.table or default_table_name(self.name)
        fields = tuple(self.fields)
        for name in (table, *(field.name for field in fields)):
            if not is_valid_identifier(name):
                raise ModelError(f"{name!r} cannot name a table or column")
        if not fields:
            raise ModelError("a model needs at least one column")
        if sum(field.designated for field in fields) > 1:
            raise ModelError("a model has at most one designated timestamp")
        if self.partition_by not in PARTITION_UNITS:
            raise ModelError(
                f"{self.partition_by!r} is not one of the partition units {PARTITION_UNITS}"
            )
        object.__setattr__(self, "table", table.lower())
        lowercased = (
            field if field.name.islower() else replace(field, name=field.name.lower())
            for field in fields
        )
        object.__setattr__(self, "fields", tuple(lowercased))
        require_unique_names(
            self.columns if self.designated else [*self.columns, DEFAULT_TIME_COLUMN]
        )
        if self.upsert and not {*self.upsert.keys, *self.upsert.summed} <= {
            *self.columns,
            self.time_column,
        }:
            raise ModelError(
                "an upsert's keys and summed columns must be columns of its model"
            )

    @property
    def columns(self) -> list[str]:
        """The column names in declared order, excluding the table's implicit time column."""
        return [field.name for field in self.fields]

    @property
    def designated(self) -> Field | None:
        return next((field for field in self.fields if field.designated), None)

    @property
    def time_column(self) -> str:
        return self.designated.name if self.designated else DEFAULT_TIME_COLUMN

    @property
    def indexed_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.indexed]

    @property
    def commit_interval(self) -> timedelta | None:
        if not self.commit_lag:
            return None
        match = re.fullmatch(r"([0-9]+)([a-z]+)", self.commit_lag)
        if not match or match[2] not in _LAG_UNITS:
            raise ModelError(
                f"commit lag {self.commit_lag!r} is not a count followed by one of {list(_LAG_UNITS)}"
            )
        return timedelta(**{_LAG_UNITS[match[2]]: int(match[1])})

    def field(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name.lower():
                return field
        raise ModelError(f"{self.name} has no column {name}")

    def into(self, *overrides: str | None) -> Model:
        """Return a copy that targets the table named by the last non-empty override, if any."""
        return replace(self, table=next(filter(None, reversed(overrides)), self.table))

    def anonymous(self) -> Model:
        """Return a copy with the type and table names reset, for finding tables with the same layout."""
        return replace(self, name="", table="")

    def select(self, *names: str) -> Model:
        """Return a model of the same table with only the given columns and no upsert."""
        return replace(
            self, fields=tuple(self.field(name) for name in names), upsert=None
        )

    def retyped(self, **types: str) -> Model:
        """Return a copy with new types for the given columns."""
        updated = {
            name: replace(self.field(name), type=new_type)
            for name, new_type in types.items()
        }
        return replace(
            self, fields=tuple(updated.get(field.name, field) for field in self.fields)
        )

    def extended(self, fields: Iterable[Field]) -> Model:
        return replace(self, fields=(*self.fields, *fields))

    def with_time_column(self) -> Model:
        """Return the table's model, appending a designated `timestamp` column if none is designated."""
        if self.designated:
            return self
        return self.extended(
            [column(DEFAULT_TIME_COLUMN, "timestamp", designated=True)]
        )

    def to_dict(self) -> dict[str, Any]:
        fields = [field.to_dict() for field in self.fields]
        return {
            **vars(self),
            "fields": fields,
            "upsert": self.upsert and vars(self.upsert),
        }

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> Model:
        upsert = data.get("upsert") and Upsert(
            **{key: tuple(values) for key, values in data["upsert"].items()}
        )
        return cls(
            **{
                **data,
                "fields": tuple(Field.from_dict(field) for field in data["fields"]),
                "upsert": upsert,
            }
        )
