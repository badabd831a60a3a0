"""Skew-tolerant window functions that stay parallel when a hot key holds much of the data.

`Window.partitionBy(key)` sends all rows of a key to one task. This module samples the data to detect hot keys and
choose range boundaries that split them into ordered slices. The window runs within each slice, and values from
other slices are joined in from a table with one summary per slice. Results do not depend on the boundaries, and
input without hot keys uses a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lag,
    lead,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tickloom.functions.expressions import evaluate_once
from tickloom.operators.measures import Measure
from tickloom.session import parallelism
from tickloom.sources.folders import PersistFn, materialised

# Keys with fewer rows than this are never split.
HOT_KEY_ROWS_SETTING = "spark.tickloom.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
# Limits the size of the sample, boundaries and summaries, so the latter two are safe to collect and broadcast.
MAX_SLICES = 50_000
# Slices are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 16

_SLICE, _IS_CUT = "#slice", "#is_cut"


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `keys` and sorted by `order`, which must be unique within each key."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool
    eager: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        guide: DataFrame | None = None,
        eager: bool = False,
        keep: PersistFn = materialised,
    ) -> Series:
        """Split the hot keys of `rows` into slices. `keep` persists sliced rows because every step reads them twice.

        Args:
            guide: A similarly distributed DataFrame that is cheaper to sample, such as the input to a `distinct`.
            eager: Materialise each step's summaries immediately. Use this for a chain of dependent steps,
                whose query plan would otherwise double in size with every step.
        """
        boundaries = _find_slice_boundaries(
            rows if guide is None else guide, keys, order
        )
        if boundaries is None:
            return cls(rows, keys, order, is_sliced=False, eager=eager)
        return cls(
            keep(_assign_slices(rows, boundaries, keys, order)),
            keys,
            order,
            is_sliced=True,
            eager=eager,
        )

    def to_frame(self) -> DataFrame:
        return self.rows.drop(_SLICE, _IS_CUT)

    def with_columns(self, columns: dict[str, Column]) -> Series:
        return replace(self, rows=self.rows.withColumns(columns))

    def with_neighbours(
        self, value: Column, previous: str | None = None, following: str | None = None
    ) -> Series:
        """Add the lag and lead of `value` as the columns named by `previous` and `following`."""
        window = self._window()
        wrapped = struct(value.alias("value"))
        directions = {
            name: direction
            for name, direction in ((previous, _BEFORE), (following, _AFTER))
            if name
        }
        local_cols = {
            name: direction.shift(wrapped).over(window)
            for name, direction in directions.items()
        }
        if not self.is_sliced:
            return self.with_columns(
                {name: struct_col["value"] for name, struct_col in local_cols.items()}
            )
        sortable = struct(*self.order, wrapped.alias("#box"))
        return self._with_carry(
            local_cols,
            summaries={
                name: direction.nearest(sortable)
                for name, direction in directions.items()
            },
            carry=lambda name: directions[name]
            .nearest(name)
            .over(self._other_slices(directions[name]))["#box"],
            combine=lambda _, local, carried: coalesce(local, carried)["value"],
        )

    def with_running(
        self,
        before: dict[str, Measure] | None = None,
        after: dict[str, Measure] | None = None,
    ) -> Series:
        """Add running aggregates over all preceding or all following rows of the key, excluding the current row."""
        measures = {**(before or {}), **(after or {})}
        directions = {
            name: _BEFORE if name in (before or {}) else _AFTER for name in measures
        }
        local_cols = {
            name: measure.of_rows(directions[name].frame(self._window(), self.order))
            for name, measure in measures.items()
        }
        if not self.is_sliced:
            return self.with_columns(local_cols)
        return self._with_carry(
            local_cols,
            summaries={name: measure.of_rows() for name, measure in measures.items()},
            carry=lambda name: measures[name].of_parts(
                col(name), self._other_slices(directions[name])
            ),
            combine=lambda name, local, carried: measures[name].combine(local, carried),
        )

    def _window(self) -> WindowSpec:
        # Partitioning by `_IS_CUT` lets Spark push a later step's summary filter down through this window.
        return Window.partitionBy(
            *self.keys, *([_SLICE, _IS_CUT] if self.is_sliced else [])
        ).orderBy(*self.order)

    def _other_slices(self, direction: _Direction) -> WindowSpec:
        return direction.frame(Window.partitionBy(*self.keys), [_SLICE])

    def _with_carry(
        self,
        local_cols: dict[str, Column],
        summaries: dict[str, Column],
        carry: Callable[[str], Column],
        combine: Callable[[str, Column, Column], Column],
    ) -> Series:
        """Combine the per-slice results in `local_cols` with the values `carry` derives from the other slices."""
        slice_keys = [*self.keys, _SLICE]
        carry_names = {name: f"#beyond_{name}" for name in local_cols}
        carry_df = (
            self.rows.filter(col(_IS_CUT))
            .groupBy(*slice_keys)
            .agg(*(summary.alias(name) for name, summary in summaries.items()))
            .select(
                *slice_keys,
                *(carry(name).alias(carry_names[name]) for name in local_cols),
            )
        )
        if self.eager:
            carry_df = carry_df.sparkSession.createDataFrame(
                _to_arrow(carry_df), carry_df.schema.toNullable()
            )
        joined_df = _join_lookup(
            self.rows.withColumns(local_cols), carry_df, slice_keys
        )
        result_df = joined_df.withColumns(
            {
                name: combine(name, col(name), col(carry_names[name]))
                for name in local_cols
            }
        )
        return replace(self, rows=result_df.drop(*carry_names.values()))


@dataclass(frozen=True)
class _Direction:
    """A window direction relative to the current row: preceding or following."""

    shift: Callable[[Column], Column]
    nearest: Callable[[Column | str], Column]
    sort: Callable[[str], Column]

    def frame(self, window: WindowSpec, order: Sequence[str]) -> WindowSpec:
        # Reverse the sort order to look ahead, because Spark re-aggregates an unbounded following frame per row.
        return window.orderBy(*map(self.sort, order)).rowsBetween(
            Window.unboundedPreceding, -1
        )


_BEFORE = _Direction(lag, F.max, asc)
_AFTER = _Direction(lead, F.min, desc)


def _find_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> pa.Table | None:
    """Return the sorted slice boundaries (`#cuts`) for each hot key, or None if there are no hot keys."""
    spark = rows.sparkSession
    n_rows = rows.count()
    hot_key_threshold = int(
        spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    if n_rows <= hot_key_threshold:
        return None
    n_samples = _SAMPLES_PER_SLICE * min(
        _SLICES_PER_TASK * parallelism(spark), MAX_SLICES
    )
    fraction = min(n_samples / n_rows, 1.0)
    boundaries_col = F.filter(
        sort_array("#places"), lambda _, rank: (rank + 1) % _SAMPLES_PER_SLICE == 0
    )
    boundaries = _to_arrow(
        rows.select(*keys, struct(*order).alias("#place"))
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(collect_list("#place").alias("#places"))
        .filter(
            size("#places") >= max(hot_key_threshold * fraction, 2 * _SAMPLES_PER_SLICE)
        )
        .select(*keys, boundaries_col.alias("#cuts"))
    )
    return boundaries if boundaries.num_rows else None


def _assign_slices(
    rows: DataFrame, cuts: pa.Table, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign slice IDs by counting boundaries at or before each row, using a binary search unrolled into projections.

    The boundaries of all keys are flattened into one constant array. Each row is joined only to its key's start
    and end offsets, so no array is ever copied into a row.
    """
    spark, boundaries = rows.sparkSession, cuts["#cuts"].combine_chunks()
    order_schema, key_schema = (
        rows.select(*names).schema.toNullable() for names in (order, keys)
    )
    flattened = pa.table(
        {
            "cuts": pa.ListArray.from_arrays(
                [0, len(boundaries.values)], boundaries.values
            )
        }
    )
    all_boundaries = spark.createDataFrame(
        flattened, StructType().add("cuts", ArrayType(order_schema))
    ).scalar()
    offsets = (
        cuts.select(keys)
        .append_column("#passed", boundaries.offsets[:-1])
        .append_column("#stop", boundaries.offsets[1:])
    )

    position, stop = col("#passed"), col("#stop")
    offsets_schema = key_schema.add("#passed", "integer").add("#stop", "integer")
    search_df = _join_lookup(rows, spark.createDataFrame(offsets, offsets_schema), keys)
    search_df = search_df.withColumns(
        {_IS_CUT: stop.isNotNull(), "#place": when(stop.isNotNull(), struct(*order))}
    )
    for power in reversed(
        range(max(boundaries.value_lengths().to_pylist()).bit_length())
    ):
        candidate = position + 2**power
        can_advance = (candidate <= stop) & (
            get(all_boundaries, candidate - 1) <= col("#place")
        )
        search_df = search_df.withColumn(
            "#passed", when(can_advance, candidate).otherwise(position)
        )
    return search_df.select("*", evaluate_once({_SLICE: position})).drop(
        "#passed", "#stop", "#place"
    )


def _to_arrow(df: DataFrame) -> pa.Table:
    # Arrow rejects a non-nullable field inside a null struct.
    return df.select(
        *(col(field.name).cast(field.dataType) for field in df.schema.toNullable())
    ).toArrow()


def _join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a broadcast lookup table with at most one row per slice, using null-safe key equality."""
    key_aliases = {key: f"#same_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(
        broadcast(lookup_df.withColumnsRenamed(key_aliases)), conditions, "left"
    ).drop(*key_aliases.values())
