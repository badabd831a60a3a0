"""Temporal joins. Both sides are unioned and sorted together, which avoids generating row pairs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tickloom.functions.expressions import evaluate_once
from tickloom.functions.times import to_micros, time_bucket
from tickloom.operators.measures import Max, Min, Measure, Moments
from tickloom.operators.ordered import Series
from tickloom.operators.series import SeriesColumns


def asof_join(
    left: DataFrame,
    left_cols: SeriesColumns,
    right: DataFrame,
    right_cols: SeriesColumns,
    output_col: str,
) -> DataFrame:
    """Join each distinct left row to the latest right row of the same series at or before its timestamp.

    The match is added as the struct `output_col`, which is null for unmatched rows. Null join keys never match.
    """

    def tag_side(
        rows: DataFrame, cols: SeriesColumns, side: int, payload_col: str
    ) -> DataFrame:
        aliased_cols = (
            col(source).alias(target)
            for source, target in zip(cols, SeriesColumns._fields)
        )
        return rows.select(
            *aliased_cols, lit(side).alias("side"), struct("*").alias(payload_col)
        )

    def union_sides(left_rows: DataFrame) -> DataFrame:
        candidates = tag_side(
            right.filter(col(right_cols.key).isNotNull()), right_cols, 0, "right"
        )
        return candidates.unionByName(
            tag_side(left_rows, left_cols, 1, "left"), allowMissingColumns=True
        )

    candidate = when(col("side") == 0, struct("time", "tie", "right"))
    return (
        Series.of(
            union_sides(left.distinct()),
            ["key"],
            ["time", "side", "tie"],
            guide=union_sides(left),
        )
        .with_running(before={"match": Max(candidate)})
        .to_frame()
        .filter("side = 1")
        .select("left.*", col("match.right").alias(output_col))
    )


def aggregate_trailing_window(
    probes: DataFrame,
    probe_cols: SeriesColumns,
    rows: DataFrame,
    cols: SeriesColumns,
    width: timedelta,
    measures: dict[str, Measure],
    include_end: bool,
) -> DataFrame:
    """Add `measures` to each probe row, aggregated over its series in the trailing window ending at its time `t`.

    The window is (t - width, t] if `include_end` is set, otherwise [t - width, t). Exact duplicate rows are removed
    from both sides.

    With time split into blocks of `width`, every window is a suffix of one block plus a prefix of the next (van Herk,
    1992). Each row is therefore emitted for its own block and the next, and each probe combines a forward and a
    backward running aggregate. The cost is independent of the number of rows in a window.
    """
    # On equal timestamps, a probe sorts after the data rows (rank 0) if the window end is inclusive, else before them.
    probe_rank = 1 if include_end else -1
    values = [
        measure.value.alias(f"value_{name}") for name, measure in measures.items()
    ]

    def build_entry(source_cols: SeriesColumns, age: int | None) -> Column:
        """Build the entry for a data row placed `age` blocks after its own, or for a probe if `age` is None."""
        return struct(
            col(source_cols.key).alias("key"),
            (time_bucket(source_cols.time, width) + (age or 0)).alias("block"),
            pmod(unix_micros(source_cols.time), lit(to_micros(width))).alias("offset"),
            lit(probe_rank if age is None else 0).alias("rank"),
            col(source_cols.tie).alias("tie"),
            lit(age).cast("int").alias("age"),
        )

    def union_entries(probe_rows: DataFrame, data_rows: DataFrame) -> DataFrame:
        probe_entries = [build_entry(probe_cols, None)]
        data_entries = [build_entry(cols, 0), build_entry(cols, 1)]
        probe = struct("*").alias("probe")
        if probes is rows:
            return data_rows.select(
                inline(array(*probe_entries, *data_entries)), *values, probe
            )
        exploded_rows = data_rows.select(inline(array(*data_entries)), *values)
        return exploded_rows.unionByName(
            probe_rows.select(inline(array(*probe_entries)), probe),
            allowMissingColumns=True,
        )

    def build_partial_measures(age: int) -> dict[str, Measure]:
        matches_age = col("age") == age
        return {
            f"{name}_{age}": measure.on(when(matches_age, col(f"value_{name}")))
            for name, measure in measures.items()
        }

    order = ["offset", "rank", "tie"]
    combined = {
        name: measure.combine(col(f"{name}_0"), col(f"{name}_1"))
        for name, measure in measures.items()
    }
    return (
        Series.of(
            union_entries(probes.distinct(), rows.distinct()),
            ["key", "block"],
            order,
            guide=union_entries(probes, rows),
        )
        .with_running(before=build_partial_measures(0), after=build_partial_measures(1))
        .to_frame()
        .filter(col("rank") == probe_rank)
        .select("probe.*", evaluate_once(combined))
    )


def prune_to_probe_windows(
    rows: DataFrame,
    cols: SeriesColumns,
    probes: DataFrame,
    probe_cols: SeriesColumns,
    width: timedelta,
) -> DataFrame:
    """Drop rows outside the blocks spanned by the probes' trailing windows. Useful when there are few probes."""
    block = time_bucket(probe_cols.time, width)
    probe_blocks = probes.select(
        col(probe_cols.key).alias("#key"),
        explode(array(block - 1, block)).alias("#block"),
    )
    join_condition = (col(cols.key) == col("#key")) & (
        time_bucket(cols.time, width) == col("#block")
    )
    return rows.join(probe_blocks, join_condition, "semi")


def find_outliers(
    rows: DataFrame,
    cols: SeriesColumns,
    value_col: str,
    width: timedelta,
    min_history: int,
    limit: float,
) -> DataFrame:
    """Find rows more than `limit` sample standard deviations from the mean of their trailing `width` window.

    Adds the window's count `n_history`, its `mean` and the signed z-score `z`. A row is never flagged if all values
    in its window are equal.
    """
    samples = rows.select(*cols, value_col)
    measures = {
        "history": Moments(value_col),
        "low": Min(value_col),
        "high": Max(value_col),
    }
    n = col("history.n")
    mean = col("history.mean")
    z_score = try_divide(col(value_col) - mean, sqrt(try_divide("history.m2", n - 1)))
    return (
        aggregate_trailing_window(
            samples, cols, samples, cols, width, measures, include_end=False
        )
        .filter(
            (n >= min_history) & (col("low") < col("high")) & (F.abs(z_score) > limit)
        )
        .select(
            *samples.columns,
            n.alias("n_history"),
            mean.alias("mean"),
            z_score.alias("z"),
        )
    )
