"""Data quality reports on values that a write would drop or alter, and on the health of a raw feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    to_date,
    unhex,
    when,
)
from pyspark.sql.types import DataType

from tickloom.functions.times import from_nanos, to_micros, micros_between
from tickloom.functions.tokens import from_token, to_token
from tickloom.functions.values import is_epoch_count, is_zero, to_storage_value
from tickloom.model import Field, Model
from tickloom.operators.parsing import parse_lines
from tickloom.operators.records import flatten_records, suppress_zeros

_FRACTIONAL_TYPES = ("float", "double")


def _aggregate_per_column(
    df: DataFrame, metrics_by_column: dict[str, dict[str, Column]]
) -> DataFrame:
    """Compute the metrics for all columns in a single pass and return one row per column."""
    structs = (
        struct(
            lit(name).alias("column_name"),
            *(expr.alias(metric) for metric, expr in metrics.items()),
        )
        for name, metrics in metrics_by_column.items()
    )
    return df.agg(array(*structs).alias("figures")).select(inline("figures"))


def audit_zeros(records_df: DataFrame, model: Model) -> DataFrame:
    """Report per column `keeps_zeros`, the input counts `n_null` and `n_zero`, and the output count `n_written`."""
    flat_df = flatten_records(records_df, model)

    def build_metrics(field: Field) -> dict[str, Column]:
        value = col(field.name)
        n_non_null = count(value)
        n_zero = count_if(is_zero(value, flat_df.schema[field.name].dataType))
        return {
            "keeps_zeros": lit(field.keep_zero),
            "n_null": count_if(value.isNull()),
            "n_zero": n_zero,
            "n_written": n_non_null if field.keep_zero else n_non_null - n_zero,
        }

    return _aggregate_per_column(
        flat_df, {field.name: build_metrics(field) for field in model.fields}
    )


def audit_precision(records_df: DataFrame, model: Model) -> DataFrame:
    """Measure precision loss by round-tripping each floating-point and non-designated time field through a token.

    Returns `n_values`, `n_changed`, `n_zeroed` and `max_error` per column. Time errors are in microseconds.
    """
    fields = [
        f
        for f in model.fields
        if f.type in (*_FRACTIONAL_TYPES, "date", "timestamp") and not f.designated
    ]
    df = suppress_zeros(flatten_records(records_df, model), model)
    pairs_df = df.select(
        *(
            _round_trip(field, df.schema[field.name].dataType).alias(field.name)
            for field in fields
        )
    )

    def build_metrics(field: Field) -> dict[str, Column]:
        original = col(field.name)["sent"]
        decoded = col(field.name)["read"]
        is_changed = ~original.eqNullSafe(decoded)
        is_numeric = field.type in _FRACTIONAL_TYPES
        error = (
            original.cast("double") - decoded.cast("double")
            if is_numeric
            else micros_between(original, decoded)
        )
        return {
            "n_values": count(original),
            "n_changed": count_if(is_changed),
            "n_zeroed": count_if(
                is_changed & (decoded == 0) if is_numeric else lit(False)
            ),
            "max_error": coalesce(
                F.max(when(is_changed, F.abs(error))).cast("double"), lit(0.0)
            ),
        }

    return _aggregate_per_column(
        pairs_df, {field.name: build_metrics(field) for field in fields}
    )


def _round_trip(field: Field, input_type: DataType) -> Column:
    value = col(field.name)
    stored = to_storage_value(value, input_type, field.type)
    original = (
        stored
        if is_epoch_count(field.type, input_type)
        else value.cast(field.storage_type)
    )
    return struct(
        original.alias("sent"),
        from_token(to_token(stored, field.type), field.type).alias("read"),
    )


def audit_feed(lines_df: DataFrame, allowed_lag: timedelta) -> DataFrame:
    """Report volume and malformed, untimestamped, late and resent lines per `sender` and `day` of `received_at`."""
    table = col("table_name")
    received_at = col("received_at")
    day = to_date("received_at").alias("day")
    lag = micros_between(from_nanos(col("nanos")), received_at)
    traffic_df = (
        parse_lines(lines_df)
        .groupBy("sender", day)
        .agg(
            count("*").alias("n_lines"),
            F.sum(octet_length("line") + 1).alias("n_bytes"),
            count_if(table.isNull()).alias("n_malformed"),
            count_if(table.isNotNull() & col("nanos").isNull()).alias("n_untimed"),
            count_if(table.isNotNull() & (lag > to_micros(allowed_lag))).alias(
                "n_late"
            ),
            count_distinct(table).alias("n_tables"),
        )
    )
    # Any repeat of a line by the same sender is a resend. Deduplicate by hash to reduce the shuffle size.
    first_seen_df = (
        lines_df.groupBy("sender", unhex(sha2("line", 256)))
        .agg(F.min(to_date(received_at)).alias("day"))
        .groupBy("sender", "day")
        .agg(count("*").alias("n_first"))
    )
    n_resent = col("n_lines") - coalesce("n_first", lit(0))
    return (
        traffic_df.join(first_seen_df, ["sender", "day"], "left")
        .withColumn("n_resent", n_resent)
        .drop("n_first")
    )
