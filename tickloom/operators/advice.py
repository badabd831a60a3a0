"""Profile all lines of a raw feed and recommend a model for each table."""

from __future__ import annotations

from datetime import datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_append,
    arrays_zip,
    bool_or,
    btrim,
    ceil,
    coalesce,
    col,
    concat,
    count,
    floor,
    greatest,
    lit,
    log10,
    octet_length,
    percentile,
    posexplode,
    size,
    struct,
    when,
)

from tickloom.functions.times import (
    HOUR,
    to_epoch_micros,
    from_nanos,
    micros_between,
    time_bucket,
)
from tickloom.functions.tokens import from_token, token_matches_type, token_kind
from tickloom.model import DEFAULT_TIME_COLUMN, Field, Model, column
from tickloom.operators.inference import MAX_COLUMNS, column_position
from tickloom.operators.records import cached_expression
from tickloom.session import collect_bounded
from tickloom.sources.folders import materialised

# A value's class is the narrowest type that holds it, or a label for an ambiguous case: a `digit` or a `t or f` may
# be a char, and a `word` is valid unpadded base64, which includes any four-letter word.
# This maps each type to the classes it accepts, narrowest and most specific type first. A column gets the type
# that accepts the most of its values, with ties broken by this order.
_ACCEPTED_VALUE_CLASSES = {
    "symbol": ["symbol"],
    "boolean": ["boolean", "t or f"],
    "byte": ["byte", "digit"],
    "short": ["short"],
    "int": ["short", "int"],
    "long": ["short", "int", "long"],
    "timestamp": ["timestamp"],
    "date": ["date"],
    "float": ["byte", "digit", "float"],
    "double": ["byte", "digit", "float", "date", "double"],
    "char": ["char", "digit", "t or f"],
    "uuid": ["uuid"],
    "json": ["json"],
    "binary": ["json", "binary", "word"],
    "string": ["uuid", "json", "binary", "word", "string"],
}
# These types are more informative than a generic string or number, which justifies rejecting a few invalid values.
_SPECIFIC_TYPES = ("boolean", "byte", "date", "uuid", "json", "binary")
_SPECIFIC_TYPE_MIN_RATIO = 0.98
_PLAUSIBLE_DATES = (datetime(1990, 1, 1), datetime(2100, 1, 1))

# A symbol is worth indexing when it is present on most lines and its values are selective.
_INDEX_MIN_VALUES = 16
_INDEX_MIN_PRESENCE = 0.5
# A column on less than this fraction of its table's lines is more likely a sender error than part of the model.
_RARE_COLUMN_THRESHOLD = 0.002
PARTITION_BYTES = 256 << 20
_UNIT_HOURS = {"HOUR": 1, "DAY": 24, "MONTH": 730, "YEAR": 8766}
_LAG_DIGITS = 3


def recommend_layout(
    parsed_df: DataFrame, arrival_col: str, partition_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Return a recommendation and supporting statistics per table and column of the well-formed lines in `parsed_df`.

    Column level: `position`, `column_type`, `designated`, `indexed`, `keep_zero`, `n_values`, `n_misfits` (values
    the type would reject), an approximate `n_distinct` for symbols, and an optional `remark`. Table level:
    `partition_by` (the finest unit whose partitions reach `partition_bytes` of line text), `commit_lag` (the uncapped
    95th percentile of arrival lag) and `max_uncommitted_rows` (twice the rows per commit lag in the peak hour).
    """
    counts_df = materialised(
        _count_value_classes(parsed_df, col(arrival_col).cast("timestamp"))
    )
    fill_rate = col("n_values") / col("n_lines")
    n_distinct = coalesce("n_distinct", lit(0))
    is_selective = n_distinct >= _INDEX_MIN_VALUES
    is_repetitive = 2 * n_distinct <= col("n_values")
    remark = when(fill_rate < _RARE_COLUMN_THRESHOLD, "on very few lines").when(
        is_selective & ~is_repetitive, "hardly repeats, so better sent as a string"
    )
    return (
        _profile_columns(counts_df)
        .join(
            _profile_tables(counts_df.filter("hour IS NOT NULL"), partition_bytes),
            "table_name",
        )
        .select(
            "table_name",
            column_position().alias("position"),
            "column_name",
            "column_type",
            (col("column_name") == DEFAULT_TIME_COLUMN).alias("designated"),
            (is_selective & is_repetitive & (fill_rate >= _INDEX_MIN_PRESENCE)).alias(
                "indexed"
            ),
            "keep_zero",
            "n_values",
            "n_misfits",
            "n_distinct",
            remark.alias("remark"),
            "partition_by",
            "commit_lag",
            "max_uncommitted_rows",
        )
    )


def build_recommended_models(layout_df: DataFrame) -> list[Model]:
    """Convert the output of `recommend_layout` into models for loading the feed with `ingest_lines`."""

    def build_field(row: Row) -> Field:
        flags = {flag: row[flag] for flag in ("keep_zero", "designated", "indexed")}
        return column(row.column_name, row.column_type, **flags)

    def table_key(row: Row) -> tuple:
        return (
            row.table_name,
            row.partition_by,
            row.max_uncommitted_rows,
            row.commit_lag,
        )

    rows = sorted(
        collect_bounded(layout_df, MAX_COLUMNS, "columns"),
        key=lambda row: (row.table_name, row.position),
    )
    return [
        Model(opts[0], tuple(map(build_field, columns)), *opts)
        for opts, columns in groupby(rows, key=table_key)
    ]


def _count_value_classes(parsed_df: DataFrame, arrival_time: Column) -> DataFrame:
    """Count values per column and class, and per hour and lag for the time column. This is the only feed scan."""
    token = col("token")
    is_time_col = col("token").isNull()
    lag = _round_up_lag(
        ceil(micros_between(from_nanos(col("nanos")), arrival_time) / 1e6)
    )
    line_stats = {
        "hour": time_bucket(arrival_time, HOUR),
        "lag": lag,
        "n_bytes": octet_length("line"),
    }
    values = posexplode(
        arrays_zip(array_append("names", DEFAULT_TIME_COLUMN).alias("name"), "tokens")
    )
    return (
        parsed_df.withColumns({**line_stats, "n_symbols": size("symbols")})
        .select("table_name", *line_stats, "n_symbols", values.alias("place", "value"))
        .withColumns({"column_name": col("value.name"), "token": col("value.tokens")})
        .withColumns(
            {
                "class": _classify_value(),
                **{name: when(is_time_col, col(name)) for name in line_stats},
            }
        )
        .groupBy("table_name", "column_name", "class", "hour", "lag")
        .agg(
            count("*").alias("n"),
            F.sum("n_bytes").alias("n_bytes"),
            bool_or(btrim(token, lit("-0.")).isin("", "i", '""', "f", "false")).alias(
                "has_zero"
            ),
            approx_count_distinct(when(col("class") == "symbol", token)).alias(
                "n_distinct"
            ),
        )
    )


@cached_expression
def _classify_value() -> Column:
    token = col("token")
    as_long = from_token(token, "long")
    as_double = from_token(token, "double")
    min_date_ms, max_date_ms = (
        to_epoch_micros(bound) // 1000 for bound in _PLAUSIBLE_DATES
    )
    string_class = (
        when(token_matches_type(token, "uuid"), "uuid")
        .when(~token_matches_type(token, "binary"), "string")
        .when(token_matches_type(token, "json"), "json")
        .when(token.endswith('="'), "binary")
        .otherwise("word")
    )
    # Counters and IDs grow, so reserve half of each type's range as headroom.
    integer_class = when(as_long.between(-(2**14), 2**14), "short").when(
        as_long.between(-(2**30), 2**30), "int"
    )
    numeric_class = (
        when(as_double.between(-128, 127) & token_matches_type(token, "byte"), "byte")
        .when(
            as_double.between(min_date_ms, max_date_ms)
            & token_matches_type(token, "date"),
            "date",
        )
        .when(
            as_double.cast("float").cast("string").cast("double") == as_double, "float"
        )
        .otherwise("double")
    )
    char_class = (
        when(token.between("0", "9"), "digit")
        .when(token.isin("t", "f"), "t or f")
        .otherwise("char")
    )
    return (
        when(token.isNull(), "timestamp")
        .when(col("place") < col("n_symbols"), "symbol")
        .when(token_matches_type(token, "string"), string_class)
        .when(token_matches_type(token, "char"), char_class)
        .when(token_matches_type(token, "long"), integer_class.otherwise("long"))
        .when(token_matches_type(token, "double"), numeric_class)
        .otherwise(token_kind(token))
    )


def _profile_columns(counts_df: DataFrame) -> DataFrame:
    def count_values(classes: list[str]) -> Column:
        return F.sum(when(col("class").isin(classes), col("n")).otherwise(0))

    return (
        counts_df.groupBy("table_name", "column_name")
        .agg(
            F.sum("n").alias("n_values"),
            bool_or("has_zero").eqNullSafe(True).alias("keep_zero"),
            F.max("n_distinct").alias("n_distinct"),
            (count_values(["binary"]) > 0).alias("is_padded"),
            *(
                count_values(classes).alias(candidate)
                for candidate, classes in _ACCEPTED_VALUE_CLASSES.items()
            ),
        )
        .withColumn("choice", _choose_column_type())
        .select(
            "table_name",
            "column_name",
            "choice.column_type",
            "keep_zero",
            "n_values",
            (col("n_values") - col("choice.n_taken")).alias("n_misfits"),
            when(col("choice.column_type") == "symbol", col("n_distinct")).alias(
                "n_distinct"
            ),
        )
    )


def _choose_column_type() -> Column:
    n_max = greatest(*_ACCEPTED_VALUE_CLASSES, lit(1))
    choices = []
    for candidate in _ACCEPTED_VALUE_CLASSES:
        is_eligible = col(candidate) >= (
            n_max * _SPECIFIC_TYPE_MIN_RATIO if candidate in _SPECIFIC_TYPES else n_max
        )
        if candidate == "binary":
            is_eligible &= col("is_padded")
        choice = struct(
            lit(candidate).alias("column_type"), col(candidate).alias("n_taken")
        )
        choices.append(choice if candidate == "string" else when(is_eligible, choice))
    return coalesce(*choices)


def _profile_tables(line_counts_df: DataFrame, partition_bytes: int) -> DataFrame:
    table_stats_df = (
        line_counts_df.withColumn(
            "n_in_hour", F.sum("n").over(Window.partitionBy("table_name", "hour"))
        )
        .groupBy("table_name")
        .agg(
            F.sum("n").alias("n_lines"),
            (F.sum("n_bytes") / (F.max("hour") - F.min("hour") + 1)).alias(
                "hourly_bytes"
            ),
            (F.max("n_in_hour") / 3600).alias("peak_rate"),
            ceil(percentile("lag", 0.95, col("n"))).alias("lag"),
        )
    )
    hours_to_fill = partition_bytes / col("hourly_bytes")
    candidate_units = (
        when(hours_to_fill <= hours, unit) for unit, hours in _UNIT_HOURS.items()
    )
    return table_stats_df.select(
        "table_name",
        "n_lines",
        coalesce(*candidate_units, lit("NONE")).alias("partition_by"),
        concat(col("lag").cast("string"), lit("s")).alias("commit_lag"),
        ceil(2 * col("peak_rate") * col("lag")).alias("max_uncommitted_rows"),
    )


def _round_up_lag(seconds: Column) -> Column:
    """Round a lag up to three significant digits, so percentiles can be computed from bucket counts.

    Lines that arrive early or have no timestamp get a lag of one second.
    """
    clamped_lag = greatest(seconds, lit(1))
    step = F.pow(10, greatest(floor(log10(clamped_lag)) + 1 - _LAG_DIGITS, lit(0)))
    return (ceil(clamped_lag / step) * step).cast("bigint")
