"""Mix sources to target weights by repeating each document a Poisson-distributed number of times."""

from __future__ import annotations

import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    element_at,
    exp,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tickloom.functions.expressions import typed_literal, let
from tickloom.llm.frames import prefix_scan, unique_column_name, materialize

COPIES_PER_RUN = 64

# The tail probability beyond this many standard deviations is below the resolution of a 53-bit uniform sample.
_NUM_STD_DEVS = 10
_DRAW_BITS = 53


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up the target weight of each source. Weights need not sum to 1, and unlisted sources get no weight."""
    weight_map = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    source_weight = try_element_at(
        typed_literal(weight_map, "map<string, double>"), col("source")
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        source_weight
    )


def tempered_weights(exponent: float) -> Column:
    """Weight each source by its size raised to `exponent`: 1 preserves the proportions, 0 gives uniform weights."""
    return F.pow("size", lit(exponent))


def repetition_rates(
    docs: DataFrame, weight: Column, epochs: float = 1.0, size: Column | None = None
) -> DataFrame:
    """Return each `source` with its `size`, target `share` and sampling `rate` (expected copies per document).

    See `mix_sources` for the arguments. Sources with a zero or null weight or size are excluded.
    """
    if epochs <= 0:
        raise ValueError("epochs must be positive")
    sizes = docs.groupBy("source").agg(
        F.sum(length("text") if size is None else size).alias("size")
    )
    weighted = materialize(
        sizes.filter(col("size") > 0).withColumn("weight", weight.cast("double"))
    )
    total_size, total_weight, min_weight = weighted.agg(
        F.sum("size"), F.sum("weight"), F.min("weight")
    ).first()
    if min_weight is not None and min_weight < 0:
        raise ValueError("weights must not be negative")
    share = col("weight") / total_weight
    rate = share * epochs * total_size / col("size")
    return weighted.filter(col("weight") > 0).select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    numbered: bool = True,
) -> DataFrame:
    """Resample and globally shuffle `docs` so that each `source` has its target share in expectation.

    A hash of `seed`, `doc_id` and `text` determines both the number of copies and their order, so the result is
    deterministic across retries and partitionings. Duplicate rows are sampled identically, and other columns are
    preserved. A null source is treated as its own source, and null or empty texts are sampled at their source's rate.
    Sources that have only such texts, or no weight, are excluded.

    Args:
        weight: The target weight as an expression over `source` and its `size`; see `fixed_weights` and
            `tempered_weights`.
        epochs: The expected output size as a multiple of the input size.
        size: The size of each document, such as a token count column. Defaults to the character count.
        numbered: Whether to add `copy` (zero-based) and `shuffle_key`, the output sort key.
    """
    join_key, cdf_col, hash_col, n_copies_col, run_col, copy_col, sort_key = (
        unique_column_name(docs, name)
        for name in ("origin", "table", "draw", "n_copies", "run", "number", "key")
    )
    rates = repetition_rates(docs, weight, epochs, size)
    # Wrap the source in a struct to make the join null-safe.
    cdf_tables = materialize(
        rates.select(
            struct("source").alias(join_key),
            _poisson_cdf_table(col("rate")).alias(cdf_col),
        )
    )
    hashed = docs.withColumns(
        {join_key: struct("source"), hash_col: xxhash64(lit(seed), "doc_id", "text")}
    )
    with_counts = (
        hashed.join(cdf_tables, join_key)
        .withColumn(n_copies_col, _inverse_cdf(col(cdf_col), col(hash_col)))
        .drop(join_key, cdf_col)
    )

    run_starts = sequence(lit(0), col(n_copies_col) - 1, lit(COPIES_PER_RUN))
    runs = with_counts.withColumn(
        run_col, explode(when(col(n_copies_col) > 0, run_starts))
    )
    if not rates.filter(col("rate") > COPIES_PER_RUN).isEmpty():
        # Repartition to avoid skew: the few tasks reading a tiny, heavily weighted source would generate all its copies.
        runs = runs.filter(col(run_col) == 0).union(
            runs.filter(col(run_col) > 0).repartition(hash_col, run_col)
        )
    copies = runs.withColumn(
        copy_col,
        explode(
            sequence(run_col, least(col(run_col) + COPIES_PER_RUN, n_copies_col) - 1)
        ),
    )
    shuffled = copies.withColumn(sort_key, xxhash64(hash_col, copy_col)).orderBy(
        sort_key
    )
    if numbered:
        shuffled = shuffled.withColumns(
            {"copy": col(copy_col), "shuffle_key": col(sort_key)}
        )
    return shuffled.drop(hash_col, n_copies_col, run_col, copy_col, sort_key)


def _inverse_cdf(cdf_table: Column, row_hash: Column) -> Column:
    """Map `row_hash` to a uniform value in [0, 1) and return the smallest count whose CDF exceeds it."""
    uniform = shiftrightunsigned(row_hash, 64 - _DRAW_BITS) / float(1 << _DRAW_BITS)
    return cdf_table["least"] + F.size(
        F.filter(cdf_table["cumulative"], lambda probability: probability <= uniform)
    )


def _poisson_cdf_table(rate: Column) -> Column:
    """Build the Poisson CDF (`cumulative`) from count `least` upwards, in log space to avoid underflow at large rates."""
    half_width = _NUM_STD_DEVS * (sqrt(rate) + 1)
    min_count = greatest(floor(rate - half_width), lit(0))
    counts = sequence(min_count, ceil(rate + half_width))
    log_ratios = transform(
        counts, lambda count: when(count > min_count, log(rate / count)).otherwise(0.0)
    )
    sums = prefix_scan(
        transform(
            prefix_scan(log_ratios, operator.add), lambda log_mass: exp(log_mass)
        ),
        operator.add,
    )
    cdf = let(
        sums,
        lambda totals: transform(totals, lambda total: total / element_at(totals, -1)),
    )
    return struct(min_count.alias("least"), cdf.alias("cumulative"))
