"""Threshold-scaled sketches of texts, made and compared with built-in functions only.

A sketch keeps every shingle hash that lies in the lowest `fraction` of all hashes (FracMinHash). It grows with its
text, and a shingle that one sketch keeps is kept by all. So sketches merge without loss, and they estimate how much
of a short text lies in one that is a thousand times longer, which sketches of a fixed size cannot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickloom.functions.expressions import let
from tickloom.llm.frames import materialize, sanitize_text

SHINGLE_WORDS = 5
SAMPLING_FRACTION = 1 / 8

_HASH_RANGE = 1 << 63


def sketch_documents(
    docs: DataFrame,
    fraction: float = SAMPLING_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Set `sketch` from each row's whole `text`, as `scaled_sketch` does. Rows and other columns stay."""
    return docs.withColumn(
        "sketch", scaled_sketch(sanitize_text(), fraction, shingle_words)
    )


def scaled_sketch(
    text: Column,
    fraction: float = SAMPLING_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """The sorted, distinct 63-bit hashes of the lower-cased word shingles of `text` that lie below `fraction`.

    A text of fewer words is one shingle. A null or blank text has an empty sketch, and so may one with few more than
    `1 / fraction` words.
    """

    def shingle_hashes(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda at: shiftrightunsigned(
                xxhash64(F.slice(words, at, shingle_words)), 1
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    hashes = let(regexp_extract_all(lower(text), lit(r"\S+"), 0), shingle_hashes)
    return sort_array(array_distinct(downscaled(hashes, fraction)))


def downscaled(sketch: Column, fraction: float) -> Column:
    """The sketch that a smaller `fraction` would have given, to compare sketches of different scales."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    return F.filter(sketch, lambda value: value <= int(fraction * _HASH_RANGE) - 1)


def merged(left: Column, right: Column) -> Column:
    """The sketch of the shingles of both texts."""
    return sort_array(array_union(left, right))


def containment(part: Column, whole: Column) -> Column:
    """Estimate which share of the shingles of `part` the text of `whole` has, from sketches of one scale.

    An empty sketch is no evidence of overlap: it gives 1 only with another empty one, and else 0.
    """
    share = try_divide(size(array_intersect(part, whole)), size(part))
    return coalesce(share, (size(whole) == 0).cast("double"))


def containment_in_corpus(sketched: DataFrame, corpus: DataFrame) -> DataFrame:
    """For each `doc_id` of `sketched`, its `n_hashes` and its `containment` in all sketches of `corpus` merged.

    The merged sketch is a table with a row per hash, so it can have any size. Rows that share a `doc_id` are merged
    too. The containment of an empty or null sketch is null, and other columns are left out.
    """
    merged_sketch = materialize(
        corpus.select(explode("sketch").alias("hash")).distinct()
    )
    hashes = sketched.select("doc_id", explode_outer("sketch").alias("hash")).distinct()
    looked_up = hashes.join(
        merged_sketch.withColumn("is_found", lit(True)), "hash", "left"
    )
    share = try_divide(count("is_found"), count("hash"))
    return looked_up.groupBy("doc_id").agg(
        count("hash").alias("n_hashes"), share.alias("containment")
    )


def sketch_to_hex(sketch: Column) -> Column:
    """A sketch as 16 lower-case hex digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )
