"""Reassemble lines from the chunks received on each connection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnotnull,
    lit,
    ltrim,
    posexplode,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from tickloom.operators.measures import Max, Sum
from tickloom.operators.ordered import Series
from tickloom.sources.folders import PersistFn, materialised

_LINE_FRAGMENT_PATTERN = r"(?s)(?:[^\\\n]+|\\.?)++"


def split_spool(chunks: DataFrame, persist: PersistFn = materialised) -> DataFrame:
    """Split each connection's text (`content` ordered by `chunk_id`) into lines at every unescaped LF.

    Returns the non-empty lines with `conn_id`, a 1-based `line_no`, `line`, and `complete`, which is false for a
    final line with no terminating LF. A connection's full text is never concatenated: running totals give each chunk
    its position, and the largest group is one line plus the rest of the chunk it ends in. The text is read twice:
    once to compute per-chunk statistics, which `persist` stores, and once to split it.
    """
    non_empty_chunks = chunks.select("conn_id", "chunk_id", "content").filter(
        "content != ''"
    )
    text = col("content")
    terminated_length = col("ended_length")
    lines_before = col("lines_before")
    terminated_part = struct(
        lines_before.alias("first"),
        substr(text, lit(1), terminated_length).alias("text"),
        lit(True).alias("ends"),
    )
    remainder = struct(
        (lines_before + col("n_lines")).alias("first"),
        substr(text, terminated_length + 1).alias("text"),
        lit(False).alias("ends"),
    )
    segments = array(
        when(col("n_lines") > 0, terminated_part),
        when(terminated_length < F.length(text), remainder),
    )
    blocks = (
        non_empty_chunks.join(
            _count_lines(persist(_compute_chunk_stats(non_empty_chunks)), persist),
            ["conn_id", "chunk_id"],
        )
        .select("conn_id", "chunk_id", inline(segments))
        .filter("text IS NOT NULL")
        .groupBy("conn_id", "first")
        .agg(
            sort_array(collect_list(struct("chunk_id", "text"))).alias("parts"),
            F.max("ends").alias("complete"),
        )
    )
    lines = regexp_extract_all(
        array_join("parts.text", ""), lit(_LINE_FRAGMENT_PATTERN), 0
    )
    return blocks.select("*", posexplode(lines).alias("place", "line")).select(
        "conn_id",
        (col("first") + col("place") + 1).alias("line_no"),
        "line",
        "complete",
    )


def _count_lines(chunk_stats: DataFrame, persist: PersistFn) -> DataFrame:
    """Compute each chunk's `ended_length` (to its last unescaped LF), the `n_lines` it ends, and `lines_before`."""
    length = col("length")
    plain_length = col("plain_length")
    offset = col("offset")
    series = Series.of(chunk_stats, ["conn_id"], ["chunk_id"], eager=True, keep=persist)

    # The first character is escaped if it follows an odd number of consecutive backslashes, which may span chunks.
    series = series.with_running(before={"offset": Sum(length)})
    series = series.with_running(
        before={"run_start": Max(when(plain_length > 0, offset + plain_length))}
    )
    is_escaped = (offset - coalesce("run_start", lit(0))) % 2 == 1
    line_ends = coalesce(when(is_escaped, col("ends_if_escaped")), "ends")

    # A leading LF terminates a line only if the previous chunk ended mid-line.
    series = series.with_neighbours(
        line_ends["open_length"] > 0, previous="starts_mid_line"
    )
    ends_partial_line = (col("starts_mid_line") & line_ends["at_start"]).eqNullSafe(
        True
    )
    series = series.with_columns(
        {
            "ended_length": length - line_ends["open_length"],
            "n_lines": line_ends["count"] + ends_partial_line.cast("int"),
        }
    )
    line_counts = series.with_running(
        before={"lines_before": Sum("n_lines")}
    ).to_frame()
    return line_counts.select(
        "conn_id", "chunk_id", "ended_length", "n_lines", "lines_before"
    )


def _compute_chunk_stats(chunks: DataFrame) -> DataFrame:
    """Reduce each chunk to the statistics the window functions need, to avoid shuffling its text."""
    text, backslash = col("content"), lit("\\")
    # Earlier chunks can affect an LF only if nothing but backslashes precedes it in this chunk.
    is_escape_ambiguous = ltrim(text, backslash).startswith("\n")
    masked_cols = {
        "masked": _mask_escapes(text),
        "masked_if_escaped": when(
            is_escape_ambiguous, _mask_escapes(concat(backslash, text))
        ),
    }
    return chunks.withColumns(masked_cols).select(
        "conn_id",
        "chunk_id",
        F.length(text).alias("length"),
        F.length(
            when(text.endswith("\\"), rtrim(text, backslash)).otherwise(text)
        ).alias("plain_length"),
        _summarise_line_ends(col("masked")).alias("ends"),
        when(
            isnotnull("masked_if_escaped"),
            _summarise_line_ends(col("masked_if_escaped")),
        ).alias("ends_if_escaped"),
    )


def _mask_escapes(text: Column) -> Column:
    """Mask escaped backslashes and escaped LFs, preserving the length, so that only unescaped LFs remain."""
    return replace(replace(text, lit("\\\\"), lit("__")), lit("\\\n"), lit("__"))


def _summarise_line_ends(masked: Column) -> Column:
    """Return a struct that summarises the line endings in `masked`.

    `count` is the number of non-empty LF-terminated fragments, `at_start` flags a leading LF, and `open_length` is
    the length of the text after the last LF.
    """
    n_fragments = size(array_remove(split(masked, "\n"), ""))
    return struct(
        (n_fragments - (~masked.endswith("\n")).cast("int")).alias("count"),
        masked.startswith("\n").alias("at_start"),
        F.length(substring_index(masked, "\n", -1)).alias("open_length"),
    )
