"""Detect and redact PII spans in documents. Both operations run row by row, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat,
    element_at,
    expr,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tickloom.functions.expressions import typed_literal, evaluate_once, let
from tickloom.llm.frames import prefix_scan, unique_column_name, sanitize_text
from tickloom.llm.pii.candidates import PII_TYPES, candidate_spans, certain_spans
from tickloom.llm.pii.model import SpanModel

_BLOCK_CHARACTERS = 512


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Set `spans` to the PII found anywhere in `text`, sorted by start offset, then by type in `PII_TYPES` order.

    A span has `kind`, `start` and exclusive `end` in code points, and `probability`. Strict rule matches have a null
    probability and are always kept, even if they overlap. A candidate is added if it meets its type's threshold and
    is not contained in another span; of two with the same offsets, the more probable is kept. Null or empty text has
    no spans. All rows, including duplicates, and other columns are preserved.
    """
    spans_col = unique_column_name(docs, "selected")
    return (
        _with_spans(docs, model, spans_col)
        .withColumn("spans", col(spans_col))
        .drop(spans_col)
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a type placeholder such as `<EMAIL>`.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans, including nulls, are
    unchanged. All rows and other columns are preserved.
    """
    spans_col = unique_column_name(docs, "selected")
    text = when(
        size(spans_col) > 0, _redact_spans(sanitize_text(), col(spans_col))
    ).otherwise(col("text"))
    return _with_spans(docs, model, spans_col).withColumn("text", text).drop(spans_col)


def _with_spans(docs: DataFrame, model: SpanModel, output_col: str) -> DataFrame:
    rule_spans_col = unique_column_name(docs, "certain")
    candidates_col = unique_column_name(docs, "candidates")
    detected = evaluate_once(
        {rule_spans_col: certain_spans(), candidates_col: candidate_spans()}
    )
    probability = model.probability_sql("it.features")
    scored = expr(
        f"transform({candidates_col}, it -> struct(it.kind, it.start, it.end, {probability} AS probability))"
    )
    thresholds = typed_literal(model.thresholds, "map<string, double>")
    accepted = F.filter(
        scored, lambda span: span["probability"] >= thresholds[span["kind"]]
    )
    rule_spans = transform(
        rule_spans_col,
        lambda span: span.withField("probability", lit(None).cast("double")),
    )
    selected = evaluate_once(
        {
            output_col: _sort_spans_by_position(
                _drop_covered_spans(concat(rule_spans, accepted))
            )
        }
    )
    return (
        docs.select("*", detected)
        .select("*", selected)
        .drop(rule_spans_col, candidates_col)
    )


def _sort_spans_by(spans: Column, *keys: Callable[[Column], Column]) -> Column:
    def with_sort_keys(span: Column) -> Column:
        return struct(
            *(key(span).alias(f"key_{i}") for i, key in enumerate(keys)),
            span.alias("span"),
        )

    return sort_array(transform(spans, with_sort_keys))["span"]


def _sort_spans_by_position(spans: Column) -> Column:
    return _sort_spans_by(
        spans,
        lambda s: s["start"],
        lambda s: array_position(lit(list(PII_TYPES)), s["kind"]),
    )


def _drop_covered_spans(spans: Column) -> Column:
    """Drop accepted candidates that are fully contained in another span."""

    def drop_covered(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered, lambda s, i: s["probability"].isNull() | (s["end"] > max_ends[i])
        )

    # Nulls sort first, so a strict rule match takes precedence over candidates with the same offsets.
    widest_first = _sort_spans_by(
        spans, lambda s: s["start"], lambda s: -s["end"], lambda s: -s["probability"]
    )
    return let(
        widest_first,
        lambda ordered: let(
            _running_max_ends(ordered), lambda max_ends: drop_covered(ordered, max_ends)
        ),
    )


def _running_max_ends(sorted_spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(concat(array(lit(0)), sorted_spans["end"]), greatest)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slices come from fixed-size blocks, as indexing UTF-8 by code point needs a scan."""

    def slice_text(blocks: Column, start: Column, end: Column) -> Column:
        first_block, last_block = (
            (offset / _BLOCK_CHARACTERS).cast("int") for offset in (start, end)
        )
        joined_blocks = array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        return substring(joined_blocks, start % _BLOCK_CHARACTERS + 1, end - start)

    def rebuild_text(blocks: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            placeholder = typed_literal(
                {kind: f"<{kind.upper()}>" for kind in PII_TYPES}, "map<string, string>"
            )[span["kind"]]
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(blocks, max_ends[i], span["start"]), placeholder),
            )

        trailing_text = slice_text(blocks, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), trailing_text)

    all_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}"), 0)
    return let(
        all_blocks,
        lambda blocks: let(
            _running_max_ends(spans), lambda max_ends: rebuild_text(blocks, max_ends)
        ),
    )
