"""From raw documents to packed training sequences. This file belongs to `tickloom.llm`.

Each stage takes all that the one before it kept. All but the last return the columns that they were given, extra
ones included and whatever their names, and an empty table passes through all stages as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tickloom import llm
from tickloom.llm.frames import (
    ensure_parallelism,
    unique_column_name,
    materialize,
    working_tables,
)
from tickloom.llm.jobs import MIXING_EXPONENT, chunk_with_checksums, prepare_arrow_scan


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on the labelled documents and drop texts with no letters or no matching language.

    Null and empty texts are dropped. Unlabelled documents are classified like any other, and duplicate rows are kept.
    """
    docs = prepare_arrow_scan(docs)
    return llm.keep_known_languages(docs, llm.fit_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash of 4-word shingles, linking fingerprints within Hamming distance 4.

    Each connected component keeps the row with the smallest `doc_id` (nulls last). Identical rows collapse to one.
    """
    return llm.drop_near_duplicates(prepare_arrow_scan(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for the modified texts.

    No rows are dropped. Rows without PII, including those with null text, are unchanged.
    """
    model = llm.fit_span_model(llm.example_sentences(spark))
    original_col = unique_column_name(docs, "original")
    redacted = llm.redact_personal_data(
        ensure_parallelism(docs).withColumn(original_col, col("text")), model
    )
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch with temperature-scaled source weights. Copies of a document keep its `doc_id`.

    Null is treated as a separate source, and duplicate rows each get the same number of copies.
    """
    return llm.mix_sources(docs, llm.tempered_weights(MIXING_EXPONENT), numbered=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every document copy and pack its pieces, with their token `ids`, into 2,048-token sequences.

    Long texts are split into multiple pieces. A null or empty text yields one piece containing only the end token.
    """
    return llm.pack_pieces(chunk_with_checksums(prepare_arrow_scan(docs)))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with working_tables(spark) as checkpoint:
        for stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
