"""Predefined jobs that apply each operator to a full table in a directory of `<table>.parquet` datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lpad,
    sha2,
    size,
    transform,
)

from tickloom.functions.expressions import lower_hex
from tickloom.llm.frames import ensure_parallelism, resolve_tokenizer_path
from tickloom.llm.languages import fit_language_profiles, identify_languages
from tickloom.llm.mixing import mix_sources, tempered_weights
from tickloom.llm.packing.pieces import tokenise_into_pieces
from tickloom.llm.packing.sequences import pack_pieces
from tickloom.llm.pii.candidates import RULES
from tickloom.llm.pii.examples import example_sentences
from tickloom.llm.pii.model import fit_span_model
from tickloom.llm.pii.redaction import find_personal_data
from tickloom.llm.search.top_k import quantised, top_inner_products
from tickloom.llm.simhash import near_duplicate_groups
from tickloom.llm.suffixes.repeats import remove_repeats
from tickloom.llm.token_counts import count_tokens, read_piece_scores
from tickloom.llm.warc.reading import read_archives
from tickloom.llm.warc.writing import write_archives
from tickloom.sources.folders import get_shared_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
# Weight each source by the square root of its size to downsample large sources and upsample small ones.
MIXING_EXPONENT = 0.5

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# DuckDB SQL equivalent of `nearest_embeddings`.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def prepare_arrow_scan(df: DataFrame) -> DataFrame:
    """Parallelize a scan across all cores, and cap Arrow batches at 8 MiB unless the session already sets a limit.

    The JVM and Python each hold several copies of a batch, using hundreds of megabytes per task at Spark's default.
    """
    conf = df.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_CONF, conf.get(_ARROW_BATCH_BYTES_CONF, "8m"))
    return ensure_parallelism(df)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare_arrow_scan(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def chunk_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks of at most 2,048 tokens, each with a CRC-32 checksum of its token IDs."""
    chunks = tokenise_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), by_word=True
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return each chunk's placement."""
    return pack_pieces(
        chunk_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes, and summarize the removed and retained text per document."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest of the strict rule matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = ensure_parallelism(spark.read.parquet(f"{data_dir}/documents.parquet"))
    annotated_docs = find_personal_data(docs, fit_span_model(example_sentences(spark)))
    rule_spans = F.filter("spans", lambda span: span["probability"].isNull())
    return annotated_docs.select(
        "doc_id",
        *(count_rule_spans(rule.kind) for rule in RULES),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose ID is divisible by 50, return the top five others by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantised(col("embedding"), scale=256).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_inner_products(queries, vectors, k=5, exclude_own_id=True)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using a unigram model with a 32,000-piece vocabulary."""
    piece_scores = read_piece_scores(resolve_tokenizer_path(COUNTING_VOCABULARY))
    return count_tokens(read_table(spark, data_dir, "documents"), piece_scores).select(
        "doc_id", "n_tokens"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on the 75% of documents that are not `held_out`."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    profiles = fit_language_profiles(docs.filter(~col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared directory, read them back, and return each record's metadata."""
    warc_dir = write_archives(
        read_table(spark, data_dir, "pages"), get_shared_folder(spark)
    )
    return read_archives(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting each source by the square root of its character count."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), tempered_weights(MIXING_EXPONENT)
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its connected component (Hamming distance <= 4)."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", lpad(lower_hex(col("fingerprint")), 16, "0")
    )


JOBS = {
    job.__name__: job
    for job in (
        packed_documents,
        documents_without_repeats,
        personal_data_report,
        nearest_embeddings,
        document_token_counts,
        document_languages,
        archived_pages,
        mixed_documents,
        simhash_components,
    )
}
