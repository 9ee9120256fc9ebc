"""Predefined queries that run the corpus operators on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillmark.llm.contamination import build_contamination_report
from tillmark.llm.embeddings import find_near_duplicate_vectors
from tillmark.llm.html_text import extract_main_text
from tillmark.llm.jaccard import find_jaccard_components
from tillmark.llm.pieces import decode_pieces, encode_pieces
from tillmark.llm.pii import replace_personal_data
from tillmark.llm.quality import grade_documents
from tillmark.llm.runtime import read_table
from tillmark.llm.sharding import assign_shards
from tillmark.llm.standard import (
    CLEAN,
    load_piece_model,
    train_quality_model,
    get_surrogate_key,
)

SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and connected component of near-duplicates."""
    return find_jaccard_components(read_table(spark, data_dir, "documents"))


def ordinal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean prose and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    graded = grade_documents(docs, train_quality_model(spark, data_dir), CLEAN)
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    model = load_piece_model()
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), model)
    return decode_pieces(encoded, model, target="decoded").selectExpr(
        "doc_id",
        "token_ids",
        "bigint(coalesce(array_size(token_ids), 0)) AS n_tokens",
        "decoded <=> text AS round_trip",
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and connected component within its label."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 size-balanced shards, with a checksum of its text."""
    checksum = crc32(col("text").cast("binary")).alias("text_crc32")
    sharded = assign_shards(
        read_table(spark, data_dir, "documents"),
        SHARD_DIMENSIONS,
        shards=SHARDS,
        columns=["doc_id", checksum],
    )
    # grown_shard is null: adding a size-balanced shard would also move rows between existing ones.
    law_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return sharded.selectExpr(
        "doc_id", "size", "text_crc32", law_expr, "shard", "slot", grown_shard_expr
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, items)
