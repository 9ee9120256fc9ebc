"""Preprocess raw documents into token ids for training: filter, deduplicate, clean and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage but the last preserves the input
schema. See each stage's operator for how it handles nulls, empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from tillmark.llm.contamination import drop_contaminated
from tillmark.llm.jaccard import drop_near_duplicates
from tillmark.llm.pieces import encode_pieces
from tillmark.llm.pii import replace_personal_data
from tillmark.llm.quality import grade_documents
from tillmark.llm.runtime import read_table, materialize, tune_for_text
from tillmark.llm.standard import (
    CLEAN,
    load_piece_model,
    train_quality_model,
    get_surrogate_key,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are classified as low quality or toxic, or that have no text."""
    graded_df = grade_documents(
        _pack_rows(docs), train_quality_model(spark, sf_dir), CLEAN
    )
    return graded_df.filter("kept").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id per group."""
    tune_for_text(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def use_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and update ``n_chars`` for changed texts. No rows are dropped."""
    packed_df = docs.select(struct("*").withField("text", lit("")).alias("doc"), "text")
    replaced_df = replace_personal_data(
        packed_df, get_surrogate_key(tune_for_text(spark))
    )
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", expr("IF(n_replaced > 0, length(text), doc.n_chars)")
        )
    return replaced_df.select(doc.alias("doc")).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens`` (null and 0 for a null text)."""
    tune_for_text(spark)
    encoded_df = encode_pieces(docs, load_piece_model()).drop("text")
    return encoded_df.withColumn(
        "n_tokens", expr("bigint(coalesce(array_size(token_ids), 0))")
    )


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("PII", use_surrogates),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct alongside ``text`` so operators cannot overwrite its columns."""
    return docs.select(struct("*").alias("doc"), "text")
