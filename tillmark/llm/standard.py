"""Models, quality grades and the surrogate secret shared by the built-in corpus pipelines."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.columns import project
from tillmark.llm.pieces import PieceModel
from tillmark.llm.quality import OrdinalModel, fit_quality_model
from tillmark.llm.runtime import read_table

# Quality grades: non-prose, toxic prose, and prose suitable for training.
JUNK, TOXIC, CLEAN = 0, 1, 2

PIECE_MODEL = "piece_bpe_32k.model"

# Spark config key for the secret used to generate surrogates. The default secret is public and
# only suitable for demo runs.
SURROGATE_SECRET = "spark.tillmark.surrogateSecret"
_DEMO_SECRET = "tillmark trial run"


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Map the binary ``quality`` and ``toxic`` labels to a grade, or null if undetermined."""
    return project(
        labels,
        "doc_id",
        grade=f"""CASE WHEN quality = 0 THEN {JUNK}
            WHEN quality = 1 AND toxic = 1 THEN {TOXIC}
            WHEN quality = 1 AND toxic = 0 THEN {CLEAN} END""",
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Fit a quality model on the labelled documents in a corpus directory."""
    grades = grades_from_labels(read_table(spark, data_dir, "labels"))
    return fit_quality_model(read_table(spark, data_dir, "documents"), grades)


def load_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece tokenizer from a local directory (default: ``$TOKENIZER_DIR``)."""
    return PieceModel.load(Path(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's secret key for generating surrogates."""
    return spark.conf.get(SURROGATE_SECRET, _DEMO_SECRET).encode()
