"""Session settings and Arrow helpers for jobs whose rows are whole documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from tillmark.session import stage, apply_default_settings
from tillmark.sources.tables import parquet_path

# Spark's default batch sizes are row counts that assume rows about 100x smaller than a document.
TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tune_for_text(spark: SparkSession) -> SparkSession:
    """Apply the default settings for corpus jobs without overriding values already set."""
    for key, value in TEXT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return apply_default_settings(spark)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Apply the corpus session defaults and read a Parquet table from ``data_dir``."""
    return tune_for_text(spark).read.parquet(parquet_path(data_dir, table))


def materialize(df: DataFrame) -> DataFrame:
    """Stage a DataFrame on shared storage and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def stage_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` id and stage the result, so the ids are stable across retries."""
    return materialize(df.withColumn("row", monotonically_increasing_id()))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_list_array(arrays: Sequence[np.ndarray], dtype: type = np.int64) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *arrays])
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list column, returning its elements and their parent row indices."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    elements = lists.flatten().to_numpy(zero_copy_only=False)
    return elements, np.repeat(np.arange(len(lists)), lengths)
