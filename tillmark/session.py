"""Spark session settings, scratch space and concurrent execution of independent steps."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillmark.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Session setting: bytes of the largest table per initial shuffle partition.
BYTES_PER_PARTITION_CONF = "spark.tillmark.bytesPerPartition"
DEFAULT_BYTES_PER_PARTITION = 2 * 2**20

# Static settings, which only take effect if set before the session starts.
STARTUP_SETTINGS = {
    # A nightly run generates several hundred classes, and evicted ones must be warmed up again.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # IDs and amounts compress 10x, so even a few megabytes of Parquet justify several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
    # Streaming state grows with receipt volume, so keep it off-heap with changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_shuffle_conf_lock = threading.Lock()
_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_lock = threading.Lock()
_scoped_scratch_root: ContextVar[str | None] = ContextVar(
    "scratch_of_block", default=None
)


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings without overriding values already set on the session."""
    # A cluster may still be scaling up, so never go below Spark's default of 200 partitions there.
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism, 1 if _is_local(spark) else 200
    )
    for key, value in (
        DEFAULT_SETTINGS | {SHUFFLE_PARTITIONS_CONF: str(num_partitions)}
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_width(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(_get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def scale_shuffle_partitions(spark: SparkSession, *paths: str) -> None:
    """Scale the initial shuffle partition count to the size of the table at ``paths``.

    AQE coalesces small partitions but does not split uniformly large ones, so with a fixed count,
    memory use per task would grow with the table. The count is never reduced.
    """
    target_bytes = int(
        spark.conf.get(BYTES_PER_PARTITION_CONF, str(DEFAULT_BYTES_PER_PARTITION))
    )
    required_partitions = sum(files.size(spark, path) for path in paths) // target_bytes
    with _shuffle_conf_lock:
        if required_partitions > _get_shuffle_partitions(spark):
            spark.conf.set(INITIAL_PARTITIONS_CONF, str(required_partitions))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``shuffle_width`` partitions that AQE will not coalesce.

    AQE coalesces partitions by compressed size, but IDs and amounts take about 50x as much memory
    in a chain of sorts and aggregations.
    """
    return df.repartition(shuffle_width(df.sparkSession), *keys)


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under ``spark.checkpoint.dir``.

    It is deleted when the enclosing ``own_scratch`` block exits, or otherwise on application exit.
    """
    if scoped_root := _scoped_scratch_root.get():
        return files.join(scoped_root, uuid.uuid4().hex)
    with _scratch_lock:
        shared_root = _shared_folder(spark)
        key = (spark.sparkContext.applicationId, shared_root)
        if key not in _scratch_roots:
            _scratch_roots[key] = files.make_application_folder(spark, shared_root)
        return files.join(_scratch_roots[key], uuid.uuid4().hex)


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in this block on exit. Use for jobs that write out all their results."""
    with files.temporary_folder(spark, _shared_folder(spark)) as folder:
        token = _scoped_scratch_root.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_root.reset(token)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get(INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get(SHUFFLE_PARTITIONS_CONF)
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not _is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, lets several consumers
    reuse the result, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark)
    df.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(folder)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
        return [future.result() for future in futures]
