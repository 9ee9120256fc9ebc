"""Helpers to read tables as streams and commit each micro-batch to a warehouse exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillmark.schemas import ALL_TABLES
from tillmark.session import own_scratch
from tillmark.sources import files
from tillmark.sources.warehouse import Transaction, Warehouse

# Maximum input per core in one micro-batch, which bounds batch size when processing a backlog.
_BATCH_BYTES_PER_CORE = 256 * 2**20


def read_stream(
    spark: SparkSession, table: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(ALL_TABLES[table].ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    parent_dir, slash, basename = str(path).rstrip("/").rpartition("/")
    return reader.parquet(f"{parent_dir}{slash}{{{basename}}}")


def start(
    writer: DataStreamWriter, warehouse: Warehouse, job: str, every: str | None
) -> StreamingQuery:
    """Start a query that checkpoints to the warehouse, so it can resume after a restart.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is None, the query processes
    all available data and stops.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", files.join(warehouse.root, "_streams", job)
    ).start()


def start_transactional_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch in its own transaction.

    The batch id is committed with the changes, which makes writes idempotent: a committed batch
    that Spark replays after a failure is not applied again.
    """
    metadata_key = _last_batch_metadata_key(job)

    def commit_once(batch: DataFrame, batch_id: int) -> None:
        with own_scratch(warehouse.spark), warehouse.transaction() as txn:
            if batch_id > txn.notes.get(metadata_key, -1):
                apply_batch(txn, batch)
                txn.notes[metadata_key] = batch_id
            else:
                # A replayed batch must still be evaluated so that the state store is updated.
                batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_once)
    return start(writer, warehouse, job, every)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def validate_table_ownership(warehouse: Warehouse, job: str) -> None:
    """Raise if a batch job built the table, since streaming into it would double-count rows."""
    snapshot = warehouse.snapshot()
    if job in snapshot and _last_batch_metadata_key(job) not in snapshot.notes:
        raise ValueError(f"{job} in {warehouse.root} was not made by this stream")


def _last_batch_metadata_key(job: str) -> str:
    return f"last_batch_of_{job}"
