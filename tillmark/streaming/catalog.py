"""Registry of streaming jobs, each named after its output table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.fields import TAB
from tillmark.session import scale_shuffle_partitions
from tillmark.sources.tables import Tables, parquet_path
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming import customers, marts, proximity, receipts
from tillmark.streaming.runner import read_stream

STREAMS = (
    receipts.NEW_RECEIPTS,
    receipts.DAILY_TOTALS,
    customers.ACTIVITY,
    customers.PRIMARY_STORES,
    customers.GOAL_PROGRESS,
    marts.HISTORY,
    marts.PERIODS,
    proximity.MISUSE_ALERTS,
    proximity.SHOPPING_TRIPS,
)


def start_stream(
    job: str,
    warehouse: Warehouse,
    input_dir: str,
    static: Tables,
    every: str | None = None,
    separator: str = TAB,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Start a streaming job that reads new files from ``<input_dir>/<table>.parquet``."""

    def read_source(table: str) -> DataFrame:
        return read_stream(
            warehouse.spark, table, parquet_path(input_dir, table), files_per_batch
        )

    match job:
        case receipts.NEW_RECEIPTS:
            records = read_source("import_records")
            return receipts.import_receipts(
                warehouse, records, static.receipts, separator, every
            )
        case receipts.DAILY_TOTALS:
            start_job = receipts.store_daily_totals
            inputs = (read_source("receipts"), static.cards)
        case customers.ACTIVITY:
            start_job = customers.customer_activity
            inputs = (read_source("receipts"), static)
        case customers.PRIMARY_STORES:
            start_job = customers.primary_stores
            inputs = (read_source("receipts"), static.cards)
        case customers.GOAL_PROGRESS:
            start_job = customers.visit_goal_progress
            inputs = (read_source("receipts"), static.cards)
        case marts.HISTORY:
            scale_shuffle_partitions(
                warehouse.spark, parquet_path(input_dir, "receipt_lines")
            )
            start_job = marts.purchase_history
            inputs = read_source("receipts"), read_source("receipt_lines"), static
        case marts.PERIODS:
            start_job = marts.periods
            inputs = (read_source("receipt_lines"), static)
        case proximity.MISUSE_ALERTS:
            start_job = proximity.card_misuse_alerts
            inputs = (read_source("receipts"),)
        case proximity.SHOPPING_TRIPS:
            start_job = proximity.shopping_trips
            inputs = (read_source("receipts"), static.cards)
        case _:
            raise ValueError(
                f"Unknown stream {job!r}; expected one of {', '.join(STREAMS)}"
            )
    return [start_job(warehouse, *inputs, every=every)]
