"""Tests that streams match their batch results regardless of arrival order, batching or restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    new_session_with_conf,
    get_reference_rows,
    write_table,
)
from tillmark.jobs.marts import rebuild_marts
from tillmark.queries.streams import QUARTER_GOAL
from tillmark.sources.tables import Tables
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming import customers, marts, proximity, receipts
from tillmark.streaming.catalog import start_stream
from tillmark.streaming.runner import await_all

STREAMED_TABLES = ("import_records", "receipts", "receipt_lines")

# Maps each predefined query to its streaming job.
JOBS = {
    "stream_import_receipts": receipts.NEW_RECEIPTS,
    "stream_store_daily_totals": receipts.DAILY_TOTALS,
    "stream_customer_activity": customers.ACTIVITY,
    "stream_primary_store": customers.PRIMARY_STORES,
    "stream_visit_goal_progress": customers.GOAL_PROGRESS,
    "stream_purchase_history": marts.HISTORY,
    "stream_periods": marts.PERIODS,
    "stream_card_misuse_alerts": proximity.MISUSE_ALERTS,
    "stream_shopping_trips": proximity.SHOPPING_TRIPS,
}


class FaultInjectingWarehouse(Warehouse):
    """Warehouse that fails the next transaction just before or after commit, as set by `stop`."""

    stop = None

    @contextmanager
    def transaction(self):
        failure_point, self.stop = self.stop, None
        with super().transaction() as txn:
            yield txn
            if failure_point == "before the commit":
                raise InterruptedError(failure_point)
        if failure_point == "after the commit":
            raise InterruptedError(failure_point)


def run_with_restarts(spark, name, data_dir, folder) -> Warehouse:
    tables = Tables.from_folder(spark, data_dir)
    warehouse = FaultInjectingWarehouse(spark, folder / "out")
    if name == "stream_visit_goal_progress":
        customers.set_visit_goals(warehouse, tables, QUARTER_GOAL)
    table_rows = generate_edge_case_tables(seed=1)
    for table in STREAMED_TABLES:
        random.Random(table).shuffle(table_rows[table])

    def write_input_files(*row_slices: slice):
        for table in STREAMED_TABLES:
            for row_slice in row_slices:
                path = folder / f"{table}.parquet" / f"{row_slice.start}.parquet"
                write_table(path, table, table_rows[table][row_slice])

    def process_available_files():
        stream_args = JOBS[name], warehouse, folder, tables
        await_all(start_stream(*stream_args, separator=",", files_per_batch=1))

    write_input_files(slice(30, None, 2), slice(31, None, 2))
    for failure_point in ("after the commit", "before the commit"):
        warehouse.stop = failure_point
        with pytest.raises(StreamingQueryException, match=failure_point):
            process_available_files()
    write_input_files(slice(0, 30))
    process_available_files()
    return warehouse


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir, tmp_path_factory):
    """Yield a future per selected job. Jobs run concurrently, as small inputs leave most cores idle."""
    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(
                run_with_restarts,
                new_session_with_conf(spark, LARGE_SCALE_CONF),
                name,
                awkward_dir,
                tmp_path_factory.mktemp(name),
            )
            for name in dict.fromkeys(job_names)
        }


@pytest.mark.parametrize("name", ["stream_import_receipts"])
def test_invalid_receipt_records_are_quarantined_exactly_once(
    spark, outcomes, awkward_dir, name
):
    quarantine_dir = f"{outcomes[name].result().root}/{receipts.RECEIPT_QUARANTINE}"
    expected = [
        (row["record_id"], row["reason"])
        for row in get_reference_rows("import_rejects", awkward_dir)
        if row["table_name"] == "receipts"
        and row["reason"] in ("bad_shape", "bad_value", "missing_value")
    ]
    assert_rows_equal(
        spark.read.parquet(quarantine_dir).select("record_id", "reason"), expected
    )


@pytest.mark.parametrize("name", ["stream_purchase_history"])
def test_only_lines_without_receipt_remain_pending(spark, outcomes, awkward_dir, name):
    tables = Tables.from_folder(spark, awkward_dir)
    unmatched_df = tables.receipt_lines.join(
        tables.receipts, "transaction_id", "left_anti"
    )
    pending_df = outcomes[name].result().read(marts.PENDING_LINES)
    assert_rows_equal(pending_df, unmatched_df.filter("transaction_id IS NOT NULL"))


def test_stream_rejects_mart_created_by_batch_rebuild(spark, warehouse, awkward_dir):
    tables = Tables.from_folder(spark, awkward_dir)
    rebuild_marts(warehouse, [marts.PERIODS], tables=tables)
    with pytest.raises(ValueError, match="not made by this stream"):
        start_stream(marts.PERIODS, warehouse, awkward_dir, tables)


def test_set_visit_goals_rejects_different_campaign(spark, warehouse, awkward_dir):
    tables = Tables.from_folder(spark, awkward_dir)
    for _ in range(2):
        customers.set_visit_goals(warehouse, tables, QUARTER_GOAL)
    with pytest.raises(ValueError, match="tracks the campaign"):
        customers.set_visit_goals(warehouse, tables, replace(QUARTER_GOAL, add=5))
