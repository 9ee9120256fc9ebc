"""Read costs: jobs scan receipt lines once, and incremental runs read only changed data."""

from datetime import datetime, timedelta

import pytest

from tests.helpers import (
    LARGE_SCALE_CONF,
    new_session_with_conf,
    make_tables,
    get_physical_plan,
    rows_opened,
    write_table,
    written_plans,
)
from tillmark.jobs import marts, refresh
from tillmark.jobs.parts import CUSTOMERS_PER_PARTITION
from tillmark.queries.catalog import QUERIES
from tillmark.queries.standard import prepare_warehouse
from tillmark.schemas import RAW_INPUTS
from tillmark.streaming import customers, proximity
from tillmark.streaming.catalog import start_stream
from tillmark.streaming.runner import await_all
from tillmark.terms import VisitTarget

FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


def count_receipt_line_scans(plans: list[str]) -> int:
    return sum(plan.count("receipt_lines.parquet") for plan in plans)


@pytest.mark.parametrize(
    "name",
    [
        "groups",
        "groups_corrected",
        "materialize_marts",
        "sku_switches",
        "purchase_reminders",
    ],
)
def test_receipt_lines_are_scanned_once_despite_customer_skew(spark, awkward_dir, name):
    with written_plans() as plans:
        result = QUERIES[name](
            new_session_with_conf(spark, LARGE_SCALE_CONF | FULL_PATHS_CONF),
            awkward_dir,
        )
    assert any(
        "rangepartitioning(customer_id" in plan or "_slice" in plan for plan in plans
    )
    assert count_receipt_line_scans([*plans, get_physical_plan(result)]) == 1


def test_small_delivery_reads_few_mart_rows(spark, data_root):
    session = new_session_with_conf(
        spark, FULL_PATHS_CONF | {CUSTOMERS_PER_PARTITION: "30"}
    )
    warehouse = prepare_warehouse(session, str(data_root / "sf0.01"))

    def ingest_delivery(delivery_id: int, **record_by_table: str) -> None:
        records = [
            (
                100 * delivery_id + 2 * n + line_no,
                delivery_id,
                table,
                "CSV",
                line_no,
                text,
            )
            for n, (table, record) in enumerate(record_by_table.items())
            for line_no, text in enumerate(["header", record], start=1)
        ]
        delivery_df = session.createDataFrame(records, RAW_INPUTS["import_records"].ddl)
        refresh.refresh_marts(warehouse, delivery_df, ",", marts.GROUP_MARTS)

    ingest_delivery(0)
    before = warehouse.snapshot()
    card = (
        before.read("cards")
        .orderBy("customer_id", ascending=False)
        .first()
        .customer_card_id
    )
    store, sku, *_ = before.read("store_prices").dropna().first()
    with written_plans() as plans, rows_opened() as rows_read:
        ingest_delivery(
            1,
            receipts=f"-1,{card},5,1.1.2025 0:00,{store}",
            receipt_lines=f"-1,{sku},1,5,5,0",
        )
    history_count = before.read(marts.HISTORY).count()
    assert warehouse.read(marts.HISTORY).count() == history_count + 1
    assert (
        count_receipt_line_scans(plans) == 0
        and sum(rows_read[m] for m in marts.GROUP_MARTS) < history_count / 4
    )

    with written_plans() as plans:
        ingest_delivery(2, store_prices=f"{store},{sku},1,2")
    assert count_receipt_line_scans(plans) == 1


@pytest.mark.parametrize(
    "job",
    [
        customers.ACTIVITY,
        customers.PRIMARY_STORES,
        customers.GOAL_PROGRESS,
        marts.PERIODS,
        proximity.SHOPPING_TRIPS,
    ],
)
def test_rows_read_stabilize_for_equal_sized_micro_batches(
    spark, warehouse, tmp_path, job
):
    start = datetime(2024, 1, 1)
    step = timedelta(days=28)
    customer_ids = range(10)
    batches = [
        [(10 * n + c, c, 5, start + n * step, 1) for c in customer_ids]
        for n in range(6)
    ]
    lines = [[(receipt[0], 1, 1, 5, 5, 0) for receipt in batch] for batch in batches]
    past_receipts = [
        (-c - 10 * n, c, 5, start - 40 * n * step, 1)
        for c in customer_ids
        for n in (1, 2)
    ]
    static_tables = make_tables(
        spark,
        tmp_path / "static",
        cards=[(c, c) for c in customer_ids],
        product_grid=[(1, None, 1)],
        receipts=sum(batches, past_receipts),
    )
    if job == customers.GOAL_PROGRESS:
        customers.set_visit_goals(
            warehouse, static_tables, VisitTarget(start, start + 6 * step, add=2)
        )
    read_counts = []
    for batch_id, (receipts, batch_lines) in enumerate(zip(batches, lines)):
        for table, rows in [("receipts", receipts), ("receipt_lines", batch_lines)]:
            write_table(
                tmp_path / f"{table}.parquet" / f"{batch_id}.parquet", table, rows
            )
        with rows_opened() as rows_read:
            await_all(start_stream(job, warehouse, tmp_path, static_tables))
        read_counts.append(rows_read.total())
    assert read_counts[3] == read_counts[4] == read_counts[5]
