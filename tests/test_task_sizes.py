"""Tests that larger tables increase the number of partitions rather than their size."""

import re
from pathlib import Path

import pytest

from tests.helpers import new_session_with_conf, get_physical_plan, written_plans
from tillmark.operators.purchases import BROADCAST_PRICES, purchase_totals
from tillmark.queries.catalog import QUERIES
from tillmark.queries.standard import open_tables, prepare_warehouse
from tillmark.session import BYTES_PER_PARTITION_CONF, shuffle_width

RUNS = [
    "sql_lookups",
    "sku_share",
    "offer_cross_sell_corrected",
    "purchase_reminders",
    "sku_switches",
]


def new_session_for_line_partitions(spark, data_dir: str, num_partitions: int):
    size_bytes = Path(data_dir, "receipt_lines.parquet").stat().st_size
    return new_session_with_conf(
        spark, {BYTES_PER_PARTITION_CONF: str(size_bytes // num_partitions)}
    )


@pytest.mark.parametrize("name", RUNS)
def test_shuffle_partitions_scale_with_receipt_lines_size(spark, awkward_dir, name):
    num_partitions = shuffle_width(new_session_with_conf(spark, {})) + 5
    result = QUERIES[name](
        new_session_for_line_partitions(spark, awkward_dir, num_partitions), awkward_dir
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plan)) == {
        str(num_partitions)
    }


def test_reading_warehouse_tables_only_increases_shuffle_partitions(spark, awkward_dir):
    num_partitions = shuffle_width(new_session_with_conf(spark, {})) + 5
    session = new_session_for_line_partitions(spark, awkward_dir, num_partitions)
    tables = prepare_warehouse(session, awkward_dir).snapshot().base_tables()
    for name in ("receipt_lines", "sku_groups"):
        assert shuffle_width(tables[name].sparkSession) == num_partitions


@pytest.mark.parametrize(
    "name, key",
    [
        ("sku_share", "transaction_id"),
        ("offer_cross_sell_corrected", "transaction_id"),
        ("purchase_reminders", "transaction_id"),
        ("purchase_reminders", "customer_id"),
        ("sku_switches", "transaction_id"),
        ("sku_switches", "customer_id"),
    ],
)
def test_partitions_that_buffer_lines_are_not_coalesced(spark, awkward_dir, name, key):
    num_partitions = shuffle_width(new_session_with_conf(spark, {})) + 5
    with written_plans(with_shuffles=True) as plans:
        result = QUERIES[name](
            new_session_for_line_partitions(spark, awkward_dir, num_partitions),
            awkward_dir,
        )
    plans.append(get_physical_plan(result, with_shuffles=True))
    assert re.search(
        rf"hashpartitioning\({key}#.*, {num_partitions}\), REPARTITION_BY_NUM",
        "".join(plans),
    )


def test_pricing_ignores_large_advisory_partition_size(spark, awkward_dir):
    num_partitions = shuffle_width(new_session_with_conf(spark, {})) + 5
    session = new_session_for_line_partitions(spark, awkward_dir, num_partitions)
    session.conf.set(BROADCAST_PRICES, "0")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
    assert (
        purchase_totals(open_tables(session, awkward_dir)).rdd.getNumPartitions()
        == num_partitions
    )
