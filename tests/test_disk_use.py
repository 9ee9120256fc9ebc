"""Jobs minimize the number and row width of shuffles and writes on large tables."""

import re
from decimal import Decimal
from itertools import product

import pytest

from tests.helpers import (
    assert_rows_equal,
    new_session_with_conf,
    get_reference_tuples,
    make_tables,
    get_physical_plan,
    written_plans,
)
from tests.small_shop import SMALL_SHOP
from tillmark.jobs import increments, loading, marts, refresh
from tillmark.jobs.parts import BY_CUSTOMER
from tillmark.operators import purchases
from tillmark.plans.ordered import HOT_KEY_ROWS_CONF
from tillmark.queries.catalog import QUERIES
from tillmark.schemas import COST_TOTAL, RAW_INPUTS

FULL_PLANS_CONF = {"spark.sql.debug.maxToStringFields": "1000"}
NO_PRICE_BROADCAST_CONF = {purchases.BROADCAST_PRICES: "0"}
HOT_KEY_CONF = {HOT_KEY_ROWS_CONF: "40"}


@pytest.fixture
def shop(spark, tmp_path):
    return make_tables(
        new_session_with_conf(spark, FULL_PLANS_CONF), tmp_path, **SMALL_SHOP
    )


def capture_plans(spark, data_dir: str, name: str, **conf: str) -> str:
    with written_plans(with_shuffles=True) as plans:
        result = QUERIES[name](
            new_session_with_conf(spark, FULL_PLANS_CONF | conf), data_dir
        )
    return "".join([*plans, get_physical_plan(result, with_shuffles=True)])


def test_incremental_history_and_period_updates_use_one_shuffle(shop, warehouse):
    history_df = purchases.purchase_history(shop)
    lines_df = purchases.matched_lines(shop)
    with warehouse.transaction() as txn:
        for apply_increment in (
            lambda: increments.add_to_history(txn, history_df, BY_CUSTOMER),
            lambda: increments.add_to_periods(txn, lines_df),
        ):
            apply_increment()
            with written_plans(with_shuffles=True) as plans:
                apply_increment()
            assert len(re.findall(r"Exchange \w+partitioning", plans[-1])) == 1
    doubled_tables = shop.replace(
        receipt_lines=shop.receipt_lines.union(shop.receipt_lines)
    )
    assert_rows_equal(
        warehouse.read(marts.HISTORY), purchases.purchase_history(doubled_tables)
    )
    assert_rows_equal(warehouse.read(marts.PERIODS), purchases.periods(doubled_tables))


def test_only_lines_with_unknown_sku_receipt_or_card_are_stored_as_unmatched(
    spark, warehouse, tmp_path
):
    line_keys = [
        (1, 5),
        (1, 9),
        (1, 9),
        (1, None),
        (2, 5),
        (3, 9),
        (4, 5),
        (5, 5),
        (None, 9),
    ]
    tables = make_tables(
        spark,
        tmp_path,
        cards=[(1, 1)],
        product_grid=[(5, None, 1)],
        receipts=[
            (n, card, 5, None, 1) for n, card in [(1, 1), (2, 7), (3, None), (5, 1)]
        ],
        receipt_lines=[(*key, 1, 5, 5, 0) for key in line_keys],
    )
    loading.create_tables(warehouse, tables)
    empty_df = spark.createDataFrame([], RAW_INPUTS["import_records"].ddl)
    refresh.refresh_marts(warehouse, empty_df, ",", marts.GROUP_MARTS)
    unmatched_df = warehouse.read(refresh.UNMATCHED_LINES).select(
        "transaction_id", "sku_id"
    )
    assert_rows_equal(unmatched_df, [(1, 9), (1, 9), (2, 5), (4, 5)])


def test_packed_amounts_round_trip_exactly(spark):
    max_cost = "9" * 16 + "." + "9" * 11
    costs = [
        None,
        *map(
            Decimal, ["0", "1e-11", "-1e-11", "2.3", "-7.019", max_cost, f"-{max_cost}"]
        ),
    ]
    values = [None, 0, -250, 10**17]
    rows = list(product(values, values, costs))
    schema = f"list_cents long, paid_cents long, group_cost {COST_TOTAL}"
    totals_df = spark.createDataFrame(rows, schema)
    restored_df = purchases.unpack_amounts(purchases.pack_amounts(totals_df)).select(
        *totals_df.columns
    )
    assert restored_df.dtypes == totals_df.dtypes
    assert_rows_equal(restored_df, rows)


@pytest.mark.parametrize(
    "name",
    [
        "files_to_offers",
        "groups_corrected",
        "offer_cross_sell",
        "cross_sell_sku",
        "offer_visit_frequency",
    ],
)
def test_purchases_are_packed_before_customer_shuffle(spark, awkward_dir, name):
    packed_shuffle_pattern = r"Exchange hashpartitioning\(customer_id#\w+, \d+\), REPARTITION.*\n.* AS cost_rest#"
    assert re.search(packed_shuffle_pattern, capture_plans(spark, awkward_dir, name))


@pytest.mark.parametrize("name", ["sql_surface", "materialize_marts"])
def test_totals_shared_by_marts_are_staged_packed(spark, awkward_dir, name):
    assert re.search(
        r"FileScan parquet \[[^\]]*cost_rest#", capture_plans(spark, awkward_dir, name)
    )


@pytest.mark.parametrize(
    "name", ["offer_visit_frequency_corrected", "offer_average_check_corrected"]
)
def test_single_offer_computes_only_required_metrics(spark, awkward_dir, name):
    with written_plans() as staging_plans:
        result = QUERIES[name](
            new_session_with_conf(spark, FULL_PLANS_CONF), awkward_dir
        )
    assert not staging_plans and "group_average_discount#" not in get_physical_plan(
        result
    )


def test_rebuild_packs_lines_and_does_not_stage_implied_discounts(spark, awkward_dir):
    plans = capture_plans(
        spark, awkward_dir, "materialize_marts", **NO_PRICE_BROADCAST_CONF
    )
    assert re.search(
        r"Exchange hashpartitioning\(transaction_id#.*\n.* AS figures#", plans
    )
    assert re.search(r"FileScan parquet \[[^\]]*is_implied#", plans)


def test_customer_shuffle_uses_two_packed_columns_and_explicit_partition_count(
    spark, awkward_dir
):
    shuffle_pattern = (
        r"Exchange hashpartitioning\(customer_id#\w+, \d+\), REPARTITION_BY_NUM.*\n"
    )
    plans = capture_plans(spark, awkward_dir, "groups_corrected")
    assert re.search(rf"{shuffle_pattern}.* AS amounts#.* AS occasion#", plans)


def test_purchases_are_staged_packed_for_hot_key_isolation(spark, awkward_dir):
    plans = capture_plans(spark, awkward_dir, "offer_cross_sell", **HOT_KEY_CONF)
    staged_scans = "".join(re.findall(r"FileScan parquet \[[^\]]*_hot#", plans))
    assert (
        "cost_rest#" in staged_scans
        and "is_implied#" in staged_scans
        and "group_cost#" not in staged_scans
    )


def test_hot_key_slices_pack_amounts_into_one_column(spark, awkward_dir):
    plans = capture_plans(spark, awkward_dir, "cross_sell_sku", **HOT_KEY_CONF)
    slice_scans = "".join(re.findall(r"FileScan parquet \[[^\]]*_slice#", plans))
    assert "amounts#" in slice_scans and "list_cents#" not in slice_scans


@pytest.mark.parametrize("receipts_per_lane", ["20", "1000000"])
def test_store_aggregation_reuses_price_lookup_partitioning(
    spark, awkward_dir, receipts_per_lane
):
    session = new_session_with_conf(
        spark,
        NO_PRICE_BROADCAST_CONF | {purchases.RECEIPTS_PER_LANE: receipts_per_lane},
    )
    with written_plans(with_shuffles=True) as staging_plans:
        report_df = QUERIES["store_margin_report"](session, awkward_dir)
    assert (
        len(staging_plans) == 1
        and "lane#" in re.search(r"Exchange hash.*", staging_plans[0])[0]
    )
    assert not re.search(r"Exchange hash.*month_start#", staging_plans[0])
    assert_rows_equal(
        report_df, get_reference_tuples("store_margin_report", awkward_dir)
    )


def test_prices_reuse_receipt_line_columns_in_store_shuffle(spark, awkward_dir):
    plans = capture_plans(
        spark, awkward_dir, "offer_visit_frequency", **NO_PRICE_BROADCAST_CONF
    )
    assert plans.count(" AS figures#") == 2
    assert not re.search(r"null AS (figures|price_rows|cost_cents)#", plans)
