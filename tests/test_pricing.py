"""Tests that pricing without a broadcast shuffles receipt lines once and gives the same results."""

import re

import pytest

from tests.helpers import (
    assert_rows_equal,
    new_session_with_conf,
    make_tables,
    get_physical_plan,
    written_plans,
)
from tillmark.operators.purchases import (
    BROADCAST_PRICES,
    RECEIPTS_PER_LANE,
    purchase_totals,
)
from tillmark.queries.catalog import QUERIES
from tillmark.sources.tables import Tables

NO_PRICE_BROADCAST_CONF = {BROADCAST_PRICES: "0", RECEIPTS_PER_LANE: "20"}

RUNS = [
    "refresh_group_marts",
    "campaign_contact_list",
    "offer_formula_impact",
    "erase_lapsed_customers",
    "files_to_offers",
    "sql_surface",
    "materialize_marts",
    "stream_purchase_history",
    "offer_visit_frequency_corrected",
    "offer_average_check_corrected",
    "groups_corrected",
    "offer_cross_sell",
    "cross_sell_sku",
    "store_margin_report",
    "offer_visit_frequency",
]


@pytest.mark.parametrize("name", RUNS)
def test_query_shuffles_lines_by_store_once(spark, awkward_dir, name):
    with written_plans(with_shuffles=True) as plans:
        result = QUERIES[name](
            new_session_with_conf(spark, NO_PRICE_BROADCAST_CONF), awkward_dir
        )
    plans.append(get_physical_plan(result, with_shuffles=True))
    store_shuffle_pattern = (
        r"Exchange hashpartitioning\(transaction_store_id#\w+, lane#"
    )
    assert len(re.findall(store_shuffle_pattern, "".join(plans))) == 1


def test_totals_need_no_shuffle_after_pricing_and_match_join(spark, awkward_dir):
    totals_df = purchase_totals(
        Tables.from_folder(
            new_session_with_conf(spark, NO_PRICE_BROADCAST_CONF), awkward_dir
        )
    )
    last_shuffle = re.search(
        r"Exchange hash.*", get_physical_plan(totals_df, with_shuffles=True)
    )
    assert "lane#" in last_shuffle[0]
    assert_rows_equal(
        totals_df, purchase_totals(Tables.from_folder(spark, awkward_dir))
    )


@pytest.mark.parametrize("store", [1, None])
def test_skewed_store_is_priced_across_multiple_partitions(spark, tmp_path, store):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    tables = make_tables(
        new_session_with_conf(
            spark,
            NO_PRICE_BROADCAST_CONF
            | no_coalesce_conf
            | {"spark.sql.shuffle.partitions": "8"},
        ),
        tmp_path,
        cards=[(1, 1)],
        product_grid=[(1, None, 1)],
        store_prices=[(1, 1, 2, 5), (1, 1, 3, 5)],
        receipts=[(n, 1, 5, None, store) for n in range(1000)],
        receipt_lines=[(n, 1, 1, 5, 5, 0) for n in range(1000)],
    )
    costs_df = purchase_totals(tables).selectExpr(
        "spark_partition_id() AS task", "group_cost"
    )
    partition_counts = costs_df.groupBy("task", "group_cost").count().collect()
    assert {row.group_cost for row in partition_counts} == {5 if store else None}
    sizes = [row["count"] for row in partition_counts]
    assert sum(sizes) == 1000 and max(sizes) < 350
