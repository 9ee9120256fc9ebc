"""Edge cases in business rules, each tested on a minimal dataset."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.helpers import assert_rows_equal, make_tables
from tillmark.operators import group_offers, groups, purchases, segments, stores
from tillmark.operators.activity import aggregate_activity

NOW = datetime(2024, 6, 1)


def days_ago(days: float) -> datetime:
    return NOW - timedelta(days=days)


@pytest.fixture
def chain(spark, tmp_path):
    """Return a factory that builds tables from (card, total, time, store) receipts.

    Card n belongs to customer n, except card 0, which has no customer.
    """

    def build_tables(receipts, **overrides):
        default_rows = {
            "cards": [
                (card, card or None) for card in {receipt[0] for receipt in receipts}
            ],
            "receipts": [
                (transaction_id, *receipt)
                for transaction_id, receipt in enumerate(receipts)
            ],
            "product_grid": [(sku, None, sku) for sku in range(1, 9)],
            "store_prices": [(1, sku, 1, 2) for sku in range(1, 9)],
            "analysis_dates": [(NOW + timedelta(days=9),), (NOW,), (None,)],
        }
        return make_tables(spark, tmp_path, **(default_rows | overrides))

    return build_tables


def test_segment_sizes_for_100_distinct_customers(chain):
    tables = chain([(n, n, days_ago(day), 1) for n in range(1, 101) for day in (0, n)])
    profile_df = segments.customer_profile(tables)
    spend_df, frequency_df = (
        profile_df.groupBy(dim.label_column).count()
        for dim in segments.SEGMENT_DIMENSIONS
    )
    assert_rows_equal(spend_df, [("Low", 67), ("Medium", 22), ("High", 11)])
    assert_rows_equal(
        frequency_df, [("Often", 10), ("Occasionally", 56), ("Rarely", 34)]
    )


def test_ranking_includes_unassigned_cards_and_null_averages(chain):
    totals = [(0, 5), (1, 10), (2, 5), (2, 15), (3, None)]
    tables = chain([(card, total, NOW, 1) for card, total in totals])
    ranked_df = segments.rank_customers(
        aggregate_activity(tables.receipts, tables.cards), segments.SPEND
    )
    assert_rows_equal(
        ranked_df,
        [
            (None, 5, 0.25, "Low"),
            (1, 10, 0.75, "Medium"),
            (2, 10, 0.75, "Medium"),
            (3, None, 1, "High"),
        ],
    )


def test_churn_segment_boundaries(chain):
    microsecond = timedelta(microseconds=1)
    last_visits = [
        days_ago(2),
        days_ago(2) - microsecond,
        days_ago(5),
        days_ago(5) - microsecond,
        days_ago(-1),
    ]
    receipts = [
        (customer, 1, last_visit - timedelta(days=offset_days), 1)
        for customer, last_visit in enumerate(last_visits, start=1)
        for offset_days in (0, 2)
    ]
    profile_df = segments.customer_profile(
        chain([*receipts, (6, 1, NOW, 1), (7, 1, None, 1)])
    )
    assert_rows_equal(
        profile_df.select("customer_id", "customer_churn_rate_segment"),
        list(
            enumerate(["Low", "Medium", "Medium", "High", "Low", None, None], start=1)
        ),
    )


def test_primary_store_rules(chain):
    stores_latest_first = {
        1: [0, 0, 0, 1, 1, 1, 1],
        2: [None, None, None, 1, 1, 1, 1],
        3: [None, 2, None, 2],
        4: [3, 2, 2, 3],
    }
    receipts = [
        (customer, 1, days_ago(age_days), store)
        for customer, visited_stores in stores_latest_first.items()
        for age_days, store in enumerate(visited_stores)
    ]
    receipts += [(5, 1, NOW, 1), (5, 1, None, 2), (6, 1, NOW, 4), (6, 1, NOW, 5)]
    assert_rows_equal(
        stores.primary_stores(chain(receipts)),
        [
            (1, 0, 1, 1),
            (2, None, 1, None),
            (3, 0, 2, 2),
            (4, 0, 3, 3),
            (5, 0, 2, 2),
            (6, 0, 4, 4),
        ],
    )


def test_prices_affect_history_but_not_periods(chain):
    tables = chain(
        [(1, 1, NOW, 1)],
        store_prices=[(1, 1, 2, 9), (1, 1, 3, 9)],
        receipt_lines=[(0, 1, 2, 10, 9, 1), (0, 2, 1, 10, 10, 0)],
    )
    assert_rows_equal(purchases.purchase_history(tables), [(1, 0, NOW, 1, 10, 20, 18)])
    assert_rows_equal(
        purchases.periods(tables).select("group_id", "group_purchase"), [(1, 1), (2, 1)]
    )


@pytest.mark.parametrize(
    "corrected, affinity, churn", [(False, 2, 172_800), (True, 1, 1)]
)
def test_group_metrics_for_single_purchase_with_two_lines(
    chain, corrected, affinity, churn
):
    tables = chain([(1, 1, days_ago(1), 1)], receipt_lines=[(0, 1, 1, 10, 10, 0)] * 2)
    mart_df = groups.groups(tables, corrected=corrected).select(*groups.GROUPS_COLUMNS)
    assert_rows_equal(
        mart_df, [(1, 1, affinity, churn, 1, 18, 0, None, 0 if corrected else 1)]
    )


def test_discount_depths_are_rounded_down_to_steps(chain):
    expected_depths = {29: "29.00", 7.33: "7.30", 0.04: "0.00", -4.99: "-5.00", 0: None}
    lines = [
        (0, sku, 1, 100, None, discount)
        for sku, discount in enumerate(expected_depths, start=1)
    ]
    mart_df = groups.groups(
        chain([(1, 1, NOW, 1)], receipt_lines=[*lines, (0, 1, 1, 0, 0, 1)])
    )
    assert_rows_equal(
        mart_df.selectExpr("group_id", group_offers.DISCOUNT_DEPTH),
        [
            (group, depth and Decimal(depth))
            for group, depth in enumerate(expected_depths.values(), 1)
        ],
    )
