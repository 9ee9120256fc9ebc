"""Check the small shop's marts and offers against hand-calculated values, in Python and SQL."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.helpers import assert_rows_equal, new_session_with_conf, make_tables
from tests.small_shop import SMALL_SHOP
from tillmark import sql_api
from tillmark.jobs import marts
from tillmark.operators import cross_sell, group_offers, groups, targets
from tillmark.sources.warehouse import Warehouse
from tillmark.terms import (
    CrossSellLimits,
    GroupLimits,
    MarginWindow,
    SpendTarget,
    VisitTarget,
)

LIMITS = GroupLimits(max_churn=20, max_discount_share=100, margin_share=100)
CROSS_SELL = CrossSellLimits(
    2, max_churn=20, max_stability=1, max_sku_share=100, margin_share=100
)
JANUARY = SpendTarget(method=1, k=1.2, first=date(2024, 1, 1), last=date(2024, 1, 21))
FIRST = datetime(2024, 2, 1)
LAST = datetime(2024, 2, 11)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return make_tables(
        new_session_with_conf(spark, {}), tmp_path_factory.mktemp("shop"), **SMALL_SHOP
    )


@pytest.fixture(scope="module")
def stored(tables, tmp_path_factory):
    warehouse = Warehouse(tables.cards.sparkSession, tmp_path_factory.mktemp("marts"))
    return marts.rebuild_marts(warehouse, tables=tables)


@pytest.fixture(scope="module")
def sql(tables, stored):
    sql_api.register_sql_api(stored, tables)
    return stored.spark.sql


def test_customer_profile(stored):
    expected = [
        (1, 25, "High", 6.833333, "Rarely", 9.5, 1.390244, "Low", 19, 1),
        (2, 10, "Low", 2, "Occasionally", 25, 12.5, "High", 6, 2),
    ]
    assert_rows_equal(marts.read_mart(stored, marts.PROFILE), expected, tolerance=1e-6)


def test_groups_mart(stored):
    expected = [
        (1, 1, 0.8, 1.853657, 0.999999, Decimal("20.6"), 0.5, 0.07, 0.943333),
        (1, 2, 0.4, 0.926829, 0.999999, 2, 0.5, 0.2, 0.933333),
        (2, 1, 1, 12.499964, 0.999994, Decimal("4.1"), 0.5, 0.29, 0.855),
    ]
    assert_rows_equal(marts.read_mart(stored, marts.GROUPS), expected, tolerance=1e-6)


@pytest.mark.parametrize(
    "window, expected",
    [
        (MarginWindow("last_days", 20), [(1, 1, 14), (1, 2, 0)]),
        (MarginWindow("last_n", 1), [(1, 1, 4), (1, 2, 0), (2, 1, 3)]),
        (MarginWindow("last_n", 0), []),
        (
            MarginWindow("last_n"),
            [(1, 1, Decimal("20.6")), (1, 2, 2), (2, 1, Decimal("4.1"))],
        ),
    ],
)
def test_margin_methods(tables, window, expected):
    groups_df = groups.groups(tables, window)
    assert_rows_equal(
        groups_df.select("customer_id", "group_id", "group_margin"), expected
    )


@pytest.mark.parametrize(
    "target, corrected, first_target",
    [
        (JANUARY, False, 36),
        (JANUARY, True, 30),
        (SpendTarget(2, k=1.2, n=2), False, 27),
    ],
)
def test_average_check_offers(tables, stored, target, corrected, first_target):
    groups_df = stored.read(marts.GROUPS)
    offers_df = group_offers.average_check_offers(
        tables, groups_df, target, LIMITS, corrected
    )
    assert_rows_equal(offers_df, [(1, first_target, "dairy", 7), (2, 12, "dairy", 29)])


@pytest.mark.parametrize(
    "corrected, dates, counts",
    [(False, (LAST, FIRST), (-126_438, -431_999)), (True, (FIRST, LAST), (2, 6))],
)
def test_visit_frequency_offers(tables, stored, corrected, dates, counts):
    profile_df = stored.read(marts.PROFILE)
    groups_df = stored.read(marts.GROUPS)
    target = VisitTarget(FIRST, LAST, add=1)
    offers_df = group_offers.visit_frequency_offers(
        tables, profile_df, groups_df, target, LIMITS, corrected
    )
    assert_rows_equal(
        offers_df,
        [(1, *dates, counts[0], "dairy", 7), (2, *dates, counts[1], "dairy", 29)],
    )


@pytest.mark.parametrize(
    "change, expected",
    [
        ({"margin_share": 17.5}, [(1, 1)]),
        ({"margin_share": 17.499999999}, []),
        ({"max_discount_share": 50}, []),
        ({"max_discount_share": 50.000000001}, [(1, 1), (2, 1)]),
        ({"max_churn": 1}, [(1, 2)]),
    ],
)
def test_group_threshold_boundaries(stored, change, expected):
    selected_df = group_offers.select_offer_groups(
        stored.read(marts.GROUPS), replace(LIMITS, **change)
    )
    assert_rows_equal(selected_df.select("customer_id", "group_id"), expected)


@pytest.mark.parametrize(
    "change, corrected, expected",
    [
        ({"max_sku_share": 50}, False, [(1, "cheese", 7), (2, "milk", 29)]),
        ({"max_sku_share": 40}, False, []),
        ({"max_sku_share": 40}, True, [(1, "cheese", 7)]),
        ({"margin_share": 17.5}, False, [(1, "cheese", 7)]),
        ({"n_groups": 0}, False, []),
    ],
)
def test_cross_sell_offers(tables, stored, change, corrected, expected):
    profile_df = stored.read(marts.PROFILE)
    groups_df = stored.read(marts.GROUPS)
    thresholds = replace(CROSS_SELL, **change)
    offers_df = cross_sell.cross_sell_offers(
        tables, profile_df, groups_df, thresholds, corrected
    )
    assert_rows_equal(offers_df.drop("sku_id"), expected)


@pytest.mark.parametrize(
    "arguments, message",
    [
        ({"method": 3}, "Incorrect method"),
        ({"method": 2, "n": 0}, "Incorrect transaction count"),
        ({"first": date(2024, 1, 22)}, "Incorrect date interval"),
        (
            {"first": date(2024, 1, 22), "last": date(2024, 2, 1)},
            "Incorrect date interval",
        ),
        (
            {"first": date(2023, 1, 1), "last": date(2023, 12, 31)},
            "Incorrect date interval",
        ),
        ({"k": None}, "k must be a number"),
    ],
)
def test_rejects_invalid_spend_targets(tables, arguments, message):
    with pytest.raises(ValueError, match=message):
        targets.spend_targets(tables, replace(JANUARY, **arguments))


@pytest.mark.parametrize(
    "relation, expected",
    [
        (
            "offer_average_check(1, DATE '2024-01-01', DATE '2024-01-21', NULL, 1.2, 20, 100, 100)",
            [(1, 36, "dairy", 7), (2, 12, "dairy", 29)],
        ),
        (
            "offer_average_check(2, NULL, NULL, 2, 1.2, 20, 100, 17.5)",
            [(1, 27, "dairy", 7)],
        ),
        ("offer_average_check(2, NULL, NULL, 2, 1.2, 20, 100, 17.499999999)", []),
        (
            "offer_visit_frequency(DATE '2024-02-01', DATE '2024-02-11', 1, 20, 100, 50)",
            [(1, LAST, FIRST, -126_438, "dairy", 7)],
        ),
        ("offer_cross_sell(2, 20, 1, 100, 100)", [(1, "cheese", 7), (2, "milk", 29)]),
        ("target_check(2, NULL, NULL, 2, 1.2)", [(1, 27), (2, 12), (3, None)]),
        ("group_margin_last_days(20)", [(1, 1, 14), (1, 2, 0)]),
        ("group_margin_last_n(0)", []),
        ("group_margin_last_n(NULL) WHERE group_id = 2", [(1, 2, 2)]),
        ("(SELECT count(*) FROM periods JOIN sku_groups USING (group_id))", [(3,)]),
    ],
)
def test_offers_in_sql(sql, relation, expected):
    assert_rows_equal(sql(f"SELECT * FROM {relation}"), expected)


@pytest.mark.parametrize(
    "arguments, message",
    [
        ("3, NULL, NULL, 1", "Incorrect method"),
        ("2, NULL, NULL, 0", "Incorrect transaction count"),
        ("1, DATE '2024-01-09', DATE '2024-01-08', 0", "Incorrect date interval"),
        ("1, DATE '2025-01-01', DATE '2025-02-01', 0", "Incorrect date interval"),
    ],
)
def test_rejects_invalid_sql_arguments(sql, arguments, message):
    with pytest.raises(PySparkException, match=message):
        sql(
            f"""SELECT * FROM offer_average_check({arguments}, 1.2, 20, 100, 100)
            JOIN customer_profile USING (customer_id) WHERE offer_discount_depth > 0"""
        ).collect()
