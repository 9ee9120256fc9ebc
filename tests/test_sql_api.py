"""Tests that the SQL functions match the DataFrame operators and also handle key skew."""

import pytest

from tests.helpers import (
    assert_rows_equal,
    new_session_with_conf,
    get_reference_tuples,
    get_physical_plan,
)
from tillmark import sql_api
from tillmark.jobs.marts import MARTS
from tillmark.queries.standard import materialise_marts

YEAR_RANGE_SQL = "DATE '2024-01-01', DATE '2024-12-28'"
CAMPAIGN_RANGE_SQL = "DATE '2025-01-06', DATE '2025-02-03'"
SQL_FUNCTION_CALLS = {
    "offer_average_check": f"offer_average_check(1, {YEAR_RANGE_SQL}, NULL, 1.15, 3, 70, 30)",
    "offer_average_check_last_n": "offer_average_check(2, NULL, NULL, 10, 1.15, 3, 70, 30)",
    "offer_visit_frequency": f"offer_visit_frequency({CAMPAIGN_RANGE_SQL}, 2, 3, 70, 30)",
    "offer_cross_sell": "offer_cross_sell(3, 3, 0.9, 5, 30)",
    "target_check_period": f"target_check(1, {YEAR_RANGE_SQL}, NULL, 1.15)",
    "target_check_last_n": "target_check(2, NULL, NULL, 10, 1.15)",
    "target_visits": f"target_visits({CAMPAIGN_RANGE_SQL}, 2)",
    "offer_group": "offer_group(3, 70, 30)",
    "cross_sell_sku": "cross_sell_sku(3, 3, 0.9, 5)",
    "group_margin_last_days": "group_margin_last_days(90)",
    "group_margin_last_n": "group_margin_last_n(3)",
}


@pytest.fixture(scope="module")
def sql(spark, awkward_dir):
    session = new_session_with_conf(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    )
    tables, stored_marts = materialise_marts(session, awkward_dir, *MARTS)
    sql_api.register_sql_api(stored_marts, tables)
    return stored_marts.spark.sql


def test_lookback_days_are_pushed_down_as_timestamp_filter(sql):
    plan = get_physical_plan(sql("SELECT * FROM group_margin_last_days(90)"))
    assert "GreaterThanOrEqual(transaction_datetime,2024-10-03" in plan


@pytest.mark.parametrize(
    "call", ["group_margin_last_n({})", "target_check(2, NULL, NULL, {}, 1)"]
)
def test_keys_are_salted_above_window_group_limit_threshold(sql, call):
    plans = [
        get_physical_plan(sql(f"SELECT * FROM {call.format(n)}")) for n in (1000, 1001)
    ]
    assert ["xxhash64" in plan for plan in plans] == [False, True]


def test_salting_preserves_all_rows(sql):
    assert_rows_equal(
        *(sql(f"SELECT * FROM group_margin_last_n({n})") for n in (1001, "NULL"))
    )


@pytest.mark.parametrize(
    "place, column", enumerate(["customer_id", "sku_id", "group_id"])
)
def test_point_lookup_matches_filtered_reference(sql, awkward_dir, place, column):
    expected = [
        row for row in get_reference_tuples("sku_share", awkward_dir) if row[place] == 2
    ]
    assert_rows_equal(sql(f"SELECT * FROM sku_share WHERE {column} = 2"), expected)
