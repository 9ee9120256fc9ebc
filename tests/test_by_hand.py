"""Check report and campaign queries against results computed by hand from their specifications.

Each case overrides some of the ``SMALL_SHOP`` tables. All contact details are synthetic test data.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

import pytest

from tests.helpers import (
    assert_rows_equal,
    new_session_with_conf,
    collect_tuples,
    write_tables,
)
from tests.small_shop import SMALL_SHOP
from tillmark.queries.catalog import QUERIES

MILK, CHEESE, BREAD = 101, 102, 201
JANUARY = date(2024, 1, 1)


class Case(NamedTuple):
    tables: dict
    expected: list[tuple]
    where: str = "true"


def visits(*rows: tuple) -> dict:
    """Build store 1 receipts from ``(card, time, total)`` tuples, with IDs starting at 1."""
    return {
        "receipts": [
            (n, card, total, ts, 1) for n, (card, ts, total) in enumerate(rows, 1)
        ]
    }


def make_baskets(*baskets: list[int]) -> dict:
    """Build one receipt line per basket item, with receipt IDs starting at 1."""
    lines = [(n, sku, 1, 1, 1, 0) for n, skus in enumerate(baskets, 1) for sku in skus]
    return {"receipt_lines": lines}


def make_milk_buyers(purchases: dict[int, list[tuple[str, int]]]) -> dict:
    """Build a milk purchase (total 100, margin 40) for each customer's ``(day, discount)`` pairs."""
    rows = [
        (card, *purchase) for card, history in purchases.items() for purchase in history
    ]
    lines = [
        (n, MILK, 10, 100, 100 - discount, discount)
        for n, (_, _, discount) in enumerate(rows, 1)
    ]
    receipts = visits(*((card, day, 100) for card, day, _ in rows))
    return receipts | {
        "cards": [(card, card) for card in purchases],
        "receipt_lines": lines,
    }


def make_recent_purchases(
    first_discount: int, second_discount: int = 0
) -> list[tuple[str, int]]:
    return [("2024-01-05", first_discount), ("2024-01-25", second_discount)]


def extend_tables(tables: dict, **extra_rows: list) -> dict:
    return tables | {
        name: tables.get(name, []) + rows for name, rows in extra_rows.items()
    }


# Two customers with the same pattern, offset by a month: two visits 20 days apart, then churn.
CHURNING_VISITS = visits(
    *(
        (card, f"2024-{month}-{day}", 10)
        for card, month in [(11, 10), (21, 11)]
        for day in (10, 30)
    )
)
MONDAYS = [f"2024-01-{day:02d}" for day in (1, 8, 15, 22, 29)]
JANUARY_RANGE = ("2024-01-01", "2024-02-01")

CASES = {
    "cohort_retention": Case(
        visits(
            *[(11, "2023-12-31", 5), (12, "2024-02-01", None), (21, "2023-12-01", 10)],
            *[(31, "2024-02-10", 7), (31, None, 9)],
        ),
        [
            (date(2023, 12, 1), 0, 2, 2, 1.0, 15),
            (date(2023, 12, 1), 2, 1, 2, 0.5, 0),
            (date(2024, 2, 1), 0, 1, 1, 1.0, 7),
        ],
    ),
    "rolling_active_customers": Case(
        visits(
            *[(11, "2024-01-01", 1), (12, "2024-01-01", 1), (21, "2024-01-07", 1)],
            *[(31, "2024-01-08", 1), (21, "2024-01-31", 1)],
        ),
        [
            (1, date(2024, 1, 1), 1, 1, 1),
            (1, date(2024, 1, 7), 1, 2, 2),
            (1, date(2024, 1, 8), 1, 2, 3),
            (1, date(2024, 1, 31), 1, 1, 2),
        ],
    ),
    "store_margin_report": Case(
        {},
        [
            (
                "store_month_group",
                1,
                JANUARY,
                1,
                4,
                2,
                Decimal("63.7"),
                Decimal("21.7"),
            ),
            ("store_month_group", 1, JANUARY, 2, 2, 1, 14, 2),
            ("store_month_group", 2, JANUARY, 1, 1, 1, 10, 3),
            ("store_month", 1, JANUARY, None, 4, 2, Decimal("77.7"), Decimal("23.7")),
            ("store_month", 2, JANUARY, None, 1, 1, 10, 3),
            ("store", 1, None, None, 4, 2, Decimal("77.7"), Decimal("23.7")),
            ("store", 2, None, None, 1, 1, 10, 3),
            ("chain", None, None, None, 5, 2, Decimal("87.7"), Decimal("26.7")),
        ],
    ),
    "sku_revenue_classes": Case(
        {
            "receipt_lines": [
                (1, sku, 1, paid, paid, 0)
                for sku, paid in [(1, 80), (2, 15), (3, 5), (4, 3), (4, -3)]
            ]
        },
        [(1, 1, 80, 1, 0.0, "A"), (1, 2, 15, 2, 0.8, "B"), (1, 3, 5, 3, 0.95, "C")],
    ),
    "sku_pair_rules": Case(
        make_baskets(*[[1, 2, 2]] * 5, *[[1, 3]] * 3, *[[3]] * 2),
        [(1, 2, 5, 5 / 8, 1.25), (2, 1, 5, 1.0, 1.25)],
    ),
    "frequent_group_sets": Case(
        make_baskets(*[[1, 2, 10]] * 5, *[[1, 3]] * 4, [2], [99])
        | {"product_grid": [(n, None, n) for n in (1, 2, 3, 10)]},
        [
            *[
                ("1", 1, 9, 0.9),
                ("2", 1, 6, 0.6),
                ("10", 1, 5, 0.5),
                ("1,2,10", 3, 5, 0.5),
            ],
            *((pair, 2, 5, 0.5) for pair in ("1,2", "1,10", "2,10")),
        ],
    ),
    "sku_switches": Case(
        visits(*((11, day, 1) for day in MONDAYS))
        | make_baskets([MILK], [MILK], [CHEESE], [MILK, CHEESE], [MILK]),
        [(1, MILK, MILK, 1, 0.5), (1, MILK, CHEESE, 1, 0.5), (1, CHEESE, MILK, 1, 1.0)],
    ),
    # Cheese has no price. It is customer 1's last purchase and customer 2's middle purchase;
    # customer 3's middle receipt has no lines.
    "purchase_reminders": Case(
        visits(*((card, day, 1) for card in (11, 21, 31) for day in MONDAYS))
        | make_baskets(
            *[[MILK], [MILK], [MILK], [MILK], [CHEESE]],
            *[[MILK, MILK], [MILK], [CHEESE], [MILK], [MILK]],
            *[[MILK], [MILK], [], [MILK], [MILK]],
        )
        | {"store_prices": [(1, MILK, 6, 10)]},
        [
            (1, 1, 7, date(2024, 2, 5)),
            (2, 1, 7, date(2024, 2, 5)),
            (3, 1, 28 / 3, date(2024, 2, 7)),
        ],
    ),
    "segment_migration": Case(
        CHURNING_VISITS,
        [
            (date(2024, 11, 1), -1, 19, 1, 1.0),
            (date(2024, 12, 1), -1, 19, 1, 1.0),
            (date(2024, 12, 1), 19, 20, 1, 1.0),
            (date(2025, 1, 1), 19, 20, 1, 1.0),
            (date(2025, 1, 1), 20, 21, 1, 1.0),
        ],
    ),
    "segment_forecast": Case(
        CHURNING_VISITS,
        [(month, 21, 2.0) for month in range(1, 13)],
        where="expected_customers > 0",
    ),
    "churn_comebacks": Case(
        visits(
            *((11, f"2024-{day}", 1) for day in ("01-01", "01-05", "01-15", "02-12"))
        ),
        [(4, 1, datetime(2024, 2, 12), 3, 28.0, 6.0)],
    ),
    "churn_return_curve": Case(
        visits(*((11, f"2024-01-{day}", 1) for day in (15, 19, 23))),
        [(0, 2, 1, 0.5), (1, 2, 1, 0.5), (2, 2, 1, 0.5), (3, 1, 0, 0.0)],
    ),
    "spend_by_owner_at_time": Case(
        {
            "card_edits": [
                (1, "2024-01-21 12:00", "UPDATE", 11, 2),
                (2, "2024-01-01", "DELETE", 21, None),
            ]
        },
        [(1, 3, 75, 2, 60), (2, 2, 20, 3, 35)],
    ),
    "offer_backtest": Case(
        extend_tables(
            make_milk_buyers({1: [("2024-09-01", 5), ("2024-09-21", 0)]}),
            receipts=[
                *[(3, 1, "114.99", "2024-10-02", 1), (4, 1, 115, "2024-10-03", 1)],
                *[(5, 1, 200, "2024-10-04", 1), (6, 1, 200, "2025-01-01", 1)],
            ],
            **make_baskets([], [], [MILK], [CHEESE], [BREAD], [MILK]),
        ),
        [(1, 1, 115.0, 5, 3, 1, datetime(2024, 10, 3))],
    ),
    "offer_exclusion_reasons": Case(
        extend_tables(
            make_milk_buyers(
                {2: [], 3: [], 4: [("2024-01-01", 5), ("2024-01-02", 0)]}
                | {
                    5: make_recent_purchases(5, 5),
                    6: make_recent_purchases(0),
                    7: make_recent_purchases(13),
                    8: make_recent_purchases(12),
                }
            ),
            receipts=[(99, 3, 1, "2024-01-30", 1)],
            personal_information=[(n, "A", None, None, None) for n in range(1, 9)],
        ),
        [
            *[(1, 0, 0, 0, 0, "no_card"), (2, 0, 0, 0, 0, "no_receipt")],
            *[(3, 0, 0, 0, 0, "no_group"), (4, 1, 0, 0, 0, "churn")],
            *[(5, 1, 1, 0, 0, "discount_share"), (6, 1, 1, 1, 0, "never_discounted")],
            *[(7, 1, 1, 1, 0, "margin"), (8, 1, 1, 1, 1, "offered")],
        ],
    ),
    # The offers cost 10, 8, 4 and 2, so a budget of 25% of the total covers the last two.
    "campaign_budget_selection": Case(
        make_milk_buyers(
            {
                1: make_recent_purchases(5),
                2: make_recent_purchases(4),
                3: make_recent_purchases(2),
                4: make_recent_purchases(1),
            }
        ),
        [(4, 1, 2, Decimal("39.5"), 1, 2), (3, 1, 4, Decimal("19.5"), 2, 6)],
    ),
    "campaign_settlement": Case(
        {
            "campaign_offers": [
                *[(1, 1, 1, "offer", "average_check", 1, None, 30, 10, *JANUARY_RANGE)]
                * 2,
                (
                    2,
                    1,
                    1,
                    "offer",
                    "visit_frequency",
                    2,
                    None,
                    "1.5",
                    "0.1",
                    *JANUARY_RANGE,
                ),
                (3, 1, 1, "offer", "cross_sell", 1, CHEESE, None, -5, *JANUARY_RANGE),
                (
                    4,
                    1,
                    2,
                    "offer",
                    "visit_frequency",
                    1,
                    None,
                    2,
                    10,
                    "2024-01-02",
                    "2024-01-06",
                ),
                (5, 1, 2, "control", "average_check", 1, None, 1, 10, *JANUARY_RANGE),
            ]
        },
        [
            (1, 1, 1, 1, 60, 6),
            (2, 1, 1, 2, 5, Decimal("0.01")),
            (3, 1, 1, 2, 20, 0),
            (4, 1, 2, None, 0, 0),
        ],
    ),
    # Customer 1 (inactive for exactly 365 days) and customer 3 (no visits) are both retained.
    "erase_lapsed_customers": Case(
        {"analysis_dates": [("2025-01-20 12:00",)]},
        [
            *[
                ("personal_information", 3, 2, 4),
                ("cards", 4, 3, 54),
                ("receipts", 5, 5, 34),
            ],
            *[
                ("customer_profile", 2, 1, 21),
                ("purchase_history", 7, 5, Decimal("70.6")),
            ],
            *[("periods", 3, 2, 6), ("groups", 3, 2, Decimal("22.6"))],
        ],
    ),
    "check_constraints": Case(
        {
            "import_records": [
                (n, 1, "cards", "CSV", n, text)
                for n, text in enumerate(
                    ["header", "11,1", "11,", ",9", "x,9"], start=1
                )
            ]
        },
        [
            ("cards", "customer_card_id", "primary_key", 2),
            ("cards", "customer_card_id", "not_null", 1),
            ("cards", "customer_id", "foreign_key", 1),
        ],
        where="violations > 0",
    ),
    "receipt_reconciliation": Case(
        extend_tables(
            visits(*((11, None, total) for total in (1, None, "1.01", 2, 2)))
            | make_baskets([], [1], [1], [1], [1, 1]),
            receipt_lines=[(4, 1, 1, 1, 1, 1)],
        ),
        [
            (1, "no_lines", 1, 0, 0, 0),
            (2, "no_total", None, 1, 1, 0),
            (3, "total_differs", Decimal("1.01"), 1, 1, 0),
            (4, "line_unbalanced", 2, 2, 2, 1),
        ],
    ),
    "price_coverage_audit": Case(
        {"store_prices": [(1, MILK, 6, 10), (1, MILK, 6, 10), (1, BREAD, None, None)]},
        [(1, 7, 1, 1, 18, 4, Decimal("45.7")), (2, 1, 1, 1, 10, 0, 0)],
    ),
    "price_list_audit": Case(
        {
            "store_prices": [
                *[(1, 1, 5, 10), (2, 1, 5, 10), (3, 1, 5, 10), (4, 1, 5, 20)],
                *[(1, 2, None, 5), (1, 3, 1, 10), (1, 3, 2, 10), (1, 4, 9, 8)],
            ]
        },
        [
            (4, 1, "far_from_chain", 1, 20, 12.5),
            (1, 2, "missing_price", 1, 5, 5.0),
            (1, 3, "conflicting_prices", 2, 10, 10.0),
            (1, 4, "below_cost", 1, 8, 8.0),
        ],
    ),
    "repeated_signups": Case(
        {
            "personal_information": [(1, "A", None, "a@x.test", None)],
            "signups": [
                *[
                    (1, "A", None, " A@X.test", None),
                    (2, "B", None, "b@x.test", "+999 1"),
                ],
                *[(3, "B", None, "b@x.test", "999-1"), (4, "C", None, "", None)],
            ],
        },
        [(1, 1, None, "email"), (3, None, 2, "both")],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since small inputs leave most cores idle."""

    def run_query(name: str, case_dir) -> list[tuple]:
        data_dir = write_tables(case_dir, **SMALL_SHOP | CASES[name].tables)
        return collect_tuples(
            QUERIES[name](new_session_with_conf(spark, {}), data_dir).filter(
                CASES[name].where
            )
        )

    names = [
        i.callspec.params["name"]
        for i in request.session.items
        if i.path == request.path
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_results(results, name):
    assert_rows_equal(results[name].result(), CASES[name].expected)
