"""Test dataset with two purchasing customers and three products, small enough to verify by hand.

All names are synthetic test data.
"""

SMALL_SHOP = {
    "personal_information": [
        (n, name, None, None, None) for n, name in enumerate("ABC", start=1)
    ],
    "cards": [(11, 1), (12, 1), (21, 2), (31, 3)],
    "sku_groups": [(1, "dairy"), (2, "bakery")],
    "product_grid": [(101, "milk", 1), (102, "cheese", 1), (201, "bread", 2)],
    "store_prices": [
        (1, 101, 6, 10),
        (1, 102, 12, 20),
        (1, 201, 4, 5),
        (2, 101, 7, 10),
        (2, 201, 3, 5),
    ],
    "receipts": [
        (1, 11, 30, "2024-01-01", 1),
        (2, 12, 30, "2024-01-11", 1),
        (3, 11, 15, "2024-01-21 12:00", 1),
        (4, 21, 10, "2024-01-02", 1),
        (5, 21, 10, "2024-01-06", 2),
    ],
    "receipt_lines": [
        (1, 101, 2, 20, 18.6, 1.4),
        (1, 201, 2, 10, 10, 0),
        (2, 101, 1, 10, 10, 0),
        (2, 102, 1, 20, 18, 2),
        (3, 101, 1, 10, 10, 0),
        (3, 201, 1, 5, 4, 1),
        (4, 101, 1, 10, 7.1, 2.9),
        (5, 101, 1, 10, 10, 0),
    ],
    "analysis_dates": [("2024-01-31",)],
}
