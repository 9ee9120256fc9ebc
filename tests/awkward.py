"""Generate a small retail dataset with many ties, nulls, orphan keys and malformed records.

All names, addresses, phone numbers and record corruptions are synthetic.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tillmark.schemas import BASE_TABLES

EDGE_CASE_NAMES = [
    "Ada",
    " ada ",
    "Ёжик",
    'say "hi"',
    "a,b",
    "a\tb",
    "two\nlines",
    "cr\r\nlf",
]
EDGE_CASE_NAMES += ["", "NULL", "\\"]
CUSTOMERS = 60
CARDS = 80
GROUPS = 5
SKUS = 130
RECEIPTS = 1500
# Ids at or above this value are initially absent from the base tables; some are imported later.
FIRST_IMPORT_ID = 5000

# The only customer with a regular purchase interval.
_WEEKLY_SHOPPER = {
    "personal_information": [(200, "Ada", None, None, None)],
    "cards": [(200, 200)],
    "product_grid": [(200, "weekly kind1", 1)],
    "store_prices": [(1, 200, 5, 10)],
    "receipts": [
        (2000 + n, 200, 10, datetime(2024, 12, 2 + 7 * n), 1) for n in range(5)
    ],
    "receipt_lines": [(2000 + n, 200, 1, 10, 10, 0) for n in range(5)],
}


class _RetailDataGenerator:
    def __init__(self, seed: int):
        self.dice = random.Random(seed)

    def pick(self, *options):
        return self.dice.choice(options)

    def maybe(self, value, null_rate=0.04):
        return None if self.dice.random() < null_rate else value

    def known(self, max_id: int, orphan_rate=0.0):
        if self.dice.random() < orphan_rate:
            return FIRST_IMPORT_ID + self.dice.randrange(8)
        return self.dice.randrange(1, max_id + 1)

    def time(self):
        """Return a low-cardinality timestamp, covering period boundaries, a DST gap and ties."""
        day = datetime(2023, 10, 1) + timedelta(days=6 * self.dice.randrange(78))
        boundaries = [
            datetime(2024, 1, 1),
            datetime(2024, 10, 1),
            datetime(2024, 12, 28),
        ]
        day = self.pick(
            *[day] * 30, *boundaries, datetime(2024, 3, 31, 2), datetime(2025, 1, 1)
        )
        minutes = self.pick(0, 0, 0, 15, 30, 45, 60, 1425)
        return day + timedelta(
            minutes=minutes, microseconds=self.pick(0, 0, 0, 0, 1, 250_000)
        )

    def sku(self, orphan_rate=0.0):
        return self.known(self.pick(8, 8, SKUS), orphan_rate)

    def personal_information(self, key, _=0.0):
        user_number = self.dice.randrange(70)
        email = self.pick(
            f"u{user_number}@x.test",
            f" U{user_number}@X.test",
            *["none@x.test"] * 2,
            "",
        )
        spaced_phone = f"+999 {self.dice.randrange(25)}"
        dashed_phone = f"999-{self.dice.randrange(25)}"
        phone = self.pick(spaced_phone, dashed_phone, "n/a")
        name = self.pick(*EDGE_CASE_NAMES)
        surname = self.maybe(self.pick(*EDGE_CASE_NAMES))
        return key, name, surname, self.maybe(email), self.maybe(phone)

    def sku_groups(self, key, _=0.0):
        return key, self.maybe(self.pick(*EDGE_CASE_NAMES), 0.2)

    def cards(self, key, orphan_rate=0.0):
        return key, (
            1 if key == 1 else self.maybe(self.known(CUSTOMERS, orphan_rate), 0.06)
        )

    def product_grid(self, key, orphan_rate=0.0):
        group_id = self.pick(
            1, self.known(GROUPS, orphan_rate), self.known(GROUPS), self.known(GROUPS)
        )
        return (
            key,
            self.maybe(f"{self.pick(*EDGE_CASE_NAMES)} kind{group_id}"),
            self.maybe(group_id),
        )

    def store_prices(self, _, orphan_rate=0.0, sku=None):
        retail_price = self.pick(*[10, 12] * 10, 0, -10)
        sku = self.maybe(sku or self.sku(orphan_rate), 0.01)
        store_id = self.dice.randrange(4)
        cost = self.maybe(self.pick(1, 2, 3, 5), 0.01)
        return store_id, sku, cost, self.maybe(retail_price, 0.01)

    def receipts(self, key, orphan_rate=0.0):
        card_id = self.pick(1, self.known(20), self.known(CARDS, orphan_rate))
        store_id = self.pick(card_id % 4, card_id % 4, self.dice.randrange(5))
        total = self.pick(10, 10, 20, 30, 23, -10, 0, 11.5)
        return key, *(
            self.maybe(value) for value in (card_id, total, self.time(), store_id)
        )

    def receipt_lines(self, _, orphan_rate=0.0):
        gross_amount = Decimal(self.pick(10, 10, 10, 10, 20, 20, 30, -10, 0))
        discount = Decimal(
            self.pick(*["0"] * 30, *["1", "2.90", "0.73", "2"] * 4, "-0.49")
        )
        paid_amount = gross_amount - discount + self.pick(*[0] * 30, 1)
        quantity = self.pick(1, 1, 2, "0.123456789", "0.000000001", 0, -1)
        row = (
            self.known(RECEIPTS, orphan_rate),
            self.sku(orphan_rate),
            quantity,
            gross_amount,
            paid_amount,
            discount,
        )
        return tuple(self.maybe(value, 0.02) for value in row)

    def analysis_dates(self, _=None, __=0.0):
        return (self.pick(None, datetime(2024, 12, 30, 12), datetime(2025, 2, 1)),)

    def card_edit(self, key):
        operation = self.pick("INSERT", "UPDATE", "UPDATE", "DELETE", "update")
        card_id = self.pick(1, self.known(CARDS + 20), self.known(CARDS + 20))
        return (
            key,
            self.time(),
            operation,
            card_id,
            self.maybe(self.known(CUSTOMERS, 0.1), 0.2),
        )

    def field(self, value, separator: str) -> str:
        if value is None:
            return ""
        if isinstance(value, datetime):
            timestamp_formats = (
                "%d.%m.%Y %H:%M:%S.%f",
                "%-d.%-m.%Y %-H:%M",
                "%Y.%m.%d %H:%M",
            )
            return value.strftime(self.pick(*timestamp_formats))
        if not isinstance(value, str):
            return self.pick(*["{}"] * 8, " {} ", '"{}"').format(value)
        if value and not set(value) & {separator, '"', "\n", "\r"}:
            return value
        return '"' + value.replace('"', '""') + '"'

    def damaged(self, fields: list[str]) -> list[str]:
        bad_values = [
            '"open',
            'a"b',
            '"a"b',
            "",
            '""',
            " ",
            "1.",
            ".5",
            "1e3",
            "1\n",
            "9" * 20,
            "1",
        ]
        bad_values += [
            "31.02.2024 1:00",
            "1.1.2024 24:00",
            "1.1.24 1:00",
            "1.1.2024 1:00:60",
            "4999",
        ]
        index = self.dice.randrange(len(fields))
        corrupted_fields = [
            *fields[:index],
            self.pick(*bad_values),
            *fields[index + 1 :],
        ]
        return self.pick(*[corrupted_fields] * 6, fields[:-1], [*fields, "1"])

    def campaign_offer(self, key):
        """Generate an offer row. Campaigns start quarterly and last six months, so they overlap."""
        campaign_id = self.dice.randrange(4)
        start = datetime(2023, 10, 1) + timedelta(days=90 * campaign_id)
        offer_type = self.pick(
            "average_check", "visit_frequency", "cross_sell", "Cross_Sell"
        )
        return (
            *(
                key,
                campaign_id,
                self.maybe(self.pick(1, *[self.known(CUSTOMERS, 0.04)] * 9)),
            ),
            *(self.pick("offer", "offer", "control", "Offer", None), offer_type),
            *(self.maybe(self.known(GROUPS)), self.maybe(self.sku(0.1))),
            *(
                self.pick(None, -1, 0, 2, "2.5", 20),
                self.pick(None, -5, 0, "2.5", "7.35", 50),
            ),
            *(start, start + timedelta(days=180)),
        )

    def import_records(self) -> list[tuple]:
        records, last_key = [], dict.fromkeys(BASE_TABLES, FIRST_IMPORT_ID - 1)
        for delivery_id in range(1, 25):
            file_format, separator = self.pick(("CSV", ","), ("TSV", "\t"))
            inject_errors = delivery_id % 3 == 0
            for table in self.dice.sample(list(BASE_TABLES), 6):
                lines = [separator.join(BASE_TABLES[table].columns)]
                for _ in range(self.dice.randrange(8 if inject_errors else 4)):
                    last_key[table] += (
                        0 if inject_errors and self.dice.random() < 0.2 else 1
                    )
                    row = getattr(self, table)(
                        last_key[table], 0.2 if inject_errors else 0.0
                    )
                    fields = [self.field(value, separator) for value in row]
                    if inject_errors and self.dice.random() < 0.5:
                        fields = self.damaged(fields)
                    lines.append(separator.join(fields))
                target_table = (
                    "coupons" if delivery_id == 12 and table == "cards" else table
                )
                records += [
                    (delivery_id, target_table, file_format, n, line)
                    for n, line in enumerate(lines, 1)
                ]
        return [(record_id, *record) for record_id, record in enumerate(records, 1)]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all input tables. Receipts are skewed: card 1 (customer 1) has a third."""
    generator = _RetailDataGenerator(seed)
    row_counts = {
        "personal_information": CUSTOMERS,
        "sku_groups": GROUPS,
        "cards": CARDS + 10,
        "product_grid": SKUS,
        "store_prices": 30,
        "receipts": RECEIPTS,
        "receipt_lines": 3 * RECEIPTS,
    }
    rows = {
        table: [getattr(generator, table)(key, 0.04) for key in range(1, row_count + 1)]
        for table, row_count in row_counts.items()
    }
    rows["store_prices"] += [
        generator.store_prices(None, sku=1 + n % SKUS) for n in range(4 * SKUS)
    ]
    rows["receipt_lines"] += [*rows["receipt_lines"][:200], (None,) * 6]
    rows["analysis_dates"] = [("2025-01-04",), (None,), ("2025-01-01 03:17:42.25",)]
    rows["signups"] = [
        (key, generator.maybe(name, 0.2), *rest)
        for key, name, *rest in map(generator.personal_information, range(90, 0, -3))
    ]
    edits = [generator.card_edit(key) for key in range(120)]
    rows["card_edits"] = edits + edits[:10]
    rows["import_records"] = generator.import_records()
    offers = [generator.campaign_offer(key) for key in range(400)]
    rows["campaign_offers"] = offers + offers[:20]
    return {
        table: table_rows + _WEEKLY_SHOPPER.get(table, [])
        for table, table_rows in rows.items()
    }
