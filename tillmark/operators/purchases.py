"""Customer purchases by product group: the purchase history and periods marts.

The two marts intentionally count lines differently. The history needs a cost, so it excludes lines
with no store price and counts the rest once per matching price row. Periods ignore prices.
"""

from pyspark.sql import DataFrame

from tillmark.functions.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillmark.functions.exact import (
    COST_UNITS_PER_CENT,
    to_cents,
    sum_costs,
    cents_to_money,
    safe_divide,
)
from tillmark.functions.packing import Word, pack_columns, unpack_columns
from tillmark.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND, micros_between
from tillmark.operators.activity import visits
from tillmark.plans.joins import skew_aware_join
from tillmark.schemas import COST_TOTAL, MONEY_TOTAL, QUANTITY
from tillmark.session import spread
from tillmark.sources.tables import Tables

PAIR_KEY = ("customer_id", "group_id")
IS_KNOWN_PAIR = "customer_id IS NOT NULL AND group_id IS NOT NULL"

# Offers come in steps of 0.05 percent, so a full discount is 2,000 steps.
STEPS_PER_PERCENT = 20

# Session config: maximum number of price rows to broadcast. Prices compress so well that Spark's
# size-based threshold would broadcast many millions of rows.
BROADCAST_PRICES = "spark.tillmark.broadcastPrices"
MAX_BROADCAST_PRICES = 1_000_000

# Session config: a store with more receipts than this is split into salt buckets (the ``lane``
# column), so its price lookup runs in several tasks.
RECEIPTS_PER_LANE = "spark.tillmark.receiptsPerLane"
DEFAULT_RECEIPTS_PER_LANE = 50_000

HISTORY_COLUMNS = (
    "customer_id",
    "transaction_id",
    "transaction_datetime",
    "group_id",
    "group_cost",
    "group_summ",
    "group_summ_paid",
)
PERIODS_COLUMNS = (
    *PAIR_KEY,
    "first_group_purchase_date",
    "last_group_purchase_date",
    "group_purchase",
    "group_frequency",
    "group_min_discount",
)

_STORE = "transaction_store_id"
_LANE_KEY = (_STORE, "lane")

_LINE_CENTS = {
    "list_cents": to_cents("sku_summ"),
    "paid_cents": to_cents("sku_summ_paid"),
    "discount_cents": to_cents("sku_discount"),
}
_HAS_DISCOUNT_RATE = "discount_cents != 0 AND list_cents != 0"
_DUE_CENTS = "(coalesce(list_cents, 0) - coalesce(discount_cents, 0))"

# Quantities have nine decimal places, but weighed items rarely use more than three.
_QUANTITY_SCALE = 10**9
_PACKED_LINE_VALUES = Word(
    "figures",
    bits={"parts": 10, "discount_cents": 20, "pieces": 4, "list_cents": 20},
    units={"parts": 10**6},
)

_LINE_TOTALS = {
    "purchases": "count(*)",
    "discounted_purchases": "count_if(discount_cents > 0)",
    "min_discount": "min(IF(has_rate, discount_cents / list_cents, NULL))",
    # The dividend is below 2^53, so flooring the double quotient is exact.
    "discount_steps": (
        f"min(IF(has_rate, floor({100 * STEPS_PER_PERCENT} * discount_cents / list_cents), NULL))"
    ),
}
MERGED_LINE_TOTALS = {
    "purchases": "sum(purchases)",
    "discounted_purchases": "sum(discounted_purchases)",
    "min_discount": "min(min_discount)",
    "discount_steps": "min(discount_steps)",
}

# The discount can be derived from the amounts when totals cover one line or only undiscounted lines.
_UNPAID_CENTS = "nullif(double(list_cents) - paid_cents, 0)"
_IMPLIED_DISCOUNT = {
    "min_discount": f"try_divide({_UNPAID_CENTS}, list_cents)",
    "discount_steps": f"floor(try_divide({100 * STEPS_PER_PERCENT} * {_UNPAID_CENTS}, list_cents))",
}


def steps_to_percent(steps: str) -> str:
    """Return a SQL expression that converts discount steps to a percentage."""
    return f"CAST({steps} * {1 / STEPS_PER_PERCENT} AS decimal(18,2))"


def purchase_span(elapsed_micros: str, purchase_count: str) -> str:
    """Return a SQL expression for a customer-group pair's purchase span in microseconds.

    A single purchase counts as one day; otherwise the span is first to last plus one second.
    """
    return f"IF({purchase_count} = 1, {MICROS_PER_DAY}, {elapsed_micros} + {MICROS_PER_SECOND})"


def with_groups(lines: DataFrame, product_grid: DataFrame) -> DataFrame:
    """Add the nullable ``group_id`` to each line, dropping lines with unknown SKUs."""
    return lines.join(product_grid.select("sku_id", "group_id"), "sku_id")


def matched_lines(tables: Tables) -> DataFrame:
    """Join lines to their group, receipt and customer, dropping those with an unknown SKU or card."""
    lines = with_groups(tables.receipt_lines, tables.product_grid)
    return lines.join(visits(tables.receipts, tables.cards), "transaction_id")


def partition_lines_by_receipt(tables: Tables) -> DataFrame:
    """Return ``matched_lines`` in small partitions by receipt, for steps that buffer a partition."""
    lines = spread(
        with_groups(tables.receipt_lines, tables.product_grid), "transaction_id"
    )
    return lines.join(visits(tables.receipts, tables.cards), "transaction_id")


def price_totals(store_prices: DataFrame) -> DataFrame:
    """Count price rows and sum their cost per store and SKU.

    Weighting a line by these totals is equivalent to joining every price row, without the fan-out.
    """
    return aggregate_by(
        store_prices,
        ["transaction_store_id", "sku_id"],
        price_rows="count(*)",
        summed_cost=cents_to_money(f"sum({to_cents('sku_purchase_price')})"),
    )


def join_price_totals(
    lines: DataFrame, store_prices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join matched lines to ``price_totals``; a left join keeps unpriced lines."""
    prices = price_totals(store_prices)
    if not _can_broadcast(store_prices):
        prices = prices.hint("merge")
    return skew_aware_join(lines, prices, ["transaction_store_id", "sku_id"], how)


def purchase_totals(tables: Tables, with_lane: bool = False) -> DataFrame:
    """Aggregate lines per receipt and product group, as the input to all three group marts.

    Each row holds the history amounts, line counts and discounts. Unpriced lines contribute only to
    the counts and discounts. ``in_history`` flags rows with at least one priced line, and
    ``leads_receipt`` flags one such row per receipt.

    ``with_lane`` adds ``lane``, the salt bucket used for the price lookup; 0 means the store is
    unsalted. When the lookup is partitioned by store, downstream steps keyed by store and ``lane``
    need no shuffle.
    """
    if _can_broadcast(tables.store_prices):
        lines = _with_cents(matched_lines(tables))
        prices = price_totals(tables.store_prices)
        priced_lines = skew_aware_join(lines, prices, [_STORE, "sku_id"], "left")
        partition_cols = [_STORE]
        salt_expr = "0L"
    else:
        priced_lines = _join_store_prices(tables)
        partition_cols = _LANE_KEY
        salt_expr = "lane"
    row_number_expr = f"""row_number() OVER (
        PARTITION BY {", ".join(partition_cols)}, customer_id, transaction_id
        ORDER BY in_history DESC, group_id)"""
    totals = _aggregate_receipt_groups(priced_lines, *partition_cols)
    totals = with_columns(
        totals, leads_receipt=f"in_history AND {row_number_expr} = 1", lane=salt_expr
    )
    return totals if with_lane else totals.drop("lane")


def pack_amounts(totals: DataFrame) -> DataFrame:
    """Encode amounts for better compression on disk; ``unpack_amounts`` restores them losslessly.

    The paid amount is stored as a delta from the list amount, and the cost as whole cents plus a
    remainder. The delta and remainder are both zero for whole units sold at list price.
    """
    cost_cents = to_cents("group_cost")
    cost_remainder = (
        f"CAST(group_cost - {cents_to_money(cost_cents)} AS decimal(11,11))"
    )
    return project(
        totals,
        *totals.drop("list_cents", "paid_cents", "group_cost").columns,
        unpaid_cents="coalesce(list_cents, 0) - paid_cents",
        cost_rest=f"bigint({cost_remainder} * {100 * COST_UNITS_PER_CENT})",
        list_cents="list_cents",
        cost_cents=cost_cents,
    )


def unpack_amounts(packed: DataFrame) -> DataFrame:
    """Decode totals encoded by ``pack_amounts``."""
    cost_remainder = f"int(cost_rest) * {1 / (100 * COST_UNITS_PER_CENT)}BD"
    return with_columns(
        packed,
        paid_cents="coalesce(list_cents, 0) - unpaid_cents",
        group_cost=f"CAST({cents_to_money('cost_cents')} + {cost_remainder} AS {COST_TOTAL})",
    ).drop("unpaid_cents", "cost_rest", "cost_cents")


def pack_totals(totals: DataFrame) -> DataFrame:
    """Apply ``pack_amounts`` and null out discount values that can be derived from the amounts."""
    is_implied = " AND ".join(
        f"{name} <=> {expr}" for name, expr in _IMPLIED_DISCOUNT.items()
    )
    discount_exprs = {
        name: f"IF(is_implied, NULL, {name})" for name in _IMPLIED_DISCOUNT
    }
    return pack_amounts(
        with_columns(with_columns(totals, is_implied=is_implied), **discount_exprs)
    )


def unpack_totals(packed: DataFrame) -> DataFrame:
    """Decode totals encoded by ``pack_totals``."""
    discount_exprs = {
        name: f"IF(is_implied, {expr}, {name})"
        for name, expr in _IMPLIED_DISCOUNT.items()
    }
    return with_columns(unpack_amounts(packed), **discount_exprs).drop("is_implied")


def history_of_totals(totals: DataFrame, *kept: str) -> DataFrame:
    """Build the purchase history from ``purchase_totals``, appending the ``kept`` columns."""
    with_amounts = with_columns(
        totals,
        group_summ=cents_to_money("list_cents"),
        group_summ_paid=cents_to_money("paid_cents"),
    )
    return with_amounts.filter("in_history").select(*HISTORY_COLUMNS, *kept)


def purchase_history(tables: Tables) -> DataFrame:
    """Build the purchase history mart: cost, list amount and paid amount per receipt and group."""
    return history_of_totals(purchase_totals(tables))


def build_history_from_lines(lines: DataFrame, store_prices: DataFrame) -> DataFrame:
    """Build the purchase history from matched lines."""
    return history_of_totals(
        _aggregate_receipt_groups(_with_cents(join_price_totals(lines, store_prices)))
    )


def merge_history(parts: DataFrame, *also_by: str) -> DataFrame:
    """Merge partial histories computed from disjoint sets of lines or price rows."""
    return aggregate_by(
        parts,
        [*also_by, "customer_id", "transaction_id", "transaction_datetime", "group_id"],
        group_cost=sum_costs("group_cost"),
        group_summ=f"CAST(sum(group_summ) AS {MONEY_TOTAL})",
        group_summ_paid=f"CAST(sum(group_summ_paid) AS {MONEY_TOTAL})",
    )


def periods(tables: Tables) -> DataFrame:
    """Build the periods mart: purchase dates and frequency per customer and group, counted in lines.

    The output has ``PERIODS_COLUMNS`` followed by two exact discount metrics for the groups mart.
    """
    return build_periods_from_lines(matched_lines(tables))


def build_periods_from_lines(lines: DataFrame) -> DataFrame:
    """Build periods from a batch or streaming DataFrame of matched lines."""
    totals = aggregate_by(
        _with_cents(lines.filter(IS_KNOWN_PAIR)),
        PAIR_KEY,
        first_group_purchase_date="min(transaction_datetime)",
        last_group_purchase_date="max(transaction_datetime)",
        **_LINE_TOTALS,
    )
    return _select_period_columns(totals)


def periods_of_totals(totals: DataFrame) -> DataFrame:
    """Build periods from ``purchase_totals``."""
    pair_totals = aggregate_by(
        totals.filter(IS_KNOWN_PAIR),
        PAIR_KEY,
        first_group_purchase_date="min(transaction_datetime)",
        last_group_purchase_date="max(transaction_datetime)",
        **MERGED_LINE_TOTALS,
    )
    return _select_period_columns(pair_totals)


def merge_periods(parts: DataFrame, *also_by: str) -> DataFrame:
    """Merge partial periods computed from disjoint sets of lines."""
    totals = aggregate_by(
        parts,
        [*also_by, *PAIR_KEY],
        first_group_purchase_date="min(first_group_purchase_date)",
        last_group_purchase_date="max(last_group_purchase_date)",
        purchases="sum(group_purchase)",
        discounted_purchases="sum(discounted_purchases)",
        min_discount="min(IF(group_min_discount != 0, group_min_discount, NULL))",
        discount_steps="min(discount_steps)",
    )
    return _select_period_columns(totals)


def _can_broadcast(store_prices: DataFrame) -> bool:
    max_rows = store_prices.sparkSession.conf.get(
        BROADCAST_PRICES, str(MAX_BROADCAST_PRICES)
    )
    return store_prices.count() <= int(max_rows)


def _with_cents(lines: DataFrame) -> DataFrame:
    return with_columns(with_columns(lines, **_LINE_CENTS), has_rate=_HAS_DISCOUNT_RATE)


def _join_store_prices(tables: Tables) -> DataFrame:
    """Return matched lines in cents with any ``price_totals``, partitioned by store and salt bucket.

    A join on store and SKU would split receipts across partitions, and regrouping them would take
    another shuffle. Instead, whole receipts are co-partitioned with their store's prices and priced
    with a window function. Skewed stores are salted, with their prices replicated to each bucket.
    """
    conf = tables.receipts.sparkSession.conf
    receipts_per_bucket = int(
        conf.get(RECEIPTS_PER_LANE, str(DEFAULT_RECEIPTS_PER_LANE))
    )
    bucket_counts = aggregate_by(
        tables.receipts, [_STORE], lanes=f"ceil(count(*) / {receipts_per_bucket})"
    )
    skewed_stores = bucket_counts.filter("lanes > 1").hint("broadcast")
    receipts = with_columns(
        skew_aware_join(
            visits(tables.receipts, tables.cards),
            skewed_stores,
            [_STORE],
            "left",
            match_nulls=True,
        ),
        lane="coalesce(1 + pmod(xxhash64(transaction_id), lanes), 0)",
    )
    # For the union, encode each price as a line with no transaction_id and the cost in list_cents.
    prices = project(
        skew_aware_join(
            tables.store_prices.dropna(subset=[_STORE, "sku_id"]),
            skewed_stores,
            [_STORE],
            "left",
        ),
        _STORE,
        "sku_id",
        lane="explode(coalesce(sequence(1, lanes), array(0L)))",
        list_cents=to_cents("sku_purchase_price"),
        **dict.fromkeys(["parts", "discount_cents", "pieces"], "0L"),
    )
    # Keep receipt-level columns adjacent, since repeated byte sequences compress well in a shuffle.
    receipt_cols = ("transaction_datetime", "transaction_id", "customer_id", *_LANE_KEY)
    lines = spread(_pack_lines(tables.receipt_lines), "transaction_id")
    sales = lines.join(
        spread(receipts.select(*receipt_cols), "transaction_id"), "transaction_id"
    )
    sales = sales.select(*sales.drop(*receipt_cols).columns, *receipt_cols)
    sku_window = f"OVER (PARTITION BY {', '.join(_LANE_KEY)}, sku_id)"
    priced_lines = with_columns(
        unpack_columns(
            spread(
                union_by_name([sales, pack_columns(prices, _PACKED_LINE_VALUES)]),
                *_LANE_KEY,
            ),
            _PACKED_LINE_VALUES,
        ),
        price_rows=f"sum(IF(transaction_id IS NULL, 1, NULL)) {sku_window}",
        summed_cost=cents_to_money(
            f"sum(IF(transaction_id IS NULL, list_cents, NULL)) {sku_window}"
        ),
    ).filter("transaction_id IS NOT NULL")
    return with_groups(_unpack_lines(priced_lines), tables.product_grid)


def _pack_lines(lines: DataFrame) -> DataFrame:
    """Pack lines for the shuffle, encoding the paid amount as a delta from the amount due."""
    scaled_lines = with_columns(
        _with_cents(lines), parts=f"bigint(sku_amount * {_QUANTITY_SCALE})"
    )
    encoded_lines = project(
        scaled_lines,
        *("sku_id", "transaction_id", "list_cents", "discount_cents"),
        overpaid_cents=f"paid_cents - {_DUE_CENTS}",
        pieces=f"parts DIV {_QUANTITY_SCALE}",
        parts=f"parts % {_QUANTITY_SCALE}",
    )
    return pack_columns(encoded_lines, _PACKED_LINE_VALUES)


def _unpack_lines(encoded_lines: DataFrame) -> DataFrame:
    """Restore lines in cents from ``_pack_lines`` output that has been through ``unpack_columns``."""
    scaled_quantity = f"CAST(pieces * {_QUANTITY_SCALE} + parts AS decimal(18,0))"
    return with_columns(
        encoded_lines,
        sku_amount=f"CAST({scaled_quantity} * {1 / _QUANTITY_SCALE}BD AS {QUANTITY})",
        paid_cents=f"overpaid_cents + {_DUE_CENTS}",
        has_rate=_HAS_DISCOUNT_RATE,
    )


def _aggregate_receipt_groups(priced_lines: DataFrame, *receipt_cols: str) -> DataFrame:
    return aggregate_by(
        priced_lines,
        [
            "transaction_id",
            "customer_id",
            "transaction_datetime",
            *receipt_cols,
            "group_id",
        ],
        group_cost=sum_costs("summed_cost * sku_amount"),
        list_cents="sum(price_rows * list_cents)",
        paid_cents="sum(price_rows * paid_cents)",
        in_history="count(price_rows) > 0",
        **_LINE_TOTALS,
    )


def _select_period_columns(totals: DataFrame) -> DataFrame:
    first_date_col = "first_group_purchase_date"
    last_date_col = "last_group_purchase_date"
    span = purchase_span(micros_between(first_date_col, last_date_col), "purchases")
    return project(
        totals,
        *PAIR_KEY,
        first_date_col,
        last_date_col,
        group_purchase="purchases",
        group_frequency=safe_divide(span, f"{MICROS_PER_DAY}D * purchases"),
        group_min_discount="coalesce(min_discount, 0D)",
        discounted_purchases="discounted_purchases",
        discount_steps="discount_steps",
    )
