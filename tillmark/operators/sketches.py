"""Approximate aggregations using mergeable sketches, whose size is independent of row count."""

import math

from pyspark.sql import DataFrame

from tillmark.functions.columns import (
    with_columns,
    to_named_columns,
    project,
    aggregate_by,
)
from tillmark.functions.times import truncate_to_month
from tillmark.operators.activity import (
    filter_located_receipts,
    filter_owned_cards,
    visits,
)
from tillmark.operators.merges import assign_sequential_ids
from tillmark.operators.purchases import IS_KNOWN_PAIR, matched_lines
from tillmark.operators.reports import store_lines
from tillmark.session import shuffle_width, stage
from tillmark.sources.tables import Tables

# 2^14 entries give both HyperLogLog and theta sketches a standard error of about 0.8 percent.
LOG_SKETCH_SIZE = 14

# A frequent-items sketch tracking m items over n rows overcounts by at most this factor * n / m.
_OVERCOUNT_FACTOR = 3.5

_STORE_COLUMN = "transaction_store_id"


def store_month_sketches(tables: Tables) -> DataFrame:
    """Count loyalty receipts and build a HyperLogLog sketch of customers per store and month."""
    dated_visits = visits(
        filter_located_receipts(tables.receipts), filter_owned_cards(tables.cards)
    )
    return aggregate_by(
        with_columns(
            dated_visits, month_start=truncate_to_month("transaction_datetime")
        ),
        [_STORE_COLUMN, "month_start"],
        receipt_count="count(*)",
        customer_sketch=f"hll_sketch_agg(customer_id, {LOG_SKETCH_SIZE})",
    )


def store_reach(sketches: DataFrame) -> DataFrame:
    """Count receipts and estimate distinct customers by store-month, store, month and chain."""
    totals = sketches.cube(_STORE_COLUMN, "month_start").agg(
        *to_named_columns(
            report_level="array('store_month', 'store', 'month', 'chain')[int(grouping_id())]",
            receipt_count="sum(receipt_count)",
            customers="hll_sketch_estimate(hll_union_agg(customer_sketch))",
        )
    )
    return totals.select(
        "report_level", _STORE_COLUMN, "month_start", "receipt_count", "customers"
    )


def group_overlap(tables: Tables) -> DataFrame:
    """Estimate how many customers bought either and both of each pair of product groups.

    Each group's customers are aggregated into a theta sketch, avoiding a customer-level self-join.
    """
    audiences = aggregate_by(
        matched_lines(tables).filter(IS_KNOWN_PAIR),
        ["group_id"],
        audience=f"theta_sketch_agg(customer_id, {LOG_SKETCH_SIZE})",
    )
    indexed = stage(assign_sequential_ids(audiences, ["group_id"], number=0))
    index_pairs = project(
        indexed.filter("number > 1"), b="number", a="explode(sequence(1, number - 1))"
    ).repartition(shuffle_width(indexed.sparkSession), "a", "b")
    sketches_a = project(indexed, a="number", group_a="group_id", audience_a="audience")
    sketches_b = project(indexed, b="number", group_b="group_id", audience_b="audience")
    union_expr = f"theta_union(audience_a, audience_b, {LOG_SKETCH_SIZE})"
    pairs = project(
        index_pairs.join(sketches_a, "a", "left").join(sketches_b, "b", "left"),
        *("group_a", "group_b"),
        customers_either=f"theta_sketch_estimate({union_expr})",
        customers_both="theta_sketch_estimate(theta_intersection(audience_a, audience_b))",
    )
    return with_columns(pairs, customers_both="least(customers_both, customers_either)")


def best_sellers(
    tables: Tables, min_share: float = 0.01, max_error: float = 0.002
) -> DataFrame:
    """Return the products estimated to make up at least ``min_share`` of a store's receipt lines.

    Counts are never underestimated, and overestimated by at most ``max_error`` of a store's lines.
    """
    if not 0 < max_error < min_share:
        raise ValueError("The error must be positive and below the minimum share")
    top_k = math.ceil(1 / (min_share - max_error))
    max_items_tracked = max(math.ceil(_OVERCOUNT_FACTOR / max_error), top_k)
    per_store = aggregate_by(
        store_lines(tables),
        [_STORE_COLUMN],
        store_lines="count(*)",
        frequent=f"approx_top_k(sku_id, {top_k}, {max_items_tracked})",
    )
    sku_counts = project(
        per_store,
        _STORE_COLUMN,
        "inline(frequent) AS (sku_id, line_count)",
        "store_lines",
    )
    return sku_counts.filter(f"line_count >= {min_share:f} * store_lines")
