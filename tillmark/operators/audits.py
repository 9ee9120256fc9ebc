"""Data quality checks on the base tables that explain discrepancies between marts."""

from pyspark.sql import DataFrame

from tillmark.functions.columns import (
    with_columns,
    project,
    quoted,
    union_by_name,
    aggregate_by,
)
from tillmark.functions.exact import (
    to_cents,
    cents_to_money,
    sum_money,
    exact_product,
    safe_divide,
)
from tillmark.functions.times import timestamp_literal
from tillmark.operators.merges import PRICE_KEY
from tillmark.operators.purchases import price_totals
from tillmark.plans.joins import skew_aware_join
from tillmark.schemas import BASE_TABLES, MONEY, TEXT, TIME, TableSchema
from tillmark.sources.tables import Tables


def table_fingerprints(tables: Tables, count_distinct: bool = False) -> DataFrame:
    """Compute control totals per base table, for verifying a load or a backup.

    ``count_distinct`` adds ``distinct_rows``, the only metric that needs a shuffle.
    """
    return union_by_name(
        _fingerprint(tables[name], schema, count_distinct)
        for name, schema in BASE_TABLES.items()
    )


def analysis_coverage(tables: Tables) -> DataFrame:
    """Compare the analysis time with the range of receipt timestamps.

    A time before the last receipt makes churn rates negative, and one long after it inflates them.
    """
    analysis_time = timestamp_literal(tables.analysis_time)
    return aggregate_by(
        tables.receipts,
        [],
        analysis_formation=analysis_time,
        first_receipt="min(transaction_datetime)",
        last_receipt="max(transaction_datetime)",
        later_receipts=f"count_if(transaction_datetime > {analysis_time})",
        undated_receipts="count_if(transaction_datetime IS NULL)",
    )


def find_receipt_mismatches(tables: Tables) -> DataFrame:
    """Find receipts whose total (used for segments) and lines (used for margins) disagree."""
    per_receipt = aggregate_by(
        tables.receipt_lines,
        ["transaction_id"],
        line_count="count(*)",
        line_cents=f"sum({to_cents('sku_summ')})",
        unbalanced_lines="count_if(sku_summ - sku_discount != sku_summ_paid)",
    )
    joined = with_columns(
        tables.receipts.join(per_receipt, "transaction_id", "left"),
        lines_summ=cents_to_money("coalesce(line_cents, 0)"),
    )
    return project(
        joined,
        "transaction_id",
        problem="""CASE
            WHEN line_count IS NULL THEN 'no_lines'
            WHEN transaction_summ IS NULL THEN 'no_total'
            WHEN transaction_summ != lines_summ THEN 'total_differs'
            WHEN unbalanced_lines > 0 THEN 'line_unbalanced'
        END""",
        transaction_summ="transaction_summ",
        lines_summ="lines_summ",
        line_count="coalesce(line_count, 0)",
        unbalanced_lines="coalesce(unbalanced_lines, 0)",
    ).filter("problem IS NOT NULL")


def price_coverage(tables: Tables) -> DataFrame:
    """Report per store how missing or duplicate prices distort paid totals in purchase history."""
    sales = aggregate_by(
        tables.receipt_lines.join(tables.receipts, "transaction_id"),
        PRICE_KEY,
        lines="count(*)",
        paid=cents_to_money(f"sum({to_cents('sku_summ_paid')})"),
    )
    return aggregate_by(
        sales.join(price_totals(tables.store_prices), PRICE_KEY, "left"),
        ["transaction_store_id"],
        line_count="sum(lines)",
        unpriced_lines="sum(IF(price_rows IS NULL, lines, 0))",
        unpriced_skus="count_if(price_rows IS NULL AND sku_id IS NOT NULL)",
        paid_lost=sum_money("IF(price_rows IS NULL, paid, NULL)"),
        multiplied_lines="sum(IF(price_rows > 1, lines, 0))",
        paid_overstated=sum_money("(price_rows - 1) * paid"),
    )


def find_price_anomalies(
    store_prices: DataFrame, max_deviation_percent: int
) -> DataFrame:
    """Find prices that distort cross-sell offers, which select the largest or an unknown margin.

    Returns one row per store and SKU with the first ``problem`` that applies: ``'missing_price'``,
    ``'conflicting_prices'``, ``'below_cost'``, or ``'far_from_chain'`` if the retail price deviates
    from the mean of the SKU's positive retail prices by more than ``max_deviation_percent``.
    """
    prices = project(
        store_prices.filter("sku_id IS NOT NULL"),
        *PRICE_KEY,
        cost=to_cents("sku_purchase_price"),
        retail=to_cents("sku_retail_price"),
    )
    store_stats = aggregate_by(
        prices,
        PRICE_KEY,
        price_rows="count(*)",
        is_missing="bool_or(cost IS NULL OR retail IS NULL)",
        conflicts="min(cost) != max(cost) OR min(retail) != max(retail)",
        cost="max(cost)",
        retail="max(retail)",
    )
    chain_stats = aggregate_by(
        prices.filter("retail > 0"), ["sku_id"], total="sum(retail)", n="count(*)"
    )
    deviation = exact_product(100, f"abs({exact_product('retail', 'n')} - total)")
    return project(
        skew_aware_join(store_stats, chain_stats, ["sku_id"], "left"),
        *PRICE_KEY,
        problem=f"""CASE
            WHEN is_missing THEN 'missing_price'
            WHEN conflicts THEN 'conflicting_prices'
            WHEN retail < cost THEN 'below_cost'
            WHEN {deviation} > {exact_product(max_deviation_percent, "total")} THEN 'far_from_chain'
        END""",
        price_rows="price_rows",
        highest_retail_price=cents_to_money("retail"),
        chain_retail_price=safe_divide("total", "100 * n"),
    ).filter("problem IS NOT NULL")


def _fingerprint(df: DataFrame, schema: TableSchema, count_distinct: bool) -> DataFrame:
    if count_distinct:
        df = aggregate_by(df, list(schema.columns), copies="count(*)")
    else:
        df = with_columns(df, copies="1L")

    def weighted_sum(terms: list[str]) -> str:
        return f"coalesce(sum(copies * ({' + '.join(['0', *terms])})), 0)"

    time_cols = schema.columns_of(TIME)
    metrics = {
        "table_name": quoted(schema.name),
        "row_count": weighted_sum(["1"]),
        **({"distinct_rows": "count(*)"} if count_distinct else {}),
        "null_cells": weighted_sum(
            [f"int({column} IS NULL)" for column in schema.columns]
        ),
        "text_chars": weighted_sum(
            [f"coalesce(length({c}), 0L)" for c in schema.columns_of(TEXT)]
        ),
        "money_total": cents_to_money(
            weighted_sum(
                [f"coalesce({to_cents(c)}, 0)" for c in schema.columns_of(MONEY)]
            )
        ),
        "latest_time": f"max({time_cols[0]})" if time_cols else timestamp_literal(None),
    }
    return aggregate_by(df, [], **metrics)
