"""Incrementally refresh the stored marts from new deliveries, without a full rebuild.

Deliveries are append-only, but a new row can affect existing results: a new price adds existing
lines to the history or duplicates them, a new card or SKU matches previously unmatched receipts and
lines, and an earlier analysis date changes every churn rate. Each batch commits its new rows, mart
updates and delivery log entry atomically, so no delivery is applied twice or partially.

Unmatched lines are stored in a small separate table, so a batch scans the existing lines only when
it contains a new price, and then only once. The marts are partitioned by customer, and a batch
touches only the partitions of its affected customers.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from tillmark.functions.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillmark.functions.fields import TAB
from tillmark.jobs import loading
from tillmark.jobs.increments import merge_new_receipts, add_to_history, add_to_periods
from tillmark.jobs.marts import (
    GROUP_MARTS,
    GROUPS,
    HISTORY,
    MARTS,
    PERIODS,
    PROFILE,
    is_current,
    record_input_version,
    get_stored_margin_window,
    write_stale_marts,
)
from tillmark.jobs.parts import BY_CUSTOMER, read_by_keys, replace_by_keys, upsert
from tillmark.operators import groups, purchases, segments
from tillmark.plans.joins import (
    filter_by_lower_bound,
    skew_aware_join,
    null_safe_semi_join,
)
from tillmark.schemas import BASE_TABLES
from tillmark.session import own_scratch, run_concurrently, stage
from tillmark.sources.tables import Tables
from tillmark.sources.warehouse import Transaction, Warehouse

VISIT_SUMMARY = "visit_summary"
PROFILE_CHANGES = "profile_changes"
VALIDATED_RECORDS = "screened_records"
UNMATCHED_LINES = "unmatched_lines"

_RECEIPT_KEY = ["transaction_id"]
_CARD_KEY = ["customer_card_id"]
_CUSTOMER_KEY = ["customer_id"]

NewRows = dict[str, DataFrame]


def refresh_marts(
    warehouse: Warehouse,
    records: DataFrame,
    separator: str = TAB,
    marts: Collection[str] = MARTS,
    batches: int = 1,
) -> None:
    """Load new deliveries by ascending id, in up to ``batches`` commits, and update the marts.

    Missing or stale marts are fully rebuilt first. The three group marts are always refreshed
    together. Each batch appends the customers whose segment or primary store changed to the
    ``profile_changes`` table.
    """
    names = [*GROUP_MARTS, UNMATCHED_LINES] if set(marts) & set(GROUP_MARTS) else []
    if PROFILE in marts:
        names += [PROFILE, VISIT_SUMMARY]
    _resume_interrupted_refresh(warehouse, names, batches)
    with own_scratch(warehouse.spark), warehouse.transaction() as change:
        _, validated_records = run_concurrently(
            warehouse.spark,
            partial(_build_missing_tables, change, names),
            partial(loading.screen_deliveries, change, records, separator),
        )
        # Persist the result: revalidating after a restart would compare against different rows.
        validated_records = change.replace(VALIDATED_RECORDS, validated_records)
        record_input_version(change, [VALIDATED_RECORDS], change.stamp(BASE_TABLES))
    _apply_deliveries(warehouse, validated_records, names, batches)


def _resume_interrupted_refresh(
    warehouse: Warehouse, names: Collection[str], batches: int
) -> None:
    snapshot = warehouse.snapshot()
    if is_current(snapshot, VALIDATED_RECORDS):
        with own_scratch(warehouse.spark), warehouse.transaction() as change:
            _build_missing_tables(change, names)
        pending_records = loading.filter_unlogged_rows(
            snapshot, snapshot.read(VALIDATED_RECORDS)
        )
        _apply_deliveries(warehouse, pending_records, names, batches)


def _apply_deliveries(
    warehouse: Warehouse, records: DataFrame, names: Collection[str], batches: int
) -> None:
    refresh_steps = {GROUPS: _refresh_group_marts, PROFILE: _refresh_profile}
    steps = [step for name, step in refresh_steps.items() if name in names]
    pending_batches = _split_into_batches(records, batches)
    while pending_batches:
        with own_scratch(warehouse.spark), warehouse.transaction() as change:
            before = change.base_tables()
            if added := loading.append_deliveries(change, pending_batches.pop(0)):
                run_concurrently(
                    change.spark, *(partial(s, change, before, added) for s in steps)
                )
            input_version = change.stamp(BASE_TABLES)
            record_input_version(change, names, input_version)
            record_input_version(
                change, [VALIDATED_RECORDS], input_version if pending_batches else None
            )


def _build_missing_tables(change: Transaction, names: Collection[str]) -> None:
    layout = BY_CUSTOMER.layout(change.spark)
    steps = [
        partial(
            write_stale_marts, change, [n for n in GROUP_MARTS if n in names], layout
        )
    ]
    if UNMATCHED_LINES in names and not is_current(change, UNMATCHED_LINES):
        steps.append(partial(_build_unmatched_lines, change))
    if PROFILE in names and not (
        is_current(change, PROFILE) and is_current(change, VISIT_SUMMARY)
    ):
        steps.append(partial(_build_profile, change))
    run_concurrently(change.spark, *steps)


def _build_unmatched_lines(change: Transaction) -> None:
    """Rebuild the table of unmatched receipt lines.

    Few receipts have unmatched lines, so find those first by checking one line per receipt.
    """
    tables = change.base_tables()
    lines = tables.receipt_lines.dropna(subset=["transaction_id", "sku_id"])
    skus = project(tables.product_grid, "sku_id", has_sku="true")
    representative_lines = aggregate_by(
        skew_aware_join(lines, skus, ["sku_id"], "left"),
        _RECEIPT_KEY,
        sku_id="coalesce(min(IF(has_sku, NULL, sku_id)), min(sku_id))",
    )
    unmatched_ids = stage(
        _flag_matched_lines(representative_lines, tables)
        .filter("NOT is_matched")
        .select(*_RECEIPT_KEY)
    )
    filtered_tables = tables.replace(
        receipts=tables.receipts.join(unmatched_ids, _RECEIPT_KEY, "left_semi")
    )
    _store_unmatched_lines(
        change,
        _flag_matched_lines(
            lines.join(unmatched_ids, _RECEIPT_KEY, "left_semi"), filtered_tables
        ),
    )
    record_input_version(change, [UNMATCHED_LINES], change.stamp(BASE_TABLES))


def _build_profile(change: Transaction) -> None:
    tables = change.base_tables()
    summary = merge_new_receipts(
        change, VISIT_SUMMARY, tables.receipts, tables.cards, start_over=True
    )
    summary = change.replace(VISIT_SUMMARY, summary, BY_CUSTOMER.layout(change.spark))
    profile = change.replace(
        PROFILE, segments.profile_from_summary(summary, tables.analysis_time)
    )
    change.append(PROFILE_CHANGES, segments.profile_changes(profile, profile.limit(0)))
    record_input_version(change, [PROFILE, VISIT_SUMMARY], change.stamp(BASE_TABLES))


def _split_into_batches(records: DataFrame, batches: int) -> list[DataFrame]:
    """Split records into consecutive delivery id ranges with roughly equal delivery counts."""
    if batches == 1:
        return [records]
    percentiles = ", ".join(str(i / batches) for i in range(1, batches + 1))
    delivery_ids = records.select("delivery_id").distinct()
    upper_bounds = delivery_ids.selectExpr(
        f"percentile_approx(delivery_id, array({percentiles}))"
    ).first()[0]
    batch_dfs = []
    for upper_bound in sorted(set(upper_bounds or []))[:-1]:
        batch_dfs.append(records.filter(f"delivery_id <= {upper_bound}"))
        records = records.filter(f"delivery_id > {upper_bound}")
    return [*batch_dfs, records]


def _refresh_profile(change: Transaction, before: Tables, added: NewRows) -> None:
    """Aggregate only new visits, then re-rank all customers, since segment boundaries may shift."""
    after = change.base_tables()
    new_visits = [added["receipts"]] if "receipts" in added else []
    if "cards" in added:
        new_visits.append(before.receipts.join(added["cards"], _CARD_KEY, "left_semi"))
    if new_visits:
        summary = merge_new_receipts(
            change, VISIT_SUMMARY, union_by_name(new_visits), after.cards
        )
        upsert(change, VISIT_SUMMARY, summary, _CUSTOMER_KEY)
    old_profile = change.read(PROFILE)
    new_profile = segments.profile_from_summary(
        change.read(VISIT_SUMMARY), after.analysis_time
    )
    row_struct = f"struct({', '.join(old_profile.columns)})"
    joined = new_profile.join(
        project(old_profile, "customer_id", stored=row_struct), _CUSTOMER_KEY, "left"
    )
    changed_rows = joined.filter(f"NOT stored <=> {row_struct}").drop("stored")
    upserted_rows = upsert(change, PROFILE, changed_rows, _CUSTOMER_KEY)
    change.append(PROFILE_CHANGES, segments.profile_changes(old_profile, upserted_rows))


def _refresh_group_marts(change: Transaction, before: Tables, added: NewRows) -> None:
    """Update the history and periods marts, then recompute groups for the affected customers."""
    after = change.base_tables()
    analysis_time = after.analysis_time
    margin_window = get_stored_margin_window(change)
    lines = _match_pending_lines(change, after, added)
    prices = null_safe_semi_join(
        after.store_prices, lines, ["transaction_store_id", "sku_id"]
    )
    new_history = purchases.build_history_from_lines(lines, prices)
    if "store_prices" in added:
        new_history = new_history.unionByName(
            _compute_history_for_new_prices(before, added["store_prices"])
        )
    new_history, _ = run_concurrently(
        change.spark,
        partial(add_to_history, change, new_history, BY_CUSTOMER),
        partial(add_to_periods, change, lines),
    )
    affected_customers = stage(
        union_by_name(
            df.select(*_CUSTOMER_KEY) for df in (lines, new_history)
        ).distinct()
    )
    history, periods = (
        read_by_keys(change, mart, affected_customers, _CUSTOMER_KEY)
        for mart in (HISTORY, PERIODS)
    )
    recomputed_groups = groups.groups_from_marts(
        history, periods, analysis_time, margin_window
    )
    replace_by_keys(
        change,
        GROUPS,
        recomputed_groups,
        affected_customers,
        _CUSTOMER_KEY,
        BY_CUSTOMER,
    )
    if "analysis_dates" not in added or analysis_time == before.analysis_time:
        return
    if margin_window.method == "last_days":
        full_marts = change.read(HISTORY), change.read(PERIODS)
        change.replace(
            GROUPS, groups.groups_from_marts(*full_marts, analysis_time, margin_window)
        )
    else:
        change.replace(GROUPS, groups.with_churn(change.read(GROUPS), analysis_time))


def _match_pending_lines(
    change: Transaction, after: Tables, added: NewRows
) -> DataFrame:
    """Return the new or previously unmatched lines that now match a SKU, receipt and card.

    Lines that remain unmatched are stored for a later batch.
    """
    lines = change.read(UNMATCHED_LINES)
    if "receipt_lines" in added:
        lines = lines.unionByName(added["receipt_lines"])
    receipts = filter_by_lower_bound(after.receipts, "transaction_id", lines)
    receipts = null_safe_semi_join(receipts, lines, _RECEIPT_KEY)
    flagged_lines = stage(_flag_matched_lines(lines, after.replace(receipts=receipts)))
    _store_unmatched_lines(change, flagged_lines)
    return flagged_lines.filter("is_matched")


def _flag_matched_lines(lines: DataFrame, tables: Tables) -> DataFrame:
    """Flag lines with a SKU, receipt and card as ``is_matched``; drop any that can never match."""
    skus = project(tables.product_grid, "sku_id", "group_id", has_sku="true")
    cards = with_columns(tables.cards, has_card="true")
    receipts = skew_aware_join(
        with_columns(tables.receipts, has_receipt="true"), cards, _CARD_KEY, "left"
    )
    lines_with_groups = skew_aware_join(
        lines.dropna(subset=["transaction_id", "sku_id"]), skus, ["sku_id"], "left"
    )
    joined = skew_aware_join(lines_with_groups, receipts, _RECEIPT_KEY, "left")
    matchable_lines = joined.filter(
        "has_receipt IS NULL OR customer_card_id IS NOT NULL"
    )
    return with_columns(matchable_lines, is_matched="(has_sku AND has_card) IS TRUE")


def _store_unmatched_lines(change: Transaction, flagged_lines: DataFrame) -> None:
    unmatched_lines = flagged_lines.filter("NOT is_matched").select(
        *BASE_TABLES["receipt_lines"].columns
    )
    change.replace(UNMATCHED_LINES, unmatched_lines)


def _compute_history_for_new_prices(before: Tables, prices: DataFrame) -> DataFrame:
    """Return the history rows that new prices add for previously matched lines."""
    filtered_tables = before.replace(
        receipt_lines=null_safe_semi_join(before.receipt_lines, prices, ["sku_id"]),
        receipts=null_safe_semi_join(before.receipts, prices, ["transaction_store_id"]),
    )
    return purchases.build_history_from_lines(
        purchases.matched_lines(filtered_tables), prices
    )
