"""SQL views and table functions for the base tables, marts and offers.

After calling ``register_sql_api``::

    SELECT * FROM customer_profile WHERE customer_segment = 27;
    SELECT * FROM offer_average_check(2, NULL, NULL, 10, 1.15, 3, 70, 30);
    SELECT * FROM offer_visit_frequency(DATE '2025-01-06', DATE '2025-02-03', 2, 3, 70, 30);
    SELECT * FROM offer_cross_sell(
        n_groups => 3, max_churn => 3, max_stability => 0.9, max_sku_share => 5,
        margin_share => 30);

Intermediate offer steps are also exposed: ``target_check``, ``target_visits``, ``offer_group``,
``cross_sell_sku``, ``group_margin_last_days`` and ``group_margin_last_n``. The views
``customer_recent_store``, ``customer_top_store`` and ``sku_share`` serve point lookups.

Spark inlines the table functions into the calling query. They are built from the same
predicates and sort orders as the DataFrame operators, and read the views
``customer_profile_exact`` and ``groups_exact``, which add the integer components of each ratio.
"""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from tillmark.functions.exact import Rational, sum_costs
from tillmark.functions.times import truncate_to_day, micros_between, timestamp_literal
from tillmark.jobs.marts import GROUPS, MARTS, PROFILE, read_mart
from tillmark.operators import cross_sell, group_offers, stores
from tillmark.operators.activity import LATEST_FIRST, RECEIPT_TOTALS, filter_owned_cards
from tillmark.operators.cross_sell import BEST_MARGIN_FIRST, UNIT_MARGIN
from tillmark.operators.group_offers import HIGHEST_AFFINITY_FIRST, DISCOUNT_DEPTH
from tillmark.operators.margins import MARGIN
from tillmark.operators.purchases import IS_KNOWN_PAIR
from tillmark.operators.targets import required_check_expr, expected_visits_expr
from tillmark.schemas import BASE_TABLES, COST_TOTAL, MONEY_TOTAL
from tillmark.session import run_concurrently
from tillmark.sources.tables import Tables
from tillmark.sources.warehouse import Snapshot
from tillmark.terms import BY_LATEST_RECEIPTS, BY_PERIOD, GroupLimits


class _TableFunction(NamedTuple):
    parameters: str
    columns: str
    body: str


def register_sql_api(snapshot: Snapshot, tables: Tables | None = None) -> None:
    """Register the table functions and temporary views of the base tables and marts.

    Pass ``tables`` to use base tables stored outside the warehouse.
    """
    spark = snapshot.spark
    tables = tables or snapshot.base_tables()
    for name in BASE_TABLES:
        tables[name].createOrReplaceTempView(name)
    for name in MARTS:
        read_mart(snapshot, name).createOrReplaceTempView(name)
    for name in (PROFILE, GROUPS):
        snapshot.read(name).createOrReplaceTempView(f"{name}_exact")
    register_lookup_views(tables)
    functions = _TABLE_FUNCTIONS | {
        "group_margin_last_days": _margin_last_days(tables.analysis_time)
    }
    statements = (
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({function.parameters})"
        f" RETURNS TABLE ({function.columns}) RETURN {function.body}"
        for name, function in functions.items()
    )
    run_concurrently(
        spark, *(partial(spark.sql, statement) for statement in statements)
    )


def register_lookup_views(tables: Tables) -> None:
    """Register the customer store and SKU share views, which do not depend on any mart."""
    visit_inputs = tables.receipts, filter_owned_cards(tables.cards)
    views = {
        "customer_recent_store": stores.recent_stores(
            stores.recent_visits(*visit_inputs)
        ),
        "customer_top_store": stores.top_stores(stores.store_activity(*visit_inputs)),
        "sku_share": cross_sell.sku_shares(tables),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def register_other_tables(snapshot: Snapshot) -> None:
    """Register a temporary view for every stored non-mart table, such as ``quarantine``."""
    for name in set(snapshot) - set(MARTS):
        snapshot.read(name).createOrReplaceTempView(name)


def _decimal_parameters(*names: str) -> str:
    return ", ".join(f"{name} decimal(18,9)" for name in names)


def _parameter_as_rational(name: str) -> Rational:
    return Rational(f"({name} * {10**9})", str(10**9))


def _latest_n_sql(query: str, keys: str, n: str = "n") -> str:
    """Build SQL that selects the latest ``n`` rows per key.

    Spark pushes a window limit below the shuffle only for limits up to 1,000. Above that, the first
    window pre-filters on a salted key; otherwise the salt is constant-folded and adds no shuffle.
    """
    salt = "IF(n > 1000, pmod(xxhash64(transaction_id), 1024), 0)"
    for partition_keys in (f"{keys}, {salt}", keys):
        query = f"""
            SELECT * EXCEPT (place) FROM (
                SELECT *, row_number() OVER (PARTITION BY {partition_keys} ORDER BY {LATEST_FIRST}) AS place
                FROM ({query})
            )
            WHERE place <= {n}"""
    return query


def _margin_last_days(analysis_time: datetime | None) -> _TableFunction:
    """Build the ``group_margin_last_days`` table function.

    The analysis time is a literal so that the bound is constant-folded and pushed down to the scan.
    """
    first_day = f"date_sub({truncate_to_day(timestamp_literal(analysis_time))}, IF(days > 1000000, 1000000, days))"
    return _TableFunction(
        "days int",
        _MARGIN_COLUMNS,
        f"""SELECT customer_id, group_id, {sum_costs(MARGIN)}
        FROM purchase_history
        WHERE transaction_datetime >= CAST({first_day} AS timestamp_ntz)
        GROUP BY customer_id, group_id""",
    )


_CUSTOMER_VISITS_SQL = """
    SELECT * FROM receipts JOIN cards USING (customer_card_id) WHERE customer_id IS NOT NULL"""
_VALIDATED_N_EXPR = "IF(n < 0, raise_error('The number of purchases is negative'), n)"

_GROUP_THRESHOLD_NAMES = ("max_churn", "max_discount_share", "margin_share")
_SPEND_PARAMETERS = (
    f"method int, first_date date, last_date date, n int, {_decimal_parameters('k')}"
)
_VISIT_PARAMETERS = (
    "first_date timestamp_ntz, last_date timestamp_ntz, added_visits int"
)
_SKU_PARAMETERS = f"n_groups int, {_decimal_parameters('max_churn', 'max_stability', 'max_sku_share')}"

_DEPTH_COLUMN = "offer_discount_depth decimal(18,2)"
_MARGIN_COLUMNS = f"customer_id bigint, group_id bigint, group_margin {COST_TOTAL}"
_SPEND_COLUMNS = "customer_id bigint, required_check_measure double"
_VISIT_COLUMNS = """
    customer_id bigint, start_date timestamp_ntz, end_date timestamp_ntz,
    required_transaction_count bigint"""

_SELECTED_GROUPS_SQL = f"""
    SELECT customer_id, group_id, {DISCOUNT_DEPTH} AS offer_discount_depth
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {HIGHEST_AFFINITY_FIRST}) AS place
        FROM groups_exact
        WHERE {group_offers.is_eligible(GroupLimits(*map(_parameter_as_rational, _GROUP_THRESHOLD_NAMES)))}
    )
    WHERE place = 1"""

_SPEND_TARGETS_SQL = f"""
    WITH counted AS (
        SELECT customer_id, transaction_summ
        FROM receipts JOIN cards USING (customer_card_id)
        WHERE method = {BY_PERIOD} AND transaction_datetime
            BETWEEN CAST(first_date AS timestamp_ntz) AND CAST(last_date AS timestamp_ntz)
        UNION ALL
        SELECT customer_id, transaction_summ
        FROM ({_latest_n_sql(_CUSTOMER_VISITS_SQL, "customer_id")})
        WHERE method = {BY_LATEST_RECEIPTS}
        UNION ALL
        SELECT customer_id, NULL FROM cards WHERE method = {BY_LATEST_RECEIPTS}
    )
    SELECT customer_id, {required_check_expr(_parameter_as_rational("k"))} AS required_check_measure
    FROM (
        SELECT
            customer_id,
            {RECEIPT_TOTALS["total_cents"]} AS total_cents,
            {RECEIPT_TOTALS["summed_receipts"]} AS summed_receipts
        FROM counted
        GROUP BY customer_id
    )"""

# Unioned into a result with raise_error in every column, so that no filter or projection in
# the calling query can prune the validation.
_VALIDATE_SPEND_ARGUMENTS_SQL = f"""
    SELECT raise_error(fault) AS failure
    FROM (
        SELECT CASE
            WHEN method IS NULL OR method NOT IN ({BY_PERIOD}, {BY_LATEST_RECEIPTS})
            THEN 'Incorrect method'
            WHEN method = {BY_LATEST_RECEIPTS} AND coalesce(n, 0) <= 0
            THEN 'Incorrect transaction count'
        END AS fault
        UNION ALL
        SELECT IF(
            coalesce(first_date > last_date, true) OR last_date < earliest OR first_date > latest,
            'Incorrect date interval', NULL)
        FROM (
            SELECT
                {truncate_to_day("min(transaction_datetime)")} AS earliest,
                {truncate_to_day("max(transaction_datetime)")} AS latest
            FROM receipts
        )
        WHERE method = {BY_PERIOD}
    )
    WHERE IF(fault IS NULL, false, raise_error(fault))"""

_SELECTED_SKUS_SQL = f"""
    WITH steady AS (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {HIGHEST_AFFINITY_FIRST}) AS liking
        FROM groups_exact
        WHERE {cross_sell.is_regular_buyer(_parameter_as_rational("max_churn"), _parameter_as_rational("max_stability"))}
    ), eligible AS (
        SELECT transaction_store_id, group_id AS shelf_group, sku_id, {UNIT_MARGIN} AS unit_margin
        FROM store_prices
        JOIN product_grid USING (sku_id)
        JOIN (SELECT group_id, count(*) AS group_skus FROM product_grid GROUP BY group_id)
            USING (group_id)
        WHERE {cross_sell.catalogue_share_passes(_parameter_as_rational("max_sku_share"))}
            AND transaction_store_id IS NOT NULL
    ), shelves AS (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_store_id, shelf_group ORDER BY {BEST_MARGIN_FIRST}) AS place
        FROM eligible
    ), candidates AS (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id ORDER BY {BEST_MARGIN_FIRST}) AS choice
        FROM steady
        JOIN customer_profile USING (customer_id)
        JOIN shelves ON customer_primary_store <=> transaction_store_id AND group_id <=> shelf_group
        WHERE liking <= n_groups AND place = 1
    )
    SELECT customer_id, sku_id, group_id, transaction_store_id, unit_margin, discount_steps
    FROM candidates
    WHERE choice = 1"""


def _visit_targets_sql(start: str, end: str) -> str:
    expected_visits = expected_visits_expr(micros_between(start, end), corrected=False)
    return f"""
        SELECT
            customer_id, {start} AS start_date, {end} AS end_date,
            {expected_visits} + added_visits AS required_transaction_count
        FROM customer_profile_exact"""


_TABLE_FUNCTIONS = {
    "offer_average_check": _TableFunction(
        f"{_SPEND_PARAMETERS}, {_decimal_parameters(*_GROUP_THRESHOLD_NAMES)}",
        f"{_SPEND_COLUMNS}, group_name string, {_DEPTH_COLUMN}",
        f"""SELECT customer_id, required_check_measure, group_name, offer_discount_depth
        FROM ({_SELECTED_GROUPS_SQL})
        JOIN sku_groups USING (group_id)
        JOIN ({_SPEND_TARGETS_SQL}) USING (customer_id)
        UNION ALL
        SELECT failure, failure, failure, failure FROM ({_VALIDATE_SPEND_ARGUMENTS_SQL})""",
    ),
    "offer_visit_frequency": _TableFunction(
        f"{_VISIT_PARAMETERS}, {_decimal_parameters(*_GROUP_THRESHOLD_NAMES)}",
        f"{_VISIT_COLUMNS}, group_name string, {_DEPTH_COLUMN}",
        f"""SELECT
            customer_id, start_date, end_date, required_transaction_count, group_name,
            offer_discount_depth
        FROM ({_SELECTED_GROUPS_SQL})
        JOIN sku_groups USING (group_id)
        JOIN ({_visit_targets_sql("last_date", "first_date")}) USING (customer_id)""",
    ),
    "offer_cross_sell": _TableFunction(
        f"{_SKU_PARAMETERS}, {_decimal_parameters('margin_share')}",
        f"customer_id bigint, sku_name string, {_DEPTH_COLUMN}",
        f"""SELECT customer_id, sku_name, {DISCOUNT_DEPTH}
        FROM ({_SELECTED_SKUS_SQL})
        JOIN store_prices USING (transaction_store_id, sku_id)
        JOIN product_grid USING (sku_id)
        WHERE {cross_sell.price_margin_covers_depth(_parameter_as_rational("margin_share"))}""",
    ),
    "target_check": _TableFunction(
        _SPEND_PARAMETERS,
        _SPEND_COLUMNS,
        f"""SELECT * FROM ({_SPEND_TARGETS_SQL})
        UNION ALL
        SELECT failure, failure FROM ({_VALIDATE_SPEND_ARGUMENTS_SQL})""",
    ),
    "target_visits": _TableFunction(
        _VISIT_PARAMETERS, _VISIT_COLUMNS, _visit_targets_sql("first_date", "last_date")
    ),
    "offer_group": _TableFunction(
        _decimal_parameters(*_GROUP_THRESHOLD_NAMES),
        f"customer_id bigint, group_id bigint, {_DEPTH_COLUMN}",
        _SELECTED_GROUPS_SQL,
    ),
    "cross_sell_sku": _TableFunction(
        _SKU_PARAMETERS,
        f"""customer_id bigint, sku_id bigint, group_id bigint, customer_primary_store bigint,
        unit_margin {MONEY_TOTAL}""",
        f"SELECT * EXCEPT (discount_steps) FROM ({_SELECTED_SKUS_SQL})",
    ),
    "group_margin_last_n": _TableFunction(
        "n int",
        _MARGIN_COLUMNS,
        f"""WITH counted AS (
            {_latest_n_sql("SELECT * FROM purchase_history", "customer_id, group_id", _VALIDATED_N_EXPR)}
            UNION ALL
            SELECT * FROM purchase_history WHERE n IS NULL
        )
        SELECT customer_id, group_id, {sum_costs(MARGIN)}
        FROM counted
        WHERE {IS_KNOWN_PAIR}
        GROUP BY customer_id, group_id""",
    ),
}
