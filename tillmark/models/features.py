"""Point-in-time customer features at a cut-off, with labels from the period that follows.

Features use only receipts before their cut-off. Training at an earlier cut-off therefore causes no
data leakage, provided that its label window ends by the prediction cut-off.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns, aggregate_by
from tillmark.functions.exact import to_cents
from tillmark.functions.times import MICROS_PER_DAY, micros_between, timestamp_literal
from tillmark.operators.activity import filter_owned_cards, visits
from tillmark.operators.purchases import IS_KNOWN_PAIR, PAIR_KEY, matched_lines
from tillmark.plans.joins import skew_aware_join
from tillmark.session import stage
from tillmark.sources.tables import Tables

# Added to customer tenure so that a few days of history do not inflate the visit rate.
_SMOOTHING_DAYS = 30

_DAYS_SINCE_LAST = "min(IF(days_ago > 0, days_ago, NULL))"

AVERAGE_CHECK = "(greatest(spent_cents, 0) / (100 * visits))"

CUSTOMER_FEATURES = {
    "visits": "ln(visits)",
    "age": f"ln(age_days + {_SMOOTHING_DAYS})",
    "absence": "log1p(idle_days)",
    "long_absence": "sqrt(idle_days)",
    "visits_missed": f"log1p(idle_days * visits / (age_days - idle_days + {_SMOOTHING_DAYS}))",
    "last_month": "log1p(month_weight)",
    "last_season": "log1p(season_weight)",
}
PAIR_FEATURES = CUSTOMER_FEATURES | {
    "group_lines": "ln(group_lines)",
    "group_absence": "log1p(group_idle_days)",
    "bought_once": "group_lines = 1",
    "group_appeal": "ln(lines_per_buyer)",
}


def build_customer_histories(
    tables: Tables, cut_off: datetime, horizon: timedelta
) -> DataFrame:
    """Build the ``CUSTOMER_FEATURES`` inputs for each customer with a receipt before the cut-off.

    The labels ``later_visits`` and ``later_cents`` cover the ``horizon`` starting at the cut-off.
    """
    spend_cents = to_cents("transaction_summ")
    sum_terms = {
        "visits": "IF(days_ago > 0, 1, 0)",
        "spent_cents": f"IF(days_ago > 0, {spend_cents}, 0)",
        "month_weight": "IF(days_ago > 0, exp(-days_ago / 30), 0)",
        "season_weight": "IF(days_ago > 0, exp(-days_ago / 120), 0)",
        "later_visits": "IF(days_ago > 0, 0, 1)",
        "later_cents": f"IF(days_ago > 0, 0, {spend_cents})",
    }
    card_stats = aggregate_by(
        _receipts_relative_to_cut_off(tables.receipts, cut_off, horizon),
        ["customer_card_id"],
        **{name: f"coalesce(sum({term}), 0)" for name, term in sum_terms.items()},
        idle_days=_DAYS_SINCE_LAST,
        age_days="max(days_ago)",
    )
    return aggregate_by(
        visits(card_stats, filter_owned_cards(tables.cards)),
        ["customer_id"],
        **{name: f"sum({name})" for name in sum_terms},
        idle_days="min(idle_days)",
        age_days="max(age_days)",
    ).filter("visits > 0")


def build_pair_histories(
    tables: Tables, cut_off: datetime, horizon: timedelta
) -> DataFrame:
    """Build the ``PAIR_FEATURES`` inputs for each customer and group bought before the cut-off.

    The label ``bought_again`` covers the ``horizon`` starting at the cut-off.
    """
    lines = matched_lines(
        tables.replace(
            receipts=_receipts_relative_to_cut_off(tables.receipts, cut_off, horizon)
        )
    )
    pair_stats = aggregate_by(
        lines.filter(IS_KNOWN_PAIR),
        PAIR_KEY,
        group_lines="count_if(days_ago > 0)",
        group_idle_days=_DAYS_SINCE_LAST,
        bought_again="bool_or(days_ago <= 0)",
    )
    pair_stats = stage(pair_stats.filter("group_lines > 0"))
    group_stats = aggregate_by(
        pair_stats, ["group_id"], lines_per_buyer="avg(group_lines)"
    )
    customer_histories = build_customer_histories(tables, cut_off, horizon)
    return skew_aware_join(pair_stats, group_stats, ["group_id"]).join(
        customer_histories, "customer_id"
    )


def baseline_visits(horizon: timedelta) -> str:
    """Return SQL for the expected visits over ``horizon`` at a customer's historical visit rate."""
    return (
        f"(visits * {horizon / timedelta(days=1)!r}D / (age_days + {_SMOOTHING_DAYS}))"
    )


def _receipts_relative_to_cut_off(
    receipts: DataFrame, cut_off: datetime, horizon: timedelta
) -> DataFrame:
    """Keep receipts before the horizon ends and add ``days_ago``, positive before the cut-off."""
    return with_columns(
        receipts.filter(
            f"transaction_datetime < {timestamp_literal(cut_off + horizon)}"
        ),
        days_ago=f"{micros_between('transaction_datetime', timestamp_literal(cut_off))} / {MICROS_PER_DAY}",
    )
