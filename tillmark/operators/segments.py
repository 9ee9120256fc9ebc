"""Customer segmentation: three tiers each of spend, visit frequency and churn, 27 segments in all.

Spend and frequency tiers depend on a customer's rank across the whole chain. All cards without an
owner are ranked together as a single customer, which is excluded from the profile.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns, project, aggregate_by
from tillmark.functions.exact import (
    exact_product,
    safe_divide,
    compare_ratio,
    ratio_sort_key,
)
from tillmark.functions.times import MICROS_PER_DAY, micros_between, timestamp_literal
from tillmark.operators.activity import (
    AVERAGE_CHECK,
    DAYS_PER_VISIT,
    RECEIPT_TOTALS,
    VISIT_SPAN,
    aggregate_activity,
)
from tillmark.operators.stores import summarise_visits
from tillmark.plans.joins import skew_aware_join
from tillmark.plans.ordered import WindowFrame, RunningAggregate, in_order
from tillmark.session import stage
from tillmark.sources.tables import Tables


@dataclass(frozen=True)
class SegmentDimension:
    """A measure that splits customers into three tiers by cumulative distribution.

    A customer's tier depends on the percentage of customers whose measure is at most their own.
    Nulls rank highest.
    """

    column: str
    measure: str
    rank_key: str
    labels: tuple[str, str, str]
    bottom_up_to: int
    top_from: int

    @property
    def label_column(self) -> str:
        """Name of the tier label column."""
        return f"{self.column}_segment"

    def label(self, is_top: str, is_above_bottom: str) -> str:
        """Build a CASE expression that selects the tier label from two SQL conditions."""
        bottom, middle, top = self.labels
        return (
            f"CASE WHEN {is_top} THEN '{top}' WHEN {is_above_bottom} THEN '{middle}'"
            f" ELSE '{bottom}' END"
        )

    def label_by_limits(
        self, value: str, middle_threshold: str, top_threshold: str
    ) -> str:
        """Build the tier label expression from the lower bounds of the middle and top tiers."""
        is_top = f"{value} IS NULL OR {value} >= {top_threshold}"
        return self.label(is_top, f"{value} >= {middle_threshold}")

    @property
    def share_is_top(self) -> str:
        """SQL condition: the cumulative share ``at_most / ranked`` reaches the top tier."""
        return f"100 * at_most >= {self.top_from} * ranked"

    @property
    def share_is_above_bottom(self) -> str:
        """SQL condition: the cumulative share ``at_most / ranked`` exceeds the bottom tier."""
        return f"100 * at_most > {self.bottom_up_to} * ranked"


# The loyalty programme's tier thresholds, and each tier's offset from the base segment number 1.
SPEND = SegmentDimension(
    column="customer_average_check",
    measure=AVERAGE_CHECK,
    rank_key=ratio_sort_key("total_cents", "summed_receipts"),
    labels=("Low", "Medium", "High"),
    bottom_up_to=67,
    top_from=90,
)
FREQUENCY = SegmentDimension(
    column="customer_frequency",
    measure=DAYS_PER_VISIT,
    rank_key=ratio_sort_key(VISIT_SPAN, "receipt_count"),
    labels=("Often", "Occasionally", "Rarely"),
    bottom_up_to=10,
    top_from=67,
)
LOW_CHURN_MAX = 2
MEDIUM_CHURN_MAX = 5
SEGMENT_POINTS = {
    "customer_average_check_segment": {"Low": 0, "Medium": 9, "High": 18},
    "customer_frequency_segment": {"Rarely": 0, "Occasionally": 3, "Often": 6},
    "customer_churn_rate_segment": {"Low": 0, "Medium": 1, "High": 2},
}
SEGMENT_COUNT = 27

SEGMENT_DIMENSIONS = (SPEND, FREQUENCY)
CHURN_COLUMNS = (
    "customer_inactive_period",
    "customer_churn_rate",
    "customer_churn_rate_segment",
)
SEGMENT_COLUMNS = (
    "customer_id",
    *(name for dim in SEGMENT_DIMENSIONS for name in (dim.column, dim.label_column)),
    *CHURN_COLUMNS,
    "customer_segment",
)
PROFILE_COLUMNS = (*SEGMENT_COLUMNS, "customer_primary_store")


def rank_customers(totals: DataFrame, dim: SegmentDimension) -> DataFrame:
    """Return each customer's measure, cumulative share and tier for one dimension."""
    measure = {dim.column: dim.measure}
    values = stage(project(totals, "customer_id", **measure, rank_key=dim.rank_key))
    return project(
        skew_aware_join(
            values, _cumulative_counts(values, []), ["rank_key"], match_nulls=True
        ),
        "customer_id",
        dim.column,
        cumulative_share="at_most / ranked",
        **{dim.label_column: dim.label(dim.share_is_top, dim.share_is_above_bottom)},
    )


def with_churn(totals: DataFrame, as_of: str) -> DataFrame:
    """Add days since the last visit, their ratio to average days per visit, and the churn tier."""
    with_durations = with_columns(
        totals, idle=micros_between("last_visit", as_of), span=VISIT_SPAN
    )
    churn_numerator = exact_product("idle", "receipt_count")
    return with_columns(
        with_durations,
        customer_inactive_period=safe_divide("idle", MICROS_PER_DAY),
        customer_churn_rate=safe_divide(churn_numerator, "span"),
        customer_churn_rate_segment=f"""CASE
            WHEN {compare_ratio(churn_numerator, "span", "<=", LOW_CHURN_MAX)} THEN 'Low'
            WHEN {compare_ratio(churn_numerator, "span", "<=", MEDIUM_CHURN_MAX)} THEN 'Medium'
            WHEN idle IS NOT NULL AND span > 0 THEN 'High'
        END""",
    ).drop("idle", "span")


def with_segments(totals: DataFrame, as_of: str, population: str = "0") -> DataFrame:
    """Add all measures, the three tier labels and the segment number to customer receipt totals.

    ``as_of`` is a SQL timestamp expression. Customers are ranked within each ``population``, a
    low-cardinality SQL integer expression such as a monthly snapshot index.
    """
    rank_keys = {f"{dim.column}_key": dim.rank_key for dim in SEGMENT_DIMENSIONS}
    keyed_totals = stage(with_columns(totals, population=population, **rank_keys))
    thresholds = _class_thresholds(keyed_totals)
    columns = {}
    for dim in SEGMENT_DIMENSIONS:
        columns[dim.column] = dim.measure
        columns[dim.label_column] = dim.label_by_limits(
            f"{dim.column}_key", *thresholds[dim]
        )
    point_exprs = [
        _case_expr(column, points) for column, points in SEGMENT_POINTS.items()
    ]
    labelled = with_churn(with_columns(keyed_totals, **columns), as_of)
    return with_columns(labelled, customer_segment=" + ".join(["1", *point_exprs]))


def customer_segments(tables: Tables) -> DataFrame:
    """Build the customer mart without the primary store, avoiding a second scan of receipts."""
    segmented = with_segments(
        aggregate_activity(tables.receipts, tables.cards),
        timestamp_literal(tables.analysis_time),
    )
    return segmented.filter("customer_id IS NOT NULL").select(
        *SEGMENT_COLUMNS, *RECEIPT_TOTALS
    )


def profile_from_summary(summary: DataFrame, as_of: datetime | None) -> DataFrame:
    """Build the customer mart from a ``visit_summary`` that includes cards without an owner."""
    segmented = with_segments(summary, timestamp_literal(as_of)).filter(
        "customer_id IS NOT NULL"
    )
    return segmented.select(*PROFILE_COLUMNS, *RECEIPT_TOTALS)


def customer_profile(tables: Tables) -> DataFrame:
    """Build the customer mart, with one row per customer who has a receipt.

    ``PROFILE_COLUMNS`` are followed by the exact receipt totals used to compute visit targets.
    """
    summary = summarise_visits(tables.receipts, tables.cards)
    return profile_from_summary(summary, tables.analysis_time)


def profile_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return customers in ``new`` that were ``'added'`` or whose segment or store ``'changed'``."""
    tracked = {"segment": "customer_segment", "store": "customer_primary_store"}
    current = project(
        new, "customer_id", **{f"new_{name}": col for name, col in tracked.items()}
    )
    previous = project(
        old,
        "customer_id",
        known="true",
        **{f"old_{name}": col for name, col in tracked.items()},
    )
    has_changed = (
        "known IS NULL OR NOT (old_segment <=> new_segment AND old_store <=> new_store)"
    )
    return project(
        current.join(previous, "customer_id", "left").filter(has_changed),
        "customer_id",
        "IF(known, 'changed', 'added') AS change_kind",
        *("old_segment", "new_segment", "old_store", "new_store"),
    )


def approximate_segments(totals: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Assign spend and frequency tiers using approximate quantiles instead of a sort."""
    measures = {dim.column: dim.measure for dim in SEGMENT_DIMENSIONS}
    customer_measures = stage(project(totals, "customer_id", **measures))
    quantile_exprs = {dim.column: f"""percentile_approx(
            coalesce({dim.column}, double('inf')),
            array({dim.bottom_up_to / 100}, {dim.top_from / 100}),
            {round(1 / rank_error)})""" for dim in SEGMENT_DIMENSIONS}
    quantiles = aggregate_by(customer_measures, [], **quantile_exprs).first()
    labels = {}
    for dim in SEGMENT_DIMENSIONS:
        thresholds = [
            f"double('{value}')" for value in quantiles[dim.column] or ["inf", "inf"]
        ]
        labels[dim.label_column] = dim.label_by_limits(dim.column, *thresholds)
    return with_columns(customer_measures, **labels).filter("customer_id IS NOT NULL")


def _cumulative_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the cumulative and total row counts per distinct ``rank_key`` in each ``by`` group.

    Ties are pre-aggregated because all customers with a single receipt have the same frequency.
    """
    key_counts = aggregate_by(df, [*by, "rank_key"], holders="count(*)")
    key_counts = with_columns(key_counts, is_null="rank_key IS NULL")
    cumulative = in_order(key_counts, by, ["is_null", "rank_key"]).running(
        at_most=RunningAggregate("sum", "holders", by, WindowFrame.THROUGH),
        ranked=RunningAggregate("sum", "holders", by, WindowFrame.ALL),
    )
    return cumulative.rows()


def _class_thresholds(
    keyed_totals: DataFrame,
) -> dict[SegmentDimension, tuple[str, str]]:
    """Return SQL for the minimum middle- and top-tier rank keys per dimension and population."""
    stack_args = ", ".join(
        f"{i}, {dim.column}_key" for i, dim in enumerate(SEGMENT_DIMENSIONS)
    )
    unpivoted = project(
        keyed_totals,
        "population",
        f"stack({len(SEGMENT_DIMENSIONS)}, {stack_args}) AS (scale, rank_key)",
    )
    is_above_bottom = _case_expr(
        "scale",
        {i: dim.share_is_above_bottom for i, dim in enumerate(SEGMENT_DIMENSIONS)},
    )
    is_top = _case_expr(
        "scale", {i: dim.share_is_top for i, dim in enumerate(SEGMENT_DIMENSIONS)}
    )
    thresholds = aggregate_by(
        _cumulative_counts(unpivoted, ["population", "scale"]),
        ["population", "scale"],
        middle=f"min(IF({is_above_bottom}, rank_key, NULL))",
        top=f"min(IF({is_top}, rank_key, NULL))",
    ).collect()

    def threshold_expr(dim_index: int, tier: str) -> str:
        literals = {
            row.population: _decimal_literal(row[tier])
            for row in thresholds
            if row.scale == dim_index
        }
        return _case_expr("population", literals)

    return {
        dim: (threshold_expr(i, "middle"), threshold_expr(i, "top"))
        for i, dim in enumerate(SEGMENT_DIMENSIONS)
    }


def _decimal_literal(value: Decimal | None) -> str:
    return "NULL" if value is None else f"{value:f}BD"


def _case_expr(column: str, results: Mapping) -> str:
    branches = " ".join(
        f"WHEN {value!r} THEN {result}" for value, result in results.items()
    )
    return f"CASE {column} {branches} END" if results else "NULL"
