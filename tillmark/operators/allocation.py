"""Allocation of group offers under a per-group coupon limit.

The rule is defined greedily: visit all candidates by descending affinity, and grant one whenever
its customer has no offer and its group has a coupon left. Customers and groups thus rank candidates
in the same order, so the result is the unique stable matching, which deferred acceptance finds in
parallel: each customer proposes their best eligible candidate, each oversubscribed group sets a
cutoff at the rank of its last coupon, and rejected customers propose again. Every iteration
finalizes at least one more group, and at most ``100 / coupon_percent`` groups can reach capacity.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns, project, aggregate_by
from tillmark.functions.exact import Number, ratio_sort_key
from tillmark.operators.groups import AFFINITY
from tillmark.plans.ordered import (
    SLICE_COLUMN,
    WindowFrame,
    OrderedRows,
    RunningAggregate,
    in_order,
)
from tillmark.session import shuffle_width, stage

_GROUP_KEY = ["group_id"]


def allocate_coupons(candidates: DataFrame, coupon_percent: Number) -> DataFrame:
    """Allocate offers, capping each group at a percentage of the customers in ``candidates``."""
    share = Fraction(str(coupon_percent)) / 100
    if share <= 0:
        raise ValueError("The coupon percentage must be positive")
    preferences = stage(_build_preference_lists(candidates))
    num_customers, num_candidates = preferences.selectExpr(
        "count(*)", "coalesce(sum(size(wishes)), 0)"
    ).first()
    capacity = math.ceil(num_customers * share)
    slice_size = num_candidates // (2 * shuffle_width(preferences.sparkSession)) + 1
    cutoffs: dict[int, int] = {}
    while new_cutoffs := _oversubscribed_cutoffs(
        _first_eligible_choices(preferences, cutoffs), capacity, slice_size
    ):
        cutoffs |= new_cutoffs
    return _first_eligible_choices(preferences, cutoffs).drop("place")


def _build_preference_lists(candidates: DataFrame) -> DataFrame:
    """Collect each customer's candidates (at most one per group), sorted by global rank."""
    keyed = project(
        candidates,
        *("customer_id", "group_id", "offer_discount_depth"),
        negated_affinity=f"-{ratio_sort_key(*AFFINITY)}",
    )
    ranked = in_order(
        keyed, [], ["negated_affinity", "customer_id", "group_id"]
    ).running(place=RunningAggregate("sum", "1", [], WindowFrame.THROUGH))
    return aggregate_by(
        ranked.rows(),
        ["customer_id"],
        wishes="sort_array(collect_list(struct(place, group_id, offer_discount_depth)))",
    )


def _first_eligible_choices(
    preferences: DataFrame, cutoffs: dict[int, int]
) -> DataFrame:
    """Return each customer's first preference whose rank is within its group's cutoff."""
    when_clauses = " ".join(
        f"WHEN {group_id} THEN wish.place <= {cutoff}"
        for group_id, cutoff in cutoffs.items()
    )
    is_eligible = (
        f"CASE wish.group_id {when_clauses} ELSE true END" if when_clauses else "true"
    )
    choices = with_columns(
        preferences,
        choice_rank=f"int(array_position(transform(wishes, wish -> {is_eligible}), true))",
    )
    return project(
        with_columns(
            choices.filter("choice_rank > 0"), wish="element_at(wishes, choice_rank)"
        ),
        *(
            "customer_id",
            "wish.group_id",
            "wish.offer_discount_depth",
            "choice_rank",
            "wish.place",
        ),
    )


def _oversubscribed_cutoffs(
    proposals: DataFrame, capacity: int, slice_size: int
) -> dict[int, int]:
    """Map each oversubscribed group to the global rank of its last accepted proposal."""
    sliced = project(
        proposals, "group_id", "place", **{SLICE_COLUMN: f"int(place DIV {slice_size})"}
    )
    ranked = OrderedRows(["place"], sliced=sliced).running(
        position=RunningAggregate("sum", "1", _GROUP_KEY, WindowFrame.THROUGH),
        length=RunningAggregate("sum", "1", _GROUP_KEY, WindowFrame.ALL),
    )
    last_accepted = ranked.rows().filter(
        f"position = {capacity} AND length > {capacity}"
    )
    return dict(last_accepted.select("group_id", "place").collect())
