"""Evaluate group offer reach for many threshold combinations in a single pass over the mart.

Replicating every row per combination would multiply the shuffle size. Instead, each row gets a
bitmask of the combinations it is eligible for, and is selected for those where the customer has no
eligible group with higher affinity. The bitmask is split across as many ``word`` rows as needed.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, fields

from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns, project, aggregate_by
from tillmark.functions.exact import safe_divide
from tillmark.operators.group_offers import (
    HIGHEST_AFFINITY_FIRST,
    eligibility_conditions,
)
from tillmark.operators.groups import AFFINITY
from tillmark.operators.purchases import PAIR_KEY, STEPS_PER_PERCENT
from tillmark.plans.ordered import WindowFrame
from tillmark.terms import GroupLimits

_WORD_BITS = 62


def parameter_sweep(
    groups: DataFrame, combinations: Sequence[GroupLimits]
) -> DataFrame:
    """Return customers reached, groups offered and mean discount depth for each combination."""
    threshold_columns = [field.name for field in fields(GroupLimits)]
    row_literals = (
        f"({', '.join(map(str, [index, *astuple(thresholds)]))})"
        for index, thresholds in enumerate(combinations)
    )
    grid = groups.sparkSession.sql(f"VALUES {', '.join(row_literals)}").toDF(
        "combination", *threshold_columns
    )
    reach = _aggregate_reach(
        _with_selection_bitmask(_with_eligibility_bitmask(groups, combinations))
    )
    return project(
        grid.join(reach, "combination", "left"),
        *threshold_columns,
        customers="coalesce(picks, 0)",
        groups_offered="coalesce(picked_groups, 0)",
        mean_depth=safe_divide("steps", f"{STEPS_PER_PERCENT} * picks"),
    )


def _with_eligibility_bitmask(
    groups: DataFrame, combinations: Sequence[GroupLimits]
) -> DataFrame:
    """Add the ``passed`` bitmask of eligible combinations, evaluating shared conditions once."""
    condition_columns: dict[str, str] = {}
    bit_exprs_by_word = defaultdict(list)
    for index, thresholds in enumerate(combinations):
        word, bit = divmod(index, _WORD_BITS)
        required_flags = [
            condition_columns.setdefault(condition, f"test_{len(condition_columns)}")
            for condition in eligibility_conditions(thresholds)
        ]
        bit_exprs_by_word[word].append(
            f"IF({' AND '.join(required_flags)}, {2**bit}L, 0L)"
        )
    discounted = groups.filter("discount_steps IS NOT NULL")
    flagged = with_columns(
        discounted,
        **{column: condition for condition, column in condition_columns.items()},
    )
    bitmasks = ", ".join(
        " + ".join(bit_exprs) for bit_exprs in bit_exprs_by_word.values()
    )
    return project(
        flagged,
        *PAIR_KEY,
        *AFFINITY,
        "discount_steps",
        f"posexplode(array({bitmasks})) AS (word, passed)",
    ).filter("passed != 0")


def _with_selection_bitmask(eligible: DataFrame) -> DataFrame:
    """Add the ``won`` bitmask of combinations where a row is the customer's top eligible group."""
    preceding_mask = f"""bit_or(passed) OVER (
        PARTITION BY customer_id, word ORDER BY {HIGHEST_AFFINITY_FIRST} {WindowFrame.PRECEDING.value})"""
    return with_columns(
        eligible, won=f"passed & ~coalesce({preceding_mask}, 0L)"
    ).filter("won != 0")


def _aggregate_reach(selected: DataFrame) -> DataFrame:
    """Compute totals per combination, pre-aggregating identical bitmasks before exploding them."""
    mask_totals = aggregate_by(
        selected,
        ["word", "won", "group_id"],
        picks="count(*)",
        steps="sum(discount_steps)",
    )
    exploded = with_columns(mask_totals, bit=f"explode(sequence(0, {_WORD_BITS - 1}))")
    return aggregate_by(
        with_columns(
            exploded.filter("getbit(won, bit) = 1"),
            combination=f"word * {_WORD_BITS} + bit",
        ),
        ["combination"],
        picks="sum(picks)",
        steps="sum(steps)",
        picked_groups="count(DISTINCT group_id)",
    )
