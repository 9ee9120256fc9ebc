"""Exact arithmetic for ranking and threshold comparisons.

Metrics are ratios of integers: cents, microseconds and counts. They are reported as doubles,
but ranked, rounded and compared as ratios, so no result depends on floating-point error.
"""

from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

from tillmark.schemas import COST_TOTAL, MONEY_TOTAL

# Costs have a decimal scale of 11; money amounts have a scale of 2.
COST_UNITS_PER_CENT = 10**9


class Rational(NamedTuple):
    """A ratio of two integer SQL expressions with a positive denominator."""

    numerator: str
    denominator: str


Number = int | float | Decimal | Fraction | Rational


def to_rational(number: Number) -> Rational:
    """Convert a number to a ``Rational`` via its string form, so ``0.9`` is exactly 9/10."""
    if isinstance(number, Rational):
        return number
    fraction = Fraction(str(number))
    return Rational(str(fraction.numerator), str(fraction.denominator))


def to_cents(amount: str) -> str:
    """Convert an amount to bigint cents, which Spark sums faster than high-precision decimals."""
    return f"CAST(({amount}) * 100 AS bigint)"


def cents_to_money(cents: str) -> str:
    """Convert integer cents to a ``MONEY_TOTAL`` decimal."""
    return f"CAST(CAST({cents} AS decimal(18,0)) * 0.01 AS {MONEY_TOTAL})"


def to_cost_units(cost: str) -> str:
    """Scale a cost or margin to an integer number of cost units (10^-11 each)."""
    return f"CAST(({cost}) * {100 * COST_UNITS_PER_CENT} AS decimal(38,0))"


def sum_money(amount: str) -> str:
    """Sum the non-null amounts, returning 0 if there are none."""
    return f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TOTAL})"


def sum_costs(cost: str) -> str:
    """Sum the non-null costs without rounding, returning null if there are none."""
    return f"CAST(sum({cost}) AS {COST_TOTAL})"


def exact_product(*factors: str | int) -> str:
    """Multiply integers with 38 digits of precision."""
    return (
        "(" + " * ".join(f"CAST({factor} AS decimal(38,0))" for factor in factors) + ")"
    )


def safe_divide(numerator: str, denominator: str | int) -> str:
    """Divide as doubles, returning null for a zero denominator and normalizing -0.0 to 0.0."""
    return (
        f"(try_divide(CAST({numerator} AS double), CAST({denominator} AS double)) + 0D)"
    )


def ratio_sort_key(numerator: str, denominator: str) -> str:
    """Build a sort key for a ratio of two bigints. The key is null for a zero denominator.

    The key has 19 decimal places, so equal ratios get equal keys, and different ratios get
    different keys as long as the product of their denominators is below 10^19.
    """
    return f"try_divide(CAST({numerator} AS decimal(19,0)), CAST({denominator} AS decimal(19,0)))"


def compare_ratio(
    numerator: str, denominator: str, operator: str, threshold: Number
) -> str:
    """Compare a ratio of integers with a threshold, returning null for a zero denominator."""
    bound = to_rational(threshold)
    difference = f"{exact_product(numerator, bound.denominator)} - {exact_product(denominator, bound.numerator)}"
    sign = f"CASE WHEN {denominator} > 0 THEN 1 WHEN {denominator} < 0 THEN -1 END"
    return f"(({difference}) * {sign} {operator} 0)"


def rounded_quotient(numerator: str, denominator: str) -> str:
    """Divide integers, rounding half away from zero.

    The result is a bigint, or null if the denominator is not positive or the result overflows.
    """
    dividend = f"({exact_product(2, f'abs({numerator})')} + {denominator})"
    divisor = exact_product(2, denominator)
    magnitude = f"try_cast(({dividend} - {dividend} % {divisor}) / {divisor} AS bigint)"
    return (
        f"CASE WHEN {denominator} > 0 THEN IF({numerator} < 0, -1, 1) * {magnitude} END"
    )
