"""Parameters for the marts and offers, validated on construction.

Shares and discount depths are percentages. Numbers are interpreted exactly as printed, rather than
as binary floating-point approximations.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from tillmark.functions.exact import Number, to_rational

BY_PERIOD = 1
BY_LATEST_RECEIPTS = 2


def _require_numbers(params: object, *field_names: str) -> None:
    for name in field_names:
        try:
            to_rational(getattr(params, name))
        except ValueError:
            raise ValueError(
                f"{name} must be a number, not {getattr(params, name)!r}"
            ) from None


def _require_type(params: object, expected_type: type, *field_names: str) -> None:
    for name in field_names:
        if not isinstance(value := getattr(params, name), expected_type):
            raise ValueError(
                f"{name} must be of type {expected_type.__name__}, not {value!r}"
            )


@dataclass(frozen=True)
class MarginWindow:
    """Lookback window of purchases used to compute a group's margin.

    ``method`` is ``"all"``, ``"last_days"`` (``size`` days before the analysis date) or
    ``"last_n"`` (the latest ``size`` purchases, or all of them if ``size`` is None).
    """

    method: str = "all"
    size: int | None = None

    def __post_init__(self) -> None:
        if self.method not in ("all", "last_days", "last_n"):
            raise ValueError(f"Unknown margin method {self.method!r}")
        if self.method == "last_days" and self.size is None:
            raise ValueError("The margin method 'last_days' needs a number of days")
        if self.method == "last_n" and self.size is not None and self.size < 0:
            raise ValueError("The number of purchases must not be negative")

    def first_day(self, analysis_time: datetime | None) -> date | None:
        """Return the date a ``last_days`` window starts (at midnight).

        Returns None if there is no analysis time.
        """
        return analysis_time and analysis_time.date() - timedelta(days=self.size)


@dataclass(frozen=True)
class SpendTarget:
    """Parameters for a spend target: ``k`` times the average receipt amount.

    Method 1 averages the receipts from ``first`` to ``last``; method 2 averages the latest ``n``.
    """

    method: int
    k: Number
    first: date | None = None
    last: date | None = None
    n: int | None = None

    def __post_init__(self) -> None:
        _require_numbers(self, "k")
        if self.method == BY_PERIOD:
            if self.first is None or self.last is None or self.first > self.last:
                raise ValueError(
                    f"Incorrect date interval: {self.first} to {self.last}"
                )
        elif self.method == BY_LATEST_RECEIPTS:
            if not isinstance(self.n, int) or self.n <= 0:
                raise ValueError(f"Incorrect transaction count: {self.n}")
        else:
            raise ValueError(f"Incorrect method: {self.method}")


@dataclass(frozen=True)
class VisitTarget:
    """Parameters for a visit target: expected visits from ``first`` to ``last``, plus ``add``."""

    first: datetime
    last: datetime
    add: int

    def __post_init__(self) -> None:
        _require_type(self, date, "first", "last")
        _require_type(self, int, "add")


@dataclass(frozen=True)
class GroupLimits:
    """Thresholds a product group must meet to be eligible for a discount offer."""

    max_churn: Number
    max_discount_share: Number
    margin_share: Number

    def __post_init__(self) -> None:
        _require_numbers(self, "max_churn", "max_discount_share", "margin_share")


@dataclass(frozen=True)
class CrossSellLimits:
    """Thresholds a product and its group must meet to be eligible for a cross-sell offer."""

    n_groups: int
    max_churn: Number
    max_stability: Number
    max_sku_share: Number
    margin_share: Number

    def __post_init__(self) -> None:
        _require_numbers(
            self, "max_churn", "max_stability", "max_sku_share", "margin_share"
        )
        _require_type(self, int, "n_groups")
        if self.n_groups < 0:
            raise ValueError("The number of groups must not be negative")


@dataclass(frozen=True)
class Campaign:
    """Parameters for all three offers."""

    spend: SpendTarget
    visits: VisitTarget
    group: GroupLimits
    cross_sell: CrossSellLimits
