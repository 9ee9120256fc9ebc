"""Baseline daily demand forecast per product group: level * weekday factor * seasonal factor."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Row

from tillmark.functions.columns import with_columns, project, aggregate_by
from tillmark.functions.times import truncate_to_day, timestamp_literal
from tillmark.operators.purchases import with_groups
from tillmark.session import stage
from tillmark.sources.tables import Tables

# Use whole weeks so that weekdays align and day-of-week effects cancel out.
LEVEL_DAYS = 56
YEAR_DAYS = 364

# Weight of the chain-wide prior relative to a group's own data, in receipt lines.
_PRIOR_LINES = 2_000

_WEEKDAYS = {
    f"day_{n}": f"ago <= {YEAR_DAYS} AND weekday(business_date) = {n}" for n in range(7)
}


def forecast_group_demand(tables: Tables, start: date, horizon_days: int) -> DataFrame:
    """Forecast daily receipt lines per group for ``horizon_days`` days from ``start``.

    The forecast uses only data before ``start``. The level comes from the last eight weeks. Given
    enough history, the seasonal factor compares the same period last year with the eight weeks
    before it. For small groups both are shrunk toward the chain-wide estimates, and all groups
    share the chain-wide weekday factors.
    """
    daily_counts = stage(_count_daily_lines(tables, start, horizon_days))
    history = with_columns(
        daily_counts, ago=f"datediff(DATE '{start}', business_date)"
    ).filter("ago > 0")
    windows = {
        "recent": f"ago <= {LEVEL_DAYS}",
        "last_year": f"ago <= {YEAR_DAYS}",
        "season": f"ago BETWEEN {YEAR_DAYS - horizon_days + 1} AND {YEAR_DAYS}",
        "before_season": f"ago BETWEEN {YEAR_DAYS + 1} AND {YEAR_DAYS + LEVEL_DAYS}",
    }
    total_exprs = _line_totals_by_window(windows | _WEEKDAYS)
    chain_stats = aggregate_by(
        history, [], **total_exprs, age="coalesce(max(ago), 1)"
    ).first()
    base_forecast = project(
        aggregate_by(history, ["group_id"], **_line_totals_by_window(windows)),
        "group_id",
        business_date=f"explode(sequence(DATE '{start}', date_add(DATE '{start}', {horizon_days - 1})))",
        per_day=f"{_baseline_level(chain_stats)} * {_seasonal_factor(chain_stats, horizon_days)}",
    )
    return project(
        base_forecast.join(daily_counts, ["group_id", "business_date"], "left"),
        "group_id",
        "business_date",
        actual_lines="coalesce(lines, 0)",
        predicted_lines=f"per_day * {_weekday_factor(chain_stats)}",
    )


def _baseline_level(chain_stats: Row) -> str:
    """Return SQL for a group's recent lines per day, shrunk toward the chain-wide trend."""
    expected_lines = (
        f"(last_year * {chain_stats.recent / max(chain_stats.last_year, 1)!r}D)"
    )
    group_trend = f"(recent + {_PRIOR_LINES}) / ({expected_lines} + {_PRIOR_LINES})"
    return f"{expected_lines} * {group_trend} / {min(chain_stats.age, LEVEL_DAYS)}"


def _seasonal_factor(chain_stats: Row, horizon_days: int) -> str:
    """Return SQL for a group's demand in the same period last year, relative to its level then."""
    if chain_stats.age < YEAR_DAYS + LEVEL_DAYS or not chain_stats.before_season:
        return "1D"
    window_ratio = horizon_days / LEVEL_DAYS
    prior = (
        _PRIOR_LINES * chain_stats.season / (chain_stats.before_season * window_ratio)
    )
    return (
        f"(season + {prior!r}D) / (before_season * {window_ratio!r}D + {_PRIOR_LINES})"
    )


def _weekday_factor(chain_stats: Row) -> str:
    """Return SQL for chain-wide demand on a date's weekday, relative to an average day."""
    factors = (
        f"{7 * (chain_stats[day] + 1) / (chain_stats.last_year + 7)!r}D"
        for day in _WEEKDAYS
    )
    return f"array({', '.join(factors)})[weekday(business_date)]"


def _count_daily_lines(tables: Tables, start: date, horizon_days: int) -> DataFrame:
    receipts = project(
        tables.receipts.filter(
            f"transaction_datetime < {timestamp_literal(start + timedelta(days=horizon_days))}"
        ),
        "transaction_id",
        business_date=truncate_to_day("transaction_datetime"),
    )
    lines = with_groups(tables.receipt_lines, tables.product_grid).filter(
        "group_id IS NOT NULL"
    )
    return aggregate_by(
        lines.join(receipts, "transaction_id"),
        ["group_id", "business_date"],
        lines="count(*)",
    )


def _line_totals_by_window(windows: dict[str, str]) -> dict[str, str]:
    return {
        name: f"coalesce(sum(IF({condition}, lines, 0)), 0)"
        for name, condition in windows.items()
    }
