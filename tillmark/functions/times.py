"""Wall-clock time arithmetic, independent of the session time zone and daylight saving time."""

from datetime import date, datetime, time, timedelta

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

_EPOCH = datetime(1970, 1, 1)


def to_datetime(value: date | datetime) -> datetime:
    """Convert a date to a datetime at midnight. Datetimes are returned unchanged."""
    return value if isinstance(value, datetime) else datetime.combine(value, time())


def timestamp_literal(value: date | datetime | None) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal, or a typed null for ``None``."""
    if value is None:
        return "CAST(NULL AS timestamp_ntz)"
    return f"TIMESTAMP_NTZ '{to_datetime(value).isoformat(sep=' ')}'"


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def interval_literal(duration: timedelta) -> str:
    """Build a SQL interval literal."""
    return f"INTERVAL {duration_micros(duration)} MICROSECONDS"


def micros_between(start: str, end: str) -> str:
    """Compute the number of microseconds from ``start`` to ``end``.

    Uses subtraction because ``timestampdiff`` converts both values through the session time zone,
    which shifts timestamps in a daylight-saving gap by an hour.
    """
    return (
        f"CAST(CAST({end} - {start} AS decimal(18,6)) * {MICROS_PER_SECOND} AS bigint)"
    )


def to_epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(_EPOCH), timestamp)


def in_time_range(timestamp: str, start: date | datetime, end: date | datetime) -> str:
    """Check whether a timestamp is in the half-open interval ``[start, end)``."""
    return f"({timestamp} >= {timestamp_literal(start)} AND {timestamp} < {timestamp_literal(end)})"


def truncate_to_day(timestamp: str) -> str:
    """Truncate a timestamp to its calendar date."""
    return f"CAST({timestamp} AS date)"


def truncate_to_month(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc({truncate_to_day(timestamp)}, 'month')"
