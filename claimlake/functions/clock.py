"""UTC timestamp and date conversions, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def date_literal(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


def timestamp_literal(instant: datetime) -> str:
    """Format a datetime as a SQL literal. Naive datetimes are treated as UTC."""
    tz_aware = instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)
    return f"TIMESTAMP '{tz_aware.isoformat()}'"


def utc_date(instant: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({instant}) / 86400) AS int))"


def utc_month(instant: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_date(instant)}, 'month')"


def utc_midnight(day: str) -> str:
    """Convert a date to a timestamp at midnight UTC."""
    return f"timestamp_seconds(unix_date({day}) * 86400L)"


def time_bucket(instant: str, hours: int) -> str:
    """Return a timestamp's bucket index, using fixed-width buckets of `hours` hours."""
    return f"floor(unix_seconds({instant}) / {hours * 3600})"


def hours_between(start: str, end: str) -> str:
    """Return the elapsed time in fractional hours; negative if `end` precedes `start`."""
    return f"((unix_micros({end}) - unix_micros({start})) / 3600000000D)"


def month_number(day: str) -> str:
    """Return an index that increases by one with each calendar month."""
    return f"(year({day}) * 12 + month({day}))"
