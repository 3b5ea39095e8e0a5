"""Timestamp and date helpers. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC."""
    return timestamp_micros(lit(epoch_micros(dt)))


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The date range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def parse(cls, text: str) -> DateRange:
        """Read a range that is written like ``2018-01-01..2019-12-31``."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    def covers(self, timestamp_col: str) -> Column:
        """Build a range filter on the untransformed column to allow predicate pushdown."""
        start = datetime.combine(self.first, datetime.min.time())
        end = datetime.combine(self.last + timedelta(days=1), datetime.min.time())
        return (col(timestamp_col) >= timestamp_literal(start)) & (
            col(timestamp_col) < timestamp_literal(end)
        )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with 'Z' or an offset, returning null for any other input."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of elapsed 24-hour periods, truncated toward zero."""
    return call_function(
        "div", unix_micros(end) - unix_micros(start), lit(MICROS_PER_DAY)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = call_function(
        "div", _floor_micros(timestamp, MICROS_PER_DAY), lit(MICROS_PER_DAY)
    )
    return date_from_unix_date(epoch_days.cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(timestamp, MICROS_PER_HOUR))


def newest_first(timestamp: Column | str) -> Column:
    """Return an ascending sort key that orders nulls first, then timestamps from newest to oldest."""
    return -unix_micros(timestamp)


def _floor_micros(timestamp: Column | str, period_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(period_micros))
