"""Wall-clock date and time parsing and arithmetic. Days are always 24 hours and the session time zone is ignored."""

from __future__ import annotations

from dataclasses import dataclass

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d"


@dataclass(frozen=True)
class WeekdayLag:
    """Lookback in days for each weekday, Monday through Sunday."""

    by_weekday: tuple[int, ...]

    @classmethod
    def fixed(cls, days: int) -> WeekdayLag:
        """Create a lag that is the same for every weekday."""
        return cls((days,) * 7)

    def plus(self, days: int) -> WeekdayLag:
        """Return a copy with ``days`` added to each weekday's lag."""
        return WeekdayLag(tuple(lag + days for lag in self.by_weekday))

    def days(self, date_expr: str) -> str:
        """Return the lag in days for a date or timestamp expression."""
        return f"array{self.by_weekday}[weekday({date_expr})]"


def _null_unless_matches(text: str, pattern: str) -> str:
    return rf"IF({text} RLIKE r'\A{pattern}\z', {text}, NULL)"


def parse_strict_date(text: str) -> str:
    """Parse ``yyyy-MM-dd``, returning null for any other format or an invalid date."""
    return f"try_cast({_null_unless_matches(text, _DATE)} AS date)"


def parse_strict_timestamp(text: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss``, returning null for any other format or an invalid timestamp."""
    pattern = rf"{_DATE} {_TIME}:[0-5]\d"
    return f"try_cast({_null_unless_matches(text, pattern)} AS timestamp_ntz)"


def parse_strict_time(text: str) -> str:
    """Return the string if it matches ``HH:mm`` exactly, otherwise null."""
    return _null_unless_matches(text, _TIME)


def minute_of_day(time_expr: str) -> str:
    """Convert a valid ``HH:mm`` string to minutes since midnight."""
    return (
        f"(int(substring({time_expr}, 1, 2)) * 60 + int(substring({time_expr}, 4, 2)))"
    )


def combine_date_time(date_expr: str, time_expr: str) -> str:
    """Combine a date and a valid ``HH:mm`` string into a timestamp; null if either is null."""
    return f"(CAST({date_expr} AS timestamp_ntz) + make_dt_interval(0, 0, {minute_of_day(time_expr)}))"


def seconds_between(start: str, end: str) -> str:
    """Return the fractional seconds from ``start`` to ``end``."""
    return f"double(CAST({end} - {start} AS decimal(18, 6)))"


def hours_between(start: str, end: str) -> str:
    """Return the fractional hours from ``start`` to ``end``."""
    return f"({seconds_between(start, end)} / {SECONDS_PER_HOUR})"


def days_between(start: str, end: str) -> str:
    """Return the fractional days from ``start`` to ``end``."""
    return f"({seconds_between(start, end)} / {SECONDS_PER_DAY})"
