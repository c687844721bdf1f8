"""Date and time SQL expressions evaluated in UTC, regardless of the session time zone."""

from __future__ import annotations

from storeatlas.functions.numbers import floor_div

# Durations in microseconds.
HOUR = 3_600_000_000
DAY = 24 * HOUR


def period_number(timestamp: str, period_micros: int) -> str:
    """Return the index of the period containing `timestamp`, counted from the Unix epoch."""
    return floor_div(f"unix_micros({timestamp})", period_micros)


def period_start(period_index: str, period_micros: int) -> str:
    """Return the start timestamp of the period with the given index."""
    return f"timestamp_micros(({period_index}) * {period_micros}L)"


def just_before(timestamp: str) -> str:
    """Subtract one microsecond, converting an exclusive end timestamp to an inclusive one."""
    return f"timestamp_micros(unix_micros({timestamp}) - 1)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_number(timestamp, DAY)}))"


def elapsed_hours(start: str, end: str) -> str:
    """Return the time from `start` to `end` in fractional hours."""
    return f"((unix_micros({end}) - unix_micros({start})) / {HOUR}D)"


def boundaries_crossed(start: str, end: str, period_micros: int) -> str:
    """Count the period boundaries in (`start`, `end`]: 10:59 to 11:01 crosses one hour boundary."""
    return (
        f"({period_number(end, period_micros)} - {period_number(start, period_micros)})"
    )
