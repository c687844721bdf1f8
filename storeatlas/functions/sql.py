"""SQL literals and general-purpose expression helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

LiteralValue = str | bool | int | float | date | datetime


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to Columns for methods that need them, such as `agg`."""
    return [F.expr(expression) for expression in expressions]


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def literal(value: LiteralValue) -> str:
    """Format a Python value as a SQL literal of the matching type; floats become doubles."""
    match value:
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case bool() | int():
            return str(value).lower()
        case float():
            return f"{value}D"
        case datetime():
            return f"TIMESTAMP '{as_utc(value).isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
    raise TypeError(f"no SQL literal for {value!r}")


def literal_list(values: Iterable[LiteralValue]) -> str:
    """Format values as comma-separated SQL literals for `IN (...)` and `array(...)`."""
    return ", ".join(map(literal, values))


def struct(fields: Iterable[str]) -> str:
    """Build a struct expression. Structs sort field by field, so `min` can select a whole row."""
    return f"struct({', '.join(fields)})"


def bucketize(value: str, thresholds: Mapping[str, float], default: str) -> str:
    """Return the first label whose threshold `value` strictly exceeds, or `default`."""
    cases = (
        f"WHEN {value} > {literal(bound)} THEN {literal(label)}"
        for label, bound in thresholds.items()
    )
    return f"CASE {' '.join(cases)} ELSE {literal(default)} END"


def explode_non_null(value: str) -> str:
    """Build a SQL generator that yields `value`, dropping the row if it is null.

    A filter would be pushed below the projection and evaluate an expensive expression twice.
    """
    return f"explode(array_compact(array({value})))"
