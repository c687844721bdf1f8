"""Registry of built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from storeatlas.queries import (
    communes,
    dimension,
    duplicates,
    feeds,
    history,
    learned,
    market,
    monitoring,
    positions,
    quality,
    streams,
)

TOPICS = (
    feeds,
    communes,
    positions,
    duplicates,
    dimension,
    history,
    quality,
    monitoring,
    market,
    learned,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
