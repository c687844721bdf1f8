"""Deterministic surrogate keys for merged stores and dimension versions."""

from __future__ import annotations

from datetime import datetime

from storeatlas.functions.geo import Position
from storeatlas.functions.numbers import millionths
from storeatlas.functions.sql import as_utc, literal

NULL_PLACEHOLDER = "_null_"


def surrogate_key(*parts: str) -> str:
    """Return the MD5 of the parts joined by '-'. Nulls and empty strings hash differently."""
    string_parts = (
        f"coalesce(string({part}), {literal(NULL_PLACEHOLDER)})" for part in parts
    )
    return f"md5(concat_ws('-', {', '.join(string_parts)}))"


def golden_key(name: str, position: Position) -> str:
    """Return a golden record's key, using integer microdegrees for consistency across tools."""
    return surrogate_key(name, *map(millionths, position))


def version_key(run_time: datetime) -> str:
    """Return the surrogate key of a store version created at `run_time`."""
    timestamp = as_utc(run_time).replace(tzinfo=None).isoformat(sep=" ")
    return surrogate_key("magasin_id", "source_system", literal(timestamp))


def id_list(source: str) -> str:
    """Aggregate one feed's store ids into a lexicographically sorted, comma-separated string."""
    source_id = f"if(source_system = {literal(source)}, string(magasin_id), NULL)"
    return f"array_join(sort_array(collect_list({source_id})), ',')"
