"""Normalize raw feed rows to a common schema and deduplicate them by store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from storeatlas.functions.geo import has_whole_degree, in_mainland, has_coordinates
from storeatlas.functions.sql import literal_list, literal
from storeatlas.operators.skew import first_per_key
from storeatlas.rules import SOURCES

STORE_KEY = ("source_system", "magasin_id")

# Source priority: the most trusted feed has the lowest rank.
SOURCE_RANK = f"array_position(array({literal_list(SOURCES)}), source_system)"

IS_COMPLETE = f"(name IS NOT NULL AND {has_coordinates()})"

POSITION_FLAGS = (
    f"{in_mainland()} AS coords_dans_plage_france",
    f"{has_whole_degree()} AS coords_arrondies",
)


def stage(feeds: DataFrame, run_time: datetime) -> DataFrame:
    """Stage feed rows that have coordinates and add position quality flags, keeping duplicates."""
    return feeds.filter(has_coordinates()).selectExpr(
        "id AS magasin_id",
        "name AS nom_magasin",
        "latitude",
        "longitude",
        "source_system",
        f"{literal(run_time)} AS loaded_at",
        *POSITION_FLAGS,
    )


def latest_record_per_store(staged: DataFrame) -> DataFrame:
    """Return the most recently loaded row per store, with the store's row count in `copies`.

    Ties are broken by name and position, so the result does not depend on input order.
    """
    sort_exprs = [
        "-unix_micros(loaded_at)",
        "isnull(nom_magasin)",
        "nom_magasin",
        "latitude",
        "longitude",
    ]
    return first_per_key(staged, STORE_KEY, sort_exprs, "count(*) AS copies")


def filter_by_source(df: DataFrame, source: str) -> DataFrame:
    """Return the rows from the given source feed."""
    return df.filter(f"source_system = {literal(source)}")
