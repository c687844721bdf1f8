"""Trace store lineage back to feed records and report stores dropped by the pipeline."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from storeatlas.functions.geo import has_coordinates
from storeatlas.functions.sql import exprs, literal_list
from storeatlas.operators.skew import lookup
from storeatlas.stores.staging import STORE_KEY

VERSION_KEY = ("magasin_key", "valid_from")
FEED_RECORD_COLUMNS = (
    "feed",
    "feed_id",
    "feed_name",
    "feed_latitude",
    "feed_longitude",
)

# Drop reasons, indexed by the number of pipeline steps the store passed.
DROP_REASONS = (
    "no_coordinates",
    "no_commune_candidate",
    "no_commune_nearby",
    "id_clash",
    "no_name_match",
)


def feed_records(members: DataFrame, stores: DataFrame, *columns: str) -> DataFrame:
    """Inner join `members` to deduplicated or enriched `stores`, adding the stores' `columns`."""
    return lookup(members, stores.select(*STORE_KEY, *columns), STORE_KEY, "inner")


def trace(members: DataFrame, stores: DataFrame) -> DataFrame:
    """Join each deduplicated store to the name and declared position of its feed records."""
    source_records = stores.selectExpr(
        "source_system AS feed",
        "magasin_id AS feed_id",
        "nom_magasin AS feed_name",
        "latitude AS feed_latitude",
        "longitude AS feed_longitude",
    )
    return lookup(members, source_records, ["feed", "feed_id"])


def version_origins(new_versions: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return the source feed records of a run's new versions, using that run's `trace` output."""
    return feed_records(lineage, new_versions, *VERSION_KEY).select(
        *VERSION_KEY, *FEED_RECORD_COLUMNS
    )


def trace_versions(dimension: DataFrame, origins: DataFrame) -> DataFrame:
    """Join the current state of each version to the feed records it was created from."""
    columns = (
        "magasin_key",
        "magasin_id",
        "source_system",
        "nom_magasin",
        "valid_from",
        "is_current",
    )
    return lookup(origins, dimension.select(*columns), VERSION_KEY, "inner").select(
        *columns, *FEED_RECORD_COLUMNS
    )


def dropped_stores(
    feeds: DataFrame,
    matched: DataFrame,
    validated: DataFrame,
    members: DataFrame,
    enriched: DataFrame,
) -> DataFrame:
    """Return the feed stores dropped by the pipeline, each with its drop reason."""
    step_outputs = (
        matched.selectExpr(*STORE_KEY),
        validated.selectExpr(*STORE_KEY),
        members.select("feed", "feed_id"),
        feed_records(members, enriched).select("feed", "feed_id"),
    )
    store_steps = reduce(
        DataFrame.union,
        (
            stores.selectExpr("*", str(step))
            for step, stores in enumerate(step_outputs, start=2)
        ),
        feeds.selectExpr(
            "source_system", "id AS magasin_id", f"int({has_coordinates()}) AS steps"
        ),
    )
    return (
        store_steps.groupBy(*STORE_KEY)
        .agg(*exprs(f"get(array({literal_list(DROP_REASONS)}), max(steps)) AS reason"))
        .filter("reason IS NOT NULL")
    )
