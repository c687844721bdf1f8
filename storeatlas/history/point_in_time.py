"""Point-in-time and version history queries on the store dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from storeatlas.functions.geo import (
    POSITION,
    severity_level,
    haversine_km,
    has_coordinates,
)
from storeatlas.functions.sql import literal, struct
from storeatlas.history.versioning import TRACKED_COLUMNS, VERSION_ORDER
from storeatlas.operators.intervals import with_effective_period
from storeatlas.operators.scans import previous, sum_after, with_scans
from storeatlas.stores.staging import STORE_KEY


def as_of(
    dimension: DataFrame, timestamp: datetime, include_ending: bool = False
) -> DataFrame:
    """Return the versions valid at `timestamp`; `include_ending` makes `valid_to` inclusive."""
    not_ended = f"valid_to {'>=' if include_ending else '>'} {literal(timestamp)}"
    return dimension.filter(
        f"valid_from <= {literal(timestamp)} AND (valid_to IS NULL OR {not_ended})"
    )


def join_effective_version(updates: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join each distinct source record to the version that was valid at its event time."""
    update_columns = ("update_id", "source_system", "id", "changed_at")
    version_columns = ("magasin_key", "nom_magasin", "commune_nom", "reg_nom")
    return with_effective_period(
        updates.selectExpr(*update_columns)
        .distinct()
        .selectExpr("*", "string(id) AS magasin_id"),
        dimension.selectExpr(*STORE_KEY, "valid_from", "valid_to", *version_columns),
        STORE_KEY,
        at="changed_at",
        row_id="update_id",
        period_id="magasin_key",
    ).selectExpr(*update_columns, *(f"period.{column}" for column in version_columns))


def build_audit_trail(dimension: DataFrame) -> DataFrame:
    """Rank each store's versions newest first and list the tracked columns each one changed."""
    id_columns = (
        "magasin_key",
        "magasin_id",
        "source_system",
        "valid_from",
        "valid_to",
    )
    scans = {
        "before": previous(struct(["magasin_key", *TRACKED_COLUMNS])),
        "newer": sum_after("1"),
    }
    changed = ", ".join(
        f"if({c} <=> before.{c}, NULL, {literal(c)})" for c in TRACKED_COLUMNS
    )
    versions = dimension.selectExpr(*id_columns, *TRACKED_COLUMNS)
    return with_scans(versions, STORE_KEY, VERSION_ORDER, scans).selectExpr(
        *id_columns,
        "newer + 1 AS version_rank",
        "before.magasin_key AS previous_key",
        f"if(before IS NULL, NULL, concat_ws(',', {changed})) AS changed_columns",
    )


def find_relocations(dimension: DataFrame, threshold_km: float = 1.0) -> DataFrame:
    """Find moves over `threshold_km` between a store's consecutive versions with coordinates."""
    geolocated = dimension.filter(has_coordinates()).selectExpr(
        *STORE_KEY, *VERSION_ORDER, *POSITION
    )
    scans = {"before": previous(struct(["magasin_key", *POSITION]))}
    return (
        with_scans(geolocated, STORE_KEY, VERSION_ORDER, scans)
        .selectExpr(
            "magasin_key",
            "before.magasin_key AS previous_key",
            "magasin_id",
            "source_system",
            "valid_from AS moved_at",
            f"{haversine_km(POSITION.of('before'), POSITION)} AS distance_km",
        )
        .filter(f"distance_km > {literal(threshold_km)}")
        .selectExpr("*", f"{severity_level('distance_km')} AS gravity")
    )
