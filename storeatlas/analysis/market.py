"""Competitor analysis per store and store coverage per commune."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeatlas.functions.geo import POSITION, has_coordinates
from storeatlas.functions.sql import exprs, literal, struct
from storeatlas.functions.text import extract_brand
from storeatlas.history.versioning import VERSION_ORDER, get_current_versions
from storeatlas.operators.box_tree import nearest_with_other_label
from storeatlas.operators.density import with_approx_neighbour_count
from storeatlas.operators.skew import lookup
from storeatlas.session import materialize
from storeatlas.stores.communes import build_commune_matcher
from storeatlas.stores.staging import STORE_KEY


def branded_stores(dimension: DataFrame) -> DataFrame:
    """Return the current store versions that have coordinates and a brand."""
    return (
        get_current_versions(dimension)
        .selectExpr(
            "magasin_key", f"{extract_brand('nom_magasin')} AS brand", *POSITION
        )
        .filter(f"brand IS NOT NULL AND {has_coordinates()}")
    )


def find_nearest_competitors(dimension: DataFrame) -> DataFrame:
    """Find the nearest store of another brand for each current store, with no distance limit.

    Each location needs at most two candidates: the lowest key of each of its first two brands.
    """
    stores = branded_stores(dimension)
    points = materialize(
        stores.groupBy(*POSITION, "brand")
        .agg(*exprs("min(magasin_key) AS first_key"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY latitude, longitude ORDER BY first_key) n",
        )
        .filter("n <= 2")
        .groupBy(*POSITION)
        .agg(
            *exprs(
                "min_by(brand, n) AS label",
                "min(first_key) AS key",
                "min(if(n = 2, first_key, NULL)) AS other_key",
            )
        )
    )
    nearest_by_point = points.join(
        nearest_with_other_label(points), list(POSITION), "left"
    )
    return lookup(stores, nearest_by_point, POSITION).selectExpr(
        "magasin_key",
        "brand",
        "if(brand != label, key, coalesce(other_key, nearest_key)) AS competitor_key",
        "if(other_key IS NULL, distance_km, 0D) AS distance_km",
    )


def compute_competitor_density(
    dimension: DataFrame, radius_km: float = 5.0, tolerance_km: float = 0.5
) -> DataFrame:
    """Count the stores of other brands within `radius_km` (+/- `tolerance_km`) of each store."""
    stores = branded_stores(dimension)
    counts = with_approx_neighbour_count(
        stores, "brand", radius_km, tolerance_km, "competitors"
    )
    return counts.selectExpr("magasin_key", "brand", "competitors")


def get_last_known_stores(dimension: DataFrame) -> DataFrame:
    """Return the last known position, date range and `is_open` of every store ever geolocated."""
    versioned_position = (
        f"if({has_coordinates()}, {struct([*VERSION_ORDER, *POSITION])}, NULL)"
    )
    return (
        dimension.groupBy(*STORE_KEY)
        .agg(
            *exprs(
                "bool_or(is_current) AS is_open",
                "min(valid_from) AS first_seen",
                "max(greatest(valid_from, valid_to)) AS last_seen",
                f"max({versioned_position}) AS latest",
            )
        )
        .filter("latest IS NOT NULL")
        .selectExpr("* EXCEPT (latest)", *POSITION.of("latest"))
    )


def join_communes_within_radius(
    stores: DataFrame, clean_communes: DataFrame, radius_km: float
) -> DataFrame:
    """Return one row per store and commune (`code_insee`) strictly within `radius_km` of it."""
    matcher = build_commune_matcher(clean_communes)
    return (
        matcher.with_places_around(stores, "around", radius_km)
        .selectExpr(*stores.columns, "explode(around) AS place")
        .filter(f"{matcher.km} < {literal(radius_km)}")
        .selectExpr(*stores.columns, "place.code_insee")
    )


def compute_commune_coverage(
    dimension: DataFrame, clean_communes: DataFrame, radius_km: float = 5.0
) -> DataFrame:
    """Count the open and closed stores strictly within `radius_km` of each commune centre."""
    counts = (
        join_communes_within_radius(
            get_last_known_stores(dimension), clean_communes, radius_km
        )
        .groupBy("code_insee")
        .agg(*exprs("count_if(is_open) AS open", "count_if(NOT is_open) AS closed"))
    )
    return clean_communes.join(counts, "code_insee", "left").selectExpr(
        "code_insee",
        "nom_standard",
        "coalesce(open, 0) AS open_stores",
        "coalesce(closed, 0) AS closed_stores",
        "coalesce(open, 0) = 0 AS is_unserved",
    )
