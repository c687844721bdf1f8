"""Validate each store's position against the commune matched from its name.

The functions take rows with `nom_magasin`, `latitude` and `longitude`, and a matcher built by
`commune_places`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeatlas.functions.geo import POSITION, Position, severity_level
from storeatlas.functions.sql import literal, explode_non_null
from storeatlas.functions.text import extract_city
from storeatlas.operators.places import PlaceMatcher
from storeatlas.operators.skew import repartition_evenly
from storeatlas.rules import DEFAULT_RULES, Rules
from storeatlas.stores.communes import CENTRE, build_commune_matcher
from storeatlas.stores.staging import STORE_KEY

DECLARED_POSITION = Position("latitude_originale", "longitude_originale")
CORRECTED_POSITION = Position("latitude_corrigee", "longitude_corrigee")

NAME_MATCH_EXPRS = (
    "by_city.place.code_insee AS code_insee_from_name",
    "by_city.place.nom_standard AS commune_nom_from_name",
)
GPS_MATCH_EXPRS = (
    "nearest.place.code_insee AS code_insee_from_gps",
    "nearest.place.nom_standard AS commune_nom_from_gps",
)
DEPARTMENT_EXPR = "by_city.place.dep_code AS dep_code_from_name"
MATCH_METRIC_EXPRS = (
    "-by_city.unlikeness AS similarity_ville_commune",
    "by_city.km AS distance_gps_vs_commune",
)


def commune_places(communes: DataFrame) -> PlaceMatcher:
    """Build a matcher over all communes with coordinates, including duplicate codes."""
    return build_commune_matcher(communes, "dep_code")


def extract_feed_cities(feeds: DataFrame) -> DataFrame:
    """Extract the city from the store name in each raw feed row."""
    return feeds.selectExpr(
        "source_system",
        "id AS magasin_id",
        "name AS nom_magasin",
        f"{extract_city('name')} AS ville_extraite",
    )


def nearest_communes(
    stores: DataFrame,
    matcher: PlaceMatcher,
    rules: Rules = DEFAULT_RULES,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Return each store's `carried` columns and nearest commune, dropping unmatched stores."""
    return (
        matcher.with_nearest(
            repartition_evenly(stores), "nearest", rules.geocode_radius_km
        )
        .selectExpr(*STORE_KEY, *carried, f"{explode_non_null('nearest')} AS nearest")
        .selectExpr(*STORE_KEY, *carried, *GPS_MATCH_EXPRS, "nearest.km AS distance_km")
    )


def communes_by_city(
    stores: DataFrame, matcher: PlaceMatcher, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match the city in each store's name to the best commune, dropping unmatched stores."""
    return _with_communes(stores, matcher, rules, near_required=False).selectExpr(
        *STORE_KEY,
        "ville_extraite",
        *NAME_MATCH_EXPRS,
        DEPARTMENT_EXPR,
        *CENTRE.of("by_city.place"),
        *MATCH_METRIC_EXPRS,
    )


def validate_positions(
    stores: DataFrame,
    matcher: PlaceMatcher,
    rules: Rules = DEFAULT_RULES,
    carried: tuple[str, ...] = (
        "loaded_at",
        "coords_dans_plage_france",
        "coords_arrondies",
    ),
) -> DataFrame:
    """Classify each position by its distance from the name-matched commune and correct outliers.

    Stores with no matching commune, or no commune nearby, are dropped. The `carried` columns are
    passed through.
    """
    needs_correction = f"by_city.km > {literal(rules.correct_above_km)}"
    return _with_communes(stores, matcher, rules, near_required=True).selectExpr(
        "magasin_id",
        "nom_magasin",
        *(
            f"{coord} AS {declared}"
            for coord, declared in zip(POSITION, DECLARED_POSITION)
        ),
        "source_system",
        *carried,
        "ville_extraite",
        *NAME_MATCH_EXPRS,
        *GPS_MATCH_EXPRS,
        DEPARTMENT_EXPR,
        *MATCH_METRIC_EXPRS,
        f"{severity_level('by_city.km')} AS niveau_anomalie_gps",
        "by_city.place.code_insee != nearest.place.code_insee AS coords_incoherentes",
        *(
            f"if({needs_correction}, {centre}, {coord}) AS {corrected}"
            for coord, centre, corrected in zip(
                POSITION, CENTRE.of("by_city.place"), CORRECTED_POSITION
            )
        ),
        f"{needs_correction} AS coords_corrigees",
    )


def _with_communes(
    stores: DataFrame, matcher: PlaceMatcher, rules: Rules, near_required: bool
) -> DataFrame:
    """Add `ville_extraite`, the commune matched from it (`by_city`) and the `nearest` commune.

    If no city can be extracted, there is no name to rank on, so `by_city` falls back to the nearest.
    """
    city_expr = f"{extract_city('nom_magasin')} AS ville_extraite"
    with_city = stores.selectExpr("*", city_expr)
    matched = matcher.with_best_by_name(
        with_city,
        "by_name",
        "ville_extraite",
        rules.city_similarity,
        rules.city_radius_km,
    )
    search_radius_km = max(
        rules.city_radius_km, rules.geocode_radius_km if near_required else 0
    )
    matched = matcher.with_nearest(matched, "nearest", search_radius_km)

    fallback_expr = (
        "struct(double(NULL) AS unlikeness, nearest.km AS km, nearest.place AS place)"
    )
    match_expr = (
        "CASE WHEN ville_extraite IS NOT NULL THEN by_name"
        f" WHEN nearest.km < {literal(rules.city_radius_km)} THEN {fallback_expr} END"
    )
    if near_required:
        match_expr = (
            f"if(nearest.km < {literal(rules.geocode_radius_km)}, {match_expr}, NULL)"
        )
    return matched.selectExpr(
        *with_city.columns, "nearest", f"{explode_non_null(match_expr)} AS by_city"
    )
