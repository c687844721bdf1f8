"""Reports on errors in source coordinates and the impact of correcting them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeatlas.functions.geo import (
    POSITION,
    Position,
    haversine_km,
    in_mainland,
    has_coordinates,
)
from storeatlas.functions.numbers import percent
from storeatlas.functions.sql import bucketize, exprs, literal_list, literal, struct
from storeatlas.history.versioning import get_current_versions
from storeatlas.operators.places import PlaceMatcher
from storeatlas.operators.skew import lookup
from storeatlas.rules import DEFAULT_RULES, Rules
from storeatlas.stores.communes import CENTRE
from storeatlas.stores.staging import STORE_KEY
from storeatlas.stores.validation import validate_positions

# Indicator name -> (store filter condition, percentage above which an alert is raised).
INDICATORS = {
    "corrected": ("coords_corrigees", 40),
    "critical": ("niveau_anomalie_gps = 'CRITIQUE'", 25),
    "no_city": ("ville_extraite IS NULL", 10),
}

QUANTILES = {"p50_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}

# Accuracy for `approx_percentile`: the relative rank error is at most about 1 / this value.
QUANTILE_ACCURACY = 2000


def with_grand_total(report: DataFrame, count_col: str) -> DataFrame:
    """Add the sum of `count_col` as `total`. Only for reports with a small, bounded row count."""
    collected = report.selectExpr(
        "collect_list(struct(*)) AS lines", f"sum({count_col}) AS total"
    )
    return collected.selectExpr("inline(lines)", "total")


def compute_severity_distribution(validated: DataFrame) -> DataFrame:
    """Return the count and percentage of stores at each severity level."""
    severity_counts = validated.groupBy("niveau_anomalie_gps").agg(
        *exprs("count(*) AS stores")
    )
    return with_grand_total(severity_counts, "stores").selectExpr(
        *severity_counts.columns, f"{percent('stores', 'total', decimals=1)} AS pct"
    )


def compute_indicators(validated: DataFrame) -> DataFrame:
    """Return the store count, percentage and alert flag for each of the `INDICATORS`."""
    kpi_structs = (
        struct(
            [
                f"{literal(name)} AS kpi",
                f"count_if({condition}) AS stores",
                f"{percent(f'count_if({condition})', 'count(*)')} AS pct",
                f"{threshold} AS threshold",
            ]
        )
        for name, (condition, threshold) in INDICATORS.items()
    )
    return (
        validated.selectExpr(f"array({', '.join(kpi_structs)}) AS lines")
        .selectExpr("inline(lines)")
        .selectExpr("*", "coalesce(pct > threshold, false) AS alert")
    )


def get_largest_errors(validated: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top `limit` stores with critical errors, ranked by distance from their commune."""
    output_cols = (
        "source_system",
        "magasin_id",
        "nom_magasin",
        "niveau_anomalie_gps",
        "distance_gps_vs_commune",
    )
    return (
        validated.filter("niveau_anomalie_gps = 'CRITIQUE'")
        .selectExpr(f"{struct(['-distance_gps_vs_commune', *output_cols])} AS store")
        .orderBy("store")
        .limit(limit)
        .selectExpr("sort_array(collect_list(store)) AS stores")
        .selectExpr("posexplode(stores) AS (offset, store)")
        .selectExpr(
            "offset + 1 AS place", *(f"store.{column}" for column in output_cols)
        )
    )


def compute_error_quantiles(validated: DataFrame) -> DataFrame:
    """Compute approximate position error `QUANTILES` per (feed, department) and per feed."""
    keys = ["source_system", "dep_code_from_name"]
    levels = f"array({literal_list(QUANTILES.values())})"
    quantiles = f"approx_percentile(distance_gps_vs_commune, {levels}, {QUANTILE_ACCURACY}) AS km"
    return (
        validated.groupingSets([keys, keys[:1]], *keys)
        .agg(*exprs("count(*) AS stores", quantiles))
        .selectExpr(
            *keys, "stores", *(f"km[{i}] AS {name}" for i, name in enumerate(QUANTILES))
        )
    )


def summarize_region_changes(
    validated: DataFrame, clean_communes: DataFrame
) -> DataFrame:
    """Count each region's stores before and after correction, and those moved in or out."""
    regions = clean_communes.selectExpr("code_insee", "reg_code")
    moves = validated.groupBy(
        *exprs(
            "code_insee_from_gps AS old_code",
            "if(coords_corrigees, code_insee_from_name, code_insee_from_gps) AS new_code",
        )
    ).count()
    for prefix in ("old", "new"):
        moves = moves.join(
            regions.toDF(f"{prefix}_code", f"{prefix}_region"), f"{prefix}_code"
        )
    filters = {
        "stores_before": "reg_code = old_region",
        "stores_after": "reg_code = new_region",
        "moved_in": "reg_code != old_region",
        "moved_out": "reg_code != new_region",
    }
    return (
        moves.selectExpr(
            "*", "explode(array_distinct(array(old_region, new_region))) AS reg_code"
        )
        .groupBy("reg_code")
        .agg(
            *exprs(
                *(
                    f"sum(if({cond}, count, 0)) AS {name}"
                    for name, cond in filters.items()
                )
            )
        )
    )


def compute_postal_code_distances(
    dimension: DataFrame, communes: DataFrame, far_threshold_km: float = 10.0
) -> DataFrame:
    """Compute each current store's distance to the nearest commune with the same postal code."""
    centres = (
        communes.filter(f"code_postal IS NOT NULL AND {has_coordinates(CENTRE)}")
        .groupBy("code_postal")
        .agg(*exprs(f"collect_set({struct(CENTRE)}) AS centres"))
    )
    stores = get_current_versions(dimension).filter(
        f"code_postal IS NOT NULL AND {has_coordinates()}"
    )
    min_distance = (
        f"array_min(transform(centres, c -> {haversine_km(POSITION, CENTRE.of('c'))}))"
    )
    distance_status = bucketize("distance_km", {"far": far_threshold_km}, "ok")
    return (
        lookup(stores, centres, ["code_postal"])
        .selectExpr("magasin_key", "code_postal", f"{min_distance} AS distance_km")
        .selectExpr(
            "*", f"if(distance_km IS NULL, 'unknown_code', {distance_status}) AS status"
        )
    )


def find_swapped_coordinates(
    stores: DataFrame, matcher: PlaceMatcher, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find stores outside the mainland whose swapped coordinates match their named commune."""
    swapped = Position(POSITION.longitude, POSITION.latitude)
    candidates = stores.filter(
        f"NOT {in_mainland()} AND {in_mainland(swapped)}"
    ).selectExpr(
        *STORE_KEY,
        "nom_magasin",
        *(f"{coord} AS {name}" for coord, name in zip(swapped, POSITION)),
    )
    city_matches = f"similarity_ville_commune > {literal(rules.city_similarity)}"
    return (
        validate_positions(candidates, matcher, rules, carried=())
        .filter(f"{city_matches} AND NOT coords_corrigees")
        .selectExpr(
            *STORE_KEY,
            "nom_magasin",
            "latitude_corrigee AS likely_latitude",
            "longitude_corrigee AS likely_longitude",
            "code_insee_from_name",
            "distance_gps_vs_commune",
        )
    )


def find_commune_conflicts(
    enriched_records: DataFrame, validated: DataFrame
) -> DataFrame:
    """Find feed records for which enrichment and validation matched different communes."""
    store_cols = (
        "magasin_id",
        "source_system",
        "nom_magasin",
        "matched_code_insee",
        "distance_km",
    )
    validated_communes = validated.selectExpr(
        "source_system AS feed", "magasin_id AS feed_id", "code_insee_from_name"
    )
    records = enriched_records.select(*store_cols, "feed", "feed_id")
    return lookup(records, validated_communes, ["feed", "feed_id"], "inner").filter(
        "matched_code_insee != code_insee_from_name"
    )
