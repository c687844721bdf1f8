"""Store-to-commune matching, GPS validation and position quality reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storeatlas.analysis import positions
from storeatlas.queries import (
    RUN_TIME,
    build_store_chain,
    read_communes,
    read_dimension,
)
from storeatlas.session import materialize
from storeatlas.sources.warehouse import Warehouse
from storeatlas.stores import enrichment, validation


def match_commune_by_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each store to a commune by the city in its name, falling back to a nearby commune."""
    chain = build_store_chain(spark, input_dir)
    return validation.communes_by_city(chain.stores, chain.commune_places)


def nearest_commune(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each store to the commune with the nearest centre, within 100 km."""
    chain = build_store_chain(spark, input_dir)
    return validation.nearest_communes(chain.stores, chain.commune_places)


def match_commune_in_box(
    spark: SparkSession, input_dir: str, half_side: float = 0.5
) -> DataFrame:
    """Fuzzy-match each full store name to a commune in a bounding box of +/- `half_side` degrees."""
    chain = build_store_chain(spark, input_dir)
    return enrichment.match_in_box(chain.stores, chain.clean_communes, half_side)


def validate_store_gps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Validate each position against the commune in the store's name and correct large errors."""
    validated = build_store_chain(spark, input_dir, run_time).validate()
    return Warehouse(spark, output_dir)["validated"].replace(validated)


def enrich_stores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Enrich each deduplicated store with its commune, postal code, department and region."""
    chain = build_store_chain(spark, input_dir, run_time)
    return Warehouse(spark, output_dir)["enriched"].replace(chain.enrich())


def approx_commune_match(
    spark: SparkSession,
    input_dir: str,
    settled_above: float = enrichment.WORD_MATCH_THRESHOLD,
) -> DataFrame:
    """Approximate the `enrich_stores` match, doing a full search only without a good word match."""
    chain = build_store_chain(spark, input_dir)
    stores = materialize(
        chain.deduplicate().selectExpr(*enrichment.MATCH_INPUT_COLUMNS)
    )
    return enrichment.match_by_words_first(stores, chain.clean_communes, settled_above)


def gps_anomaly_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count validated stores by GPS error severity."""
    return positions.compute_severity_distribution(
        build_store_chain(spark, input_dir).validate()
    )


def gps_monitoring_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute KPIs with alerts for excessive GPS corrections, critical errors or missing cities."""
    return positions.compute_indicators(build_store_chain(spark, input_dir).validate())


def worst_gps_anomalies(
    spark: SparkSession, input_dir: str, count: int = 5
) -> DataFrame:
    """Return the stores whose reported position is farthest from the commune in their name."""
    return positions.get_largest_errors(
        build_store_chain(spark, input_dir).validate(), count
    )


def approx_gps_error_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of GPS error per feed and department."""
    return positions.compute_error_quantiles(
        build_store_chain(spark, input_dir).validate()
    )


def region_shift_from_gps_correction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how GPS correction changes each region's store count."""
    chain = build_store_chain(spark, input_dir)
    return positions.summarize_region_changes(chain.validate(), chain.clean_communes)


def check_postal_code_against_gps(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether each current store is near a commune with the same postal code."""
    communes = read_communes(spark, input_dir, output_dir)
    return positions.compute_postal_code_distances(
        read_dimension(spark, input_dir, output_dir), communes
    )


def swapped_coordinate_suspects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stores dropped as outside France only because latitude and longitude are swapped."""
    chain = build_store_chain(spark, input_dir)
    return positions.find_swapped_coordinates(chain.stores, chain.commune_places)


def commune_match_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stores whose extracted city and full name match different communes."""
    chain = build_store_chain(spark, input_dir)
    records = chain.enriched_records("matched_code_insee", "distance_km")
    return positions.find_commune_conflicts(records, chain.validated)
