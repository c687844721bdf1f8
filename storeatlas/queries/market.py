"""Market analysis: competition, coverage and site selection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storeatlas.analysis import catchments, market
from storeatlas.learning import site_potential
from storeatlas.queries import RUN_TIME, read_communes, read_dimension
from storeatlas.stores.communes import clean_commune_list


def nearest_competitor(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the nearest store of another brand for each current store."""
    return market.find_nearest_competitors(read_dimension(spark, input_dir, output_dir))


def approx_competitor_density(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of stores of other brands within 5 km of each current store."""
    return market.compute_competitor_density(
        read_dimension(spark, input_dir, output_dir)
    )


def commune_store_coverage(
    spark: SparkSession,
    input_dir: str,
    radius_km: float = 5.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Count open and closed stores within `radius_km` of each commune centre."""
    communes = clean_commune_list(read_communes(spark, input_dir, output_dir))
    return market.compute_commune_coverage(
        read_dimension(spark, input_dir, output_dir), communes, radius_km
    )


def catchment_isochrones(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the 15-, 30- and 60-minute isochrones for each current store."""
    communes = clean_commune_list(read_communes(spark, input_dir, output_dir))
    return catchments.build_isochrones(
        read_dimension(spark, input_dir, output_dir), communes
    )


def store_potential_score(
    spark: SparkSession,
    input_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate a new store's revenue in each commune, as an index and a score from 0 to 100."""
    communes = clean_commune_list(read_communes(spark, input_dir, output_dir))
    return site_potential.score_sites(
        read_dimension(spark, input_dir, output_dir), communes, now
    )
