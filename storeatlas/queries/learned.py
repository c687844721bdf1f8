"""Jobs that train and save a model, log its metrics to `model_quality` and run inference."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from storeatlas.functions.geo import POSITION
from storeatlas.learning import anomaly_level, commune_match, duplicate_scores
from storeatlas.queries import build_store_chain
from storeatlas.session import materialize
from storeatlas.sources.warehouse import Warehouse
from storeatlas.stores import duplicates, validation
from storeatlas.stores.staging import filter_by_source

TRAINED_UNTIL = datetime(2025, 10, 1, tzinfo=UTC)


def learned_duplicate_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trained_until: datetime = TRAINED_UNTIL,
) -> DataFrame:
    """Train on manual reviews and predict each confirmed or reviewed pair's match probability."""
    chain = build_store_chain(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    pairs = duplicates.select_pair_ids(duplicates.find_duplicate_pairs(chain.validated))
    reviews = chain.inputs.table("pair_reviews")
    return duplicate_scores.train_and_score(
        chain.validated, pairs, reviews, trained_until, warehouse
    )


def learned_commune_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trained_until: datetime = TRAINED_UNTIL,
) -> DataFrame:
    """Train on manual reviews and predict each store's most likely commune."""
    chain = build_store_chain(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    stores = validation.nearest_communes(
        chain.stores, chain.commune_places, carried=("nom_magasin", *POSITION)
    )
    communes = materialize(chain.clean_communes)
    reviews = chain.inputs.table("commune_reviews")
    return commune_match.train_and_match(
        stores, communes, reviews, trained_until, warehouse
    )


def learned_gps_anomaly_level(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the validated TH stores and predict each GI store's GPS error severity."""
    validated = build_store_chain(spark, input_dir).validated
    th_stores, gi_stores = (
        anomaly_level.select_source_columns(filter_by_source(validated, source))
        for source in ("TH", "GI")
    )
    return anomaly_level.train_and_predict(
        th_stores, gi_stores, Warehouse(spark, output_dir)
    )
