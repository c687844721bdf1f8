"""Duplicate detection, merging and deduplication quality reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storeatlas.analysis import merges
from storeatlas.queries import RUN_TIME, build_store_chain
from storeatlas.rules import Rules
from storeatlas.sources.warehouse import Warehouse
from storeatlas.stores import clusters, duplicates, lineage, merging, validation
from storeatlas.stores.staging import STORE_KEY


def count_duplicate_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each TH store, count the GI stores in the same commune or in close proximity."""
    return merges.count_candidates(build_store_chain(spark, input_dir).validated)


def confirmed_duplicate_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find all TH/GI store pairs with similar names and nearly identical corrected positions."""
    return duplicates.select_pair_ids(
        duplicates.find_duplicate_pairs(build_store_chain(spark, input_dir).validated)
    )


def approx_duplicate_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the confirmed pairs, scoring identical records only once with no loss of recall."""
    return duplicates.expand_profile_links(build_store_chain(spark, input_dir).links)


def same_feed_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stores listed under two ids in the same feed, to report to the feed's provider."""
    return duplicates.same_feed_pairs(build_store_chain(spark, input_dir).validated)


def gps_correction_effect_on_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the duplicate pairs added, removed or retained by GPS correction."""
    return duplicates.correction_effect(build_store_chain(spark, input_dir).validated)


def golden_pair_survivorship(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply survivorship rules to pick each confirmed pair's name, position and primary source."""
    return merging.apply_survivorship(
        duplicates.find_duplicate_pairs(build_store_chain(spark, input_dir).validated)
    )


def golden_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge pairs with the same surviving name and position into one golden record."""
    return merging.golden_records(
        merging.aggregate_contributions(build_store_chain(spark, input_dir).links)
    )


def dedup_stores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Deduplicate both feeds into one table of golden records and unmatched stores."""
    stores = build_store_chain(spark, input_dir, run_time).deduplicate()
    return Warehouse(spark, output_dir)["deduplicated"].replace(stores)


def dedup_stores_keeping_id_clashes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate like `dedup_stores`, keeping stores whose id collides with a matched store's."""
    return build_store_chain(
        spark, input_dir, rules=Rules(keep_id_clashes=True)
    ).deduplicate()


def duplicate_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster matched stores into the connected components of the duplicate pair graph."""
    return clusters.assign_clusters(build_store_chain(spark, input_dir).links)


def cluster_golden_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one golden record per cluster, so each feed record contributes to at most one."""
    return clusters.merge_clusters(build_store_chain(spark, input_dir).links)


def one_to_one_matching(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the best pairs such that each store has at most one match."""
    return clusters.match_one_to_one(build_store_chain(spark, input_dir).links)


def trace_store_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace each deduplicated store back to its source feed records."""
    chain = build_store_chain(spark, input_dir)
    return lineage.trace(chain.merge.members(), chain.stores)


def dropped_store_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the feed stores that never reach the dimension, with the stage that dropped each."""
    chain = build_store_chain(spark, input_dir)
    unvalidated = chain.stores.join(chain.validated, list(STORE_KEY), "left_anti")
    return lineage.dropped_stores(
        chain.feeds,
        validation.communes_by_city(unvalidated, chain.commune_places),
        chain.validated,
        chain.merge.members(),
        chain.enrich(chain.deduplicated),
    )


def dedup_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much validation and deduplication reduce the two feeds' row count."""
    chain = build_store_chain(spark, input_dir)
    return merges.summarize_reduction(chain.deduplicate(), chain.feeds)


def dedup_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize a run's volumes, reduction and merge quality in a single row."""
    chain = build_store_chain(spark, input_dir)
    return merges.summarize_deduplication(chain.deduplicate(), chain.feeds)


def merge_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize name similarity and distance for the merged stores."""
    return merges.summarize_merge_quality(golden_records(spark, input_dir))


def duplicate_similarity_calibration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the name similarity histogram of confirmed pairs, reporting borderline matches."""
    return merges.compute_similarity_histogram(
        build_store_chain(spark, input_dir).links
    )


def dedup_threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate precision and recall against manual review labels over a grid of thresholds."""
    chain = build_store_chain(spark, input_dir)
    return merges.evaluate_thresholds(
        chain.validated, chain.inputs.table("pair_reviews")
    )
