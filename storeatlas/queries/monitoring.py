"""Daily run audits, monitoring views and manual review reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storeatlas.plans import maintenance, monitoring
from storeatlas.plans.daily_run import DailyRun
from storeatlas.quality import reviews
from storeatlas.queries import RUN_TIME, build_store_chain
from storeatlas.session import materialize
from storeatlas.sources.warehouse import Warehouse
from storeatlas.stores import duplicates, enrichment, validation
from storeatlas.stores.staging import STORE_KEY


def audit_daily_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the daily update and compare finding counts before and after across nine reports."""
    run = DailyRun(spark, input_dir, output_dir, run_time)
    run.build()
    run.check()
    inputs = run.chain.inputs
    edition = materialize(maintenance.clean_edition(inputs.table("commune_file")))
    findings_before, findings_after = (
        monitoring.count_findings(dimension, run.table("enriched"), run.chain, edition)
        for dimension in (inputs.table("dim_magasin"), run.table("dimension"))
    )
    return findings_before.join(findings_after, "report").toDF(
        "report", "findings_before", "findings_after"
    )


def publish_monitoring_views(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the three monitoring views and return their metrics before and after a daily run."""
    run = DailyRun(spark, input_dir, output_dir, now)
    if not run.warehouse["dimension"].exists():
        run.warehouse["dimension"].replace(run.table("dimension"))
    monitoring.publish_views(run.warehouse, now)
    metrics_before = monitoring.dashboard_metrics(spark).selectExpr(
        "'before' AS moment", "*"
    )
    run.build()
    run.check()
    return metrics_before.union(
        monitoring.dashboard_metrics(spark).selectExpr("'after'", "*")
    )


def manual_review_queue(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the manual review queue with unresolved pair, position and commune cases."""
    chain = build_store_chain(spark, input_dir, output_dir=output_dir)
    cases = reviews.find_review_cases(
        duplicates.expand_profile_links(chain.links),
        chain.validated,
        chain.enriched_records(
            "matched_code_insee", "distance_km", "coords_correction_requise"
        ),
    )
    queue = reviews.filter_open_cases(
        cases, *map(chain.inputs.table, ("pair_reviews", "commune_reviews"))
    )
    return Warehouse(spark, output_dir)["review_queue"].replace(queue)


def commune_match_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each commune matching method's coverage and precision against manual reviews."""
    chain = build_store_chain(spark, input_dir)
    ground_truth = materialize(
        reviews.ground_truth_communes(
            chain.inputs.table("commune_reviews"), chain.stores
        )
    )
    reviewed_stores = materialize(
        chain.stores.join(ground_truth, list(STORE_KEY), "left_semi")
    )
    city_matches = validation.communes_by_city(reviewed_stores, chain.commune_places)
    nearest_matches = validation.nearest_communes(reviewed_stores, chain.commune_places)
    bbox_matches = enrichment.match_in_box(reviewed_stores, chain.clean_communes)
    full_name_matches = chain.enriched_records("matched_code_insee", "similarity_score")
    predictions = {
        "by_city": city_matches.select(*STORE_KEY, "code_insee_from_name"),
        "nearest": nearest_matches.select(*STORE_KEY, "code_insee_from_gps"),
        "in_box": bbox_matches.select(*STORE_KEY, "matched_code_insee"),
        "whole_name": reviews.full_name_predictions(full_name_matches),
    }
    return reviews.accuracy(ground_truth, predictions)
