"""Data quality checks and reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storeatlas.plans.release_gate import RELEASE_SUITES, run_checks
from storeatlas.quality import dimension_reports, suites
from storeatlas.quality.expectations import failing_rows, verdicts
from storeatlas.queries import RUN_TIME, build_store_chain, read_dimension
from storeatlas.rules import DEFAULT_RULES, Rules
from storeatlas.sources.inputs import Inputs
from storeatlas.sources.warehouse import Warehouse


def check_feed_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check both raw feeds for missing or duplicate IDs and missing names."""
    return suites.check_feeds(Inputs(spark, input_dir).feeds())


def check_validated_rules(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check the row count, severity levels and cities of the validated stores."""
    validated_df = build_store_chain(spark, input_dir, rules=rules).validate()
    return verdicts(validated_df, suites.validated_expectations(rules))


def check_dedup_rules(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check the row count, keys, values and ranges of the deduplicated stores."""
    deduplicated_df = build_store_chain(spark, input_dir, rules=rules).deduplicated
    return verdicts(deduplicated_df, suites.deduplicated_expectations(rules))


def check_dimension_rules(
    spark: SparkSession,
    input_dir: str,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Check the row count, keys, values and ranges across all versions in the dimension."""
    dimension_df = read_dimension(spark, input_dir, output_dir)
    return verdicts(dimension_df, suites.dimension_expectations(rules))


def failing_dimension_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the versions that fail `check_dimension_rules`, so that they can be fixed."""
    dimension_df = read_dimension(spark, input_dir, output_dir)
    return failing_rows(
        dimension_df,
        suites.dimension_expectations(),
        "magasin_key",
        *suites.STORE_KEY_COLUMNS,
    )


def check_one_current_version(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return stores with more than one current version."""
    return suites.stores_current_twice(read_dimension(spark, input_dir, output_dir))


def check_overlapping_versions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return versions of the same store whose validity periods overlap."""
    return suites.overlapping_versions(read_dimension(spark, input_dir, output_dir))


def check_version_timelines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return versions with a preceding gap, no changes, or a `valid_to`/`is_current` mismatch."""
    return suites.find_timeline_violations(read_dimension(spark, input_dir, output_dir))


def check_stores_in_dimension(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return enriched stores that have no current version in the dimension."""
    stores_df = build_store_chain(spark, input_dir, output_dir=output_dir).table(
        "enriched"
    )
    return suites.stores_without_current_version(
        stores_df, read_dimension(spark, input_dir, output_dir)
    )


def run_all_data_checks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    suite: str | None = None,
    fail_fast: bool = False,
) -> DataFrame:
    """Run the release gate suites, or a single `suite`, and summarise the recorded results."""
    chain = build_store_chain(spark, input_dir)
    selected_suites = [suite] if suite else RELEASE_SUITES
    return run_checks(
        chain.table, Warehouse(spark, output_dir), selected_suites, fail_fast
    ).summary()


def quality_report(
    spark: SparkSession,
    input_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile current stores: volume, completeness, coordinate validity and match reliability."""
    dimension_df = read_dimension(spark, input_dir, output_dir)
    return dimension_reports.evaluate_report(
        dimension_reports.profile, dimension_df, now
    )


def freshness_report(
    spark: SparkSession,
    input_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the age of the latest current version, overall and per source."""
    dimension_df = read_dimension(spark, input_dir, output_dir)
    return dimension_reports.evaluate_report(
        dimension_reports.freshness, dimension_df, now
    )


def anomaly_report(
    spark: SparkSession,
    input_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Report sources with abnormal row counts or too many coordinates outside the mainland."""
    dimension_df = read_dimension(spark, input_dir, output_dir)
    return dimension_reports.evaluate_report(
        dimension_reports.anomalies, dimension_df, now
    )


def quality_scorecard(
    spark: SparkSession,
    input_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare five quality metrics for the current stores against their targets."""
    return dimension_reports.build_scorecard(
        read_dimension(spark, input_dir, output_dir), now
    )
