"""Point-in-time queries, backfills and trend reports on store history."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from storeatlas.history import point_in_time, replay, trends
from storeatlas.queries import RUN_TIME, read_dimension
from storeatlas.sources.inputs import Inputs
from storeatlas.sources.warehouse import Warehouse

PAST_INSTANT = datetime(2024, 6, 1, tzinfo=UTC)
FIRST_DAY = date(2022, 1, 1)
LAST_DAY = RUN_TIME.date()


def stores_as_of(
    spark: SparkSession,
    input_dir: str,
    instant: datetime = PAST_INSTANT,
    include_ending: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Return a snapshot of the stores as of `instant`."""
    return point_in_time.as_of(
        read_dimension(spark, input_dir, output_dir), instant, include_ending
    )


def store_version_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the audit trail of each store's versions and their changes, newest first."""
    return point_in_time.build_audit_trail(read_dimension(spark, input_dir, output_dir))


def store_relocations(
    spark: SparkSession,
    input_dir: str,
    above_km: float = 1.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Find relocations of more than `above_km` between a store's consecutive versions."""
    return point_in_time.find_relocations(
        read_dimension(spark, input_dir, output_dir), above_km
    )


def updates_with_version_in_force(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each feed update to the dimension version effective at its event time."""
    updates = Inputs(spark, input_dir).table("feed_updates")
    return point_in_time.join_effective_version(
        updates, read_dimension(spark, input_dir, output_dir)
    )


def backfill_store_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the history that daily runs would have recorded from the feed updates."""
    records = replay.store_records(Inputs(spark, input_dir).table("feed_updates"))
    table = Warehouse(spark, output_dir)["daily_store_history"]
    return table.replace(replay.build_daily_versions(records))


def stores_per_region_by_quarter(
    spark: SparkSession,
    input_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Count stores per region and quarter."""
    return trends.count_stores_per_region(
        read_dimension(spark, input_dir, output_dir), first_day, last_day
    )


def monthly_change_rate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the monthly share of stores with a new version and compare it to the target."""
    return trends.compute_monthly_change_rates(
        read_dimension(spark, input_dir, output_dir)
    )


def volume_and_match_drift(
    spark: SparkSession,
    input_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Report daily volume and match quality per source, with alerts on sudden shifts."""
    return trends.compute_daily_drift(
        read_dimension(spark, input_dir, output_dir), first_day, last_day
    )
