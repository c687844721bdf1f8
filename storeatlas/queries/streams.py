"""Streaming job entry points. Each runs until all available records have been processed.

When rerun with the same `output_dir`, a job reads only the files added since its last run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storeatlas.queries import RUN_TIME
from storeatlas.sources.inputs import Inputs
from storeatlas.sources.warehouse import Warehouse
from storeatlas.streaming.jobs import start_job
from storeatlas.streaming.monitors import refresh_load_gaps


def _run_stream_and_read(
    table: str, spark: SparkSession, input_dir: str, output_dir: str | None, **options
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    start_job(table, Inputs(spark, input_dir), warehouse, **options).awaitTermination()
    return warehouse[table].read()


def stream_stage_updates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and stage complete records, and quarantine incomplete ones."""
    return _run_stream_and_read("staged_updates", spark, input_dir, output_dir)


def stream_gps_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and correct each record's coordinates as it arrives."""
    return _run_stream_and_read("validated_updates", spark, input_dir, output_dir)


def stream_latest_store_state(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest record for each store, even when records arrive out of order."""
    return _run_stream_and_read("store_state", spark, input_dir, output_dir)


def stream_exact_dedup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate records by normalised name and rounded coordinates."""
    return _run_stream_and_read("exact_survivors", spark, input_dir, output_dir)


def stream_store_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each store's version history, inserting late records by event time."""
    return _run_stream_and_read("store_history", spark, input_dir, output_dir)


def stream_hourly_quality_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count invalid records per feed and hour, alerting when too many are outside the mainland."""
    return _run_stream_and_read("hourly_quality", spark, input_dir, output_dir)


def stream_feed_silences(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Report each feed's load gaps of more than 12 hours."""
    warehouse = Warehouse(spark, output_dir)
    _run_stream_and_read("feed_silences", spark, input_dir, warehouse.folder, now=now)
    # Refresh explicitly: no micro-batch runs without new files, which is when gaps matter most.
    return refresh_load_gaps(warehouse, now)


def stream_cross_feed_matches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match TH and GI records for the same store with event times within a day of each other."""
    return _run_stream_and_read("cross_feed_matches", spark, input_dir, output_dir)
