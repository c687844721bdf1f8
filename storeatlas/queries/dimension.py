"""Jobs that build, update and maintain the SCD Type 2 store dimension."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storeatlas.history import versioning
from storeatlas.plans import maintenance
from storeatlas.plans.daily_run import DailyRun, select_stages
from storeatlas.queries import RUN_TIME, build_store_chain, read_dimension
from storeatlas.rules import Rules
from storeatlas.session import materialize
from storeatlas.sources.inputs import Inputs
from storeatlas.sources.warehouse import Warehouse
from storeatlas.stores.successors import CANDIDATE_COLUMNS, link_successors

RESTORE_POINT = datetime(2025, 10, 1, tzinfo=UTC)
FIRST_RUN_TIME = datetime(2025, 10, 10, 6, tzinfo=UTC)


def build_dimension_full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild and validate the dimension from today's feeds only, discarding any history."""
    run = DailyRun(spark, input_dir, output_dir, run_time, full_refresh=True)
    run.build()
    run.check()
    return run.table("dimension")


def update_dimension_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge incoming stores into the dimension, preserving history, and validate the result."""
    run = DailyRun(spark, input_dir, output_dir, run_time)
    run.build()
    run.check()
    return run.table("dimension")


def resume_stopped_daily_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    stop_after: str = "deduplicated",
) -> DataFrame:
    """Simulate recovery: stop a daily run after `stop_after`, then resume and report on it."""
    stopped_run = DailyRun(spark, input_dir, output_dir, run_time)
    stopped_run.build(select_stages(stop_after, upstream=True))
    resumed_run = DailyRun(spark, input_dir, stopped_run.warehouse.folder, run_time)
    return resumed_run.report(resumed_run.build())


def record_version_lineage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    first_run_time: datetime = FIRST_RUN_TIME,
) -> DataFrame:
    """Run the daily update with lineage tracking, replaying a past day if no dimension exists."""
    warehouse = Warehouse(spark, output_dir)
    create_run = partial(
        DailyRun, spark, input_dir, warehouse.folder, keep_lineage=True
    )
    if not warehouse["dimension"].exists():
        create_run(first_run_time, full_refresh=True, replay=True).build()
    current_run = create_run(run_time)
    current_run.build()
    current_run.check()
    return maintenance.read_lineage(warehouse)


def classify_store_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each incoming store as new, changed or unchanged."""
    chain = build_store_chain(spark, input_dir, output_dir=output_dir)
    dimension = read_dimension(spark, input_dir, output_dir)
    classified = versioning.classify(chain.table("enriched"), dimension)
    return classified.selectExpr(
        "magasin_id", "source_system", "change_type", "existing_key"
    )


def dimension_change_set(
    spark: SparkSession,
    input_dir: str,
    run_time: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the versions that a daily run would close or insert."""
    stores = build_store_chain(spark, input_dir, run_time, output_dir=output_dir).table(
        "enriched"
    )
    return versioning.build_change_set(
        stores, read_dimension(spark, input_dir, output_dir), run_time
    )


def strict_dimension_change_set(
    spark: SparkSession,
    input_dir: str,
    run_time: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Build a change set that also closes missing stores and uses null-safe change detection."""
    rules = Rules(null_is_change=True, close_vanished=True)
    stores = materialize(
        build_store_chain(spark, input_dir, run_time, rules, output_dir).table(
            "enriched"
        )
    )
    dimension = read_dimension(spark, input_dir, output_dir)
    return versioning.build_change_set(stores, dimension, run_time, rules)


def find_vanished_stores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find stores that are current in the dimension but missing from today's run."""
    chain = build_store_chain(spark, input_dir, output_dir=output_dir)
    dimension = read_dimension(spark, input_dir, output_dir)
    return versioning.build_missing_stores_report(
        dimension, chain.table("enriched"), chain.feeds
    )


def link_store_successors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link each missing store to the incoming store that succeeds it under another id."""
    chain = build_store_chain(spark, input_dir, output_dir=output_dir)
    stores = materialize(chain.table("enriched").select(*CANDIDATE_COLUMNS))
    missing_stores = versioning.find_missing_stores(
        read_dimension(spark, input_dir, output_dir), stores
    )
    return link_successors(missing_stores, stores, chain.merge.members())


def publish_current_stores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the current versions as the table that analysts query."""
    return maintenance.publish_current(
        Inputs(spark, input_dir), Warehouse(spark, output_dir)
    )


def repair_current_versions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close all but the latest current version of each store."""
    return maintenance.repair(Inputs(spark, input_dir), Warehouse(spark, output_dir))


def consolidate_store_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite a corrupted dimension without duplicate, overlapping or unchanged versions."""
    return maintenance.consolidate(
        Inputs(spark, input_dir), Warehouse(spark, output_dir)
    )


def reenrich_current_versions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the commune data of the current versions from the commune file, in place."""
    inputs = Inputs(spark, input_dir)
    return maintenance.reenrich(
        inputs.table("commune_file"), inputs, Warehouse(spark, output_dir)
    )


def restore_dimension(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    instant: datetime = RESTORE_POINT,
) -> DataFrame:
    """Roll the dimension back to an earlier point in time using its version history."""
    return maintenance.restore(
        Inputs(spark, input_dir), Warehouse(spark, output_dir), instant
    )


def archive_old_versions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Move versions closed over two years ago to the archive, and return both tables."""
    return maintenance.archive(
        Inputs(spark, input_dir), Warehouse(spark, output_dir), run_time
    )
