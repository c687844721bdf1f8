"""Monitoring for the stored dimension: named views for dashboards and a daily run audit."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, NumericType

from storeatlas.analysis import market, positions
from storeatlas.functions.sql import literal
from storeatlas.history import versioning
from storeatlas.plans.chain import StoreChain
from storeatlas.quality import dimension_reports, suites
from storeatlas.session import materialize
from storeatlas.sources.warehouse import Warehouse
from storeatlas.stores import communes

VIEWS = {
    "observability__data_quality": dimension_reports.profile,
    "observability__freshness": dimension_reports.freshness,
    "observability__anomalies": dimension_reports.anomalies,
}
METRIC_TYPES = NumericType | BooleanType


def publish_views(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Register `VIEWS` as temp views, measured at `now` or by default the current timestamp.

    The views resolve the latest commit on every read, so they reflect completed runs from any
    process without being re-registered, and never expose uncommitted data.
    """
    dimension_sql = f"({warehouse['dimension'].live_sql()})"
    now_sql = literal(now) if now else "current_timestamp()"
    for name, build_query in VIEWS.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {name} AS {build_query(dimension_sql, now_sql)}"
        )


def dashboard_metrics(spark: SparkSession) -> DataFrame:
    """Snapshot the views' numeric and boolean columns, unpivoted to one metric per row."""

    def unpivot_view(name: str) -> DataFrame:
        view = spark.table(name)
        metric_columns = [
            field.name
            for field in view.schema
            if isinstance(field.dataType, METRIC_TYPES)
        ]
        prefix = "anomaly_type || '.' || " if "anomaly_type" in view.columns else ""
        stack_args = ", ".join(
            f"{prefix}{literal(column)}, double({column})" for column in metric_columns
        )
        return view.selectExpr(
            f"{literal(name)} AS view_name",
            "source_system",
            f"stack({len(metric_columns)}, {stack_args}) AS (metric, metric_value)",
        )

    metrics = reduce(DataFrame.union, map(unpivot_view, VIEWS))
    return materialize(metrics.filter("metric_value IS NOT NULL"))


def count_findings(
    dimension: DataFrame, stores: DataFrame, chain: StoreChain, edition: DataFrame
) -> DataFrame:
    """Count the `findings` of each `report` on a dimension, given today's enriched `stores`."""
    changed_stores = versioning.changed_stores(stores, dimension, chain.rules)
    change_set = versioning.build_change_set(
        stores, dimension, chain.run_time, chain.rules, changed_stores
    )
    postal_distances = positions.compute_postal_code_distances(
        dimension, chain.communes
    )
    coverage = market.compute_commune_coverage(dimension, chain.clean_communes)
    commune_changes = communes.stores_changing_commune(
        dimension, chain.clean_communes, edition, chain.rules
    )
    findings = {
        "check_stores_in_dimension": suites.stores_without_current_version(
            stores, dimension
        ),
        "find_vanished_stores": versioning.find_missing_stores(dimension, stores),
        "dimension_change_set": change_set,
        "check_one_current_version": suites.stores_current_twice(dimension),
        "check_overlapping_versions": suites.overlapping_versions(dimension),
        "commune_edition_impact": commune_changes,
        "classify_store_changes": changed_stores,
        "check_postal_code_against_gps": postal_distances.filter("status != 'ok'"),
        "commune_store_coverage": coverage.filter("is_unserved"),
    }
    counts = (
        df.selectExpr(f"{literal(report)} AS report", "count(*) AS findings")
        for report, df in findings.items()
    )
    return reduce(DataFrame.union, counts)
