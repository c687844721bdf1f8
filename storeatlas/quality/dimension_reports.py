"""Profile, freshness, anomaly and scorecard reports on the dimension's current versions.

The first three return SQL queries, so they can also be registered as views. Each takes SQL
fragments for the dimension, such as a table name, and for the current timestamp.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from storeatlas.functions.numbers import percent
from storeatlas.functions.sql import exprs, literal, struct
from storeatlas.functions.timeline import DAY, HOUR, boundaries_crossed
from storeatlas.history.versioning import get_current_versions
from storeatlas.rules import MAX_OUTSIDE_PCT
from storeatlas.stores.staging import STORE_KEY

MAX_AGE_HOURS = 24

# A source's row count is an outlier beyond this many standard deviations from the mean.
MAX_DEVIATIONS = 2


def evaluate_report(
    build_query: Callable[[str, str], str], dimension: DataFrame, now: datetime
) -> DataFrame:
    """Run the `profile`, `freshness` or `anomalies` query against a DataFrame."""
    return dimension.sparkSession.sql(
        build_query("{dimension}", literal(now)), dimension=dimension
    )


def _overall_and_by_source(
    dimension: str,
    now: str,
    metrics: Mapping[str, str],
    source_metrics: tuple[str, ...],
) -> str:
    """Build SQL for an overall row (null source) plus per-source rows of `source_metrics` only."""
    metadata_exprs = f"'dim_magasin' AS table_name, {now} AS measured_at"
    overall_exprs = ", ".join(f"{expr} AS {name}" for name, expr in metrics.items())
    source_exprs = ", ".join(
        expr if name in source_metrics else "NULL" for name, expr in metrics.items()
    )
    return f"""
        SELECT {metadata_exprs}, {overall_exprs}, string(NULL) AS source_system
        FROM {dimension} WHERE is_current
        UNION ALL
        SELECT {metadata_exprs}, {source_exprs}, source_system
        FROM {dimension} WHERE is_current GROUP BY source_system"""


def profile(dimension: str, now: str) -> str:
    """Build SQL for volume, completeness, position and match quality, overall and per source."""

    def percent_where(condition: str) -> str:
        return percent(f"count_if({condition})", "count(*)", decimals=2)

    required = ("magasin_id", "nom_magasin")
    metrics = {
        "total_records": "count(*)",
        "distinct_magasins": "count(DISTINCT magasin_id)",
        "distinct_sources": "count(DISTINCT source_system)",
        **{
            f"null_{c}": f"count_if({c} IS NULL)"
            for c in (*required, "latitude", "longitude")
        },
        "coords_hors_plage": "count_if(NOT coords_dans_plage_france)",
        "match_non_fiable": "count_if(NOT match_fiable)",
        **{
            f"completeness_{c}_pct": percent_where(f"{c} IS NOT NULL") for c in required
        },
        "coords_valid_pct": percent_where("coords_dans_plage_france"),
        "match_fiable_pct": percent_where("match_fiable"),
    }
    return _overall_and_by_source(
        dimension, now, metrics, ("total_records", "coords_valid_pct")
    )


def freshness(dimension: str, now: str, max_age_hours: int = MAX_AGE_HOURS) -> str:
    """Build SQL for the latest current version's age, overall (against the SLA) and per source."""
    hours, days = (
        boundaries_crossed("max(valid_from)", now, unit) for unit in (HOUR, DAY)
    )
    metrics = {
        "last_updated_at": "max(valid_from)",
        "age_hours": hours,
        "age_days": days,
        "sla_met": f"coalesce({hours} < {max_age_hours}, false)",
    }
    return _overall_and_by_source(
        dimension, now, metrics, ("last_updated_at", "age_hours")
    )


def anomalies(dimension: str, now: str) -> str:
    """Build SQL to find sources with an outlier row count or too many positions outside France."""
    outside_pct = percent(
        "count_if(NOT coords_dans_plage_france)", "count(*)", decimals=2
    )
    return f"""
        WITH sources AS (
            SELECT source_system, count(*) AS size, {outside_pct} AS outside_pct
            FROM {dimension} WHERE is_current GROUP BY source_system
        ), compared AS (
            SELECT *, (
                SELECT struct(avg(size) AS mean, stddev_samp(size) AS deviation) FROM sources
            ) AS sizes
            FROM sources
        )
        SELECT anomaly_type, source_system, size AS metric_value, avg_record_count,
            stddev_record_count, coords_invalid_pct, is_anomaly, {now} AS detected_at
        FROM compared
        LATERAL VIEW stack(
            2,
            'volumetry', sizes.mean, sizes.deviation, double(NULL),
            abs(size - sizes.mean) > {MAX_DEVIATIONS} * sizes.deviation,
            'quality', NULL, NULL, outside_pct, outside_pct > {MAX_OUTSIDE_PCT}
        ) AS anomaly_type, avg_record_count, stddev_record_count, coords_invalid_pct, is_anomaly
        WHERE is_anomaly"""


def build_scorecard(dimension: DataFrame, now: datetime) -> DataFrame:
    """Compute five quality metrics and mark each 'OK' or 'KO' against its threshold."""
    age_hours = boundaries_crossed("max(newest)", literal(now), HOUR)
    checks = {
        "completeness_nom_magasin": (percent("sum(named)", "sum(versions)"), ">", 95),
        "coords_france_rate": (percent("sum(inside)", "sum(versions)"), ">", 90),
        "match_fiable_rate": (percent("sum(reliable)", "sum(versions)"), ">", 80),
        "unique_current_rate": (
            percent("count_if(versions = 1)", "count(*)"),
            "=",
            100,
        ),
        "age_hours": (f"double({age_hours})", "<", MAX_AGE_HOURS),
    }
    metric_structs = (
        struct(
            [
                f"{literal(name)} AS metric_name",
                f"{expr} AS metric_value",
                f"double({threshold}) AS threshold",
                f"if({expr} {comparison} {threshold}, 'OK', 'KO') AS status",
            ]
        )
        for name, (expr, comparison, threshold) in checks.items()
    )
    return (
        get_current_versions(dimension)
        .groupBy(*STORE_KEY)
        .agg(
            *exprs(
                "count(*) AS versions",
                "count(nom_magasin) AS named",
                "count_if(coords_dans_plage_france) AS inside",
                "count_if(match_fiable) AS reliable",
                "max(valid_from) AS newest",
            )
        )
        .selectExpr(f"array({', '.join(metric_structs)}) AS lines")
        .selectExpr("inline(lines)")
    )
