"""Feed monitoring reports: freshness, volume, latency, resends and placeholder coordinates."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from storeatlas.functions.geo import POSITION
from storeatlas.functions.sql import bucketize, exprs, literal
from storeatlas.functions.text import name_key
from storeatlas.functions.timeline import elapsed_hours, utc_date
from storeatlas.operators.skew import lookup
from storeatlas.quality.expectations import ERROR, PASS
from storeatlas.rules import FRESHNESS_THRESHOLDS_HOURS, SOURCES
from storeatlas.session import materialize
from storeatlas.stores.staging import filter_by_source

# Log2 of the HyperLogLog register count, giving a standard error of about 0.6 percent.
SKETCH_BITS = 15

# Lateness buckets, each with its exclusive lower bound in hours.
LATENESS_THRESHOLDS_HOURS = {"over_a_week": 168, "over_a_day": 24, "over_an_hour": 1}


def freshness_status(age_hours: str) -> str:
    """Build the SQL expression for a feed's freshness status. A null age means it never loaded."""
    return f"if({age_hours} IS NULL, {literal(ERROR)}, {bucketize(age_hours, FRESHNESS_THRESHOLDS_HOURS, PASS)})"


def freshness(feeds: DataFrame, now: datetime) -> DataFrame:
    """Report the time since each feed's last load, including empty feeds."""
    latest_loads = (
        filter_by_source(feeds, source).selectExpr(
            f"{literal(source)} AS source_system",
            "max(source_loaded_at) AS last_loaded_at",
        )
        for source in SOURCES
    )
    return (
        reduce(DataFrame.union, latest_loads)
        .selectExpr(
            "*", f"{elapsed_hours('last_loaded_at', literal(now))} AS age_hours"
        )
        .selectExpr("*", f"{freshness_status('age_hours')} AS status")
    )


def delivery_volumes(updates: DataFrame) -> DataFrame:
    """Count records and estimate distinct stores and names per feed, daily and overall.

    The overall row merges the daily HLL sketches, so each record is sketched only once.
    """
    daily_sketches = updates.groupBy(
        *exprs("source_system", f"{utc_date('source_loaded_at')} AS day")
    ).agg(
        *exprs(
            "count(*) AS records",
            f"hll_sketch_agg(id, {SKETCH_BITS}) AS stores",
            # The sketch ignores empty strings, so add a prefix to count empty names too.
            f"hll_sketch_agg(concat('=', name), {SKETCH_BITS}) AS store_names",
        )
    )
    estimates = (
        f"hll_sketch_estimate(hll_union_agg({c})) AS {c}"
        for c in ("stores", "store_names")
    )
    return (
        daily_sketches.selectExpr("*", "explode(array(day, NULL)) AS load_date")
        .groupBy("source_system", "load_date")
        .agg(*exprs("sum(records) AS records", *estimates))
    )


def find_shared_positions(stores: DataFrame) -> DataFrame:
    """Find exact coordinates shared by differently named stores, such as a feed's default."""
    source_by_column = {
        f"{source.lower()}_stores": literal(source) for source in SOURCES
    }
    return (
        stores.groupBy(*POSITION)
        .agg(
            *exprs(
                "count(*) AS stores",
                *(
                    f"count_if(source_system = {source}) AS {column}"
                    for column, source in source_by_column.items()
                ),
                f"count(DISTINCT {name_key('nom_magasin')}) AS distinct_names",
            )
        )
        .filter("distinct_names > 1")
    )


def lateness(updates: DataFrame) -> DataFrame:
    """Summarize each feed's records, bucketed by the delay between event time and load time."""
    delay_hours = elapsed_hours("changed_at", "source_loaded_at")
    return (
        updates.selectExpr("update_id", "source_system", f"{delay_hours} AS hours")
        .distinct()
        .selectExpr(
            "*", f"{bucketize('hours', LATENESS_THRESHOLDS_HOURS, 'on_time')} AS delay"
        )
        .groupBy(
            *exprs("source_system", "if(hours < 0, 'dated_ahead', delay) AS lateness")
        )
        .agg(
            *exprs(
                "count(*) AS records",
                "avg(hours) AS avg_hours",
                "max(hours) AS max_hours",
            )
        )
    )


def find_excessive_resends(
    updates: DataFrame, baseline_multiplier: float = 30.0
) -> DataFrame:
    """Find stores whose resend count exceeds `baseline_multiplier` times their feed's baseline.

    A resend repeats a name and position already sent. The baseline is the geometric mean over the
    feed's stores with at least one resend, which is robust to a single store stuck resending.
    """
    resend_counts = materialize(
        updates.groupBy("source_system", "id", "name", *POSITION)
        .agg(
            *exprs(
                "count(DISTINCT update_id) AS records",
                "min(changed_at) AS first_sent_at",
                "max(changed_at) AS last_sent_at",
            )
        )
        .groupBy(*exprs("source_system", "id AS magasin_id"))
        .agg(
            *exprs(
                "sum(records) AS records",
                "sum(records) - count(*) AS resends",
                "min(first_sent_at) AS first_sent_at",
                "max(last_sent_at) AS last_sent_at",
            )
        )
        .filter("resends > 0")
    )
    baselines = resend_counts.groupBy("source_system").agg(
        *exprs("round(exp(avg(ln(resends))), 3) AS usual_resends")
    )
    return lookup(resend_counts, baselines, ["source_system"]).filter(
        f"resends > {literal(baseline_multiplier)} * usual_resends"
    )
