"""Streaming data quality and freshness monitors for the feeds."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from storeatlas.functions.geo import in_mainland, has_coordinates
from storeatlas.functions.numbers import percent
from storeatlas.functions.sql import exprs, literal
from storeatlas.functions.timeline import (
    HOUR,
    elapsed_hours,
    period_number,
    period_start,
)
from storeatlas.quality.feed_reports import freshness_status
from storeatlas.rules import MAX_OUTSIDE_PCT, FRESHNESS_THRESHOLDS_HOURS
from storeatlas.sources.warehouse import Warehouse
from storeatlas.streaming.ingest import deduplicate_updates
from storeatlas.streaming.sinks import batch_tag, upsert_writer

MAX_LOAD_GAP_HOURS = min(FRESHNESS_THRESHOLDS_HOURS.values())


def hourly_quality(updates: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert invalid record counts per feed and event-time hour into `hourly_quality`."""
    flags_df = updates.selectExpr(
        "update_id",
        "source_system",
        f"{period_start(period_number('changed_at', HOUR), HOUR)} AS hour_start",
        "name IS NULL AS null_names",
        f"NOT {has_coordinates()} AS missing_coords",
        f"{has_coordinates()} AND NOT {in_mainland()} AS outside_coords",
    )
    count_exprs = (
        f"count_if({c}) AS {c}"
        for c in ("null_names", "missing_coords", "outside_coords")
    )
    invalid_pct = percent("outside_coords", "records - missing_coords", decimals=2)
    hourly_df = (
        deduplicate_updates(flags_df)
        .groupBy("source_system", "hour_start")
        .agg(*exprs("count(*) AS records", *count_exprs))
        .selectExpr("*", f"{invalid_pct} AS coords_invalid_pct")
        .selectExpr(
            "*",
            f"coalesce(coords_invalid_pct > {MAX_OUTSIDE_PCT}, false) AS is_anomaly",
        )
    )
    return upsert_writer(hourly_df, warehouse["hourly_quality"])


def feed_silences(
    updates: DataFrame, warehouse: Warehouse, now: datetime | None = None
) -> DataStreamWriter:
    """Write each feed's load gaps longer than `MAX_LOAD_GAP_HOURS` to `feed_silences`.

    An open gap is measured up to `now`, which defaults to the current time. A reportable gap
    cannot fit inside a `MAX_LOAD_GAP_HOURS` time slot, so the state holds only the first and last
    load of each slot: two rows per feed per day, regardless of record volume.
    """
    loads_df = updates.select("source_system", "source_loaded_at")
    if now is None:
        loads_df = loads_df.union(_heartbeat_stream(updates.sparkSession))
    slot = period_number("source_loaded_at", MAX_LOAD_GAP_HOURS * HOUR)
    slots_df = loads_df.groupBy(*exprs("source_system", f"{slot} AS slot")).agg(
        *exprs(
            "min(source_loaded_at) AS first_load", "max(source_loaded_at) AS last_load"
        )
    )

    def write_batch(all_slots_df: DataFrame, batch_id: int) -> None:
        warehouse["feed_loads"].replace(all_slots_df, batch_tag(batch_id))
        refresh_load_gaps(warehouse, now or datetime.now(UTC))

    return slots_df.writeStream.outputMode("complete").foreachBatch(write_batch)


def refresh_load_gaps(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Overwrite `feed_silences` with the gaps in `feed_loads`, including open gaps as of `now`."""
    loads_table = warehouse["feed_loads"]
    gaps_table = warehouse["feed_silences"]
    tag = f"loads-{loads_table.commit().number} at {now.isoformat()}"
    if gaps_table.commit().tag == tag:
        return gaps_table.read()
    return gaps_table.replace(_find_load_gaps(loads_table.read(), now), tag)


def _heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Return an empty stream that forces a batch per trigger, so gaps are detected while idle."""
    heartbeat_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return heartbeat_df.filter("value < 0").selectExpr("string(value)", "timestamp")


def _find_load_gaps(slots_df: DataFrame, now: datetime) -> DataFrame:
    gap_hours = elapsed_hours("silent_from", f"coalesce(silent_until, {literal(now)})")
    return (
        slots_df.selectExpr(
            "source_system",
            "last_load AS silent_from",
            "lead(first_load) OVER (PARTITION BY source_system ORDER BY slot) AS silent_until",
        )
        .selectExpr("*", f"{gap_hours} AS silent_hours")
        .filter(f"silent_hours > {MAX_LOAD_GAP_HOURS}")
        .selectExpr("*", f"{freshness_status('silent_hours')} AS status")
    )
