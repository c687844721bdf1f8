"""Streaming record linkage of stores across the TH and GI feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from storeatlas.functions.geo import POSITION
from storeatlas.functions.numbers import floor_div
from storeatlas.functions.sql import exprs
from storeatlas.functions.timeline import DAY, period_number
from storeatlas.operators.grid import cell_id_expr, explode_cells_in_radius
from storeatlas.operators.lookalikes import lookalike_pairs
from storeatlas.operators.skew import lookup
from storeatlas.rules import DEFAULT_RULES, Rules
from storeatlas.session import materialize
from storeatlas.sources.warehouse import Warehouse
from storeatlas.stores.staging import IS_COMPLETE, filter_by_source
from storeatlas.streaming.sinks import batch_tag

# Maximum event-time difference between two matching records.
MAX_LAG = DAY

# Width of the time buckets used as a join key. Matches across bucket boundaries are still found.
TIME_BUCKET_WIDTH = 8 * MAX_LAG

PAIR_KEY = ["th_id", "gi_id"]


def cross_feed_matches(
    updates: DataFrame, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Upsert the earliest match time of each TH/GI store pair into `cross_feed_matches`.

    Each micro-batch is matched against itself and against historical records that are close in
    time and location, reading only the relevant day partitions. A stream-stream join would hold
    every record of a store that keeps resending updates in a single task's state.
    """
    sightings_table = warehouse["store_sightings"]
    matches_table = warehouse["cross_feed_matches"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        sightings_table.append(aggregate_states_by_period(batch_df), tag)
        new_df = sightings_table.last_written()
        if not matches_table.exists():
            initial_df = new_df.selectExpr("*", "true AS th_is_new")
            matches_table.replace(
                _earliest_match_per_pair(_matches(initial_df, rules)), tag
            )
            return
        day_partitions = {
            (str(int(day) + n),)
            for (day,) in sightings_table.partitions_of(new_df)
            for n in (-1, 0, 1)
        }
        history_df = materialize(
            _around(
                sightings_table.read(day_partitions), new_df, rules.duplicate_radius_km
            )
        )
        # Match new TH records against GI history and vice versa. The history includes this batch.
        candidates_df = new_df.selectExpr(
            "*", "source_system = 'TH' AS th_is_new"
        ).unionByName(history_df.selectExpr("*", "source_system != 'TH' AS th_is_new"))
        matches_df = materialize(
            _earliest_match_per_pair(_matches(candidates_df, rules))
        )
        existing_df = matches_table.read(matches_table.partitions_of(matches_df)).toDF(
            *PAIR_KEY, "stored_at"
        )
        changes_df = matches_df.join(existing_df, PAIR_KEY, "left").filter(
            "(stored_at <= first_matched_at) IS NOT TRUE"
        )
        matches_table.upsert(changes_df.drop("stored_at"), tag)

    return updates.filter(IS_COMPLETE).writeStream.foreachBatch(write_batch)


def aggregate_states_by_period(df: DataFrame) -> DataFrame:
    """Return the min and max event time of each store state per `MAX_LAG` period.

    Records in the same period are always within `MAX_LAG` of each other. Across two periods, the
    closest records are the last of the earlier period and the first of the later one, so the
    records in between can be dropped.
    """
    period = f"{period_number('changed_at', MAX_LAG)} AS period"
    return (
        df.groupBy(*exprs("source_system", "id", "name", *POSITION, period))
        .agg(
            *exprs(
                *(
                    f"unix_micros({agg}(changed_at)) AS {agg}_micros"
                    for agg in ("min", "max")
                )
            )
        )
        .drop("period")
    )


def _around(history_df: DataFrame, new_df: DataFrame, radius_km: float) -> DataFrame:
    """Filter historical sightings to the periods and grid cells within range of a new sighting."""
    period = floor_div("min_micros", MAX_LAG)
    cell_km = 2 * radius_km
    keys_df = explode_cells_in_radius(new_df, POSITION, radius_km, cell_km).selectExpr(
        "cell", f"explode(sequence({period} - 1, {period} + 1)) AS period"
    )
    indexed_df = history_df.selectExpr(
        "*", f"{cell_id_expr(POSITION, cell_km)} AS cell", f"{period} AS period"
    )
    return lookup(indexed_df, keys_df.distinct(), keys_df.columns, "left_semi").select(
        *history_df.columns
    )


def _matches(candidates_df: DataFrame, rules: Rules) -> DataFrame:
    """Return matching pairs of TH and GI sightings that have the same `th_is_new` value."""
    # A matching TH sighting starts within one period of the GI sighting's period.
    period = floor_div("min_micros", MAX_LAG)
    min_bucket, bucket, max_bucket = (
        floor_div(f"{period} + {n}", TIME_BUCKET_WIDTH // MAX_LAG) for n in (-1, 0, 1)
    )
    th_df, gi_df = (
        filter_by_source(candidates_df, source).drop("source_system")
        for source in ("TH", "GI")
    )
    pairs_df = lookalike_pairs(
        th_df.selectExpr("*", f"{bucket} AS stretch"),
        gi_df.selectExpr(
            "*", f"explode(sequence({min_bucket}, {max_bucket})) AS stretch"
        ),
        rules.duplicate_similarity,
        rules.duplicate_radius_km,
        within=["stretch", "th_is_new"],
    )
    matched_at = "greatest(a.min_micros, b.min_micros)"
    return pairs_df.filter(
        f"{matched_at} - least(a.max_micros, b.max_micros) <= {MAX_LAG}"
    ).selectExpr(
        "a.id AS th_id",
        "b.id AS gi_id",
        f"timestamp_micros({matched_at}) AS matched_at",
    )


def _earliest_match_per_pair(matches_df: DataFrame) -> DataFrame:
    return matches_df.groupBy(*PAIR_KEY).agg(
        *exprs("min(matched_at) AS first_matched_at")
    )
