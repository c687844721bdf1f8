"""Streaming state tables deduplicated to one record per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from storeatlas.functions.geo import POSITION, has_coordinates
from storeatlas.functions.sql import exprs, struct
from storeatlas.sources.warehouse import Warehouse
from storeatlas.stores.exact import BY_PRIORITY, EXACT_KEY, with_exact_key
from storeatlas.streaming.sinks import upsert_writer


def latest_state(updates: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each store's latest record with coordinates, by event time, into `store_state`."""
    record_struct = struct(["changed_at", "update_id", "name", *POSITION])
    latest_df = (
        updates.filter(has_coordinates())
        .groupBy("source_system", "id")
        .agg(*exprs(f"max({record_struct}) AS latest"))
        .selectExpr(
            "source_system",
            "id AS magasin_id",
            "latest.name AS nom_magasin",
            *POSITION.of("latest"),
            "latest.changed_at",
            "latest.update_id",
        )
    )
    return upsert_writer(latest_df, warehouse["store_state"])


def exact_survivors(updates: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the highest-priority record for each exact-match key into `exact_survivors`."""
    survivors_df = (
        with_exact_key(updates)
        .groupBy(*EXACT_KEY)
        .agg(
            *exprs(
                f"min({struct([*BY_PRIORITY, 'update_id'])}) AS survivor",
                "min(source_system) != max(source_system) AS in_both_feeds",
            )
        )
        .selectExpr(
            *EXACT_KEY,
            "survivor.source_system",
            "survivor.id AS magasin_id",
            "survivor.update_id",
            "in_both_feeds",
        )
    )
    return upsert_writer(survivors_df, warehouse["exact_survivors"])
