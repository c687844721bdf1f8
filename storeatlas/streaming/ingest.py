"""Ingest each delivered record exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from storeatlas.functions.geo import POSITION, has_coordinates
from storeatlas.rules import DEFAULT_RULES, Rules
from storeatlas.session import materialize
from storeatlas.sources.warehouse import Warehouse
from storeatlas.stores.staging import IS_COMPLETE, POSITION_FLAGS, STORE_KEY
from storeatlas.stores.validation import (
    CORRECTED_POSITION,
    commune_places,
    validate_positions,
)
from storeatlas.streaming.sinks import batch_tag

RECORD_EXPRS = (
    "update_id",
    "source_system",
    "id AS magasin_id",
    "name AS nom_magasin",
    *POSITION,
)

VALIDATION_COLUMNS = (
    "code_insee_from_name",
    "code_insee_from_gps",
    "distance_gps_vs_commune",
    "niveau_anomalie_gps",
    *CORRECTED_POSITION,
    "coords_corrigees",
)


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate records by `update_id`, regardless of how late they are redelivered."""
    return updates.dropDuplicates(["update_id"])


def stage_updates(updates: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append complete records to `staged_updates` and incomplete ones to `quarantined_updates`."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        tag = batch_tag(batch_id)
        staged = batch.filter(IS_COMPLETE).selectExpr(
            *RECORD_EXPRS, "changed_at", *POSITION_FLAGS
        )
        warehouse["staged_updates"].append(staged, tag)
        reason_expr = "if(name IS NULL, 'missing_name', 'missing_coordinate') AS reason"
        incomplete = batch.filter(f"NOT {IS_COMPLETE}").selectExpr("*", reason_expr)
        warehouse["quarantined_updates"].append(incomplete, tag)

    return deduplicate_updates(updates).writeStream.foreachBatch(write_batch)


def validate_updates(
    updates: DataFrame,
    warehouse: Warehouse,
    communes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Validate records with coordinates as in the daily run and append to `validated_updates`."""
    matcher = commune_places(communes)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize first: the join may skip or rescan the batch, and the state needs exactly one pass.
        validated = validate_positions(
            materialize(batch), matcher, rules, carried=("update_id",)
        )
        rows = validated.selectExpr("update_id", *STORE_KEY, *VALIDATION_COLUMNS)
        warehouse["validated_updates"].append(rows, batch_tag(batch_id))

    with_coordinates = updates.filter(has_coordinates()).selectExpr(*RECORD_EXPRS)
    return deduplicate_updates(with_coordinates).writeStream.foreachBatch(write_batch)
