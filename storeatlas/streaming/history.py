"""Maintain a versioned history in event-time order, including late-arriving records."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from storeatlas.functions.sql import exprs
from storeatlas.history.replay import (
    STATE_COLUMNS,
    store_records,
    build_event_time_versions,
)
from storeatlas.operators.skew import lookup
from storeatlas.session import materialize
from storeatlas.sources.tables import Partition, Table
from storeatlas.sources.warehouse import Warehouse
from storeatlas.stores.staging import STORE_KEY
from storeatlas.streaming.sinks import batch_tag

RECORD_COLUMNS = (*STORE_KEY, *STATE_COLUMNS, "changed_at", "update_id")


def store_history(updates: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge incoming records into `store_history`.

    A no-op record can start a new version once a late record is inserted before it, so all
    records are retained in `store_records`. Each batch recomputes only the stores it contains,
    starting from its earliest record for each. Both tables are partitioned by store bucket and
    week, so only the affected partitions are read and rewritten.
    """
    record_log = warehouse["store_records"]
    history = warehouse["store_history"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        record_log.append(batch, tag)
        if not history.exists():
            history.replace(build_event_time_versions(batch), tag)
            return
        updated_stores = materialize(
            batch.groupBy(*STORE_KEY).agg(*exprs("min(changed_at) AS since"))
        )
        start_partitions = record_log.partitions_of(
            updated_stores.withColumnRenamed("since", "changed_at")
        )
        affected = _partitions_since(history, start_partitions)
        versions = _recompute_versions(
            history.read(affected),
            record_log.read(_partitions_since(record_log, start_partitions)),
            updated_stores,
        )
        history.rewrite(affected, versions, tag)

    return (
        store_records(updates)
        .selectExpr(*RECORD_COLUMNS)
        .writeStream.foreachBatch(write_batch)
    )


def _partitions_since(table: Table, start_partitions: set[Partition]) -> set[Partition]:
    """Return the table's partitions for each bucket in `start_partitions`, from its earliest week on."""
    start_weeks = defaultdict(lambda: math.inf)
    for bucket, week in start_partitions:
        start_weeks[bucket] = min(start_weeks[bucket], int(week))
    return {
        (bucket, week)
        for bucket, week in table.partitions()
        if int(week) >= start_weeks[bucket]
    }


def _recompute_versions(
    versions: DataFrame, records: DataFrame, updated_stores: DataFrame
) -> DataFrame:
    """Return `versions` with each updated store's history recomputed from its `since` timestamp."""
    with_since = lookup(versions, updated_stores, STORE_KEY)
    is_stale = "(coalesce(valid_to, since) >= since) IS TRUE"
    # Seed the replay with the version in effect just before `since`, in place of all earlier records.
    seed_records = with_since.filter(f"{is_stale} AND valid_from < since").selectExpr(
        *STORE_KEY, *STATE_COLUMNS, "valid_from AS changed_at", "0L AS update_id"
    )
    replay_records = lookup(records, updated_stores, STORE_KEY, "inner").filter(
        "changed_at >= since"
    )
    recomputed = build_event_time_versions(
        seed_records.unionByName(replay_records.selectExpr(*RECORD_COLUMNS))
    )
    return with_since.filter(f"NOT ({is_stale})").drop("since").unionByName(recomputed)
