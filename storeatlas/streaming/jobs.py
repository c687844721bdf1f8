"""Start streaming jobs, resuming from their checkpoints."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from storeatlas.plans.maintenance import read_latest_communes
from storeatlas.session import task_count
from storeatlas.sources.inputs import Inputs
from storeatlas.sources.warehouse import Warehouse
from storeatlas.streaming import history, ingest, matches, monitors, state

# Jobs keyed by output table name.
JOBS = {
    "staged_updates": ingest.stage_updates,
    "validated_updates": ingest.validate_updates,
    "store_state": state.latest_state,
    "exact_survivors": state.exact_survivors,
    "store_history": history.store_history,
    "hourly_quality": monitors.hourly_quality,
    "feed_silences": monitors.feed_silences,
    "cross_feed_matches": matches.cross_feed_matches,
}

# RocksDB spills large state to disk, and changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# These settings are applied temporarily to the shared session, so jobs must start one at a time.
_START_LOCK = threading.Lock()


def start_job(
    name: str,
    inputs: Inputs,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int | None = None,
    **options,
) -> StreamingQuery:
    """Start one of `JOBS`, triggered every `interval` (e.g. '1 minute'), or `availableNow` if unset."""
    if name == "validated_updates":
        options.setdefault("communes", read_latest_communes(inputs, warehouse))
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = JOBS[name](inputs.update_stream(files_per_batch), warehouse, **options)
    # A job with a fixed `now` has no clock source, so it needs a separate checkpoint.
    checkpoint = warehouse.checkpoint_path(
        f"{name}_fixed" if options.get("now") else name
    )
    with _START_LOCK, _state_defaults(inputs.spark):
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint)


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any `STATE_SETTINGS` not set on the session. A query copies them at startup."""
    defaults = STATE_SETTINGS | {"spark.sql.shuffle.partitions": task_count(spark)}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
