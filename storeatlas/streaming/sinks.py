"""Idempotent table sinks for streaming micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from storeatlas.sources.tables import Table


def batch_tag(batch_id: int) -> str:
    """Return the commit tag used to detect a replayed micro-batch."""
    return f"batch-{batch_id}"


def upsert_writer(changes_df: DataFrame, table: Table) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's updated aggregate rows into `table`."""
    return changes_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_df, batch_tag(batch_id))
    )
