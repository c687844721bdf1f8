"""Pack documents into fixed-length sequences that each mix the sources in target proportions.

Each source is a queue of its documents' tokens, in a seeded random order. Deficit round-robin
interleaves the queues, one round per window, and the output is split every `window` tokens. Each
queue is divided into chunks that are processed in parallel: a running sum gives each document's
position in the queue, and the schedule gives every queue's deficit at that position.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeatlas.llm.batches import (
    to_byte_buffer,
    chunks,
    from_byte_buffer,
    map_column,
    get_offsets,
    sanitized_text,
)
from storeatlas.llm.round_robin import Schedule
from storeatlas.llm.vocabulary import Vocabulary
from storeatlas.operators.scans import sum_before, with_scans
from storeatlas.session import materialize_as_parquet, task_count

WINDOW = 2048
MAX_QUEUES = 256
MAX_CHUNK_TOKENS = 2**24
CHUNKS_PER_TASK = 8
PIECE_FIELDS = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(
    documents: DataFrame,
    tokenizer: str,
    eos_id: int,
    window: int = WINDOW,
    weights: Mapping[str, float] | None = None,
    granularity: int = 1,
    max_queues: int = MAX_QUEUES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split the ids into pieces assigned to sequences.

    Each piece has `doc_id`, `source`, its `start` and `length` within the document's `doc_tokens`,
    its `sequence_id` and `offset` in that sequence, and its `ids` as little-endian uint32 values.
    Every token belongs to exactly one piece, and all sequences except the last are full. The
    result does not depend on how the input is partitioned.

    `weights` sets target shares for some sources. The others default to their share of the corpus,
    and the shares are normalized to sum to 1. When a source is exhausted, the rest take its share.
    Queues emit `granularity` tokens at a time: a larger value splits small sources less often but
    tracks the proportions less closely. The `max_queues` largest sources each get their own queue,
    with weighted sources taking priority. All other sources and the null source share an overflow
    queue.

    A null or empty text is encoded as just `eos_id`. Duplicate rows are each packed.
    """
    weights = dict(weights or {})
    if window % granularity or any(weight <= 0 for weight in weights.values()):
        raise ValueError(
            "the grain must divide the window, and weights must be positive"
        )
    vocabulary = Vocabulary(documents.sparkSession, tokenizer)
    id_dtype = np.dtype(
        "<u2" if max(vocabulary.codec.size - 1, eos_id) < 2**16 else "<u4"
    )
    encoded = materialize_as_parquet(
        _encode_documents(documents, vocabulary, eos_id, id_dtype, seed)
    )

    sources, token_counts = _plan_queues(encoded, list(weights), max_queues)
    shares = [
        weights.get(name, n / max(1, sum(token_counts)))
        for name, n in zip(sources, token_counts)
    ]
    schedule = Schedule(token_counts, shares, window, granularity)
    passthrough_fields = encoded.select("doc_id", "source").schema
    schema = StructType([*passthrough_fields, *StructType.fromDDL(PIECE_FIELDS)])

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch["ids"]):
                for run in _iter_contiguous_runs(batch[part]):
                    yield pa.record_batch(
                        _split_into_pieces(run, schedule, window, id_dtype),
                        schema.names,
                    )

    return _assign_queue_positions(encoded, sources, token_counts).mapInArrow(
        split_partition, schema
    )


def build_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, piece `offsets` and `ids`.

    The ids are padded to `window` unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("sort_array(collect_list(offset))").alias("offsets"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_ids = f"rpad(ids, {4 * window}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    return sequences.withColumn(
        "ids", F.expr(f"if(bit_count(n_tokens) > 1, {padded_ids}, ids)")
    )


def _encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    id_dtype: np.dtype,
    seed: int,
) -> DataFrame:
    """Encode each row as compact binary token ids and add a seeded random sort key, `lot`."""

    def encode(texts: pa.Array) -> list:
        ids = vocabulary.codec.encode(texts)
        offsets = get_offsets(ids)
        ids_with_eos = np.insert(
            ids.values.to_numpy().astype(id_dtype), offsets[1:], eos_id
        )
        offsets += np.arange(len(offsets))
        return [
            np.diff(offsets),
            from_byte_buffer(ids_with_eos, offsets * id_dtype.itemsize, pa.binary()),
        ]

    source = F.col("source").cast("string")
    sort_key = F.xxhash64(F.lit(seed), "doc_id", source, sanitized_text()).alias("lot")
    schema_ddl = "doc_tokens long, ids binary"
    return map_column(
        documents, sanitized_text(), encode, schema_ddl, ["doc_id", source, sort_key]
    )


def _plan_queues(
    encoded: DataFrame, weighted_sources: list[str], max_queues: int
) -> tuple[list[str | None], list[int]]:
    """Return each queue's source and token count, ending with the overflow queue (`None`)."""
    totals = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    top_sources = (
        totals.filter("source IS NOT NULL")
        .orderBy(
            F.col("source").isin(weighted_sources).desc(), F.desc("tokens"), "source"
        )
        .take(max_queues)
    )
    token_counts = [row.tokens for row in top_sources]
    overflow_tokens = (encoded.agg(F.sum("doc_tokens")).first()[0] or 0) - sum(
        token_counts
    )
    return [*(row.source for row in top_sources), None], [
        *token_counts,
        overflow_tokens,
    ]


def _assign_queue_positions(
    encoded: DataFrame, sources: list[str | None], token_counts: list[int]
) -> DataFrame:
    """Add each row's `queue` and token offset, `place`, sorting within chunks of bounded size."""
    target_chunks = CHUNKS_PER_TASK * task_count(encoded.sparkSession)
    chunk_tokens = min(MAX_CHUNK_TOKENS, sum(token_counts) // target_chunks + 1)
    num_chunks = F.lit([count // chunk_tokens + 1 for count in token_counts])[
        F.col("queue")
    ]
    # Chunks (`stretch`) are ranges of the sort key, so the chunk count does not affect the order.
    chunked = encoded.withColumn("queue", _queue_index(sources)).withColumn(
        "stretch", F.floor((F.col("lot") / 2.0**64 + 0.5) * num_chunks)
    )
    chunk_sizes = materialize_as_parquet(
        chunked.groupBy("queue", "stretch").agg(F.sum("doc_tokens").alias("tokens"))
    )
    # Prepend a row to each chunk holding the token total of all earlier chunks in its queue.
    offset_rows = with_scans(
        chunk_sizes, ["queue"], ["stretch"], {"doc_tokens": sum_before("tokens")}
    )
    running_window = (
        Window.partitionBy("queue", "stretch")
        .orderBy(F.asc_nulls_first("lot"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        chunked.unionByName(offset_rows.drop("tokens"), allowMissingColumns=True)
        .withColumn(
            "place", F.sum("doc_tokens").over(running_window) - F.col("doc_tokens")
        )
        .filter("lot IS NOT NULL")
        .drop("lot", "stretch")
    )


def _queue_index(sources: list[str | None]) -> Column:
    position = F.array_position(F.lit(sources).cast("array<string>"), F.col("source"))
    return (F.when(position > 0, position).otherwise(len(sources)) - 1).cast("int")


def _iter_contiguous_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of documents that are contiguous in the same queue."""
    queues, positions, sizes = (
        batch[name].to_numpy() for name in ("queue", "place", "doc_tokens")
    )
    boundaries = (
        np.flatnonzero((np.diff(queues) != 0) | (np.diff(positions) != sizes[:-1])) + 1
    )
    return (batch[start:stop] for start, stop in pairwise([0, *boundaries, len(batch)]))


def _split_into_pieces(
    run: pa.RecordBatch, schedule: Schedule, window: int, id_dtype: np.dtype
) -> list:
    """Split a run at every document, round-robin turn and sequence boundary."""
    positions = run["place"].to_numpy()
    sizes = run["doc_tokens"].to_numpy()
    first = positions[0]
    end = positions[-1] + sizes[-1]
    turns = schedule.turns(run["queue"][0].as_py(), first, end)
    sequence_starts = np.minimum(turns.start + -turns.output_start % window, turns.stop)
    boundaries = np.unique(
        np.concatenate([positions, [end], turns.start, sequence_starts]).clip(
            first, end
        )
    )

    starts = boundaries[:-1]
    doc_idx = np.searchsorted(positions, starts, "right") - 1
    turn_idx = np.searchsorted(turns.start, starts, "right") - 1
    sequence_id, offset = np.divmod(
        turns.output_start[turn_idx] + starts - turns.start[turn_idx], window
    )
    ids = to_byte_buffer(run["ids"])[0].view(id_dtype).astype("<u4")
    return [
        run["doc_id"].take(doc_idx),
        run["source"].take(doc_idx),
        starts - positions[doc_idx],
        np.diff(boundaries),
        sizes[doc_idx],
        sequence_id,
        offset,
        from_byte_buffer(ids, 4 * (boundaries - first), pa.binary()),
    ]
