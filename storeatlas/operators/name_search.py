"""Candidate generation: shortlist the places with the most similar names for each distinct text.

Spark's `levenshtein` compares one pair at a time, which is too slow for texts with no exact match.
Instead, `NameIndex` selects candidates on the executors and the caller scores them.

Texts need a `spelling` column. Reference entries need `spelling` and a `place` struct.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from storeatlas.operators.name_index import NameIndex
from storeatlas.session import materialize, task_count

TEXTS_PER_TASK = 100_000


def _struct_to_numpy(spellings: pa.StructArray) -> list[np.ndarray]:
    return [field.to_numpy(zero_copy_only=False) for field in spellings.flatten()]


def _build_search_fn(
    entries: pa.Table, above: float
) -> Callable[[pa.StructArray], pa.RecordBatch]:
    """Index `entries` and return a function mapping spellings to (`spelling`, `shortlist`) rows."""
    index = NameIndex(*_struct_to_numpy(entries["spelling"].combine_chunks()))
    places = entries["place"].combine_chunks()

    def search(spellings: pa.StructArray) -> pa.RecordBatch:
        text_idx, place_idx = index.closest(*_struct_to_numpy(spellings), 1 - above)
        order = np.argsort(text_idx)
        offsets = np.searchsorted(text_idx[order], np.arange(len(spellings) + 1))
        shortlists = pa.ListArray.from_arrays(offsets, places.take(place_idx[order]))
        return pa.record_batch({"spelling": spellings, "shortlist": shortlists})

    return search


def _shortlist_type(entries: DataFrame) -> ArrayType:
    """Return the `shortlist` type without field metadata, which Arrow would not preserve."""
    fields = (
        StructField(field.name, field.dataType)
        for field in entries.schema["place"].dataType
    )
    return ArrayType(StructType(list(fields)))


def _result_schema(texts: DataFrame, entries: DataFrame) -> StructType:
    return (
        texts.select("spelling")
        .schema.toNullable()
        .add("shortlist", _shortlist_type(entries))
    )


def shortlists_by_broadcast(
    texts: DataFrame, entries: DataFrame, fetched: pa.Table, above: float
) -> DataFrame:
    """Fill null `shortlist` values by broadcasting `fetched`, the collected copy of `entries`.

    `texts` may have duplicates and extra columns. Each task searches for duplicate texts together.
    """
    broadcast_entries = texts.sparkSession.sparkContext.broadcast(fetched)

    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        search = _build_search_fn(broadcast_entries.value, above)
        for spellings in batches:
            folded, _, raw_lengths = _struct_to_numpy(spellings)
            is_query = (
                spellings.field("folded").is_valid().to_numpy(zero_copy_only=False)
            )
            is_first = is_query.copy()
            is_first[1:] &= (folded[1:] != folded[:-1]) | (
                raw_lengths[1:] != raw_lengths[:-1]
            )
            shortlists = search(spellings.filter(is_first))["shortlist"]
            yield shortlists.take(pa.array(np.cumsum(is_first) - 1, mask=~is_query))

    # Mark the UDF nondeterministic so the optimizer cannot drop the sort or repeat the search.
    search_udf = F.arrow_udf(
        search_batches, _shortlist_type(entries)
    ).asNondeterministic()
    empty_query = "struct(string(NULL) AS folded, 0 AS width, 0 AS letters)"
    needs_search = "shortlist IS NULL AND spelling.folded IS NOT NULL"
    return (
        texts.selectExpr("*", f"if({needs_search}, spelling, {empty_query}) AS _asked")
        # Sort so that equal-length texts are batched together and duplicates are searched once.
        .sortWithinPartitions("_asked.width", "_asked.folded", "_asked.letters")
        .withColumn("shortlist", F.coalesce("shortlist", search_udf("_asked")))
        .drop("_asked")
    )


def build_sharded_shortlists(
    texts: DataFrame, entries: DataFrame, num_shards: int, above: float
) -> DataFrame:
    """Add `shortlist` for `entries` of any size by cogrouping each shard with each text batch."""
    texts = materialize(texts)
    num_batches = max(
        task_count(texts.sparkSession), math.ceil(texts.count() / TEXTS_PER_TASK)
    )
    batched_texts = texts.to(texts.schema.toNullable()).selectExpr(
        "*",
        f"pmod(hash(spelling), {num_batches}) AS batch",
        f"explode(sequence(0, {num_shards - 1})) AS shard",
    )
    sharded_entries = entries.to(entries.schema.toNullable()).selectExpr(
        "*",
        f"explode(sequence(0, {num_batches - 1})) AS batch",
        f"pmod(hash(place), {num_shards}) AS shard",
    )

    def search_shard(batch: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.table(
            _build_search_fn(shard, above)(batch["spelling"].combine_chunks())
        )

    return (
        batched_texts.groupBy("batch", "shard")
        .cogroup(sharded_entries.groupBy("batch", "shard"))
        .applyInArrow(search_shard, _result_schema(texts, entries))
        .groupBy("spelling")
        .agg(F.expr("flatten(collect_list(shortlist)) AS shortlist"))
    )
