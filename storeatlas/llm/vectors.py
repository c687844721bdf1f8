"""Shared vector search utilities: broadcast blocks of queries and scan corpus shards in place.

Vectors are rows of `vec_id` and `embedding`. Only vectors of the same dimension are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeatlas.session import materialize_as_parquet, new_work_dir

# Target number of embedding values per broadcast query block and per corpus shard.
BLOCK_VALUES = 2**21
SHARD_VALUES = 2**21


class Vectors(NamedTuple):
    """A batch of vectors of the same dimension, with one row of `matrix` per id."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Vectors:
        """Build a batch from an Arrow table of equal-length embeddings."""
        return cls(table["vec_id"].to_numpy(), to_matrix(table, "embedding"))

    def pick(self, indexer: slice | np.ndarray) -> Vectors:
        """Select vectors by slice, index array or boolean mask."""
        return self._make(values[indexer] for values in self)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a non-empty embedding of finite values."""
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        "vec_id IS NOT NULL AND size(embedding) > 0"
        " AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )


def search_in_blocks(
    queries: DataFrame,
    search_fn: Callable[[Broadcast], DataFrame],
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Call `search_fn` on each query block of about `block_values` values and union the results.

    Each block is broadcast, then destroyed once its results are written to the shared work
    directory. Queries are deduplicated by id, keeping the smallest embedding.
    """
    spark = queries.sparkSession
    queries = materialize_as_parquet(
        queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )
    num_blocks = (
        queries.agg(F.sum(F.size("embedding") + 1)).first()[0] or 0
    ) // block_values + 1
    output_dir = new_work_dir(spark)
    for block_id in range(num_blocks):
        block = broadcast_block(
            queries.filter(f"pmod(xxhash64(vec_id), {num_blocks}) = {block_id}")
        )
        results = search_fn(block)
        results.write.parquet(output_dir, mode="append")
        block.destroy()
    return spark.read.schema(results.schema).parquet(output_dir)


def broadcast_block(queries: DataFrame) -> Broadcast:
    """Broadcast queries as ids and a matrix per dimension. The caller must bound the row count."""
    block = {
        dim: tuple(Vectors.of(table))
        for dim, table in group_by_length(queries.toArrow())
    }
    return queries.sparkSession.sparkContext.broadcast(block)


def iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Yield a partition as (dimension, table) shards of up to about `SHARD_VALUES` values."""
    buffer, num_values = [], 0
    for batch in batches:
        buffer.append(batch)
        num_values += len(batch["embedding"].values)
        if num_values >= SHARD_VALUES:
            yield from group_by_length(pa.Table.from_batches(buffer))
            buffer, num_values = [], 0
    if buffer:
        yield from group_by_length(pa.Table.from_batches(buffer))


def group_by_length(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Group rows by embedding length."""
    lengths = pc.list_value_length(table["embedding"])
    for length in pc.unique(lengths).to_pylist():
        yield length, table.filter(pc.equal(lengths, length))


def to_matrix(table: pa.Table, column: str) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    return pc.list_flatten(table[column]).to_numpy().reshape(len(table), -1)


def rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows by score per query, with a 1-based `rank`. Lower `vec_id` wins ties.

    Spark applies the limit in every task before the shuffle.
    """
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    other_cols = [column for column in scored.columns if column != "query_id"]
    return scored.select(
        "query_id", F.row_number().over(window).alias("rank"), *other_cols
    ).filter(F.col("rank") <= k)
