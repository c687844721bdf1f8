"""Approximate nearest neighbour search by cosine similarity, using multiprobe p-stable LSH.

Each row is stored with its bucket in every hash table. A query probes its own buckets and then
perturbed ones, ordered by estimated success probability. Candidates from all tables are merged and
reranked by exact cosine similarity. The index is sharded by row, so a hot bucket is spread across
all tasks, and only each shard's top-k rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Set
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeatlas.llm.batches import concat_ranges
from storeatlas.llm.stable_hash import HashSettings, HashTables
from storeatlas.llm.vectors import (
    BLOCK_VALUES,
    Vectors,
    broadcast_block,
    group_by_length,
    to_matrix,
    rank_top_k,
    search_in_blocks,
    iter_shards,
    filter_valid_vectors,
)
from storeatlas.session import materialize_as_parquet

TARGET_RECALL = 0.97
TUNING_ROWS = 256

# Sentinel probe count that requests an exhaustive search of all buckets.
ALL_BUCKETS = 2**31

RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index whose `rows` (`vec_id`, `embedding`, `buckets`) can be saved and reloaded.

    Null ids, null, empty or zero vectors, and vectors with a null or non-finite component are
    excluded. Duplicate rows are kept, both in the index and in search results.
    """

    rows: DataFrame
    settings: HashSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: HashSettings = HashSettings()
    ) -> NeighbourIndex:
        """Build the index by hashing every row, without a shuffle."""
        vectors = _filter_normalizable_vectors(vectors)

        def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for dim, rows in group_by_length(pa.table(batch)):
                    matrix = to_matrix(rows, "embedding").astype(float)
                    keys = HashTables(settings, dim).buckets(
                        matrix / _norms(matrix)[:, None]
                    )
                    key_lists = pa.FixedSizeListArray.from_arrays(
                        keys.ravel(), settings.tables
                    )
                    buckets = key_lists.cast(pa.list_(pa.int64()))
                    yield from rows.append_column("buckets", buckets).to_batches()

        schema = StructType(
            [*vectors.schema, *StructType.fromDDL("buckets array<long>")]
        )
        return cls(
            materialize_as_parquet(vectors.mapInArrow(add_buckets, schema)), settings
        )

    def probes_for(
        self, k: int, recall: float = TARGET_RECALL, tuning_rows: int = TUNING_ROWS
    ) -> int:
        """Return the minimum probe count that reaches the target `recall` at `k`.

        Recall is measured against a brute-force search of the whole index, using a sample of
        `tuning_rows` indexed rows as queries. Returns `ALL_BUCKETS` if no probe count is enough.
        """
        sample = self.rows.drop("buckets").orderBy(F.xxhash64("vec_id", "embedding"))
        block = broadcast_block(sample.limit(tuning_rows))

        def search_exact(
            shard: Shard, query_id: int, query: np.ndarray
        ) -> list[np.ndarray]:
            indices, scores = shard.nearest(query_id, query, k, ALL_BUCKETS)
            return [shard.ids[indices], scores, shard.probes_to_reach(query, indices)]

        ground_truth = rank_top_k(
            self._scan(block, search_exact, f"{RESULT_SCHEMA}, probes long"), k
        )
        probe_counts = [row.probes for row in ground_truth.collect()] or [0]
        block.destroy()
        return max(
            self.settings.tables,
            int(np.quantile(probe_counts, recall, method="higher")),
        )

    def search(
        self, queries: DataFrame, k: int, probes: int, block_values: int = BLOCK_VALUES
    ) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and cosine `score` for each query's top `k` results.

        Ties go to the smaller `vec_id`, and rows with the query's own id are excluded. A query
        with fewer than `k` candidates in `probes` buckets falls back to an exhaustive search.
        """

        def find_top_k(
            block: Broadcast, num_probes: int, skip_ids: Set[int] = frozenset()
        ) -> DataFrame:
            def search_shard(
                shard: Shard, query_id: int, query: np.ndarray
            ) -> list[np.ndarray]:
                indices, scores = shard.nearest(query_id, query, k, num_probes)
                return [shard.ids[indices], scores]

            return rank_top_k(
                self._scan(block, search_shard, RESULT_SCHEMA, skip_ids), k
            )

        def search_block(block: Broadcast) -> DataFrame:
            results = materialize_as_parquet(find_top_k(block, probes))
            completed_queries = results.filter(F.col("rank") == k).select("query_id")
            completed_ids = {row.query_id for row in completed_queries.collect()}
            if len(completed_ids) == sum(len(ids) for ids, _ in block.value.values()):
                return results
            fallback_results = find_top_k(block, ALL_BUCKETS, skip_ids=completed_ids)
            return results.join(completed_queries, "query_id", "left_semi").union(
                fallback_results
            )

        return search_in_blocks(
            _filter_normalizable_vectors(queries), search_block, block_values
        )

    def _scan(
        self,
        block: Broadcast,
        search_fn: Callable[[Shard, int, np.ndarray], list[np.ndarray]],
        schema_ddl: str,
        skip_ids: Set[int] = frozenset(),
    ) -> DataFrame:
        """Apply `search_fn` to every query and shard, prepending the query id to its columns."""
        settings = self.settings
        schema = StructType.fromDDL(schema_ddl)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for dim, rows in iter_shards(batches):
                shard = Shard(rows, HashTables(settings, dim))
                results = []
                for query_id, query in zip(*block.value.get(dim, ())):
                    if query_id not in skip_ids:
                        columns = search_fn(shard, query_id, query.astype(float))
                        results.append([np.full(len(columns[0]), query_id), *columns])
                if results:
                    yield pa.record_batch(
                        list(map(np.concatenate, zip(*results))), schema.names
                    )

        return self.rows.mapInArrow(scan_partition, schema)


class Shard:
    """A subset of indexed vectors with the same dimension, held in a task's memory."""

    def __init__(self, rows: pa.Table, tables: HashTables):
        self.ids, matrix = Vectors.of(rows)
        self._matrix = matrix.astype(float)
        self._norms = _norms(self._matrix)
        self._buckets = to_matrix(rows, "buckets")
        self._tables = tables

    def nearest(
        self, query_id: int, query: np.ndarray, k: int, probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and cosine scores of the top `k` rows in the first `probes` buckets."""
        indices = np.flatnonzero(self._met(query, probes) & (self.ids != query_id))
        # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie.
        dot_products = np.einsum("ij,j->i", self._matrix[indices], query)
        scores = dot_products / (self._norms[indices] * _norms(query))
        if len(indices) > k:
            in_top_k = scores >= np.partition(scores, -k)[-k]
            indices = indices[in_top_k]
            scores = scores[in_top_k]
        top_k = np.lexsort((self.ids[indices], -scores))[:k]
        return indices[top_k], scores[top_k]

    def probes_to_reach(self, query: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the number of probes the query needs to retrieve each row in `indices`."""
        keys = self._tables.probes(query / _norms(query))
        hits = (
            np.flatnonzero(np.isin(keys, buckets)) for buckets in self._buckets[indices]
        )
        return np.array(
            [hit[0] + 1 if len(hit) else ALL_BUCKETS for hit in hits], np.int64
        )

    def _met(self, query: np.ndarray, probes: int) -> np.ndarray:
        mask = np.full(len(self.ids), probes >= ALL_BUCKETS)
        if probes < ALL_BUCKETS:
            keys, indices = self._directory
            probe_keys = np.sort(self._tables.probes(query / _norms(query))[:probes])
            starts = np.searchsorted(keys, probe_keys)
            mask[
                indices[
                    concat_ranges(
                        starts, np.searchsorted(keys, probe_keys, "right") - starts
                    )
                ]
            ] = True
        return mask

    @cached_property
    def _directory(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted bucket keys of all tables, and the row index for each key."""
        order = np.argsort(self._buckets, axis=None)
        return self._buckets.ravel()[order], order // self._buckets.shape[1]


def _filter_normalizable_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = (
        "aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x))"
    )
    return filter_valid_vectors(vectors).filter(
        f"{squared_norm} NOT IN (0D, double('inf'))"
    )


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors))
