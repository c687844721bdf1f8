"""Exact top-k inner products by the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The dimensions are split into `m` slices. For a query, each slice of each shard yields a list of
partial scores, and a row's score is the sum of its entries in the `m` lists.

1. Take the top entries of each list. The k-th best score among those rows is a safe cutoff.
2. Broadcast the cutoff. A row that meets it scores at least `cutoff / m` in some list, so only
   entries meeting that uniform threshold are needed. Prune rows whose upper bound is too low.
3. Look up the remaining partial scores of the candidate rows and rank the totals.

All partial scores for a row are in one task, so the last two phases share a pass, and only rows
that meet the cutoff are shuffled. The corpus is scanned twice per query block and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeatlas.llm.vectors import (
    BLOCK_VALUES,
    SHARD_VALUES,
    Vectors,
    rank_top_k,
    search_in_blocks,
    iter_shards,
    filter_valid_vectors,
)

SLICES = 2
MAX_SCORES_IN_MEMORY = 2**20
LOWEST, HIGHEST = -(2**63), 2**63 - 1

Entries = tuple[np.ndarray, np.ndarray]


def quantize(vectors_df: DataFrame, scale: float) -> DataFrame:
    """Drop invalid vectors and convert each component `x` to the long `floor(scale * x)`."""
    return filter_valid_vectors(vectors_df).withColumn(
        "embedding",
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)),
    )


def top_k(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int,
    num_slices: int = SLICES,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's `k` highest inner products.

    Both inputs hold integer vectors. Ties go to the smaller `vec_id`. Rows with the query's own id
    are excluded, and other duplicate rows are ranked separately. Null ids, null or empty vectors
    and vectors with a null component are ignored. Scores are clamped to the range of a long.
    """
    queries_df, corpus_df = (
        filter_valid_vectors(df).withColumn(
            "embedding", F.col("embedding").cast("array<long>")
        )
        for df in (queries_df, corpus_df)
    )
    # Any k rows give a safe cutoff, so fewer entries per list are needed as the shard count grows.
    shard_count = (
        corpus_df.agg(F.sum(F.size("embedding"))).first()[0] or 0
    ) // SHARD_VALUES + 1
    depth = min(k, math.ceil(4 * k / shard_count))

    def search_block(block: Broadcast) -> DataFrame:
        candidates_df = _scan(
            corpus_df, block, num_slices, depth, lambda lists: lists.heads(depth)
        )
        kth_best_df = (
            rank_top_k(candidates_df, k)
            .filter(F.col("rank") == k)
            .select("query_id", "score")
        )
        cutoffs = corpus_df.sparkSession.sparkContext.broadcast(
            dict(kth_best_df.collect())
        )
        return rank_top_k(
            _scan(
                corpus_df, block, num_slices, k, lambda lists: lists.over(cutoffs.value)
            ),
            k,
        )

    return search_in_blocks(queries_df, search_block, block_values)


class ScoreLists:
    """Partial scores for a batch of queries against a shard. Entries are (query, row) indices."""

    def __init__(self, queries: Vectors, rows: Vectors, num_slices: int):
        self._query_ids = queries.ids
        self._row_ids = rows.ids
        slices = (
            np.array_split(vectors.matrix, num_slices, axis=1)
            for vectors in (queries, rows)
        )
        self._lists = [
            query_slice @ row_slice.T for query_slice, row_slice in zip(*slices)
        ]

    def heads(self, depth: int) -> Entries:
        """Return the top `depth` entries of each list, plus one to allow for a self-match."""
        num_rows = len(self._row_ids)
        start = max(0, num_rows - depth - 1)
        row_idx = np.hstack(
            [np.argpartition(scores, start)[:, start:] for scores in self._lists]
        )
        return np.divmod(
            np.unique(row_idx + num_rows * np.arange(len(row_idx))[:, None]), num_rows
        )

    def over(self, cutoffs: dict[int, int]) -> Entries:
        """Return the entries that meet each query's cutoff, or all entries if it has no cutoff."""
        cutoff = np.array(
            [cutoffs.get(query_id, LOWEST) for query_id in self._query_ids.tolist()]
        )
        cutoff = np.where(
            cutoff > LOWEST, cutoff.astype(self._lists[0].dtype), -math.inf
        )
        m = len(self._lists)
        # Scale both sides by m to keep the threshold an integer.
        meets_threshold = np.logical_or.reduce(
            [m * scores >= cutoff[:, None] for scores in self._lists]
        )
        query_idx, row_idx = np.nonzero(meets_threshold)
        upper_bound = sum(
            np.maximum(m * scores[query_idx, row_idx], cutoff[query_idx] - 1)
            for scores in self._lists
        )
        is_candidate = upper_bound >= m * cutoff[query_idx]
        query_idx, row_idx = query_idx[is_candidate], row_idx[is_candidate]
        meets_cutoff = self._totals(query_idx, row_idx) >= cutoff[query_idx]
        return query_idx[meets_cutoff], row_idx[meets_cutoff]

    def best(self, entries: Entries, limit: int) -> list[np.ndarray]:
        """Return query ids, row ids and exact scores for each query's top `limit` entries."""
        query_idx, row_idx = entries
        score = self._totals(query_idx, row_idx).clip(LOWEST, HIGHEST).astype(np.int64)
        query_id = self._query_ids[query_idx]
        vec_id = self._row_ids[row_idx]
        order = np.lexsort((vec_id, ~score, query_idx))
        order = order[query_id[order] != vec_id[order]]
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < limit
        ]
        return [query_id[order], vec_id[order], score[order]]

    def _totals(self, query_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        return sum(scores[query_idx, row_idx] for scores in self._lists)


def _scan(
    corpus_df: DataFrame,
    block: Broadcast,
    num_slices: int,
    limit: int,
    select_entries: Callable[[ScoreLists], Entries],
) -> DataFrame:
    """Scan the corpus once and return the top `limit` selected entries per query and shard."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, shard in iter_shards(batches):
            if dim not in block.value:
                continue
            queries, rows = _cast_to_exact_dtype(
                Vectors(*block.value[dim]), Vectors.of(shard)
            )
            batch_size = MAX_SCORES_IN_MEMORY // len(shard) + 1
            for start in range(0, len(queries.ids), batch_size):
                lists = ScoreLists(
                    queries.pick(slice(start, start + batch_size)), rows, num_slices
                )
                top_matches = lists.best(select_entries(lists), limit)
                yield pa.record_batch(
                    top_matches, names=["query_id", "vec_id", "score"]
                )

    return corpus_df.mapInArrow(
        scan_partition, "query_id long, vec_id long, score long"
    )


def _cast_to_exact_dtype(*operands: Vectors) -> list[Vectors]:
    """Cast to doubles if sums stay well below 2**53 and so are exact, otherwise to Python ints."""
    max_product = math.prod(
        np.abs(vectors.matrix.astype(float)).max() for vectors in operands
    )
    dtype = float if max_product * operands[0].matrix.shape[1] < 2**43 else object
    return [Vectors(vectors.ids, vectors.matrix.astype(dtype)) for vectors in operands]
