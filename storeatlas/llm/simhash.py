"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

Only fingerprints are shuffled to find the groups, and each distinct fingerprint is searched
once, so exact duplicates add no search cost.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storeatlas.llm.batches import map_column, sanitized_text
from storeatlas.llm.pivot_search import MAX_CELL_ROWS, find_spanning_edges
from storeatlas.llm.sieve import select_one_row_per_key
from storeatlas.operators.components import connected_components
from storeatlas.operators.skew import lookup
from storeatlas.session import materialize_as_parquet

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

# Process long texts in blocks that end on word boundaries.
BLOCK_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (64 bits in a long) and `component_id` for every row.

    Fingerprints within Hamming distance `max_bits` are connected, and `component_id` is the
    smallest id in the connected component. A null or blank text has fingerprint 0 and is grouped
    normally. Rows with a null id are grouped too; `component_id` is null only if all its ids are.
    """
    fingerprints_df = _compute_fingerprints(documents, F.col("doc_id"), shingle_words)
    representatives_df = _find_group_representatives(
        fingerprints_df, max_bits, max_cell_rows
    )
    return lookup(fingerprints_df, representatives_df, ["fingerprint"]).toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest `doc_id`, with all its columns.

    Null ids sort last. Ties on id are broken arbitrarily but deterministically.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(sanitized_text()).alias("content"),
    )
    fingerprints_df = _compute_fingerprints(documents, row_key, shingle_words)
    representatives_df = _find_group_representatives(
        fingerprints_df, max_bits, MAX_CELL_ROWS
    ).selectExpr("string(leader)")
    return select_one_row_per_key(
        documents,
        row_key.cast("string"),
        fingerprints_df.selectExpr("string(member)"),
        representatives_df,
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a UTF-8 text's SimHash: the bits set in over half its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Repeated shingles count each
    time, and a text shorter than a shingle is treated as a single shingle.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for block in BLOCK_PATTERN.finditer(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + block[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    if not num_shingles:
        return xxh64_intdigest(b" ".join(words), HASH_SEED) if words else 0
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), "little")


def _compute_fingerprints(
    documents: DataFrame, row_key: Column, shingle_words: int
) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        fingerprints = (fingerprint(text, shingle_words) for text in texts.to_pylist())
        return [np.fromiter(fingerprints, np.uint64).view(np.int64)]

    content = sanitized_text().cast("binary")
    return materialize_as_parquet(
        map_column(
            documents,
            content,
            fingerprint_batch,
            "fingerprint long",
            [row_key.alias("member")],
        )
    )


def _find_group_representatives(
    fingerprints_df: DataFrame, max_bits: int, max_cell_rows: int
) -> DataFrame:
    """Map each distinct `fingerprint` to `leader`, the smallest `member` in its group."""
    distinct_df = materialize_as_parquet(
        fingerprints_df.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    edges_df = find_spanning_edges(
        distinct_df.select("fingerprint"), max_bits, max_cell_rows
    )
    components_df = connected_components(edges_df).toDF("fingerprint", "component")
    representatives_df = (
        components_df.join(distinct_df, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    return distinct_df.join(
        lookup(components_df, representatives_df, ["component"]), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("leader", "first").alias("leader"))
