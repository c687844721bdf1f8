"""Link near-duplicate 64-bit fingerprints by Hamming distance, using a pivot distance table.

A fingerprint's coordinates are its Hamming distances to 64 reference fingerprints, the pivots. By
the triangle inequality, the difference in any coordinate is a lower bound on the distance between
two fingerprints. Candidate pairs are pruned with that bound, and the rest are verified exactly.

The table also provides blocking keys with no false negatives. Each *near* pivot is the origin with
two bits flipped, so a differing bit changes only one near coordinate relative to the origin
coordinate. With `b` bands of near coordinates, fingerprints `d` bits apart therefore match on at
least `b - d` bands. Each combination of that many bands defines a blocking key, `cell`, and
fingerprints are only compared within a cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storeatlas.functions.sql import exprs
from storeatlas.operators.components import connected_components, union_find
from storeatlas.operators.skew import lookup
from storeatlas.session import materialize_as_parquet, task_count

# The origin and the far pivots are rows of a Hadamard matrix: any two are 32 bits apart.
FAR_PIVOTS = [
    sum(((row & bit).bit_count() & 1) << bit for bit in range(64)) for row in range(32)
]
NEAR_PIVOTS = [0b11 << bit for bit in range(0, 64, 2)]
PIVOTS = np.array(FAR_PIVOTS + NEAR_PIVOTS, np.uint64)
PIVOTS_PER_TEST = 16

# Probability that two unrelated fingerprints match on a given near coordinate.
RANDOM_MATCH_PROBABILITY = 3 / 8
USUAL_CELL_ROWS = 512
MAX_CELL_ROWS = 2048
MAX_CELLS_PER_FINGERPRINT = 256
ROWS_PER_SEARCH = 50_000


def find_spanning_edges(
    fingerprints: DataFrame, max_bits: int, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return edges that connect distinct `fingerprint` values as all pairs within `max_bits` would.

    A task emits at most one edge per fingerprint it searches, rather than every pair in a group.
    Skewed cells are salted into slices. Searching each slice separately already connects most of
    such a cell, so only the fingerprints outside its largest component are then compared against
    all of its slices.
    """
    if not 0 <= max_bits <= len(NEAR_PIVOTS) - 2:
        raise ValueError(f"max_bits must be between 0 and {len(NEAR_PIVOTS) - 2}")
    cells = _assign_cells(
        fingerprints, max_bits, choose_bands_per_cell(fingerprints.count(), max_bits)
    )
    slice_rows = max_cell_rows // 2
    skewed_cells = materialize_as_parquet(
        cells.groupBy("cell")
        .count()
        .filter(f"count > {max_cell_rows}")
        .selectExpr("cell", f"ceil(count / {slice_rows}) AS slices")
    )
    if skewed_cells.isEmpty():
        return _search_cells(cells, max_bits)
    salted = lookup(cells, skewed_cells, ["cell"]).selectExpr(
        "*", "pmod(xxhash64(cell, fingerprint), slices) AS slice"
    )
    slice_edges = materialize_as_parquet(
        _search_cells(
            salted.selectExpr("xxhash64(cell, slice)", "fingerprint"), max_bits
        )
    )
    cross_slice_cells = _pair_unmatched_with_slices(
        salted.filter("slices IS NOT NULL"), slice_edges, slice_rows
    )
    return slice_edges.union(_search_cells(cross_slice_cells, max_bits))


def choose_bands_per_cell(num_fingerprints: int, max_bits: int) -> int:
    """Choose how many bands define a cell. More bands give smaller cells but more replication."""
    bands_per_cell = 2
    while (
        num_fingerprints
        * RANDOM_MATCH_PROBABILITY
        ** (len(NEAR_PIVOTS) * bands_per_cell / (bands_per_cell + max_bits))
        > USUAL_CELL_ROWS
        and bands_per_cell + max_bits < len(NEAR_PIVOTS)
        and math.comb(bands_per_cell + 1 + max_bits, max_bits)
        <= MAX_CELLS_PER_FINGERPRINT
    ):
        bands_per_cell += 1
    return bands_per_cell


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return one row of pivot distances per unsigned fingerprint."""
    return np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS], axis=1
    ).view(np.int8)


def _assign_cells(
    fingerprints: DataFrame, max_bits: int, bands_per_cell: int
) -> DataFrame:
    coordinates = [
        f"bit_count(fingerprint ^ {pivot}L) - bit_count(fingerprint)"
        for pivot in np.array(NEAR_PIVOTS, np.uint64).view(np.int64)
    ]
    num_bands = bands_per_cell + max_bits
    bands = {
        f"band_{n}": f"xxhash64({n}, {', '.join(coordinates[n::num_bands])})"
        for n in range(num_bands)
    }
    cell_keys = (
        f"xxhash64({', '.join(names)})" for names in combinations(bands, bands_per_cell)
    )
    return fingerprints.selectExpr(
        "fingerprint", *(f"{band} AS {name}" for name, band in bands.items())
    ).selectExpr(f"explode(array({', '.join(cell_keys)})) AS cell", "fingerprint")


def _pair_unmatched_with_slices(
    skewed_rows: DataFrame, edges: DataFrame, slice_rows: int
) -> DataFrame:
    """Build cells pairing each slice with each batch of rows outside its cell's largest component."""
    components = connected_components(edges).toDF("fingerprint", "linked_to")
    members = materialize_as_parquet(
        skewed_rows.join(components, "fingerprint", "left").selectExpr(
            *skewed_rows.columns, "coalesce(linked_to, fingerprint) AS component"
        )
    )
    disconnected_cells = (
        members.groupBy("cell", "component")
        .count()
        .groupBy("cell")
        .agg(
            *exprs(
                "max(struct(count, component)).component AS main",
                f"ceil((sum(count) - max(count)) / {slice_rows}) AS batches",
            )
        )
        .filter("batches > 0")
    )
    batch_id = "pmod(xxhash64(fingerprint), batches)"
    member_keys = (
        "transform(sequence(0, batches - 1), batch -> xxhash64(cell, slice, batch))"
    )
    unmatched_keys = f"transform(sequence(0, slices - 1), other -> xxhash64(cell, other, {batch_id}))"
    cell_keys = f"if(component = main, {member_keys}, array_union({member_keys}, {unmatched_keys}))"
    return lookup(members, disconnected_cells, ["cell"], "inner").selectExpr(
        f"explode({cell_keys})", "fingerprint"
    )


def _search_cells(cells: DataFrame, max_bits: int) -> DataFrame:
    """Find the edges within each cell, given (cell, fingerprint) rows."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_ids, fingerprints in _rebatch_by_cell(batches):
            yield pa.record_batch(
                _find_component_edges(cell_ids, fingerprints, max_bits),
                names=["one", "other"],
            )

    return (
        cells.toDF("cell", "fingerprint")
        .repartition(task_count(cells.sparkSession), "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(search_partition, "one long, other long")
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by cell so that no cell is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_cell_start = np.searchsorted(buffer[0], buffer[0, -1])
        if last_cell_start >= ROWS_PER_SEARCH:
            yield buffer[:, :last_cell_start]
            buffer = buffer[:, last_cell_start:]
    if buffer.size:
        yield buffer


def _find_component_edges(
    cell_ids: np.ndarray, fingerprints: np.ndarray, max_bits: int
) -> list[np.ndarray]:
    """Link each fingerprint to the smallest one in its component of within-cell matches.

    Rows are sorted by cell and first coordinate, so each row's candidates directly follow it.
    The search is vectorized across cells by pairing each row with the row `gap` positions later.
    """
    nodes, node_ids = np.unique(fingerprints.view(np.uint64), return_inverse=True)
    distances = compute_pivot_distances(nodes)
    distance_blocks = [
        part.copy() for part in np.hsplit(distances, len(PIVOTS) // PIVOTS_PER_TEST)
    ]
    sort_keys = (
        128 * np.unique(cell_ids, return_inverse=True)[1] + distances[node_ids, 0]
    )
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    node_ids = node_ids[order]
    rows = np.arange(len(order))
    candidate_counts = (
        np.searchsorted(sort_keys, sort_keys + max_bits, "right") - rows - 1
    )

    roots = np.arange(len(nodes))
    for gap in range(1, candidate_counts.max() + 1):
        rows = rows[candidate_counts[rows] >= gap]
        pairs = node_ids[[rows, rows + gap]]
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        for block in distance_blocks:
            pairs = pairs[
                :, np.abs(block[pairs[0]] - block[pairs[1]]).max(axis=1) <= max_bits
            ]
        is_match = np.bitwise_count(nodes[pairs[0]] ^ nodes[pairs[1]]) <= max_bits
        roots = union_find(roots, *pairs[:, is_match])
    non_root = roots != np.arange(len(nodes))
    return [nodes[non_root].view(np.int64), nodes[roots[non_root]].view(np.int64)]
