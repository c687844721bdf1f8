"""Multi-probe locality-sensitive hashing with Gaussian (2-stable) projections (Lv et al., 2007).

A table hashes a unit vector to the slots `floor((a . x) / width + b)` of several projections. A
neighbour outside the query's bucket most likely lies just across one of the nearer slot
boundaries. Nearby buckets are therefore ranked by the sum of squared distances to the boundaries
crossed, which orders them by their probability of containing a neighbour.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class HashSettings:
    """LSH index parameters. More projections or narrower slots give smaller buckets."""

    tables: int = 32
    projections: int = 12
    width: float = 2.5
    probes_per_table: int = 256
    seed: int = 0


class HashTables:
    """LSH functions for vectors of a given dimension, derived deterministically from settings."""

    def __init__(self, settings: HashSettings, dim: int):
        rng = np.random.default_rng([settings.seed, dim])
        self._shape = shape = settings.tables, settings.projections
        self._directions = rng.normal(size=(dim, np.prod(shape))) / settings.width
        self._shifts = rng.random(shape)
        # A key is a random linear combination of slots, so moving one slot takes a single addition.
        # The factors are small enough to be summed exactly in double precision.
        self._factors = rng.integers(1, 2**42, shape).astype(float)
        self._table_keys = rng.integers(0, 2**50, settings.tables).astype(float)
        self._crossings = generate_perturbation_sets(
            settings.projections, settings.probes_per_table
        ).T

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one bucket key per table for each unit vector."""
        return self._keys(np.floor(self._positions(unit_vectors))).astype(np.int64)

    def probes(self, unit_vector: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for a query across all tables, most promising first."""
        positions = self._positions(unit_vector[None])[0]
        slots = np.floor(positions)
        distances = np.hstack([positions - slots, slots + 1 - positions])
        boundary_order = np.argsort(distances)
        key_deltas = np.take_along_axis(
            np.hstack([-self._factors, self._factors]), boundary_order, 1
        )
        costs = np.take_along_axis(distances, boundary_order, 1) ** 2 @ self._crossings
        keys = self._keys(slots)[:, None] + key_deltas @ self._crossings
        return keys.ravel()[np.argsort(costs.ravel(), kind="stable")].astype(np.int64)

    def _positions(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors @ self._directions).reshape(
            -1, *self._shape
        ) + self._shifts

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        return np.einsum("...tp,tp->...t", slots, self._factors) + self._table_keys


def generate_perturbation_sets(projections: int, count: int) -> np.ndarray:
    """Return the `count` perturbation sets of lowest expected cost, as rows of boundary flags.

    Boundaries are numbered from the nearest. The i-th nearest and the i-th farthest belong to
    one projection and cannot both be crossed. The first set is empty: the query's own bucket.
    """
    num_boundaries = 2 * projections
    rank = np.arange(1, projections + 1)
    near_costs = rank * (rank + 1) / (4 * (projections + 1) * (projections + 2))
    expected_costs = [*near_costs, *(1 - rank / (projections + 1) + near_costs)[::-1]]

    valid_sets = [()]
    heap = [(expected_costs[0], (0,))]
    while heap and len(valid_sets) < count:
        _, crossed = heapq.heappop(heap)
        if not any(num_boundaries - 1 - boundary in crossed for boundary in crossed):
            valid_sets.append(crossed)
        if (next_boundary := crossed[-1] + 1) < num_boundaries:
            for successor in (
                (*crossed[:-1], next_boundary),
                (*crossed, next_boundary),
            ):
                heapq.heappush(
                    heap, (sum(expected_costs[n] for n in successor), successor)
                )
    return np.array(
        [[n in crossed for n in range(num_boundaries)] for crossed in valid_sets], float
    )
