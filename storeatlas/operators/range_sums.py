"""Executor-side range queries that sum the point weights around each centre, per tile.

Centres and points are each passed as an array of tile IDs followed by one array per axis.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from storeatlas.operators.tiles import pairs_in_ranges

Points = Sequence[np.ndarray]


def sum_in_squares(
    centres: Points, points: Points, weights: np.ndarray, half_side: float
) -> np.ndarray:
    """Sum the weights strictly within `half_side` on both axes, without enumerating pairs."""
    order, starts, ends = _first_axis_ranges(centres, points, half_side)
    ranks, low, high = _rank_ranges(centres[2], points[2][order], half_side)
    sums_below = _sum_weights_below_rank(
        ranks, weights[order], starts, ends, np.array([low, high])
    )
    return sums_below[1] - sums_below[0]


def sum_in_balls(
    centres: Points, points: Points, weights: np.ndarray, radius: float
) -> np.ndarray:
    """Sum the weights strictly within `radius`, checking only points in range on the first axis."""
    order, starts, ends = _first_axis_ranges(centres, points, radius)
    axes = [axis[order] for axis in points[1:]]
    weights = weights[order]
    totals = np.zeros(len(starts), np.int64)
    for centre, point in pairs_in_ranges(np.arange(len(starts)), starts, ends):
        squared_dist = sum(
            (c[centre] - p[point]) ** 2 for c, p in zip(centres[1:], axes)
        )
        np.add.at(totals, centre, weights[point] * (np.sqrt(squared_dist) < radius))
    return totals


def _first_axis_ranges(
    centres: Points, points: Points, radius: float
) -> tuple[np.ndarray, ...]:
    """Return the point order by (tile, first axis) and each centre's range within `radius` on it."""
    ranks, *rank_bounds = _rank_ranges(centres[1], points[1], radius)
    keys = points[0] << 32 | ranks
    order = np.argsort(keys)
    return order, *np.searchsorted(
        keys[order], centres[0] << 32 | np.array(rank_bounds)
    )


def _rank_ranges(
    centres: np.ndarray, points: np.ndarray, radius: float
) -> tuple[np.ndarray, ...]:
    """Return dense point ranks on one axis and each centre's rank range strictly within `radius`.

    The binary search compares differences, since `centre + radius` may round past a point.
    """
    values, ranks = np.unique(points, return_inverse=True)

    def binary_search(predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        count = np.zeros(len(centres), np.int64)
        for bit in reversed(range(len(values).bit_length())):
            next_count = np.minimum(count + (1 << bit), len(values))
            count = np.where(predicate(values[next_count - 1]), next_count, count)
        return count

    low = binary_search(lambda value: ~(centres - value < radius))
    return (
        ranks,
        low,
        np.maximum(low, binary_search(lambda value: value - centres < radius)),
    )


def _sum_weights_below_rank(
    ranks: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Sum the weights of the points in each range whose rank is below that range's threshold.

    Uses a wavelet matrix traversal. From the most significant bit down, points are partitioned by
    that bit of their rank, and each range narrows to the partition matching its threshold's bit.
    When that bit is 1, the range's weight in the 0 partition is added to the total.
    """
    totals = np.zeros(thresholds.shape, np.int64)
    for bit in reversed(range(len(ranks).bit_length())):
        is_zero, threshold_bit_set = ranks >> bit & 1 == 0, thresholds >> bit & 1 == 1
        cum_zeros, cum_weights = (
            np.append(0, np.cumsum(arr)) for arr in (is_zero, weights * is_zero)
        )
        totals += (cum_weights[ends] - cum_weights[starts]) * threshold_bit_set
        starts, ends = (
            np.where(
                threshold_bit_set, cum_zeros[-1] + idx - cum_zeros[idx], cum_zeros[idx]
            )
            for idx in (starts, ends)
        )
        ranks, weights = (
            np.append(arr[is_zero], arr[~is_zero]) for arr in (ranks, weights)
        )
    return totals
