"""Executor-side filters that prune dissimilar name pairs without computing edit distances.

The fingerprint and prefix filters share one bound: an edit changes at most n of a name's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from storeatlas.operators.tiles import pairs_in_ranges

PADDING = "  "
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# (n-gram size, number of 64-bit words) for each of a name's fingerprints.
FINGERPRINT_SPECS = ((1, 1), (2, 4))


def generate_candidate_pairs(
    names: np.ndarray,
    is_left: np.ndarray,
    tiles: np.ndarray,
    max_edit_ratio: float,
    max_tile_pairs: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct (left, right) row index pairs within each tile, in bounded batches.

    Includes every pair whose edit distance is at most `max_edit_ratio` times the longer length.
    """
    lengths = np.fromiter(map(len, names), np.int32, len(names))
    edit_limits = (lengths * max_edit_ratio).astype(np.int32)
    fingerprints = [
        (n, _compute_fingerprints(names, lengths, n, num_words))
        for n, num_words in FINGERPRINT_SPECS
    ]

    is_dense = (
        np.bincount(tiles, is_left) * np.bincount(tiles, ~is_left) > max_tile_pairs
    )[tiles]
    sparse_rows = np.flatnonzero(~is_dense)
    dense_rows = np.flatnonzero(is_dense)
    blocking_indexes = [
        (sparse_rows, tiles[sparse_rows], np.zeros(len(sparse_rows), bool))
    ]
    if len(dense_rows):
        rows, *keys_and_flags = _prefix_filter_keys(
            *(a[dense_rows] for a in (names, lengths, tiles)), max_edit_ratio
        )
        blocking_indexes.append((dense_rows[rows], *keys_and_flags))

    for blocking_index in blocking_indexes:
        for left, right in _pairs_sharing_key(*blocking_index, is_left):
            max_edits = np.maximum(edit_limits[left], edit_limits[right])
            length_diff = abs(lengths[left] - lengths[right])
            # An edit flips at most 2 * n bits, and one fewer if it changes the length.
            for n, words in fingerprints:
                distance = sum(
                    (np.bitwise_count(word[left] ^ word[right]) for word in words),
                    length_diff,
                )
                passing = np.flatnonzero(
                    (length_diff <= max_edits) & (distance <= 2 * n * max_edits)
                )
                left, right, max_edits, length_diff = (
                    left[passing],
                    right[passing],
                    max_edits[passing],
                    length_diff[passing],
                )
            yield np.divmod(_distinct(left * len(names) + right), len(names))


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]


def _hash_ngrams(
    names: np.ndarray, lengths: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 32-bit hash of every character n-gram in the padded names."""
    text = PADDING + PADDING.join(names) + PADDING
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    rows = np.repeat(np.arange(len(names)), lengths + len(PADDING))
    hashes = np.zeros(len(rows), np.uint64)
    for offset in range(n):
        hashes += code_points[offset : offset + len(rows)]
        hashes *= HASH_MULTIPLIER
    return rows, (hashes >> 32).view(np.int64)


def _compute_fingerprints(
    names: np.ndarray, lengths: np.ndarray, n: int, num_words: int
) -> np.ndarray:
    """Fingerprint each name by flipping one bit per n-gram, so shared n-grams cancel under XOR."""
    rows, hashes = _hash_ngrams(names, lengths, n)
    bits = hashes * 64 * num_words >> 32
    fingerprints = np.zeros(num_words * len(names), np.int64)
    np.bitwise_xor.at(fingerprints, (bits >> 6) * len(names) + rows, 1 << (bits & 63))
    return fingerprints.view(np.uint64).reshape(num_words, -1)


def _prefix_filter_keys(
    names: np.ndarray, lengths: np.ndarray, tiles: np.ndarray, max_edit_ratio: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, blocking key and extended-prefix flag of each name's rarest n-grams.

    With n-grams sorted by ascending frequency in the tile, the first one shared by two similar
    names is preceded by at most n n-grams per edit in either name. Keys in the extended prefix
    are only needed to match longer names.
    """
    n = 3 if max_edit_ratio < 1 / 3 else 1
    rows, hashes = _hash_ngrams(names, lengths, n)
    _, ngram_ids, counts = np.unique(
        tiles[rows] << 32 | hashes, return_inverse=True, return_counts=True
    )
    frequency_rank = np.argsort(np.argsort(counts))
    packed_keys = _distinct(rows << 32 | frequency_rank[ngram_ids])
    rows = packed_keys >> 32
    keys = packed_keys & (2**32 - 1)

    rank = np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(names)))[rows]
    base_limit, extended_limit = (
        n * np.floor(lengths * max_edit_ratio / divisor)
        for divisor in (1, 1 - max_edit_ratio)
    )
    in_prefix = rank <= extended_limit[rows]
    return rows[in_prefix], keys[in_prefix], (rank > base_limit[rows])[in_prefix]


def _pairs_sharing_key(
    rows: np.ndarray, keys: np.ndarray, is_extended: np.ndarray, is_left: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield left and right rows that share a key, unless it is in the extended prefix of both."""
    is_probe = is_left[rows]
    buckets = 2 * keys + is_extended
    right_rows = rows[~is_probe][np.argsort(buckets[~is_probe])]
    offsets = np.cumsum(
        np.bincount(buckets[~is_probe] + 1, minlength=buckets.max(initial=0) + 3)
    )
    starts = offsets[2 * keys[is_probe]]
    ends = offsets[2 * keys[is_probe] + 2 - is_extended[is_probe]]
    for left, right_idx in pairs_in_ranges(rows[is_probe], starts, ends):
        yield left, right_rows[right_idx]
